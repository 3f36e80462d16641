"""Remove lines that repeat an earlier line of the collection, but for one word.

Two lines are within one word edit (a word changed, added or left out) exactly
if they become equal when at most one word is deleted from each, at the same
place if both lose one.  So each line stands for itself and for its variants
with one word deleted, as hashed keys, and equal keys bring near-equal lines
together.  Such lines also share their first or their last words, and only lines
that share these with another one need variants at all.

Everything here is a DataFrame expression; no Python runs on the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.session import run_dir

MIN_WORDS = 8
BITMAP_BITS = 1 << 26


def _words(line: Column) -> Column:
    blanks = F.when(line.rlike(r"[\x09-\x0D]"), F.translate(line, "\t\n\x0b\f\r", "     ")).otherwise(line)
    return F.array_remove(F.split(blanks, " "), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, not at each place that names it."""
    return F.transform(F.array(value), use)[0]


def _key(words: Column) -> Column:
    return F.unhex(F.md5(F.array_join(words, " ")))


def _end_words(length: Column) -> Column:
    """How many words at each end of a line count: at most half of them, in coarse steps."""
    return F.least(F.floor(length / 2), F.greatest(F.lit(4), F.floor(length / 16) * 8)).cast("int")


def _ends(words: Column, own: Column, shorter: Column) -> Column:
    """Keys of the first and of the last ``own`` words.

    Where a line with a word less has another number, ``shorter``, there are
    keys for both numbers.
    """

    def keys(count: Column) -> list[Column]:
        first, last = F.slice(words, F.lit(1), count), F.slice(words, F.size(words) - count + 1, count)
        return [F.xxhash64(F.lit(side), count, part) for side, part in ((0, first), (1, last))]

    return F.when(own == shorter, F.array(*keys(own))).otherwise(F.array(*keys(own), *keys(shorter)))


def _flag_possible(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``possible``, which is false only if ``doc`` is for certain not in ``wanted``.

    The wanted rows are marked in a bitmap of 8 MB at most, however many there
    are, so it can be sent to all tasks and other rows need no shuffle.
    """
    place = F.col("doc").bitwiseAND(BITMAP_BITS - 1) + 1
    bitmap = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "bucket", "left")
    return marked.withColumn("possible", F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))).drop("bucket", "bits")


def _variants(words: Column) -> Column:
    """Keys of the line (``place`` -1) and of its variants without the word at ``place``.

    A key is the exclusive or of a hash for each word and its place, so it
    depends on the order of the words.  From one variant to the next a single
    place gets another word, so running sums give the keys of all variants.
    """

    def either(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))

    def running(changes: Column) -> Column:
        """Each element combined with all before it, in steps that double their reach."""
        steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(changes))).cast("int"))
        reaches = F.transform(steps, lambda k: F.pow(F.lit(2), k).cast("int"))
        return F.aggregate(reaches, changes, lambda sums, reach: F.transform(
            sums, lambda x, i: F.when(i >= reach, x.bitwiseXOR(sums[i - reach])).otherwise(x)))

    def keys(known: Column) -> Column:
        own, moved = known["own"], known["moved"]
        changes = F.transform(moved, lambda hashed, i: F.when(i > 0, own[i - 1].bitwiseXOR(hashed)).otherwise(either(moved).bitwiseXOR(hashed)))
        whole = F.struct(F.lit(-1).alias("place"), either(own).alias("variant"))
        return F.concat(F.array(whole), F.transform(_once(changes, running), lambda key, i: F.struct(i.alias("place"), key.alias("variant"))))

    # Hashes of the words at their own places, and at those that they move to when an earlier word is left out.
    own = F.transform(words, lambda word, i: F.xxhash64(i, word))
    moved = F.transform(words, lambda word, i: F.xxhash64(i - 1, word))
    return _once(F.struct(own.alias("own"), moved.alias("moved")), keys)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc, removed``: for documents with lines that repeat, their line numbers from 0.

    ``doc`` is the hash of a row's id and text.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = run_dir(spark, "lines")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    row = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.split("text", "\n").alias("all_lines"))
    lines = row.select("doc_id", "doc", F.posexplode("all_lines").alias("line", "content"))
    lines = lines.select("doc_id", "doc", "line", _words(F.col("content")).alias("words"))
    # In steps: as one expression, the generated code is too long for the JVM to compile and runs four times slower.
    n_words = F.size("words")
    keyed = lines.select(
        "doc_id", "doc", "line", "words", F.when(n_words > 0, _key(F.col("words"))).alias("key"),
        _end_words(n_words).alias("own"), _end_words(n_words - 1).alias("shorter"),
    )
    ends = F.when(n_words >= min_words, _ends(F.col("words"), F.col("own"), F.col("shorter")))
    seen = stored(keyed.select("doc_id", "doc", "line", "key", ends.alias("ends"))).where("key IS NOT NULL")
    at = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc", "line")

    firsts = stored(seen.groupBy("key").agg(F.min(at).alias("first"), F.first("ends").alias("ends"), F.count("*").alias("n")))
    ends = firsts.select("first.doc", "first.line", F.explode("ends").alias("end"))
    spot = F.xxhash64("doc", "line")
    several = [F.min(spot).alias("low"), F.max(spot).alias("high")]
    shared = ends.groupBy("end").agg(*several).where("low <> high").select("end")
    wanted = stored(ends.join(shared, "end").groupBy("doc").agg(F.collect_set("line").alias("wanted")))
    near = stored(
        _flag_possible(row, wanted).where("possible").join(wanted, "doc").dropDuplicates(["doc"])
        .select("doc_id", "doc", "all_lines", F.explode("wanted").alias("line"))
        .select("doc_id", "doc", "line", _words(F.col("all_lines")[F.col("line")]).alias("words"))
    )

    variants = near.select("doc", "line", F.explode(_variants(F.col("words"))).alias("v")).select("doc", "line", "v.place", "v.variant")
    together = variants.groupBy("variant").agg(*several).where("low <> high").select("variant")
    places = stored(variants.join(together, "variant").join(near.select("doc_id", "doc", "line"), ["doc", "line"]).select("variant", "place", at.alias("at")))
    shortened = places.where("place >= 0")
    first = F.min(F.struct("at", "place")).alias("other")
    same_place = shortened.groupBy("variant", "place").agg(first)
    longer = shortened.groupBy("variant").agg(first)
    shorter = places.where("place < 0").groupBy("variant").agg(first)
    columns = ["at", "place", "other"]
    partners = (
        shortened.join(same_place, ["variant", "place"]).select(columns)
        .union(shortened.join(shorter, "variant").select(columns))
        .union(places.where("place < 0").join(longer, "variant").select(columns))
    ).where("other.at < at")
    earliest = partners.groupBy("at").agg(F.min(F.struct("other", "place")).alias("to"))

    # Verify on the words themselves that the two lines are one edit apart.
    def remainder(words: str, place: str) -> Column:
        return F.filter(words, lambda w, i: i != F.col(place))

    texts = near.select("doc", "line", "words")
    left = earliest.select("to", "at.doc", "at.line").join(texts, ["doc", "line"])
    left = left.select("to", F.col("doc").alias("late_doc"), F.col("line").alias("late_line"), F.col("words").alias("late_words"), "to.other.at.doc", "to.other.at.line")
    both = left.join(texts, ["doc", "line"])
    late = both.where(remainder("late_words", "to.place") == remainder("words", "to.other.place")).select("late_doc", "late_line", F.lit(True).alias("late"))

    found = firsts.select("key", "first", "n", F.col("first.doc").alias("late_doc"), F.col("first.line").alias("late_line"))
    known = found.join(late, ["late_doc", "late_line"], "left").where("n > 1 OR late").select("key", "first", "late")
    removed = seen.select("key", "doc", "line", at.alias("at")).join(known, "key").where(F.coalesce("late", F.lit(False)) | (F.col("at") > F.col("first")))
    return stored(removed.groupBy("doc").agg(F.collect_set("line").alias("removed")))


def dedupe_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Take lines out of ``text`` that an earlier line equals within one word edit.

    The earliest line by document id, then by place, stays; white space does not
    count.  A line goes if any earlier line is that near, even if that one goes
    too.  Lines of fewer than ``min_words`` words go only if their words are
    equal; lines without words stay.  Returns all columns of ``docs`` with the
    new ``text``, and ``n_removed``, which replaces a column of that name.  Null
    text stays null, a text may become empty, rows that repeat are treated
    alike, and null ids come last.
    """
    removed = repeated_lines(docs, min_words)

    def others(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
        return F.array_join(F.transform(places, lambda i: lines[i]), "\n")

    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.struct(*(F.col(c) for c in docs.columns)).alias("row"))
    flagged = _flag_possible(rows, removed)
    joined = flagged.where("possible").join(removed, "doc", "left")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(_once(F.split("row.text", "\n"), others))
    kept = [c for c in docs.columns if c != "n_removed"]
    changed = joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in kept), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
    untouched = flagged.where("NOT possible").select(*(F.col("row")[c].alias(c) for c in kept), F.lit(0).alias("n_removed"))
    return changed.unionByName(untouched)
