"""Group the spelling variants of a text collection's words.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Near words are found by asymmetric chunks: each word is cut into a few
disjoint chunks, and its possible partners contribute their positional grams at the
places where such chunks can stand.  A single edit leaves all chunks but one whole and
moves those behind it by one place at most, so near words always agree in all but one,
and are then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.session import run_dir

LETTERS = re.compile("[A-Za-zÀ-ÿ]")
# Every letter above fits one byte of Latin-1, where lower() touches A-Z only.
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and LETTERS.match(chr(b)) else b if LETTERS.match(chr(b)) else 32 for b in range(256))
PART = 1 << 20
CHUNKS = 3
MOST_KEPT = 300_000


def letter_runs(text: str | None) -> Iterator[list[bytes]]:
    """The runs of letters of a text as Latin-1 bytes, ``A-Z`` lower-cased, in parts of bounded size."""
    raw = (text or "").encode("latin-1", "replace").translate(_FOLD)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + PART)
        end = len(raw) if end < 0 else end
        yield raw[start:end].split()
        start = end


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` for the words of all texts that are long and frequent enough.

    A word is a longest run of letters (``A-Z``, ``a-z`` and U+00C0 to U+00FF)
    with ``A-Z`` lower-cased.  Null text has none.  Tasks add their words up
    before any are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            long = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= min_length}
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                for words in letter_runs(text.as_py()):
                    counts.update(words)
                if len(counts) > MOST_KEPT:
                    yield counted()
        yield counted()

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _grams(words: DataFrame, partner: Column) -> DataFrame:
    """``gram, word, n``: what is left of each word without one of its chunks, the chunk's place and both lengths.

    ``words`` has a row for each word and each ``cut``, the length of the word that is cut into
    chunks.  The other word has its grams at the same places, those behind the chunk moved by the
    difference in length.
    """
    head = F.floor(F.col("cut") * F.col("chunk") / CHUNKS).cast("int")
    tail = F.col("cut") - F.floor(F.col("cut") * (F.col("chunk") + 1) / CHUNKS).cast("int")
    chunks = words.withColumn("chunk", F.explode(F.array(*map(F.lit, range(CHUNKS)))))
    rest = (F.substring("word", F.lit(1), head), F.substring("word", F.col("length") - tail + 1, tail))
    return chunks.select(F.xxhash64("cut", partner, "chunk", *rest).alias("gram"), "word", "n")


def _candidates(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: words that agree in all chunks but one, the longer one or either of equal length first."""
    sized = words.withColumn("length", F.length("word"))
    # A word looks for partners of its own length and for those one shorter.
    shorter = F.explode(F.array(F.lit(0), F.lit(1))).alias("shorter")
    chunks = _grams(sized.select("*", F.col("length").alias("cut"), shorter), F.col("shorter"))
    grams = _grams(sized.select("*", shorter).withColumn("cut", F.col("length") + F.col("shorter")), F.col("shorter"))
    return chunks.join(grams.select("gram", F.col("word").alias("near"), F.col("n").alias("near_n")), "gram").drop("gram")


def _near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: both directions of every pair one edit apart."""
    pairs = _candidates(words).where(F.levenshtein("word", "near", 1) == 1)
    # Words of one length have found each other.
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    one = F.slice(both, 1, F.when(F.length("word") == F.length("near"), 1).otherwise(2))
    return pairs.select(F.explode(one).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: follow ``word, form`` to the last form, twice as far in every round."""
    spark = forms.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = run_dir(spark, "spelling")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while roots.where("moved").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Name the usual form of every word that looks like a variant of a more frequent one.

    Returns ``word, form, root, n, n_near, form_n`` for each word that
    ``count_words`` finds.  ``form`` is the near word with the most occurrences
    (of equals, the first in character order) if it has at least ``times`` (2 or
    more) as many as the word itself, else null.  ``root`` follows the forms to the last; a word
    without a form is its own root.  ``n_near`` counts all near words.

    Only ``text`` is read.  Null and empty texts have no words, repeated rows
    count each time, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "spelling")
    count_words(docs, min_length, min_count).write.parquet(path)
    words = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = _near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= times * F.col("n")
    path = run_dir(spark, "spelling")
    words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(path)
    variants = spark.read.parquet(path)
    return variants.join(_roots(variants.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
