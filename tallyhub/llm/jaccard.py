"""Join near-equal documents by the Jaccard similarity of their word n-grams.

All n-grams stand in one global order, rare ones first.  A document's first
n-grams in that order find its possible partners.  The order is cut into
fragments, documents are split vertically along them, the overlap of each pair
is counted in every fragment by itself, and the counts are summed per pair.

Groups of near copies are not expanded into all pairs: each n-gram first links
its documents to the one with the fewest rare n-grams; only pairs that are then
still in different groups are looked at one by one.

Each set also has a sketch of about one bit per n-gram.  Two sketches tell how
many n-grams at least stand in only one of the sets, so most pairs that merely
share a passage are ruled out before whole sets are moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyhub.llm.components import connected_components
from tallyhub.llm.counters import sum_counters
from tallyhub.llm.words import Words, common_hashes, mix, shingle_hashes, text_slices, word_hashes
from tallyhub.session import run_dir

# Counters that estimate how common an n-gram is.  With more text they get
# coarser, which gives more candidates but never another result.
COUNTERS = 1 << 21
ID_BITS = 1 << 26
# Bounds of a sketch's size.  Above the upper one it rules out fewer pairs, never a similar one.
LEAST_SKETCH_BITS, MOST_SKETCH_BITS = 1 << 6, 1 << 16


def _distinct_shingles(texts: pa.Array) -> Words:
    """The set of n-grams of each text."""
    shingles = shingle_hashes(word_hashes(texts))
    text = shingles.text_of
    order = np.lexsort((shingles.hashes, text))
    hashes, text = shingles.hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return Words(hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1)))


def _set_keys(sets: Words) -> np.ndarray:
    """One 64-bit key for each set: equal sets have equal keys."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets.hashes ^ np.uint64(0xA5A5)), dtype=np.uint64)])
    return mix(sums[sets.first[1:]] - sums[sets.first[:-1]] + np.diff(sets.first).astype(np.uint64)).astype(np.int64)


def _sketches(sets: Words) -> pa.Array:
    """For each set a row of bits: whether an odd number of its n-grams fall on each place."""
    n = np.clip(np.diff(sets.first), LEAST_SKETCH_BITS, MOST_SKETCH_BITS)
    size = np.int64(1) << np.ceil(np.log2(n)).astype(np.int64)
    start = np.concatenate([[0], np.cumsum(size)])
    text = sets.text_of
    place = start[text] + (sets.hashes & (size[text] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(place, minlength=start[-1]) & 1).astype(bool), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((start // 8).astype(np.int32)), pa.py_buffer(bits)])


def least_difference(a: bytes, b: bytes) -> int:
    """How many n-grams at least are in only one of two sets, by their sketches."""
    if len(a) < len(b):
        a, b = b, a
    bits, size = int.from_bytes(a, "little"), 8 * len(a)
    while size > 8 * len(b):
        size //= 2
        bits = (bits >> size) ^ (bits & ((1 << size) - 1))
    return (bits ^ int.from_bytes(b, "little")).bit_count()


@F.arrow_udf(LongType())
def _least_differences(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(map(least_difference, left.to_pylist(), right.to_pylist()), pa.int64())


def commonness(docs: DataFrame) -> np.ndarray:
    """For each counter the binary logarithm of how many documents' n-grams fall on it."""

    def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for part in text_slices(batch):
            found, n = np.unique(_distinct_shingles(part.column("text")).hashes & np.uint64(COUNTERS - 1), return_counts=True)
            counts[found.astype(np.int64)] += n.astype(np.uint32)

    return sum_counters(docs.select("text"), COUNTERS, add, lambda sums: np.log2(np.maximum(sums, 1)).astype(np.uint8))


def _ordered(sets: Words, levels: np.ndarray) -> Words:
    """Each set in the global order: by commonness, then by hash.

    The upper 8 bits of the result tell the fragment.
    """
    level = levels[(sets.hashes & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
    place = (level << np.uint64(58)) | (sets.hashes >> np.uint64(6))
    return Words(place[np.lexsort((place, sets.text_of))], sets.first)


def _candidate_grams(docs: DataFrame, levels, percent: int) -> DataFrame:
    """``doc_id, n, key, sketch, grams``: the first n-grams, one of which any partner must share."""

    def first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            sets = _distinct_shingles(batch.column("text"))
            ordered, n = _ordered(sets, levels.value), np.diff(sets.first)
            length = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
            kept = np.arange(sets.first[-1]) - np.repeat(sets.first[:-1], n) < np.repeat(length, n)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            grams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ordered.hashes[kept].astype(np.int64)))
            columns = [batch.column("doc_id"), pa.array(n), pa.array(_set_keys(sets)), _sketches(sets), grams]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "key", "sketch", "grams"])

    schema = "doc_id long, n long, key long, sketch binary, grams array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(first_grams, schema)


def _not_ruled_out(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches allow a similarity of ``percent``."""
    sketches = sets.groupBy("key").agg(F.first("sketch").alias("sketch"))
    left = sketches.select(F.col("key").alias("a"), F.col("sketch").alias("left"))
    right = sketches.select(F.col("key").alias("b"), F.col("sketch").alias("right"))
    both, apart = F.col("n_a") + F.col("n_b"), _least_differences("left", "right")
    return pairs.join(left, "a").join(right, "b").where(100 * (both - apart) >= percent * (both + apart)).select(pairs.columns)


def _shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by n-gram and place, keep n-grams of several sets and name their first set.

    Only the first row of the current n-gram and the last row are carried along.
    """
    names = ["gram", "place", "key", "n"]
    first = last = None
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in names], axis=1)
        if not len(rows):
            continue
        if last is not None:
            rows = np.concatenate([first[None], last[None], rows])
        new = np.ones(len(rows), bool)
        new[1:] = rows[1:, 0] != rows[:-1, 0]
        repeat = np.zeros(len(rows), bool)
        repeat[1:] = (rows[1:, [0, 2]] == rows[:-1, [0, 2]]).all(axis=1)
        head = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
        member = ~new & ~repeat & (rows[:, 2] != rows[head, 2])
        if last is not None:
            member[:2] = False
        at = np.flatnonzero(member)
        first, last = rows[head[-1]], rows[-1]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(rows[at, k]) for k in range(4)), *(pa.array(rows[head[at], k]) for k in (1, 2, 3))],
            names=[*names, "first_place", "first_key", "first_n"],
        )


def _overlaps(docs: DataFrame, levels, pairs: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b, shared``: overlaps of the pairs' sets, summed over the fragments."""
    at = F.xxhash64("key").bitwiseAND(ID_BITS - 1) + 1
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    blocks = wanted.groupBy(F.bitmap_bucket_number(at).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros((ID_BITS // 32768 + 1, 4096), np.uint8)
    for row in blocks.toLocalIterator():
        bits[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    shared_bits = docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("at").to_numpy() - 1
            batch = batch.filter(pa.array((shared_bits.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0))
            for part in text_slices(batch):
                sets = _ordered(_distinct_shingles(part.column("text")), levels.value)
                keys, fragment, text = np.repeat(part.column("key").to_numpy(), np.diff(sets.first)), sets.hashes >> np.uint64(56), sets.text_of
                start = np.flatnonzero(np.concatenate([[True], (fragment[1:] != fragment[:-1]) | (text[1:] != text[:-1])])) if len(text) else text
                offsets = np.append(start, len(text)).astype(np.int32) * 8
                grams = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(sets.hashes.astype("<u8"))])
                yield pa.RecordBatch.from_arrays([pa.array(keys[start]), pa.array(fragment[start].astype(np.int32)), grams], names=["key", "fragment", "grams"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in text_slices(b)):
            yield part.append_column("key", pa.array(_set_keys(_distinct_shingles(part.column("text")))))

    parts = docs.where("text IS NOT NULL").select("text").mapInArrow(keyed, "text string, key long").withColumn("at", at)
    parts = parts.mapInArrow(fragments, "key long, fragment int, grams binary").dropDuplicates(["key", "fragment"])

    left = parts.select(F.col("key").alias("a"), "fragment", F.col("grams").alias("left"))
    right = parts.select(F.col("key").alias("b"), "fragment", F.col("grams").alias("right"))
    counted = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", common_hashes("left", "right").alias("shared"))
    return counted.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` of their 5-word shingles.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id``,
    the smallest id that can be reached by links.  A text of fewer than five
    words is one shingle.  Null text and text without words has none and links
    with nothing.  Null ids never name a group unless all its ids are null.
    Other columns of ``docs`` are not used.
    """
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(commonness(docs))

    def stored(frame: DataFrame) -> DataFrame:
        path = run_dir(spark, "jaccard")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    sets = stored(_candidate_grams(docs, levels, percent))
    exploded = sets.select("key", "n", F.posexplode("grams").alias("place", "gram")).select("gram", "place", "key", "n")
    by_gram = exploded.repartition("gram").sortWithinPartitions("gram", "place", "key")
    schema = "gram long, place long, key long, n long, first_place long, first_key long, first_n long"
    members = stored(by_gram.mapInArrow(_shared_grams, schema))

    def possible(n_a, place_a, n_b, place_b):
        """Sets of these sizes that meet first at these places can be similar enough."""
        most = F.least(n_a - place_a, n_b - place_b)
        return 100 * most >= percent * (n_a + n_b - most)

    def links(pairs: DataFrame) -> DataFrame:
        likely = stored(_not_ruled_out(pairs, sets, percent))
        return stored(_overlaps(docs, levels, likely).where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"))

    ends = [F.least("key", "first_key").alias("a"), F.greatest("key", "first_key").alias("b")]
    sizes = [F.when(F.col("key") < F.col("first_key"), F.col(x)).otherwise(F.col(y)) for x, y in (("n", "first_n"), ("first_n", "n"))]
    to_first = members.where(possible(F.col("n"), F.col("place"), F.col("first_n"), F.col("first_place")))
    found = links(to_first.select(*ends, sizes[0].alias("n_a"), sizes[1].alias("n_b")).distinct())

    grouped = connected_components(found)
    firsts = members.select("gram", F.col("first_place").alias("place"), F.col("first_key").alias("key"), F.col("first_n").alias("n")).distinct()
    rows = members.select("gram", "place", "key", "n").union(firsts).join(grouped.withColumnRenamed("node", "key"), "key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "key"))
    per_group = rows.groupBy("gram", "component").agg(F.count("*").alias("size"))
    largest = per_group.groupBy("gram").agg(F.max(F.struct("size", "component")).component.alias("largest"), F.count("*").alias("groups"))
    apart = stored(rows.join(largest.where("groups > 1").drop("groups"), "gram"))
    x, y = apart.where("component <> largest").alias("x"), apart.alias("y")
    across = x.join(y, F.col("x.gram") == F.col("y.gram")).where(
        (F.col("x.component") != F.col("y.component"))
        & possible(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"))
    )
    low_first = F.col("x.key") < F.col("y.key")
    rest = across.select(
        F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"),
        F.when(low_first, F.col("x.n")).otherwise(F.col("y.n")).alias("n_a"), F.when(low_first, F.col("y.n")).otherwise(F.col("x.n")).alias("n_b"),
    ).distinct()
    grouped = connected_components(found.union(links(rest)))

    ids = sets.select("doc_id", "n", "key").join(grouped.withColumnRenamed("node", "key"), "key", "left")
    ids = ids.withColumn("component", F.coalesce("component", "key"))
    smallest = ids.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return ids.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )
