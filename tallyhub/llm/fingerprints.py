"""MinHash fingerprints of documents, and the near duplicates that they find.

A text's shingles are runs of five words.  Each of many universal hash functions
permutes the shingles' hashes; the fingerprint keeps one byte of the smallest value
under each.  The share of equal bytes estimates the Jaccard similarity of two texts.

Near duplicates share whole bands of the fingerprint.  Spark joins texts on bands,
and the similarity of each pair found is then computed from all their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType

from tallyhub.llm.components import connected_components
from tallyhub.llm.words import common_hashes, hash_sets, mix, shingle_hashes, text_runs, text_slices, word_hashes
from tallyhub.session import run_dir

PERMUTATIONS = 256
# 32 bands of 8 bytes: texts with a similarity of 0.8 share one with a probability of 0.997.
BAND = 8
# Pairs estimated this far below the wanted similarity are not looked at further: five standard errors.
MARGIN = 0.13
ID_BITS = 1 << 26
_SEEDS = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
_FACTORS, _TERMS = _SEEDS[:PERMUTATIONS] | np.uint32(1), _SEEDS[PERMUTATIONS:]


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of ``PERMUTATIONS`` bytes for each text; texts without words get zeros."""
    shingles = shingle_hashes(word_hashes(texts))
    out = np.zeros((len(texts), PERMUTATIONS), np.uint8)
    filled = np.flatnonzero(np.diff(shingles.first))
    if len(filled):
        values, first = (shingles.hashes >> np.uint64(32)).astype(np.uint32), shingles.first[filled]
        for k in range(PERMUTATIONS):
            smallest = np.minimum.reduceat(values * _FACTORS[k] + _TERMS[k], first)
            out[filled, k] = (smallest * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text column; equal texts have equal ones, and null counts as empty."""
    rows = [signatures(texts.slice(*run)) for run in text_runs(texts)]
    return pa.array([row.tobytes() for block in rows for row in block], pa.binary())


@F.arrow_udf(LongType())
def shingle_key(texts: pa.Array) -> pa.Array:
    """A key that texts of the same words share; null for texts without words."""
    keys = []
    for run in text_runs(texts):
        shingles = shingle_hashes(word_hashes(texts.slice(*run)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles.hashes), dtype=np.uint64)])
        key = (sums[shingles.first[1:]] - sums[shingles.first[:-1]]).view(np.int64)
        keys.append(pa.array(key, mask=np.diff(shingles.first) == 0))
    return pa.concat_arrays(keys or [pa.array([], pa.int64())])


@F.arrow_udf(DoubleType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    known = np.array(left.is_valid()) & np.array(right.is_valid())
    a, b = (np.frombuffer(b"".join(side.fill_null(bytes(PERMUTATIONS)).to_pylist()), np.uint8).reshape(-1, PERMUTATIONS) for side in (left, right))
    # Bytes of unequal values agree by chance once in 256.
    share = np.clip(((a == b).mean(axis=1) * 256 - 1) / 255, 0, 1)
    share[a.any(axis=1) != b.any(axis=1)] = 0
    return pa.array(share, mask=~known)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts of two fingerprints; null if one is missing."""
    return _agreement(left, right)


def _similar(docs: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those ``a, b`` of ``pairs`` whose texts share at least ``percent`` of their shingles."""
    sides = [classes.select(F.col("key").alias(side), F.col("fingerprint").alias(f"print_{side}"), F.col("doc_id").alias(f"id_{side}")) for side in "ab"]
    pairs = pairs.join(sides[0], "a").join(sides[1], "b").where(likeness("print_a", "print_b") >= percent / 100 - MARGIN)
    path = run_dir(docs.sparkSession, "fingerprints")
    pairs.select("a", "b", "id_a", "id_b").write.parquet(path)
    pairs = docs.sparkSession.read.parquet(path)

    # Only texts that may be among the wanted ones, by a bit for their id, are read as sets.
    def place(column: str) -> Column:
        return F.xxhash64(column).bitwiseAND(ID_BITS - 1) + 1

    ids = pairs.select(place("id_a").alias("at")).union(pairs.select(place("id_b")))
    blocks = ids.groupBy(F.bitmap_bucket_number("at").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bits = np.zeros((ID_BITS // 32768 + 1, 4096), np.uint8)
    for row in blocks.toLocalIterator():
        bits[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy() - 1
            for part in text_slices(batch.filter(pa.array((wanted.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0))):
                n, shingles = hash_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), shingles], names=["doc_id", "n", "shingles"])

    sets = docs.select("doc_id", place("doc_id").alias("at"), "text").mapInArrow(collect, "doc_id long, n long, shingles binary").dropDuplicates(["doc_id"])
    sides = [sets.select(F.col("doc_id").alias(f"id_{side}"), F.col("n").alias(f"n_{side}"), F.col("shingles").alias(f"set_{side}")) for side in "ab"]
    counted = pairs.join(sides[0], "id_a").join(sides[1], "id_b").withColumn("shared", common_hashes("set_a", "set_b"))
    return counted.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def fingerprint_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Fingerprint all documents and group the near duplicates among them.

    Returns a row for each row of ``docs``: ``doc_id, fingerprint, component_id``,
    the smallest id that can be reached over pairs sharing ``percent`` of their
    shingles.  A pair is found if it shares a band; pairs right at the threshold
    are missed three times in a thousand, unless others connect them.

    Texts without words are in no group but their own.  ``doc_id`` should be unique; a repeated
    id stands for any of its texts, and rows without an id join no group.  Other
    columns are not read.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = run_dir(spark, "fingerprints")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.select("doc_id", fingerprint("text").alias("fingerprint"), shingle_key("text").alias("key")))
    classes = stored(signed.where("doc_id IS NOT NULL AND key IS NOT NULL").groupBy("key").agg(F.min_by("fingerprint", "doc_id").alias("fingerprint"), F.min("doc_id").alias("doc_id")))
    bands = [F.xxhash64(F.lit(k), F.substring("fingerprint", k * BAND + 1, BAND)) for k in range(PERMUTATIONS // BAND)]
    rows = classes.select("key", F.explode(F.array(*bands)).alias("band"))

    # Texts that share a band are compared with the first of them, and then only
    # where they are still in different groups.
    firsts = rows.groupBy("band").agg(F.min("key").alias("first"), F.count("*").alias("size")).where("size > 1")
    rows = stored(rows.join(firsts, "band"))
    links = stored(_similar(docs, classes, rows.where("key <> first").select(F.col("first").alias("a"), F.col("key").alias("b")).distinct(), percent))
    groups = connected_components(links).select(F.col("node").alias("key"), "component")
    rows = rows.join(groups, "key", "left").select("band", "key", F.coalesce("component", "key").alias("component"))
    largest = rows.groupBy("band", "component").agg(F.count("*").alias("size")).groupBy("band")
    largest = largest.agg(F.max(F.struct("size", "component")).component.alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    apart = stored(rows.join(largest, "band"))
    x, y = apart.where("component <> largest").alias("x"), apart.alias("y")
    across = x.join(y, "band").where("x.component <> y.component").select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    groups = connected_components(links.union(_similar(docs, classes, across, percent))).select(F.col("node").alias("key"), "component")

    smallest = classes.join(groups, "key").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    ids = classes.join(groups, "key", "left").join(smallest, "component", "left").select("key", F.coalesce("smallest", "doc_id").alias("smallest"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return signed.join(ids, "key", "left").select("doc_id", "fingerprint", own.alias("component_id"))
