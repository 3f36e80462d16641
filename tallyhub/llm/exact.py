"""Find documents that are equal but for white space, shuffling only possible repeats.

Every text is reduced to a digest once.  A first pass marks the digests in a
Bloom filter and notes which bits were hit again; a digest whose bits were all
hit again may be repeated.  In the second pass only such rows are shuffled and
grouped; all others are unique for certain and pass straight through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.words import text_slices
from tallyhub.session import run_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The filter has 16 bits for each row, between these bounds.  Above the upper
# one more unique rows take part in the shuffle; the result stays the same.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 28
HASHES = 3
BLOCK_BITS = 1 << 16


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, sha256, n_points``: digest without white space, and length of the whole text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([hashlib.sha256(t.translate(None, WHITE_SPACE)).digest() for t in texts], pa.binary()),
                    pc.utf8_length(batch.column("text").fill_null("")).cast(pa.int64()),
                ],
                names=["doc_id", "sha256", "n_points"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, sha256 binary, n_points long")


def _positions(digests: pa.Array, n_bits: int) -> np.ndarray:
    """``HASHES`` bit positions for each digest, taken from its own bytes."""
    raw = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)
    return (raw[:, :HASHES] & np.uint64(n_bits - 1)).astype(np.int64)


def repeated_bits(digests: DataFrame, n_bits: int) -> np.ndarray:
    """Bits of a Bloom filter that more than one row has hit, as packed bytes.

    Each task marks its own rows; blocks of the filter are merged in parallel.
    """
    block = min(BLOCK_BITS, n_bits)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(n_bits, np.uint8)
        for batch in batches:
            for column in _positions(batch.column("sha256"), n_bits).T:
                found, n = np.unique(column, return_counts=True)
                hits[found] = np.minimum(hits[found] + np.minimum(n, 2), 2)
        hits = hits.reshape(-1, block)
        used = np.flatnonzero(hits.any(axis=1))
        for k in used.tolist():
            once, again = np.packbits(hits[k] > 0).tobytes(), np.packbits(hits[k] > 1).tobytes()
            yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "once": [once], "again": [again]})

    def merge(table: pa.Table) -> pa.Table:
        once, again = np.zeros(block // 8, np.uint8), np.zeros(block // 8, np.uint8)
        for one, more in zip(table.column("once").to_pylist(), table.column("again").to_pylist(), strict=True):
            one, more = np.frombuffer(one, np.uint8), np.frombuffer(more, np.uint8)
            again |= more | (once & one)
            once |= one
        return pa.table({"block": table.column("block")[:1], "again": [again.tobytes()]})

    marked = digests.select("sha256").mapInArrow(mark, "block int, once binary, again binary")
    merged = marked.groupBy("block").applyInArrow(merge, "block int, again binary")
    bits = np.zeros((n_bits // block, block // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row.block] = np.frombuffer(row.again, np.uint8)
    return bits.reshape(-1)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Of equal texts the row with the most characters stays, then
    the one with the smallest id; null text counts as empty.  Where a whole row
    repeats, its copies all name the same ``keep_id`` and all count, and each is
    marked as kept if its id is.  A null id comes after all others.  Other columns of ``docs`` are not used.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = run_dir(spark, "digests")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    digests = stored(text_digests(docs))
    n_bits = min(MOST_BITS, max(LEAST_BITS, 1 << (16 * digests.count()).bit_length()))
    again = spark.sparkContext.broadcast(repeated_bits(digests, n_bits))

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _positions(batch.column("sha256"), n_bits)
            hit = (again.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            yield batch.append_column("repeated", pa.array(hit.all(axis=1)))

    flagged = digests.mapInArrow(flag, "doc_id long, sha256 binary, n_points long, repeated boolean")
    possible = flagged.where("repeated").drop("repeated")
    best = F.min(F.struct((-F.col("n_points")).alias("longest"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    # Read back from a table, so that the join shuffles both sides and Spark can split a large group over tasks.
    groups = stored(possible.groupBy("sha256").agg(best.doc_id.alias("keep_id"), F.count("*").alias("group_size")))
    grouped = possible.join(groups, "sha256").select("doc_id", "sha256", "keep_id", "group_size")
    unique = flagged.where("NOT repeated").select("doc_id", "sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return unique.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
