"""Keep token totals up to date from changes, without counting all documents again.

Every batch of changes adds one small set of signed sums to a folder; the totals
are the sum of all batches.  A batch that is committed again, after a failure or
by mistake, counts once.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.llm.packing import SPLIT_PATTERN
from tallyhub.llm.words import text_slices

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(changes: DataFrame, vocabularies: dict[str, bytes]) -> DataFrame:
    """``source, lang, tokenizer, sign, tokens`` for each change and each byte-level vocabulary."""
    shared = changes.sparkSession.sparkContext.broadcast(vocabularies)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoders = {}
        for name, ranks in shared.value.items():
            merges = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
            encoders[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        for batch in (s for b in batches for s in text_slices(b)):
            texts = batch.column("text").to_pylist()
            for name, encoder in encoders.items():
                tokens = [len(encoder.encode_ordinary(t or "")) for t in texts]
                columns = [*(batch.column(c) for c in ("source", "lang", "sign")), pa.array([name] * len(texts)), pa.array(tokens, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["source", "lang", "sign", "tokenizer", "tokens"])

    return changes.select("source", "lang", F.col("sign").cast("int"), "text").mapInArrow(
        count, "source string, lang string, sign int, tokenizer string, tokens long"
    )


def commit_changes(changes: DataFrame, folder: str, batch: str, vocabularies: dict[str, bytes]) -> None:
    """Add a batch of changes to the totals in ``folder``.

    ``changes`` has ``source, lang, text`` and ``sign``: 1 for a new document, -1
    for a deleted one, and both, with the old and the new text, for a revised
    one.  The sums of a batch are written as one file, which appears as a whole
    or not at all.  Null text counts as empty, null sources and languages are
    groups of their own, and an empty batch changes nothing.
    """
    sums = count_tokens(changes, vocabularies).groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )
    marked = sums.withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(uuid.uuid4().hex))
    marked.coalesce(1).write.mode("append").parquet(folder)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` after all committed batches."""
    sums = spark.read.parquet(folder)
    attempts = sums.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    once = sums.join(attempts, ["batch", "attempt"])
    return once.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")
