"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before has kept, and is written before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.llm.jaccard import near_duplicates
from tallyhub.llm.languages import in_known_languages
from tallyhub.llm.lines import dedupe_lines
from tallyhub.llm.queries import pack
from tallyhub.llm.severity import learn_severity, severity_of
from tallyhub.session import run_dir
from tallyhub.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = learn_severity(docs, read_table(spark, folder, "labels"))
    return docs.where(~severity_of(docs, model)["toxic"])


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that the documents name."""
    return in_known_languages(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated lines out of the texts, and drop documents that had no others."""
    deduped = dedupe_lines(docs).where("n_removed = 0 OR text RLIKE '[^ \\\\t-\\\\r]'")
    return deduped.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A row that repeats stays once.
    """
    groups = near_duplicates(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    text_hash = max(docs.columns, key=len) + "_hash"
    once = docs.withColumn(text_hash, F.xxhash64("text")).dropDuplicates(["doc_id", text_hash])
    return once.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenized documents into training sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; every stage is written to the shared folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = run_dir(spark, "pipeline")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
