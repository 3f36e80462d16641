"""Tables written per micro-batch, readable as of a batch id."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhub.sources.published import publish, published

BATCH_COL = "batch_id"
MERGE_EVERY = 16


def write_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of the table at ``path``.

    Dynamic partition overwrite replaces only that batch's folders, so a
    replayed micro-batch leaves one copy of its rows.  ``partition_by`` adds
    outer partition columns that readers can prune on.
    """
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .parquet(path)
    )


def read_batches(
    spark: SparkSession, path: str, schema: StructType, before: int | None = None,
    upto: int | None = None,
) -> DataFrame:
    """Rows of the batch table at ``path`` (empty when nothing was written yet).

    ``before`` keeps batch ids below it, ``upto`` those at or below it.
    """
    full = StructType(list(schema.fields) + [StructField(BATCH_COL, LongType(), True)])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    if upto is not None:
        df = df.where(F.col(BATCH_COL) <= upto)
    return df


def latest_versions(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the values written by the highest batch id."""
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def merge_batch(df: DataFrame, path: str, batch_id: int, keys: Sequence[str], values: Sequence[str]) -> None:
    """Store the new ``values`` of some ``keys``; :func:`read_latest` returns the newest of each.

    Every ``MERGE_EVERY`` micro-batches, the results so far are merged into one
    snapshot.  Readers switch to it in one step, so they never read more than a
    snapshot and the batches since, however long the stream has run.
    """
    spark = df.sparkSession
    current = published(spark, path)
    folder = f"{path}/batches/{batch_id // MERGE_EVERY}"
    if current.get("batches") == [folder]:
        write_batch(df, folder, batch_id)
        return
    folders = {"batches": [folder]}
    if current:
        snapshot = f"{path}/snapshots/{uuid.uuid4().hex}"
        read_latest(spark, path, schema_of(df, [*keys, *values]), keys, values).write.parquet(snapshot)
        folders["snapshot"] = [snapshot]
    write_batch(df, folder, batch_id)
    publish(spark, path, folders)


def read_latest(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest ``values`` of every key stored by :func:`merge_batch`."""
    current = published(spark, path)
    rows = read_batches(spark, current.get("batches", [path])[0], schema)
    if "snapshot" in current:
        rows = rows.unionByName(spark.read.schema(schema).parquet(*current["snapshot"]).withColumn(BATCH_COL, F.lit(-1).cast("long")))
    return latest_versions(rows, keys, values)


def schema_of(df: DataFrame, columns: Sequence[str]) -> StructType:
    return StructType([df.schema[c] for c in columns])
