"""Consecutive ids in a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.session import shared_dir


def consecutive_ids(
    df: DataFrame, order_by: Sequence[Column | str], start_after, id_col: str = "new_id"
) -> DataFrame:
    """Number the rows ``start_after + 1, start_after + 2, ...`` in ``order_by`` order.

    A window without partitioning would sort every row in one task.  Instead the
    rows are range-partitioned and sorted by ``order_by``; each row gets its
    position inside its partition, the per-partition row counts (one row per
    partition) give each partition's offset, and a broadcast join of that small
    table adds it.  The sorted rows are checkpointed first so that counts and
    positions come from the same materialised partitioning.  Ties in
    ``order_by`` are numbered in an arbitrary but gap-free way.
    """
    shared_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
        )
    ).checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(id_col, F.lit(start_after).cast("long") + F.col("_offset") + F.col("_pos") + 1)
        .drop("_part", "_pos", "_offset")
    )
