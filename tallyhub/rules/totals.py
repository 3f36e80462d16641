"""Order amounts before tax, kept current as order lines arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.sources.published import publish, published

AMOUNT_TYPE = "decimal(38,4)"


def known_order_lines(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct order lines whose order exists."""
    return details.dropDuplicates().join(headers.select("sales_order_id"), "sales_order_id", "left_semi")


def order_amounts(lines: DataFrame) -> DataFrame:
    """Sum of quantity times unit price per order; lines without a price are
    skipped (NULL when every line of the order lacks one)."""
    return lines.groupBy("sales_order_id").agg(
        F.sum(F.col("order_qty") * F.col("unit_price")).cast(AMOUNT_TYPE).alias("amount_before_tax")
    )


def refresh_order_totals(
    previous: DataFrame | None, all_lines: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """The next snapshot of the order totals after ``new_lines`` arrived.

    Only orders touched by ``new_lines`` are recomputed, each from all of its
    lines so far (``all_lines``, which includes the new ones); every other
    order keeps its previous amount.
    """
    touched = new_lines.select("sales_order_id").dropDuplicates()
    recomputed = order_amounts(all_lines.join(touched, "sales_order_id", "left_semi"))
    if previous is None:
        return recomputed
    kept = previous.join(touched, "sales_order_id", "left_anti")
    return kept.unionByName(recomputed)


def refresh_stored_totals(base: str, all_lines: DataFrame, new_lines: DataFrame, buckets: int = 64) -> DataFrame:
    """Refresh the order totals stored under ``base`` after ``new_lines`` arrived, and return them.

    Orders are stored in ``buckets`` by a hash of their id.  Only buckets with a
    touched order are read and written anew; the others keep their files.
    Readers switch to the new buckets in one step.
    """
    spark = new_lines.sparkSession
    bucket = F.pmod(F.xxhash64("sales_order_id"), F.lit(buckets)).alias("bucket")
    touched = [str(row.bucket) for row in new_lines.select(bucket).distinct().collect()]
    current = published(spark, base)
    if touched:
        kept = [folder for name in touched for folder in current.get(name, [])]
        totals = refresh_order_totals(spark.read.parquet(*kept) if kept else None, all_lines, new_lines)
        version = f"{base}/versions/{uuid.uuid4().hex}"
        totals.select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(version)
        current |= {name: [f"{version}/bucket={name}"] for name in touched}
        publish(spark, base, current)
    folders = [folder for names in current.values() for folder in names]
    return spark.read.parquet(*folders) if folders else order_amounts(all_lines)
