"""Take in newly arrived orders with their lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.operators.ids import consecutive_ids
from tallyhub.operators.joins import flag_members
from tallyhub.rules.totals import AMOUNT_TYPE, order_amounts
from tallyhub.sources.published import publish, published


def take_in_orders(stored: DataFrame, arriving: DataFrame, details: DataFrame, accounts: DataFrame, base: str) -> DataFrame:
    """Number arriving orders after the stored ones and store them under ``base`` with their lines.

    Orders of customers without an account are rejected with their lines and use
    no number.  The others are numbered without gaps by order date, then by the id
    they arrived with, which stays with them as ``arrived_as``.  Lines that were
    delivered twice count once.  ``orders``, ``order_lines``, ``rejected_orders`` and
    ``rejected_lines`` under ``base`` grow by this batch in one step.

    Returns one row per accepted order: ``new_order_id, sales_order_id,
    customer_id, lines, amount_before_tax``.  An order without lines amounts to 0,
    one without any price to NULL.
    """
    spark = arriving.sparkSession
    folder = f"{base}/batches/{uuid.uuid4().hex}"
    batch = {name: f"{folder}/{name}" for name in ("orders", "order_lines", "rejected_orders", "rejected_lines")}

    highest = stored.agg(F.max("sales_order_id")).first()[0] or 0
    checked = flag_members(arriving, accounts, "customer_id", "_known")
    numbered = consecutive_ids(checked.where("_known").drop("_known"), ["order_date", "sales_order_id"], highest, "_new_id")
    numbered.withColumnsRenamed({"sales_order_id": "arrived_as", "_new_id": "sales_order_id"}).write.parquet(batch["orders"])
    rejected = checked.where("NOT _known").drop("_known").withColumn("violations", F.array(F.lit("unknown_customer")))
    rejected.write.parquet(batch["rejected_orders"])
    orders, refused = (spark.read.parquet(batch[name]) for name in ("orders", "rejected_orders"))

    lines = details.dropDuplicates()
    moved = lines.withColumnRenamed("sales_order_id", "arrived_as").join(orders.select("arrived_as", "sales_order_id"), "arrived_as")
    moved.select(details.columns).write.parquet(batch["order_lines"])
    refused_lines = lines.join(refused.select("sales_order_id", "violations"), "sales_order_id")
    refused_lines.write.parquet(batch["rejected_lines"])

    before = published(spark, base)
    publish(spark, base, {name: [*before.get(name, []), path] for name, path in batch.items()})

    moved = spark.read.parquet(batch["order_lines"])
    counts = moved.groupBy("sales_order_id").agg(F.count("*").alias("lines"))
    totals = orders.join(counts, "sales_order_id", "left").join(order_amounts(moved), "sales_order_id", "left")
    return totals.select(
        F.col("sales_order_id").alias("new_order_id"), F.col("arrived_as").alias("sales_order_id"), "customer_id",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.when(F.col("lines").isNull(), F.lit(0)).otherwise(F.col("amount_before_tax")).cast(AMOUNT_TYPE).alias("amount_before_tax"),
    )
