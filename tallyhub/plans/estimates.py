"""Approximate distinct counts, quantiles and frequent items.

These use Spark's mergeable sketches: the DataSketches HyperLogLog sketch
(``hll_sketch_agg``) for distinct counts and the Greenwald-Khanna summary
behind ``percentile_approx`` for quantiles.  Each map task builds a small
sketch per group and only sketches are shuffled, so the shuffle volume
depends on the number of groups, not on the number of rows.  The HLL sketches
can also be kept (``distinct_sketches``) and merged later with ``hll_union``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.plans.baggage import checkins

# log2 of the HLL sketch's bucket count: 2^14 buckets give a relative
# standard error of about 0.8%, so estimates stay well within 5%.
HLL_LG_K = 14
# Accuracy of the quantile summary: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str, lg_k: int = HLL_LG_K):
    """Aggregate: estimated number of distinct values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def distinct_sketches(df: DataFrame, keys: list[str], col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One binary HLL sketch of ``col`` per group, for storing and merging later."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(col, lg_k).alias("sketch"))


def approx_distinct_customers_per_territory(headers: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct ordering customers per territory."""
    return (
        headers.where(F.col("territory_id").isNotNull())
        .groupBy("territory_id")
        .agg(distinct_estimate("customer_id", lg_k).alias("est_customers"))
    )


def approx_distinct_passengers_per_airline(
    tickets: DataFrame, flights: DataFrame, lg_k: int = HLL_LG_K
) -> DataFrame:
    """Estimated number of distinct passengers per airline (tickets of unknown
    flights are ignored)."""
    return (
        tickets.select("flight_id", "passenger_id")
        .join(flights.select("flight_id", "airline_id"), "flight_id", "inner")
        .groupBy("airline_id")
        .agg(distinct_estimate("passenger_id", lg_k).alias("est_passengers"))
    )


def approx_bag_weight_quantiles(
    events: DataFrame, tickets: DataFrame, flights: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th-percentile checked-bag weight per airline."""
    weights = (
        checkins(events)
        .where(F.col("weight").isNotNull())
        .dropDuplicates()
        .select("ticket_id", "weight")
        .join(tickets.select("ticket_id", "flight_id"), "ticket_id", "inner")
        .join(flights.select("flight_id", "airline_id"), "flight_id", "inner")
    )
    q = F.percentile_approx("weight", [0.5, 0.9], accuracy)
    return (
        weights.groupBy("airline_id")
        .agg(q.alias("_q"))
        .select(
            "airline_id",
            F.col("_q")[0].cast("decimal(8,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(8,2)").alias("p90"),
        )
    )


def approx_order_value_median(headers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median order value per territory and year."""
    return (
        headers.where(F.col("territory_id").isNotNull())
        .groupBy("territory_id", F.year("order_date").alias("year"))
        .agg(
            F.percentile_approx("total_due", 0.5, accuracy)
            .cast("decimal(19,4)")
            .alias("median_due")
        )
    )


def approx_top_products(details: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with line counts.

    Counting per product with a map-side partial aggregate shuffles at most
    one row per product per task, cheaper than any sketch at this key count,
    so the counts are exact; only the cut-off is a tolerance.  The default
    share sits between the 1% floor and the 2% that must always be reported.
    """
    total = details.count()
    counts = details.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(min_share * total))
