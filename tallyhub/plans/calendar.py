"""Calendar table: one row per day with its weekday, week, month, quarter, year."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions.scalar import week_number, weekday_number


def date_dimension(spark: SparkSession, start: _dt.date, days: int, first_id: int = 1) -> DataFrame:
    """``days`` consecutive days from ``start``; no rows when ``days <= 0``.

    Ids run from ``first_id``, so a second call with ``first_id`` after the
    stored maximum appends without clashing.  Weeks start on Sunday and week 1
    holds 1 January; weekday 1 is Sunday.
    """
    n = max(int(days), 0)
    base = F.lit(start.isoformat()).cast("date")
    rows = spark.range(n).select(
        (F.col("id") + F.lit(first_id)).alias("date_id"),
        F.date_add(base, F.col("id").cast("int")).alias("date_value"),
    )
    d = F.col("date_value")
    return rows.select(
        "date_id",
        "date_value",
        weekday_number(d).alias("day_of_week"),
        week_number(d).alias("week"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )


def order_calendar(spark: SparkSession, headers: DataFrame) -> DataFrame:
    """The calendar spanning the first to the last order date."""
    first, last = headers.agg(
        F.min(F.to_date("order_date")), F.max(F.to_date("order_date"))
    ).first()
    if first is None:
        return date_dimension(spark, _dt.date(1900, 1, 1), 0)
    return date_dimension(spark, first, (last - first).days + 1)
