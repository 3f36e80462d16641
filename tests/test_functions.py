"""Column expressions on small hand-made inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhub.functions import scalar


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_whole_number_rounds_half_away_from_zero(spark):
    df = one_col(spark, [Decimal("2.5"), Decimal("-2.5"), Decimal("3000000000.4")], "decimal(19,4)")
    got = [r[0] for r in df.select(scalar.whole_number("v")).collect()]
    assert got == [3, -3, 3000000000]


def test_week_number_counts_weeks_from_sunday_with_january_first_in_week_one(spark):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2000, 12, 31), dt.date(2022, 8, 3)]
    df = one_col(spark, days, "date")
    got = [r[0] for r in df.select(scalar.week_number("v")).collect()]
    assert got == [1, 2, 54, 32]


def test_weekday_number_sunday_is_one(spark):
    df = one_col(spark, [dt.date(2022, 8, 3), dt.date(2022, 8, 7)], "date")
    assert [r[0] for r in df.select(scalar.weekday_number("v")).collect()] == [4, 1]


def test_punctuality_compares_times_of_day_only(spark):
    rows = [(36000, 35940), (36000, 36000), (36000, 36060), (36000, None), (85800, 600)]
    df = spark.createDataFrame(rows, "s int, a int")
    got = [r[0] for r in df.select(scalar.punctuality("a", "s")).collect()]
    assert got == ["Early", "On Time", "Late", "On Time", "Early"]


def test_flight_direction_ignores_case_and_trailing_blanks(spark):
    df = one_col(spark, ["JFK", "BOS", None, "jfk", "JFK ", " JFK"], "string")
    got = [r[0] for r in df.select(scalar.flight_direction("v", "JFK")).collect()]
    assert got == ["Departing", "Arriving", "Arriving", "Departing", "Departing", "Arriving"]


def test_typed_dates(spark):
    values = ["2024-02-29", "2023-02-29", " 01/05/1990 ", "12-31-1999", "", None, "1/5/1990",
              "31/12/1999", "1990-01-05x", "N/A"]
    df = one_col(spark, values, "string")
    got = [tuple(r) for r in df.select(scalar.parse_typed_date("v"), scalar.typed_date_is_valid("v")).collect()]
    assert got == [
        (dt.date(2024, 2, 29), True),
        (None, False),
        (dt.date(1990, 1, 5), True),
        (dt.date(1999, 12, 31), True),
        (dt.date(1900, 1, 1), True),
        (None, True),
        (None, False),
        (None, False),
        (None, False),
        (None, False),
    ]


def test_whole_number_text(spark):
    df = one_col(spark, ["40", " 60", "35 ", "0", "N/A", "12.5", None], "string")
    got = [r[0] for r in df.select(scalar.whole_number_text("v")).collect()]
    assert got == [40, 60, 35, 0, None, None, None]


def test_violations_are_sorted_and_empty_when_clean(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (None, None), (1, 1)], "b int, a int")
    col = scalar.violations(("b", F.col("b").isNull()), ("a", F.col("a").isNull()))
    got = [r[0] for r in df.select(col).collect()]
    assert got == [["b"], ["a"], ["a", "b"], []]


def test_minutes_between_keeps_fractions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 10, 1, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(scalar.minutes_between("a", "b")).first()[0] == 1.5
