"""Secrets never reach a plan or a folder in plain text; jobs without matches give no rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhub.functions.scalar import minutes_between
from tallyhub.plans.sales import late_order_lines
from tallyhub.rules import crypto, loads
from tallyhub.session import shared_dir
from tallyhub.sources.tables import TABLE_SCHEMAS, read_table
from tallyhub.streaming import jobs as streams

# Made up for the test.
KEY = b"made-up-test-key"


def test_the_key_is_not_in_the_plan(spark, data_dir):
    encrypted = crypto.encrypt_passports(read_table(spark, f"{data_dir}/odd", "passengers"), KEY)
    plan = encrypted._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex() not in plan.lower().replace(" ", "")


def test_checkpoints_hold_no_readable_passport(spark, data_dir, scratch, monkeypatch):
    """Look at the rows that go through the shared folder."""
    seen = []
    frame = type(spark.range(0))
    keep = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: seen.append(self.columns) or keep(self, *a, **k))
    assert shared_dir(spark)
    passengers = read_table(spark, f"{data_dir}/odd", "passengers")
    result = loads.load_passengers(passengers, f"{scratch}/good", f"{scratch}/bad", KEY)
    assert result.rejected and seen and not any("passport_no" in columns for columns in seen)
    assert "passport_no" not in spark.read.parquet(result.quarantine).columns


@pytest.mark.parametrize("name, table, headers", [
    ("bag_admission", "bag_events", False), ("order_totals", "order_details", True), ("checkin_limit", "bag_events", False),
    ("airline_punctuality", "flights", False), ("daily_product_qty", "order_details", True),
])
def test_streams_without_rows_give_no_rows(spark, scratch, name, table, headers):
    source = f"{scratch}/in"
    spark.createDataFrame([], TABLE_SCHEMAS[table]).write.parquet(source)
    start = {"checkin_limit": "start_checkin_limit_alerts", "airline_punctuality": "start_airline_punctuality_counts"}
    more = [spark.createDataFrame([], TABLE_SCHEMAS["order_headers"])] if headers else []
    getattr(streams, start.get(name, f"start_{name}"))(spark, source, *more, f"{scratch}/out").awaitTermination()
    assert getattr(streams, f"{name}_result")(spark, f"{scratch}/out").collect() == []


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_lags_do_not_depend_on_the_time_zone(spark, zone):
    """The clocks change in New York in the night to 10 March 2024."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        start, end = dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 10, 12, 0, 30)
        headers = spark.createDataFrame([(1, 1, None, 1, start, None, True)], TABLE_SCHEMAS["order_headers"])
        lines = spark.createDataFrame([(1, 1, 7, 1, None, end)], TABLE_SCHEMAS["order_details"])
        assert [r.lag_seconds for r in late_order_lines(lines, headers).collect()] == [86430]
        minutes = headers.join(lines, "sales_order_id").select(minutes_between(F.col("order_date"), F.col("arrived_at"))).first()[0]
        assert minutes == 1440.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
