"""Load-time rules on small hand-made batches."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tallyhub.rules import admission, checks, crypto, fines, guards, loads, totals
from tallyhub.sources.tables import TABLE_SCHEMAS, read_table

T0 = dt.datetime(2024, 7, 1)


def events(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["bag_events"])


def inbound(bag, ticket, minutes):
    return (bag, "inbound", "I", ticket, None, Decimal("10.00"), None, T0 + dt.timedelta(minutes=minutes))


def test_quota_two_stored_three_arriving(spark):
    rows = [inbound(1, 7, -60), inbound(2, 7, -30), inbound(3, 7, 1), inbound(4, 7, 2), inbound(5, 7, 3)]
    got = {r.luggage_id: r.admitted for r in admission.bag_quota_admission(events(spark, rows)).collect()}
    assert got == {3: True, 4: False, 5: False}


def test_quota_readmits_held_bags_without_a_slot(spark):
    rows = [inbound(1, 7, -60), inbound(2, 7, -30), inbound(3, 7, -10),
            inbound(1, 7, 5), inbound(9, 7, 6)]
    got = {r.luggage_id: r.admitted for r in admission.bag_quota_admission(events(spark, rows)).collect()}
    assert got == {1: True, 9: False}


def sequential_admission(rows, limit):
    admitted, decisions = {}, []
    for ticket, bag, _ in sorted(rows, key=lambda r: (r[2], r[1])):
        held = admitted.setdefault(ticket, set())
        ok = bag in held or len(held) < limit
        if ok:
            held.add(bag)
        decisions.append((ticket, bag, ok))
    return decisions


def test_quota_matches_sequential_admission(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 4), rng.randint(0, 12), rng.randint(0, 40)) for _ in range(120)]
    rows = sorted(set(rows))
    df = spark.createDataFrame(rows, "ticket long, bag long, t int")
    got = admission.quota_admission(df, None, "ticket", "bag", ["t"], 3).collect()
    want = sequential_admission(rows, 3)
    assert sorted((r.ticket, r.bag, r.admitted) for r in got) == sorted(want)
    per_ticket = {}
    for r in got:
        if r.admitted:
            per_ticket.setdefault(r.ticket, set()).add(r.bag)
    assert all(len(bags) <= 3 for bags in per_ticket.values())


def test_bag_limit_flags_only_tickets_over_the_limit(spark):
    checkin = lambda bag, ticket: (bag, "checkin", "I", ticket, 5000, Decimal("1.00"), None, T0)
    rows = [checkin(b, 1) for b in (1, 2, 3)] + [checkin(b, 2) for b in (4, 5, 6, 7)] + [checkin(4, 2)]
    got = [(r.ticket_id, r.bags) for r in admission.bag_limit_check(events(spark, rows)).collect()]
    assert got == [(2, 4)]


def test_primary_key_checks(spark):
    batch = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "k long")
    stored = spark.createDataFrame([(5,), (None,)], "k long")
    got = sorted(
        (r.k if r.k is not None else -1, tuple(r.violations))
        for r in checks.check_primary_key(batch, stored, "k").collect()
    )
    assert got == [(-1, ("null_key",)), (1, ()), (2, ("repeated_in_batch",)),
                   (2, ("repeated_in_batch",)), (5, ("already_stored",))]


def test_foreign_keys_ignore_null_and_repeated_parents(spark):
    tickets = spark.createDataFrame([(1, 10, 100), (2, 11, 101), (3, None, 100), (4, 10, None)],
                                    "ticket_id long, passenger_id long, flight_id long")
    passengers = spark.createDataFrame([(10,), (10,)], "passenger_id long")
    flights = spark.createDataFrame([(100,)], "flight_id long")
    got = {r.ticket_id: r.violations for r in checks.check_ticket_foreign_keys(tickets, passengers, flights).collect()}
    assert got == {1: [], 2: ["flight_id", "passenger_id"], 3: [], 4: []}


def test_checkin_not_null_keeps_every_row(spark):
    rows = [(1, "checkin", "I", None, 5000, None, None, T0), (1, "checkin", "I", None, 5000, None, None, T0),
            (2, "sorting", "I", None, None, None, 3, T0)]
    got = checks.check_checkin_not_null(events(spark, rows)).collect()
    assert [r.violations for r in got] == [["ticket_id", "weight"], ["ticket_id", "weight"]]


def test_guards_flag_only_their_own_kind(spark):
    rows = [(1, "unclaimed", "I", 9, None, None, 2, T0), (1, "unclaimed", "D", 9, None, None, 2, T0)]
    ev = events(spark, rows)
    deletes = {r.op: r.rejected for r in guards.guard_unclaimed_deletes(ev).collect()}
    inserts = {r.op: r.rejected for r in guards.guard_unclaimed_inserts(ev).collect()}
    assert deletes == {"I": False, "D": True} and inserts == {"I": True, "D": False}


def test_guard_fail_mode_refuses_whole_set_and_writes_nothing(spark, scratch):
    rows = [(1, "unclaimed", "I", 9, None, None, 2, T0), (2, "unclaimed", "D", 9, None, None, 2, T0)]
    changes = guards.unclaimed_changes(events(spark, rows))
    with pytest.raises(guards.ChangeRefused):
        guards.apply_guard(changes, guards.DELETE, target=f"{scratch}/t", on_error="fail")
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/t").count()


def test_encrypt_round_trip_and_null(spark):
    key = b"0123456789abcdef"  # made up for the test
    df = spark.createDataFrame([(1, " a1234567"), (2, None), (3, "Ü7654321")], "passenger_id long, passport_no string")
    enc = crypto.encrypt_passports(df, key)
    assert "passport_no" not in enc.columns
    back = {r.passenger_id: r.plain for r in crypto.decrypt_column(enc, "passport_enc", key, "plain").collect()}
    assert back == {1: " a1234567", 2: None, 3: "Ü7654321"}
    with pytest.raises(ValueError):
        crypto.encrypt_passports(df, b"short")


def test_order_totals_recompute_touched_orders(spark):
    schema = "sales_order_id long, line_no int, product_id long, order_qty int, unit_price decimal(19,4)"
    first = spark.createDataFrame([(1, 1, 7, 4, Decimal(2000)), (2, 1, 7, 1, None)], schema)
    snap = totals.refresh_order_totals(None, first, first)
    assert {r[0]: r[1] for r in snap.collect()} == {1: Decimal("8000.0000"), 2: None}
    second = spark.createDataFrame([(1, 2, 8, 1, Decimal(500))], schema)
    snap2 = totals.refresh_order_totals(snap, first.unionByName(second), second)
    assert {r[0]: r[1] for r in snap2.collect()} == {1: Decimal("8500.0000"), 2: None}


def test_unpaid_fine_gate_blocks_only_blank_paid_dates(spark):
    enrolled = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (4, 10)], "student_id long, course_id long")
    fine_rows = [(1, "2022-01-05"), (2, ""), (3, None)]
    fine_df = spark.createDataFrame(fine_rows, "student_id long, paid_date string")
    got = {r.student_id: r.rejected for r in fines.unpaid_fine_gate(enrolled, fine_df).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False}
    strict = {r.student_id: r.rejected for r in fines.unpaid_fine_gate(enrolled, fine_df, True).collect()}
    assert strict == {1: False, 2: True, 3: True, 4: False}


def passengers(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["passengers"])


# Names, numbers and passports below are made up for the test.
ADDRESS = (1, "Main St", "Springfield", "IL", 62701, "USA")
GOOD = (1, "Ana", "Lee", "01/05/1990", ADDRESS, 5551234567, "ana@example.com", "A1234567")
LONG_NAME = (2, "N" * 41, "Lee", "1990-01-05", ADDRESS, 5551234567, None, "B1234567")
NO_PASSPORT = (3, "Bo", "Kim", "", ADDRESS, 5551234567, None, None)
BAD_DATE = (4, "Cy", "Ng", "13/45/1990", ADDRESS, 5551234567, None, "C1234567")
REPEAT = (5, "Di", "Ho", None, ADDRESS, 5551234567, None, "D1234567")


def test_passenger_load_quarantines_and_encrypts(spark, scratch):
    key = "k" * 16  # made up for the test
    batch = passengers(spark, [GOOD, LONG_NAME, NO_PASSPORT, BAD_DATE, REPEAT, REPEAT])
    result = loads.load_passengers(batch, f"{scratch}/p", f"{scratch}/q", key)
    assert (result.accepted, result.rejected) == (1, 5)
    stored = spark.read.parquet(f"{scratch}/p")
    assert "passport_no" not in stored.columns
    row = crypto.decrypt_column(stored, "passport_enc", key, "plain").first()
    assert (row.passenger_id, row.plain, row.dob) == (1, "A1234567", dt.date(1990, 1, 5))
    quarantined = {r.passenger_id: r.violations for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert quarantined[2] == ["first_name"]
    assert quarantined[3] == ["passport_no_missing"]
    assert quarantined[4] == ["dob"]
    assert quarantined[5] == ["repeated_in_batch"]
    assert "passport_no" not in spark.read.parquet(f"{scratch}/q").columns


def test_passenger_load_fail_mode_writes_nothing(spark, scratch):
    batch = passengers(spark, [GOOD, NO_PASSPORT])
    with pytest.raises(loads.BatchRejected):
        loads.load_passengers(batch, f"{scratch}/p", f"{scratch}/q", "k" * 16, on_error="fail")
    assert loads.read_if_exists(spark, f"{scratch}/p") is None


def test_second_passenger_load_rejects_stored_keys(spark, scratch):
    key = "k" * 16  # made up for the test
    loads.load_passengers(passengers(spark, [GOOD]), f"{scratch}/p", f"{scratch}/q", key)
    again = loads.load_passengers(passengers(spark, [GOOD]), f"{scratch}/p", f"{scratch}/q", key)
    assert (again.accepted, again.rejected) == (0, 1)


def test_order_line_load_skips_redelivered_lines(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    details, headers, products = (read_table(spark, folder, n) for n in ("order_details", "order_headers", "products"))
    first = loads.load_order_lines(details, headers, products, f"{scratch}/l", f"{scratch}/q")
    distinct = details.dropDuplicates().count()
    assert first.accepted + first.rejected == distinct
    second = loads.load_order_lines(details, headers, products, f"{scratch}/l", f"{scratch}/q")
    assert second.accepted == 0
    assert spark.read.parquet(f"{scratch}/l").count() == first.accepted


def test_snapshot_changes_feed_the_guards(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k long, v string")
    new = spark.createDataFrame([(2, "b"), (3, None)], "k long, v string")
    changes = guards.snapshot_changes(old, new)
    assert sorted(tuple(r) for r in changes.collect()) == [(1, "a", "D"), (2, "b", "D"), (3, None, "I")]
    flagged = guards.guard_changes(changes, guards.DELETE)
    assert flagged.where("rejected").count() == 2


def test_quota_fail_mode_writes_nothing(spark, scratch):
    rows = [inbound(1, 7, 1), inbound(2, 7, 2), inbound(3, 7, 3), inbound(4, 7, 4)]
    decided = admission.bag_quota_admission(events(spark, rows))
    with pytest.raises(loads.BatchRejected):
        admission.admit_inbound_bags(decided, f"{scratch}/in", on_error="fail")
    assert loads.read_if_exists(spark, f"{scratch}/in") is None
    stored = admission.admit_inbound_bags(decided, f"{scratch}/in", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/in").count() == 3
    assert spark.read.parquet(f"{scratch}/out").count() == stored.where("NOT admitted").count() == 1


def test_generic_type_checks_flag_unconvertible_and_long_values(spark):
    from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

    schema = StructType([StructField("n", IntegerType()), StructField("w", DecimalType(8, 2)),
                         StructField("s", StringType())])
    raw = spark.createDataFrame([("1", "12.50", "ok", 1), ("x", "1e12", "toolong", 2), (None, None, None, 3)],
                                "n string, w string, s string, id int")
    got = {r.id: r.violations for r in checks.check_types(raw, ["id"], schema, {"s": 5}).collect()}
    assert got == {1: [], 2: ["n", "s_length", "w"], 3: []}


def test_order_line_check_removes_repeats_once(spark, data_dir):
    details, headers, products = (
        read_table(spark, f"{data_dir}/sf0.001", t) for t in ("order_details", "order_headers", "products")
    )
    checked = loads.check_order_line_batch(details, headers, products)
    checked.collect()
    plan = checked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan


def test_refresh_leaves_untouched_buckets_alone(spark, scratch):
    lines = spark.range(200).selectExpr("id AS sales_order_id", "CAST(1 AS INT) AS order_qty", "CAST(id AS DECIMAL(19,4)) AS unit_price")
    first = totals.refresh_stored_totals(scratch, lines, lines, buckets=16)
    before = set(first.inputFiles())
    more = spark.createDataFrame([(7, 2, Decimal(5)), (900, 1, Decimal(1))], lines.schema)
    second = totals.refresh_stored_totals(scratch, lines.union(more), more, buckets=16)
    got = {r.sales_order_id: r.amount_before_tax for r in second.collect()}
    assert got == {i: i for i in range(200)} | {7: 17, 900: 1}
    assert len(before & set(second.inputFiles())) >= 14
    assert totals.refresh_stored_totals(scratch, lines, lines.limit(0), buckets=16).count() == 201
