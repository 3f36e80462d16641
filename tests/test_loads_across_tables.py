"""File import, the load of the whole hub, order intake and publication, on small tables worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhub.functions.scalar import mask_digits, splice
from tallyhub.rules import hub
from tallyhub.rules.crypto import decrypt_column
from tallyhub.rules.intake import take_in_orders
from tallyhub.rules.loads import import_flights
from tallyhub.sources.files import export_csv
from tallyhub.sources.published import publish, published, read_published
from tallyhub.sources.tables import TABLE_SCHEMAS

KEY = b"made-up test key"
DAY = dt.date(2024, 3, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def flight(flight_id, **changed):
    values = {"flight_id": flight_id, "flight_no": "AB 1", "airline_id": "A1", "airline_name": "Air", "runway_no": 1, "origin": "JFK", "destination": "LHR", "schedule_date": DAY, "schedule_time": 60, "actual_time": None}
    return tuple((values | changed).values())


TEXTS = ["", " ", " a ", "a,b", 'say "so"', '"', '""', "x\ny", "x\r\ny\r", "\n", "Zürich é", "\\", '\\"', "a\\,b", "NULL", "\\N", "#1", "\ta\t", "'", "😀", None]


def test_imported_text_comes_back_character_by_character(spark, scratch):
    rows = [flight(i, flight_no=text, airline_name=text, destination=text) for i, text in enumerate(TEXTS)]
    export_csv(table(spark, "flights", rows).repartition(3), f"{scratch}/file")
    runways = table(spark, "runways", [(1, "10", "2488 m")])
    result = import_flights(spark, f"{scratch}/file", runways, f"{scratch}/flights", f"{scratch}/bad")
    got = spark.read.parquet(result.target)
    assert [f.dataType for f in got.schema] == [f.dataType for f in TABLE_SCHEMAS["flights"]]
    assert sorted(map(tuple, got.collect())) == rows and result.rejected == 0


def test_bad_records_are_set_aside_with_reasons(spark, scratch):
    good = "7,AB 1,A1,Air,1,JFK,LHR,2024-03-01,60,"
    lines = [
        "flight_id,flight_no,airline_id,airline_name,runway_no,origin,destination,schedule_date,schedule_time,actual_time",
        good, "8,AB 1,A1,Air,77,JFK,LHR,2024-03-01,60,", "9,AB 1,A1,Air,1,JFK,LHR" + " " * 8 + ",2024-03-01,60,",
        "ten,AB 1,A1,Air,1,JFK,LHR,2024-03-01,60,", "11,AB 1", "12,AB 1,A1,Air,,JFK,LHR,2024-03-01,60,5",
    ]
    path = f"{scratch}/flights.csv"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    runways = table(spark, "runways", [(1, "10", "2488 m")])
    result = import_flights(spark, path, runways, f"{scratch}/flights", f"{scratch}/bad")
    assert [tuple(r) for r in spark.read.parquet(result.target).collect()] == [flight(7)]
    bad = [(r.violations, r._corrupt_record) for r in spark.read.parquet(result.quarantine).collect()]
    reasons = [["destination_too_long"], ["unknown_runway"], ["unknown_runway"], ["unreadable"], ["unreadable"]]
    assert sorted(b[0] for b in bad) == reasons
    assert sorted(raw.strip() for _, raw in bad if raw) == ["11,AB 1", lines[4]]


def hub_feeds(spark):
    address = (None, "1 Main St", "Boston", "MA", 2115, "US")
    people = [(i, "Ann", "Lee", "1990-01-01", address, 5551234567, "a@example.com", f"P{i:07}") for i in (1, 2)]
    people.append((3, "Bob", "Lee", "not a date", address, 5551234567, "b@example.com", "P0000003"))

    def event(bag, stage, ticket=None, staff=None, weight=None, station=None, op="I", minute=0):
        return (bag, stage, op, ticket, staff, weight, station, dt.datetime(2024, 3, 1, 9, minute))

    kilos = Decimal("9.50")
    events = [
        event(1, "checkin", 1, 5, kilos, minute=3), event(1, "checkin", 1, 5, kilos, minute=1), event(1, "sorting", staff=5, station=2), event(1, "loading", staff=5),
        event(2, "checkin", 2, 5, kilos), event(2, "sorting", staff=5, station=2), event(2, "loading", staff=5),  # ticket of a rejected passenger
        event(3, "checkin", 1, 5), event(3, "checkin", 1, 9, kilos), event(3, "sorting", staff=5, station=2),
        event(4, "checkin", 1, 5, kilos), event(4, "sorting", staff=5), event(4, "loading", staff=5),
        event(5, "inbound", 1, weight=kilos), event(5, "unclaimed", 1), event(5, "unclaimed", 1, op="D"),
        event(6, "inbound", 3, weight=kilos), event(6, "unclaimed", 1), event(7, "unclaimed", 1), event(8, "Checkin", 1, 5, kilos), event(9, None),
    ]
    rows = {
        "runways": [(1, "10", "2488 m")], "staff": [(5, "Cy", "Orr", DAY, None, "Agent", "Bags", "5550000000", "c@example.com")],
        "flights": [flight(1), flight(2, runway_no=77)], "passengers": people,
        "tickets": [(1, 1, 1, "First"), (2, 3, 1, None), (3, 2, 2, "First"), (4, None, 1, "First")], "bag_events": events,
    }
    return {name: table(spark, name, values) for name, values in rows.items()}


def test_hub_load_rejects_children_of_rejected_parents(spark, scratch):
    hub.load_hub(hub_feeds(spark), scratch, KEY)
    ids = {"flights": "flight_id", "passengers": "passenger_id", "tickets": "ticket_id"} | dict.fromkeys(hub.STAGE_NEEDS, "luggage_id")
    got = {name: sorted(r[0] for r in read_published(spark, scratch, name).select(key).collect()) for name, key in ids.items()}
    assert got == {"flights": [1], "passengers": [1, 2], "tickets": [1], "checkin": [1, 4], "sorting": [1], "loading": [1], "inbound": [5], "unclaimed": [5]}
    first = read_published(spark, scratch, "checkin").where("luggage_id = 1").first()
    assert first.event_time.minute == 1
    reasons = {r.ticket_id: r.violations for r in read_published(spark, scratch, "tickets_rejected").collect()}
    assert reasons == {2: ["unknown_passenger"], 3: ["unknown_flight"], 4: ["unknown_passenger"]}
    assert read_published(spark, scratch, "bag_events_rejected").count() == 2
    people = read_published(spark, scratch, "passengers")
    assert "passport_no" not in people.columns
    assert {r.p for r in decrypt_column(people, "passport_enc", KEY, "p").collect()} == {"P0000001", "P0000002"}


def test_a_hub_load_that_stops_leaves_nothing_readable(spark, scratch, monkeypatch):
    feeds = hub_feeds(spark)
    monkeypatch.setitem(hub.STAGE_NEEDS, "unclaimed", {"luggage_id": "no such table"})
    with pytest.raises(KeyError):
        hub.load_hub(feeds, scratch, KEY)
    assert published(spark, scratch) == {}


def test_publication_switches_all_tables_at_once(spark, scratch):
    for k in (1, 2):
        spark.range(k).write.parquet(f"{scratch}/{k}")
    publish(spark, scratch, {"a": [f"{scratch}/1"]})
    publish(spark, scratch, {"a": [f"{scratch}/1", f"{scratch}/2"], "b": [f"{scratch}/2"]})
    assert (read_published(spark, scratch, "a").count(), read_published(spark, scratch, "b").count()) == (3, 2)


def test_orders_are_numbered_without_gaps_and_take_their_lines_along(spark, scratch):
    def order(order_id, customer, day):
        return (order_id, customer, None, 1, dt.datetime(2024, 1, day), Decimal(10), True)

    def line(order_id, line_no, qty, price):
        return (order_id, line_no, 700, qty, price and Decimal(price), dt.datetime(2024, 2, 1))

    stored = table(spark, "order_headers", [order(40, 1, 1)])
    arriving = [order(90, 1, 9), order(70, 1, 9), order(95, 2, 2), order(60, 8, 3), order(61, None, 3), order(99, 2, 30)]
    lines = [line(90, 1, 2, "1.5"), line(90, 1, 2, "1.5"), line(90, 2, 1, None), line(70, 1, 3, None), line(60, 1, 1, "9"), line(40, 1, 1, "9"), line(1, 1, 1, "9")]
    accounts = table(spark, "accounts", [(1, 1, "A", "B", 1, "x"), (2, 2, "C", "D", 1, "y")])
    first = take_in_orders(stored, table(spark, "order_headers", arriving).repartition(5), table(spark, "order_details", lines), accounts, scratch)
    assert sorted(map(tuple, first.collect())) == [
        (41, 95, 2, 0, 0), (42, 70, 1, 1, None), (43, 90, 1, 2, 3), (44, 99, 2, 0, 0),
    ]
    assert sorted((r.sales_order_id, r.line_no) for r in read_published(spark, scratch, "order_lines").collect()) == [(42, 1), (43, 1), (43, 2)]
    assert [r.sales_order_id for r in read_published(spark, scratch, "rejected_lines").collect()] == [60]

    later = table(spark, "order_headers", [order(5, 1, 31)])
    take_in_orders(read_published(spark, scratch, "orders"), later, table(spark, "order_details", []), accounts, scratch)
    assert sorted(r.sales_order_id for r in read_published(spark, scratch, "orders").collect()) == [41, 42, 43, 44, 45]


def test_splice_and_mask(spark):
    frame = spark.createDataFrame([(5551234567, ", a, b"), (1234, "abcdef"), (12345, None), (None, "")], "n long, t string")
    got = frame.select(mask_digits("n"), splice("t", 1, 2, ""), splice("t", 3, 1, "--")).collect()
    assert [tuple(r) for r in got][:2] == [("******4567", "a, b", ", --, b"), ("1234", "cdef", "ab--def")]
    assert [r[0] for r in got] == ["******4567", "1234", "*2345", None] and got[2][1] is None
