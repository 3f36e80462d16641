"""Reports on small hand-made tables."""

import datetime as dt
from decimal import Decimal


from tallyhub.plans import baggage, sales
from tallyhub.sources.tables import TABLE_SCHEMAS

D = dt.datetime(2023, 10, 2)  # a Monday


def headers(spark, rows):
    """rows: (order id, customer, salesperson, territory, date, total)."""
    full = [(o, c, s, t, d, Decimal(v), False) for o, c, s, t, d, v in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["order_headers"])


def details(spark, rows):
    """rows: (order id, line, product, qty)."""
    full = [(o, n, p, q, Decimal(1), D) for o, n, p, q in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["order_details"])


def test_loyalty_bands(spark):
    counts = {30001: 1, 30002: 2, 30003: 5, 30004: 6, 30005: 10, 30006: 11, 30007: 0}
    rows, oid = [], 0
    for cust, n in counts.items():
        for _ in range(n):
            oid += 1
            rows.append((oid, cust, None, 1, D, 1))
    accounts = spark.createDataFrame(
        [(c, c, "F", "L", 1, "AW") for c in counts] + [(20000, 1, "F", "L", 1, "AW")],
        TABLE_SCHEMAS["accounts"],
    )
    got = {r.customer_id: r.loyalty for r in sales.customer_loyalty(accounts, headers(spark, rows)).collect()}
    assert got == {30001: "One Order", 30002: "Regular", 30003: "Regular", 30004: "Often",
                   30005: "Often", 30006: "Loyal"}


def test_worst_product_groups_on_the_date(spark):
    h = headers(spark, [(1, 1, None, 1, D.replace(hour=9), 1), (2, 1, None, 1, D.replace(hour=17), 1)])
    d = details(spark, [(1, 1, 700, 2), (2, 1, 701, 2), (1, 2, 702, 5)])
    products = spark.createDataFrame([(p, f"P{p}", "N", None, None, dt.date(2020, 1, 1)) for p in (700, 701, 702)],
                                     TABLE_SCHEMAS["products"])
    got = sorted((r.product_id, r.order_date) for r in sales.worst_product_per_day(products, d, h).collect())
    assert got == [(700, D.date()), (701, D.date())]


def test_best_product_order_needs_an_order_above_the_minimum(spark):
    h = headers(spark, [(1, 1, 274, 1, D, 1), (2, 1, 275, 1, D, 1), (3, 1, 275, 1, D, 1)])
    d = details(spark, [(1, 1, 700, 450), (2, 1, 700, 451), (3, 1, 701, 451)])
    got = sorted(tuple(r) for r in sales.salesperson_best_product_order(h, d).collect())
    assert got == [(275, 700, 2), (275, 700, 3), (275, 701, 2), (275, 701, 3)]


def test_territory_summary_counts_order_value_per_line(spark):
    h = headers(spark, [(1, 1, 274, 3, D, 100)])
    d = details(spark, [(1, 1, 700, 1), (1, 2, 701, 1), (1, 3, 702, 1)])
    per_line = sales.territory_summary(h, d, min_total=0).first()
    per_order = sales.territory_summary(h, d, min_total=0, per_order=True).first()
    assert (per_line.total_sales, per_order.total_sales, per_line.top_orders) == (300, 100, "1")
    assert sales.territory_summary(h, d, min_total=300).count() == 0


def test_pivot_rows_match_weekday_counts(spark):
    h = headers(spark, [(1, 1, 274, 1, D, 1)])
    reps = spark.createDataFrame([(274, "Ana", "Lee", None, Decimal(1), None)], TABLE_SCHEMAS["sales_reps"])
    row = sales.orders_by_weekday_pivot(h, reps).first()
    assert (row.full_name, [row[f"d{i}"] for i in range(1, 8)]) == ("Lee, Ana", [0, 1, 0, 0, 0, 0, 0])


def test_top_products_lists_ties(spark):
    h = headers(spark, [(1, 1, None, 1, D, 1)])
    d = details(spark, [(1, 1, 10, 5), (1, 2, 9, 5), (1, 3, 2, 4), (1, 4, 3, 3), (1, 5, 4, 1)])
    row = sales.top_products_per_year(h, d).first()
    assert (row.total_qty, row.product_ids) == (17, "9, 10, 2, 3")


def test_documents_flatten_back_to_their_elements(spark):
    h = headers(spark, [(1, 1, 274, 3, D, 10), (2, 1, 274, 3, D, 5), (3, 1, 275, 3, D, 1), (4, 1, 276, 4, D, 2)])
    reps = spark.createDataFrame([(s, "F", f"L{s}", None, Decimal(1), None) for s in (274, 275, 276)],
                                 TABLE_SCHEMAS["sales_reps"])
    nation = spark.createDataFrame([(3, "THREE", 0), (4, "FOUR", 0)], TABLE_SCHEMAS["nation"])
    docs = sales.territory_sales_documents(h, reps, nation)
    flat = sorted(tuple(r) for r in sales.territory_sales_flatten(docs).collect())
    assert flat == [(3, "THREE", 274, "L274", 15), (3, "THREE", 275, "L275", 1), (4, "FOUR", 276, "L276", 2)]


def test_flatten_keeps_empty_documents(spark):
    docs = spark.createDataFrame([(9, "NINE", [])], "TerritoryID int, Name string, Sales array<struct<SalesPersonID:bigint,LastName:string,TotalSales:bigint>>")
    assert [tuple(r) for r in sales.territory_sales_flatten(docs).collect()] == [(9, "NINE", None, None, None)]


def flights(spark, rows):
    """rows: (flight id, airline, runway, origin, scheduled, actual)."""
    full = [(f, f"F{f}", a, "Air", r, o, "BOS", dt.date(2024, 1, 1), s, t) for f, a, r, o, s, t in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["flights"])


def bag(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["bag_events"])


def test_lost_luggage_views_agree_on_one_ticket(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [
        (1, "checkin", "I", 70, 5000, Decimal(1), None, t), (1, "sorting", "I", None, 5001, None, 1, t),
        (1, "loading", "I", None, 5002, None, None, t),
        (2, "checkin", "I", 70, 5000, Decimal(1), None, t), (2, "sorting", "I", None, 5001, None, 1, t),
        (3, "checkin", "I", 70, 5000, Decimal(1), None, t),
    ]
    ev = bag(spark, rows)
    tickets = spark.createDataFrame([(70, 1, 9, "Economy")], TABLE_SCHEMAS["tickets"])
    # Made-up staff member for the test.
    staff = spark.createDataFrame([(5000, "S", "T", dt.date(1980, 1, 1), None, "Agent", "Check-in", "1", "e")],
                                  TABLE_SCHEMAS["staff"])
    by_stage = baggage.lost_luggage_by_stage(ev, tickets, staff).collect()
    assert len(by_stage) == 2 and by_stage[0] == by_stage[1]
    lost = baggage.lost_checkins(ev).select("luggage_id").distinct().collect()
    assert sorted(r.luggage_id for r in lost) == [2, 3]


def test_unclaimed_owner_comes_from_the_inbound_ticket(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [(1, "inbound", "I", 70, None, Decimal(1), None, t), (1, "unclaimed", "I", 71, None, None, 4, t)]
    tickets = spark.createDataFrame([(70, 1, 9, None), (71, 2, 9, None)], TABLE_SCHEMAS["tickets"])
    # Made-up passengers for the test.
    people = spark.createDataFrame(
        [(1, "Owner", "A", None, (1, "S", "C", "ST", 1, "US"), 1, None, None),
         (2, "Other", "B", None, (1, "S", "C", "ST", 1, "US"), 2, None, None)],
        TABLE_SCHEMAS["passengers"],
    )
    got = baggage.unclaimed_luggage(bag(spark, rows), tickets, people).collect()
    assert [(r.ticket_id, r.first_name) for r in got] == [(70, "Owner")]


def test_date_dimension(spark):
    from tallyhub.plans.calendar import date_dimension

    rows = date_dimension(spark, dt.date(2022, 8, 3), 3).collect()
    assert [(r.date_id, r.day_of_week, r.week, r.month, r.quarter, r.year) for r in rows] == [
        (1, 4, 32, 8, 3, 2022), (2, 5, 32, 8, 3, 2022), (3, 6, 32, 8, 3, 2022)]
    assert date_dimension(spark, dt.date(2022, 8, 3), 0).count() == 0
    assert date_dimension(spark, dt.date(2022, 8, 6), 2, first_id=4).collect()[1].date_id == 5


def test_loyalty_can_include_customers_without_orders(spark):
    accounts = spark.createDataFrame([(30001, 1, "F", "L", 1, "AW"), (30002, 2, "F", "L", 1, "AW")],
                                     TABLE_SCHEMAS["accounts"])
    h = headers(spark, [(1, 30001, None, 1, D, 1)])
    got = {r.customer_id: (r.total_orders, r.loyalty)
           for r in sales.customer_loyalty(accounts, h, include_inactive=True).collect()}
    assert got == {30001: (1, "One Order"), 30002: (0, "No Order")}
