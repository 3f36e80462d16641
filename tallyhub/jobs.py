"""Entry points: one function per report, taking ``(spark, folder)``.

``folder`` holds the tables as ``<name>.parquet``.  Each function reads what
its report needs under the declared schemas, runs the report and returns the
result DataFrame.  Jobs whose purpose is to store data (clean tables, loads,
documents, snapshots) write under a fresh folder inside the shared folder
named by ``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions import sql as sqlfn
from tallyhub.operators.ids import consecutive_ids
from tallyhub.plans import airport, baggage, bom, calendar, estimates, sales
from tallyhub.rules import admission, checks, fines, guards, intake, loads, totals
from tallyhub.session import run_dir
from tallyhub.sources.files import (
    TERRITORY_DOCUMENT,
    read_json_documents,
    write_json_documents,
)
from tallyhub.sources.tables import TABLE_SCHEMAS, read_table, table_path
from tallyhub.streaming import jobs as streams

# Month shown by the single-month territory report when run as a job.
REPORT_YEAR, REPORT_MONTH = 2023, 10
# Split point between stored and incoming rows for the load-rule jobs.
BAG_CUTOFF = "2024-07-01 00:00:00"
ORDER_CUTOFF = "2024-01-01 00:00:00"


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# Sales ----------------------------------------------------------------------


def top_products_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's top-3 products by quantity (ties kept), listed, with their combined quantity."""
    headers, details = _read(spark, folder, "order_headers", "order_details")
    return sales.top_products_per_year(headers, details)


def top_products_per_territory_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top-3 products by quantity per territory and year, listed, with their combined quantity."""
    headers, details = _read(spark, folder, "order_headers", "order_details")
    return sales.top_products_per_territory_year(headers, details)


def customer_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Named customers above id 25000 labelled by their number of orders."""
    accounts, headers = _read(spark, folder, "accounts", "order_headers")
    return sales.customer_loyalty(accounts, headers)


def customer_rank_in_territory(spark: SparkSession, folder: str) -> DataFrame:
    """The loyalty customers dense-ranked by order count within their territory."""
    accounts, headers = _read(spark, folder, "accounts", "order_headers")
    return sales.customer_rank_in_territory(accounts, headers)


def worst_product_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every order date, the product(s) sold in the smallest quantity."""
    products, details, headers = _read(spark, folder, "products", "order_details", "order_headers")
    return sales.worst_product_per_day(products, details, headers)


def top_salesperson_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's best salesperson(s) by summed order value, with bonus."""
    headers, reps = _read(spark, folder, "order_headers", "sales_reps")
    return sales.top_salesperson_per_year(headers, reps)


def salesperson_yearly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every salesperson's yearly sales with their dense rank in the year."""
    headers, reps = _read(spark, folder, "order_headers", "sales_reps")
    return sales.salesperson_yearly_ranking(headers, reps)


def salesperson_best_product_order(spark: SparkSession, folder: str) -> DataFrame:
    """Best products paired with largest orders for salespeople with an order above 450 units."""
    headers, details = _read(spark, folder, "order_headers", "order_details")
    return sales.salesperson_best_product_order(headers, details)


def territory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per territory: distinct products, highest and total order value, three largest orders."""
    headers, details = _read(spark, folder, "order_headers", "order_details")
    return sales.territory_summary(headers, details)


def territory_summary_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """The territory summary with each order's value counted once, however many lines it has."""
    headers, details = _read(spark, folder, "order_headers", "order_details")
    return sales.territory_summary(headers, details, per_order=True)


def loyalty_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Size and order value of each loyalty group per territory, customers without orders included."""
    accounts, headers = _read(spark, folder, "accounts", "order_headers")
    return sales.loyalty_by_territory(accounts, headers)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the customers won in each month order again later, and for how much."""
    headers, accounts = _read(spark, folder, "order_headers", "accounts")
    return sales.customer_retention(headers, accounts)


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the products most often ordered along with it."""
    details, headers = _read(spark, folder, "order_details", "order_headers")
    return sales.products_ordered_together(details, headers)


def orders_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts per salesperson name and weekday (Sunday = 1)."""
    headers, reps = _read(spark, folder, "order_headers", "sales_reps")
    return sales.orders_by_weekday(headers, reps)


def orders_by_weekday_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts per salesperson name, one column per weekday."""
    headers, reps = _read(spark, folder, "order_headers", "sales_reps")
    return sales.orders_by_weekday_pivot(headers, reps)


def territory_month_sales_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Total order value per territory and calendar month."""
    headers, nation = _read(spark, folder, "order_headers", "nation")
    return sales.territory_month_sales_grid(headers, nation)


def territory_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The single-month report, called through its SQL table function."""
    headers, nation = _read(spark, folder, "order_headers", "nation")
    orders, names = "territory_month_sales_orders", "territory_month_sales_names"
    sqlfn.publish_view(headers, orders)
    sqlfn.publish_view(sales.territory_names(nation), names)
    sqlfn.register_territory_month_sales(spark, orders, names)
    return spark.sql(f"SELECT * FROM territory_month_sales({REPORT_YEAR}, {REPORT_MONTH})")


def daily_product_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity sold per product and order date over distinct order lines."""
    details, headers = _read(spark, folder, "order_details", "order_headers")
    return sales.daily_product_qty(details, headers)


def order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """One calendar row per day from the first to the last order date."""
    (headers,) = _read(spark, folder, "order_headers")
    return calendar.order_calendar(spark, headers)


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that arrived more than a day after their order."""
    details, headers = _read(spark, folder, "order_details", "order_headers")
    return sales.late_order_lines(details, headers)


def territory_sales_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents as JSON and returns them as read back."""
    headers, reps, nation = _read(spark, folder, "order_headers", "sales_reps", "nation")
    out = run_dir(spark, "territory_sales_documents")
    write_json_documents(sales.territory_sales_documents(headers, reps, nation), out)
    return read_json_documents(spark, out, TERRITORY_DOCUMENT)


def territory_sales_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flattens the documents written by :func:`territory_sales_documents`."""
    return sales.territory_sales_flatten(territory_sales_documents(spark, folder))


def assign_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive new ids for orders from 2024 on, after the highest earlier id."""
    (headers,) = _read(spark, folder, "order_headers")
    at = F.lit(ORDER_CUTOFF).cast("timestamp_ntz")
    stored_max = (
        headers.where(F.col("order_date") < at).agg(F.max("sales_order_id")).first()[0] or 0
    )
    incoming = headers.where(F.col("order_date") >= at).select("sales_order_id", "order_date")
    numbered = consecutive_ids(incoming, ["order_date", "sales_order_id"], stored_max, "new_order_id")
    return numbered.select("sales_order_id", "new_order_id")


def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the order lines without exact repeats; returns the stored table."""
    (details,) = _read(spark, folder, "order_details")
    out = run_dir(spark, "order_lines_clean")
    details.dropDuplicates().write.parquet(out)
    return spark.read.schema(TABLE_SCHEMAS["order_details"]).parquet(out)


def refresh_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored order totals: lines arriving before and after the order cut-off form
    two batches; the second recomputes only the orders its lines touch."""
    details, headers = _read(spark, folder, "order_details", "order_headers")
    lines = totals.known_order_lines(details, headers)
    earlier = F.coalesce(F.col("arrived_at") < F.lit(ORDER_CUTOFF).cast("timestamp_ntz"), F.lit(False))
    base = run_dir(spark, "order_totals")
    totals.refresh_stored_totals(base, lines.where(earlier), lines.where(earlier))
    return totals.refresh_stored_totals(base, lines, lines.where(~earlier))


def order_line_validated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads distinct order lines, quarantining bad ones; returns the stored lines."""
    details, headers, products = _read(spark, folder, "order_details", "order_headers", "products")
    base = run_dir(spark, "order_line_load")
    result = loads.load_order_lines(details, headers, products, f"{base}/lines", f"{base}/quarantine")
    return spark.read.schema(TABLE_SCHEMAS["order_details"]).parquet(result.target)


def order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Orders from the cutoff on arrive: they are numbered after the stored ones and stored with their lines."""
    headers, details, accounts = _read(spark, folder, "order_headers", "order_details", "accounts")
    earlier = F.col("order_date") < F.lit(ORDER_CUTOFF).cast("timestamp_ntz")
    return intake.take_in_orders(headers.where(earlier), headers.where(~earlier), details, accounts, run_dir(spark, "order_intake"))


# Bill of materials ----------------------------------------------------------


def bom_explosion(spark: SparkSession, folder: str) -> DataFrame:
    """Current bill-of-materials edges below assembly 992, one row per path, with depth."""
    (edges,) = _read(spark, folder, "bom_edges")
    return bom.bom_explosion(edges)


def bom_costliest_leaf(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves of the 992 explosion with the highest list price."""
    edges, products = _read(spark, folder, "bom_edges", "products")
    return bom.bom_costliest_leaf(edges, products)


def bom_where_used(spark: SparkSession, folder: str) -> DataFrame:
    """Every assembly containing each component, with the fewest levels between them."""
    (edges,) = _read(spark, folder, "bom_edges")
    return bom.bom_where_used(edges)


def bom_rolled_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each component needed for one unit of assembly 992."""
    (edges,) = _read(spark, folder, "bom_edges")
    return bom.bom_rolled_quantity(edges)


def material_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Parts to buy each month to build everything ordered in it."""
    details, headers, edges = _read(spark, folder, "order_details", "order_headers", "bom_edges")
    return bom.material_requirements(details, headers, edges)


# Flights and runways ----------------------------------------------------------


def flight_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with a reported time labelled Early, On Time or Late."""
    (flights,) = _read(spark, folder, "flights")
    return airport.flight_punctuality(flights)


def flight_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Direction through the SQL scalar function ``flight_type(origin)``."""
    (flights,) = _read(spark, folder, "flights")
    sqlfn.register_flight_type(spark)
    return spark.sql(
        "SELECT flight_id, flight_no, airline_id, runway_no, origin, destination, "
        "schedule_date, schedule_time, flight_type(origin) AS type FROM {flights}",
        flights=flights,
    )


def flight_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board, also published as view ``flight_status_board``."""
    (flights,) = _read(spark, folder, "flights")
    return sqlfn.publish_view(airport.flight_status_board(flights), "flight_status_board")


def flights_by_airline_status(spark: SparkSession, folder: str) -> DataFrame:
    """One airline's early flights, through the SQL table function."""
    flight_status_board(spark, folder)
    sqlfn.register_flights_by_airline_status(spark)
    return spark.sql("SELECT * FROM flights_by_airline_status('AL00', 'early')")


def airline_punctuality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Early, on-time and late flight counts per airline."""
    (flights,) = _read(spark, folder, "flights")
    return airport.airline_punctuality_summary(flights)


def runway_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per runway, also published as view ``runway_flight_counts``."""
    flights, runways = _read(spark, folder, "flights", "runways")
    return sqlfn.publish_view(airport.runway_flight_counts(flights, runways), "runway_flight_counts")


def runway_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Scores per runway, read through the SQL scalar function."""
    flights, runways = _read(spark, folder, "flights", "runways")
    sqlfn.publish_view(airport.runway_utilization(flights, runways), "runway_utilization_scores")
    sqlfn.register_runway_utilization(spark)
    return spark.sql(
        "SELECT runway_no, runway_utilization(runway_no) AS utilization FROM {runways}",
        runways=runways.select("runway_no"),
    )


def runway_utilization_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Flights of each runway in percent of its capacity."""
    flights, runways = _read(spark, folder, "flights", "runways")
    return airport.runway_utilization(flights, runways, exact=True)


def runway_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per runway and day with the share of capacity used."""
    flights, runways = _read(spark, folder, "flights", "runways")
    return airport.runway_daily_load(flights, runways)


def staff_reporting_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Every manager above each staff member, with the levels between them."""
    (staff,) = _read(spark, folder, "staff")
    return airport.staff_reporting_chain(staff)


# Bags ----------------------------------------------------------------------


def lost_luggage(spark: SparkSession, folder: str) -> DataFrame:
    """Bags checked in but never loaded, with passenger, flight, airline and agent."""
    tables = _read(spark, folder, "bag_events", "tickets", "passengers", "flights", "staff")
    return baggage.lost_luggage(*tables)


def lost_luggage_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Checked bags missing a sorting or a loading record, by ticket, agent and flight."""
    events, tickets, staff = _read(spark, folder, "bag_events", "tickets", "staff")
    return baggage.lost_luggage_by_stage(events, tickets, staff)


def unclaimed_luggage(spark: SparkSession, folder: str) -> DataFrame:
    """Unclaimed arriving bags with the owner's contact details and address."""
    events, tickets, passengers = _read(spark, folder, "bag_events", "tickets", "passengers")
    return baggage.unclaimed_luggage(events, tickets, passengers)


def missing_bag_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers whose bags are missing, how to reach them, and how far the bags got."""
    events, tickets, passengers = _read(spark, folder, "bag_events", "tickets", "passengers")
    return baggage.missing_bag_contacts(events, tickets, passengers)


def flight_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers of every flight with checked bags and masked phone numbers."""
    tickets, flights, passengers, events = _read(spark, folder, "tickets", "flights", "passengers", "bag_events")
    return baggage.flight_manifest(tickets, flights, passengers, events)


def hub_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, tickets and bags of the hub per day."""
    flights, tickets, events = _read(spark, folder, "flights", "tickets", "bag_events")
    return baggage.hub_daily_report(flights, tickets, events)


def bag_journey(spark: SparkSession, folder: str) -> DataFrame:
    """One row per outbound bag with the first time it reached each stage."""
    (events,) = _read(spark, folder, "bag_events")
    return baggage.bag_journey(events)


def flight_bag_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Checked bags and their total weight per flight."""
    events, tickets = _read(spark, folder, "bag_events", "tickets")
    return baggage.flight_bag_weight(events, tickets)


def agent_lost_bag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lost bags per check-in agent, dense-ranked."""
    events, staff = _read(spark, folder, "bag_events", "staff")
    return baggage.agent_lost_bag_counts(events, staff)


def flights_most_lost_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Flights in the top ten ranks by lost bags, ties kept."""
    events, tickets = _read(spark, folder, "bag_events", "tickets")
    return baggage.flights_most_lost_bags(events, tickets)


def checkin_to_loading_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Average minutes from check-in to loading per airline."""
    events, tickets, flights = _read(spark, folder, "bag_events", "tickets", "flights")
    return baggage.checkin_to_loading_minutes(events, tickets, flights)


def dedupe_bag_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the bag feed without exact repeats; returns the stored table."""
    (events,) = _read(spark, folder, "bag_events")
    out = run_dir(spark, "bag_events_clean")
    events.dropDuplicates().write.parquet(out)
    return spark.read.schema(TABLE_SCHEMAS["bag_events"]).parquet(out)


def bag_limit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with more than three distinct checked bags."""
    (events,) = _read(spark, folder, "bag_events")
    return admission.bag_limit_check(events)


def bag_quota_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Decides the inbound batch, appends admitted bags to the inbound table
    and quarantines the rest; returns every decision."""
    (events,) = _read(spark, folder, "bag_events")
    decided = admission.bag_quota_admission(events, BAG_CUTOFF)
    base = run_dir(spark, "inbound_admission")
    stored = admission.admit_inbound_bags(decided, f"{base}/inbound", f"{base}/rejected")
    return stored.select("luggage_id", "ticket_id", "event_time", "admitted")


def guard_unclaimed_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Unclaimed-bag changes with delete requests refused."""
    (events,) = _read(spark, folder, "bag_events")
    return guards.guard_unclaimed_deletes(events)


def guard_unclaimed_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Unclaimed-bag changes with inserts refused."""
    (events,) = _read(spark, folder, "bag_events")
    return guards.guard_unclaimed_inserts(events)


def bag_event_validated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads distinct bag records into per-stage tables, quarantining bad ones; returns the stored rows."""
    events, tickets, staff = _read(spark, folder, "bag_events", "tickets", "staff")
    base = run_dir(spark, "bag_event_load")
    result = loads.load_bag_events(events, tickets, staff, f"{base}/stages", f"{base}/quarantine")
    schema = TABLE_SCHEMAS["bag_events"]
    return spark.read.schema(schema).parquet(result.target).select(*schema.fieldNames())


# Passengers and tickets -----------------------------------------------------


def normalize_passenger_dob(spark: SparkSession, folder: str) -> DataFrame:
    """Typed-in birth dates as dates, with a validity flag."""
    (passengers,) = _read(spark, folder, "passengers")
    return checks.normalize_passenger_dob(passengers)


def check_passenger_types(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger rows with the columns that break their declared type or length."""
    (passengers,) = _read(spark, folder, "passengers")
    return checks.check_passenger_types(passengers)


def check_checkin_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Check-in records with their missing required values."""
    (events,) = _read(spark, folder, "bag_events")
    return checks.check_checkin_not_null(events)


def check_bag_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Check-in records from 2024-07-01 on with their bag-id key violations."""
    (events,) = _read(spark, folder, "bag_events")
    return checks.check_bag_primary_key(events, BAG_CUTOFF)


def check_ticket_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose passenger or flight does not exist."""
    tickets, passengers, flights = _read(spark, folder, "tickets", "passengers", "flights")
    return checks.check_ticket_foreign_keys(tickets, passengers, flights)


# Students -------------------------------------------------------------------


def unpaid_fine_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Requested enrollments, rejected where the student has unpaid fines; repeated records count once."""
    enrollments, unpaid = _read(spark, folder, "enrollments", "fines")
    return fines.unpaid_fine_gate(enrollments.dropDuplicates(), unpaid.dropDuplicates())


def student_account_holds(spark: SparkSession, folder: str) -> DataFrame:
    """What students with unpaid fines owe, since when, and the courses it blocks."""
    unpaid, enrollments = _read(spark, folder, "fines", "enrollments")
    return fines.student_account_holds(unpaid, enrollments)


# Estimates -------------------------------------------------------------------


def approx_distinct_customers_per_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ordering customers per territory."""
    (headers,) = _read(spark, folder, "order_headers")
    return estimates.approx_distinct_customers_per_territory(headers)


def approx_distinct_passengers_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct passengers per airline."""
    tickets, flights = _read(spark, folder, "tickets", "flights")
    return estimates.approx_distinct_passengers_per_airline(tickets, flights)


def approx_bag_weight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile checked-bag weight per airline."""
    events, tickets, flights = _read(spark, folder, "bag_events", "tickets", "flights")
    return estimates.approx_bag_weight_quantiles(events, tickets, flights)


def approx_order_value_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median order value per territory and year."""
    (headers,) = _read(spark, folder, "order_headers")
    return estimates.approx_order_value_median(headers)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least 1.5% of order lines, with line counts."""
    (details,) = _read(spark, folder, "order_details")
    return estimates.approx_top_products(details)


# Streams ----------------------------------------------------------------------
#
# Each job streams its table from ``folder``, processes everything available,
# and returns the result as stored in its output folder.


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_bag_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Streams inbound bags, admitting at most three per ticket; returns every decision."""
    out = run_dir(spark, "stream_bag_admission")
    _run(streams.start_bag_admission(spark, table_path(folder, "bag_events"), out))
    return streams.bag_admission_result(spark, out)


def stream_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Streams order lines and keeps order amounts before tax current."""
    (headers,) = _read(spark, folder, "order_headers")
    out = run_dir(spark, "stream_order_totals")
    _run(streams.start_order_totals(spark, table_path(folder, "order_details"), headers, out))
    return streams.order_totals_result(spark, out)


def stream_checkin_limit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Streams check-ins and alerts once per ticket over three bags."""
    out = run_dir(spark, "stream_checkin_limit_alerts")
    _run(streams.start_checkin_limit_alerts(spark, table_path(folder, "bag_events"), out))
    return streams.checkin_limit_result(spark, out)


def stream_lost_luggage(spark: SparkSession, folder: str) -> DataFrame:
    """Streams handling records and keeps the list of bags not yet loaded."""
    tickets, passengers, flights, staff = _read(spark, folder, "tickets", "passengers", "flights", "staff")
    out = run_dir(spark, "stream_lost_luggage")
    _run(streams.start_lost_luggage(spark, table_path(folder, "bag_events"), out))
    return streams.lost_luggage_result(spark, out, tickets, passengers, flights, staff)


def stream_bag_event_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the bag feed and stores each distinct record once."""
    out = run_dir(spark, "stream_bag_event_dedupe")
    _run(streams.start_bag_event_dedupe(spark, table_path(folder, "bag_events"), out))
    return streams.bag_event_dedupe_result(spark, out)


def stream_airline_punctuality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streams flights and keeps punctuality counts per airline."""
    out = run_dir(spark, "stream_airline_punctuality_counts")
    _run(streams.start_airline_punctuality_counts(spark, table_path(folder, "flights"), out))
    return streams.airline_punctuality_result(spark, out)


def stream_daily_product_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Streams order lines and keeps quantity per product and order date."""
    (headers,) = _read(spark, folder, "order_headers")
    out = run_dir(spark, "stream_daily_product_qty")
    _run(streams.start_daily_product_qty(spark, table_path(folder, "order_details"), headers, out))
    return streams.daily_product_qty_result(spark, out)
