"""SQL surface: named views, scalar functions and table functions.

Each ``register_*`` call publishes a DataFrame built by the Python API as a
temporary view and defines a temporary SQL function over it, so SQL users get
the same plans (the function body is inlined and optimised with the query).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhub.functions.scalar import ARRIVING, DEPARTING


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as temporary view ``name`` for other queries to read."""
    df.createOrReplaceTempView(name)
    return df


def register_flight_type(spark: SparkSession, home: str = "JFK", name: str = "flight_type") -> None:
    """``flight_type(origin)``: 'Departing' when origin is ``home`` (case and
    trailing blanks ignored), otherwise 'Arriving'."""
    home_sql = home.replace("'", "''")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(origin STRING) RETURNS STRING
        RETURN CASE WHEN lower(rtrim(origin)) = lower(rtrim('{home_sql}'))
                    THEN '{DEPARTING}' ELSE '{ARRIVING}' END
        """
    )


def register_flights_by_airline_status(
    spark: SparkSession, board_view: str = "flight_status_board",
    name: str = "flights_by_airline_status",
) -> None:
    """Table function ``flights_by_airline_status(airline, status)`` over the
    status board view; parameters match ignoring case and trailing blanks."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(airline STRING, status STRING)
        RETURNS TABLE (flight_id BIGINT, airline_id STRING, airline_name STRING, origin STRING,
                       destination STRING, schedule_time INT, actual_time INT, status STRING)
        RETURN SELECT b.flight_id, b.airline_id, b.airline_name, b.origin, b.destination,
                      b.schedule_time, b.actual_time, b.status
               FROM {board_view} b
               WHERE lower(rtrim(b.airline_id)) = lower(rtrim({name}.airline))
                 AND lower(rtrim(b.status)) = lower(rtrim({name}.status))
        """
    )


def register_runway_utilization(
    spark: SparkSession, scores_view: str = "runway_utilization_scores",
    name: str = "runway_utilization",
) -> None:
    """Scalar function ``runway_utilization(runway_no)`` reading the scores view.

    Call it on a column (``FROM runways`` or ``FROM VALUES (7) AS t(r)``):
    with a constant argument Spark 4.1 plans the lookup as a nested-loop
    single-row join it then refuses to run.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(r INT) RETURNS DOUBLE
        RETURN (SELECT s.utilization FROM {scores_view} s WHERE s.runway_no = {name}.r)
        """
    )


def register_territory_month_sales(
    spark: SparkSession, orders_view: str = "order_headers", names_view: str = "territory_names",
    name: str = "territory_month_sales",
) -> None:
    """Table function ``territory_month_sales(year, month)`` over the views of
    order headers and territory names.  The month is a range of order dates, so
    a Parquet scan skips the rest."""
    month = f"make_timestamp_ntz({name}.y, {name}.m, 1, 0, 0, 0)"
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(y INT, m INT)
        RETURNS TABLE (territory_id INT, territory_name STRING, total_sale BIGINT)
        RETURN SELECT s.territory_id, t.territory_name, s.total_sale
               FROM (SELECT o.territory_id, CAST(round(sum(o.total_due), 0) AS BIGINT) AS total_sale
                     FROM {orders_view} o
                     WHERE o.order_date >= {month} AND o.order_date < {month} + INTERVAL 1 MONTH
                     GROUP BY o.territory_id) s
               JOIN {names_view} t ON s.territory_id = t.territory_id
        """
    )
