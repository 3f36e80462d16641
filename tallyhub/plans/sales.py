"""Sales reports over order headers, order lines, accounts, reps and territories.

Conventions:

* Order lines are the *distinct* rows of ``order_details``: a line delivered
  twice counts once.  De-duplication combines copies map-side before its
  shuffle, so even a large group of repeated deliveries never lands whole in
  one task; the join to the headers then shuffles on ``sales_order_id`` (or
  broadcasts the headers when they are small), where adaptive execution
  splits any hot order.
* Aggregates run before joins to dimension tables wherever the result allows,
  so a hot key (one product on a tenth of all lines) is collapsed by the
  map-side partial aggregate before anything is shuffled on it.
* Money totals are exact decimals until the end and are rounded to whole
  numbers half away from zero (:func:`whole_number`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.functions.scalar import weekday_number, whole_number
from tallyhub.operators.ranking import dense_rank_by_value, dense_rank_of_many_values, top_k_with_ties
from tallyhub.operators.reshape import ordered_list, pivot_counts

# Order-count bands for the loyalty label (inclusive bounds).
LOYALTY_BANDS = [(1, 1, "One Order"), (2, 5, "Regular"), (6, 10, "Often"), (11, None, "Loyal")]


def distinct_lines(details: DataFrame) -> DataFrame:
    """Order lines with exact repeats removed."""
    return details.dropDuplicates()


def order_lines(details: DataFrame, headers: DataFrame, header_cols: list[str]) -> DataFrame:
    """Distinct order lines joined to their header (lines without one are dropped)."""
    head = headers.select("sales_order_id", *header_cols)
    return distinct_lines(details).join(head, "sales_order_id", "inner")


def _loyalty(total):
    label = F.when(total == 0, "No Order")
    for lo, hi, name in LOYALTY_BANDS:
        cond = total >= lo if hi is None else total.between(lo, hi)
        label = label.when(cond, name)
    return label


def _named_customer_orders(
    accounts: DataFrame, headers: DataFrame, min_id: int, include_inactive: bool = False
) -> DataFrame:
    counts = (
        headers.where(F.col("customer_id") > min_id)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    people = accounts.where(
        (F.col("customer_id") > min_id) & F.col("person_id").isNotNull()
    ).select("customer_id", "territory_id", "first_name", "last_name")
    if include_inactive:
        return people.join(counts, "customer_id", "left").withColumn(
            "total_orders", F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
        )
    return people.join(counts, "customer_id", "inner")


def customer_loyalty(
    accounts: DataFrame, headers: DataFrame, min_id: int = 25000, include_inactive: bool = False
) -> DataFrame:
    """Named customers above ``min_id`` with their order count and loyalty label.

    Only customers with at least one order appear unless ``include_inactive``,
    which adds the others with 0 orders and the label 'No Order'.  Orders of
    unknown customers are ignored.
    """
    base = _named_customer_orders(accounts, headers, min_id, include_inactive)
    return base.select(
        "customer_id",
        "territory_id",
        "first_name",
        "last_name",
        "total_orders",
        _loyalty(F.col("total_orders")).alias("loyalty"),
    )


def customer_rank_in_territory(
    accounts: DataFrame, headers: DataFrame, min_id: int = 25000
) -> DataFrame:
    """The loyalty population ranked by order count within each territory.

    Dense rank, 1 = most orders.  The rank is computed over the distinct
    (territory, count) pairs, so a territory holding a third of all customers
    never has to be sorted in a single task.
    """
    base = _named_customer_orders(accounts, headers, min_id)
    ranked = dense_rank_by_value(base, ["territory_id"], "total_orders", descending=True)
    return ranked.select(
        "customer_id", "territory_id", "first_name", "last_name", "total_orders",
        F.col("rank").cast("int").alias("rank"),
    )


def worst_product_per_day(products: DataFrame, details: DataFrame, headers: DataFrame) -> DataFrame:
    """For every order date, the product(s) sold in the smallest quantity that day.

    Quantities are summed per (calendar date, product) before products are
    joined, and only products in the catalogue compete for the minimum.
    """
    lines = order_lines(details, headers, ["order_date"])
    daily = lines.groupBy(
        F.to_date("order_date").alias("order_date"), "product_id"
    ).agg(F.sum("order_qty").cast("long").alias("total_qty"))
    named = daily.join(products.select("product_id", "name"), "product_id", "inner")
    worst = top_k_with_ties(named, ["order_date"], "total_qty", 1, descending=False)
    return worst.select("product_id", "name", "order_date", "total_qty")


def _yearly_rep_sales(headers: DataFrame, reps: DataFrame) -> DataFrame:
    sums = (
        headers.where(F.col("salesperson_id").isNotNull())
        .groupBy(F.year("order_date").alias("year"), "salesperson_id")
        .agg(F.sum("total_due").alias("exact_sales"))
    )
    return sums.join(reps.select("salesperson_id", "bonus"), "salesperson_id", "inner")


def top_salesperson_per_year(headers: DataFrame, reps: DataFrame) -> DataFrame:
    """Each year's salesperson(s) with the highest exact summed order value.

    Ties are kept; the comparison uses the exact sum and only the shown
    ``yearly_sales`` is rounded.
    """
    yearly = _yearly_rep_sales(headers, reps)
    best = top_k_with_ties(yearly, ["year"], "exact_sales", 1)
    return best.select(
        whole_number("exact_sales").alias("yearly_sales"), "bonus", "salesperson_id", "year"
    )


def salesperson_yearly_ranking(headers: DataFrame, reps: DataFrame) -> DataFrame:
    """Every salesperson's yearly sales with their dense rank within the year."""
    yearly = _yearly_rep_sales(headers, reps)
    return dense_rank_of_many_values(yearly, ["year"], "exact_sales").select(
        "year",
        "salesperson_id",
        whole_number("exact_sales").alias("yearly_sales"),
        F.col("rank").cast("int").alias("rank"),
        "bonus",
    )


def salesperson_best_product_order(
    headers: DataFrame, details: DataFrame, min_qty: int = 450
) -> DataFrame:
    """For salespeople with an order above ``min_qty`` units: their most sold
    products paired with their largest such orders (ties on both sides kept).
    """
    lines = order_lines(
        details, headers.where(F.col("salesperson_id").isNotNull()), ["salesperson_id"]
    )
    by_product = lines.groupBy("salesperson_id", "product_id").agg(
        F.sum("order_qty").alias("qty")
    )
    best_products = top_k_with_ties(by_product, ["salesperson_id"], "qty", 1)
    by_order = (
        lines.groupBy("salesperson_id", "sales_order_id")
        .agg(F.sum("order_qty").alias("qty"))
        .where(F.col("qty") > min_qty)
    )
    best_orders = top_k_with_ties(by_order, ["salesperson_id"], "qty", 1)
    return (
        best_products.select("salesperson_id", "product_id")
        .join(best_orders.select("salesperson_id", "sales_order_id"), "salesperson_id", "inner")
        .orderBy("salesperson_id", "product_id", "sales_order_id")
    )


def _top_products(lines: DataFrame, groups: list[str], k: int) -> DataFrame:
    qty = lines.groupBy(*groups, "product_id").agg(F.sum("order_qty").cast("long").alias("qty"))
    kept = top_k_with_ties(qty, groups, "qty", k)
    return kept.groupBy(*groups).agg(
        F.sum("qty").cast("long").alias("total_qty"),
        ordered_list("product_id", ["rank", "product_id"]).alias("product_ids"),
    )


def top_products_per_year(headers: DataFrame, details: DataFrame, k: int = 3) -> DataFrame:
    """Each year's products in the top ``k`` quantity ranks, listed, with the
    quantity they sold together.  Ties can list more than ``k`` products."""
    lines = order_lines(details, headers, ["order_date"]).withColumn(
        "year", F.year("order_date")
    )
    return _top_products(lines, ["year"], k).select("year", "total_qty", "product_ids")


def top_products_per_territory_year(
    headers: DataFrame, details: DataFrame, k: int = 3
) -> DataFrame:
    """As :func:`top_products_per_year`, ranked within each (territory, year)."""
    lines = order_lines(
        details, headers.where(F.col("territory_id").isNotNull()), ["order_date", "territory_id"]
    ).withColumn("year", F.year("order_date"))
    return _top_products(lines, ["territory_id", "year"], k).select(
        "territory_id", "year", "total_qty", "product_ids"
    )


def territory_summary(
    headers: DataFrame,
    details: DataFrame,
    min_total: float = 1200000,
    k: int = 3,
    per_order: bool = False,
) -> DataFrame:
    """Per territory over orders with a salesperson: distinct products, highest
    order value and total order value, kept when the total exceeds ``min_total``;
    with the ids of the ``k`` largest orders by quantity (all orders, ties kept).

    The total takes an order's value once per line, as the report always has;
    ``per_order=True`` takes it once per order instead.  Orders without a
    territory form their own group, which has no order list.
    """
    lines = order_lines(details, headers, ["salesperson_id", "territory_id", "total_due"])
    assigned = lines.where(F.col("salesperson_id").isNotNull())
    stats = assigned.groupBy("territory_id").agg(
        F.count_distinct("product_id").alias("unique_products"),
        F.max("total_due").alias("_highest"),
        F.sum("total_due").alias("_total"),
    )
    if per_order:
        once = (
            assigned.select("territory_id", "sales_order_id", "total_due")
            .dropDuplicates()
            .groupBy("territory_id")
            .agg(F.sum("total_due").alias("_total"))
        )
        once = once.withColumnRenamed("territory_id", "_t")
        stats = (
            stats.drop("_total")
            .join(once, stats["territory_id"].eqNullSafe(F.col("_t")), "left")
            .drop("_t")
        )
    stats = stats.where(F.col("_total") > F.lit(min_total))
    order_qty = (
        lines.where(F.col("territory_id").isNotNull())
        .groupBy("territory_id", "sales_order_id")
        .agg(F.sum("order_qty").alias("qty"))
    )
    top = top_k_with_ties(order_qty, ["territory_id"], "qty", k)
    lists = top.groupBy("territory_id").agg(
        ordered_list("sales_order_id", ["rank", "sales_order_id"]).alias("top_orders")
    )
    return stats.join(lists, "territory_id", "left").select(
        "territory_id",
        F.col("unique_products").cast("long").alias("unique_products"),
        whole_number("_highest").alias("highest_order"),
        whole_number("_total").alias("total_sales"),
        "top_orders",
    )


def orders_by_weekday(headers: DataFrame, reps: DataFrame) -> DataFrame:
    """Order counts per salesperson full name (``Last, First``) and weekday
    (Sunday = 1).  Reps sharing a full name are counted together."""
    counts = (
        headers.where(F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id", weekday_number("order_date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = reps.select(
        "salesperson_id",
        F.concat(F.col("last_name"), F.lit(", "), F.col("first_name")).alias("full_name"),
    )
    return (
        counts.join(names, "salesperson_id", "inner")
        .groupBy("full_name", "weekday")
        .agg(F.sum("n").cast("long").alias("total_orders"))
    )


def orders_by_weekday_pivot(headers: DataFrame, reps: DataFrame) -> DataFrame:
    """:func:`orders_by_weekday` with one column per weekday, ``d1`` .. ``d7``."""
    return pivot_counts(
        orders_by_weekday(headers, reps), "full_name", "weekday", list(range(1, 8)),
        "total_orders", "d",
    )


def _month_bounds(year: int, month: int):
    start = _dt.datetime(year, month, 1)
    end = _dt.datetime(year + (month == 12), month % 12 + 1, 1)
    fmt = "%Y-%m-%d %H:%M:%S"
    return (
        F.lit(start.strftime(fmt)).cast("timestamp_ntz"),
        F.lit(end.strftime(fmt)).cast("timestamp_ntz"),
    )


def territory_names(nation: DataFrame) -> DataFrame:
    """The name of every territory."""
    return nation.select(
        F.col("n_nationkey").alias("territory_id"), F.col("n_name").alias("territory_name")
    )


def territory_month_sales(headers: DataFrame, nation: DataFrame, year: int, month: int) -> DataFrame:
    """Total order value per territory for one calendar month, as a whole number.

    The month is a half-open timestamp range, which the Parquet scan can use
    to skip row groups.
    """
    start, end = _month_bounds(year, month)
    sums = (
        headers.where(
            (F.col("order_date") >= start)
            & (F.col("order_date") < end)
            & F.col("territory_id").isNotNull()
        )
        .groupBy("territory_id")
        .agg(F.sum("total_due").alias("_sum"))
    )
    return sums.join(territory_names(nation), "territory_id", "inner").select(
        "territory_id", "territory_name", whole_number("_sum").alias("total_sale")
    )


def territory_month_sales_grid(headers: DataFrame, nation: DataFrame) -> DataFrame:
    """Total order value for every territory and calendar month at once."""
    sums = (
        headers.where(F.col("territory_id").isNotNull())
        .groupBy(
            "territory_id",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(F.sum("total_due").alias("_sum"))
    )
    return sums.join(territory_names(nation), "territory_id", "inner").select(
        "territory_id", "territory_name", "year", "month", whole_number("_sum").alias("total_sale")
    )


def territory_sales_documents(headers: DataFrame, reps: DataFrame, nation: DataFrame) -> DataFrame:
    """One nested document per territory: its salespeople and their total sales.

    ``Sales`` elements are ordered by ``SalesPersonID``.  The array holds one
    element per salesperson of the territory, a size bounded by the number of
    reps, not by the number of orders.
    """
    sums = (
        headers.where(F.col("territory_id").isNotNull() & F.col("salesperson_id").isNotNull())
        .groupBy("territory_id", "salesperson_id")
        .agg(F.sum("total_due").alias("_sum"))
    )
    named = sums.join(reps.select("salesperson_id", "last_name"), "salesperson_id", "inner")
    docs = named.groupBy("territory_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("salesperson_id").alias("SalesPersonID"),
                    F.col("last_name").alias("LastName"),
                    whole_number("_sum").alias("TotalSales"),
                )
            )
        ).alias("Sales")
    )
    return docs.join(territory_names(nation), "territory_id", "left").select(
        F.col("territory_id").alias("TerritoryID"),
        F.col("territory_name").alias("Name"),
        "Sales",
    )


def territory_sales_flatten(docs: DataFrame) -> DataFrame:
    """One row per element of each document's ``Sales`` array.

    A document with an empty or missing array gives one row with NULL
    salesperson fields.
    """
    return docs.select(
        F.col("TerritoryID").alias("territory_id"),
        F.col("Name").alias("name"),
        F.inline_outer("Sales"),
    ).select(
        "territory_id",
        "name",
        F.col("SalesPersonID").alias("salesperson_id"),
        F.col("LastName").alias("last_name"),
        F.col("TotalSales").alias("total_sales"),
    )


def late_order_lines(details: DataFrame, headers: DataFrame, max_lag: int = 86400) -> DataFrame:
    """Distinct order lines that reached the warehouse more than ``max_lag``
    seconds after their order was placed."""
    lines = order_lines(details, headers, ["order_date"])
    # Both are wall-clock times; their difference does not depend on a time zone.
    lag = (F.col("arrived_at") - F.col("order_date")).cast("interval second")
    return lines.select(
        "sales_order_id", "line_no", "product_id", "order_date", "arrived_at",
        lag.cast("long").alias("lag_seconds"),
    ).where(F.col("lag_seconds") > max_lag)


def daily_product_qty(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Quantity sold per product and order date over distinct order lines."""
    lines = order_lines(details, headers, ["order_date"])
    return lines.groupBy(F.to_date("order_date").alias("order_date"), "product_id").agg(
        F.sum("order_qty").cast("long").alias("qty")
    )


def loyalty_by_territory(accounts: DataFrame, headers: DataFrame) -> DataFrame:
    """Customers, orders and order value of each loyalty group per home territory.

    Customers without an order form the group 'No Order'.
    """
    orders = headers.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("total_due").alias("value"))
    people = accounts.where("person_id IS NOT NULL").select("customer_id", "territory_id").join(orders, "customer_id", "left")
    people = people.withColumn("orders", F.coalesce("orders", F.lit(0)))
    return people.groupBy("territory_id", _loyalty(F.col("orders")).alias("loyalty")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("total_orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,4)").alias("order_value"),
    )


def customer_retention(headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """How many of each month's new customers order again in later months, and for how much.

    A customer belongs to the month of their first order.  Orders of unknown
    customers are ignored.
    """
    month = F.trunc("order_date", "month").alias("month")
    monthly = headers.join(accounts.select("customer_id"), "customer_id", "left_semi")
    monthly = monthly.groupBy("customer_id", month).agg(F.sum("total_due").alias("value"))
    cohorts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cells = monthly.join(cohorts, "customer_id").groupBy("cohort_month", since)
    cells = cells.agg(F.count("*").alias("customers"), F.sum("value").cast("decimal(38,4)").alias("order_value"))
    sizes = cells.where("months_since = 0").select("cohort_month", F.col("customers").alias("size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", (F.col("customers") / F.col("size")).alias("share"), "order_value"
    )


def products_ordered_together(details: DataFrame, headers: DataFrame, k: int = 3) -> DataFrame:
    """For each product, the products in the top ``k`` ranks by number of orders that hold both.

    ``share`` is the part of the product's own orders that hold the companion
    too.  Each order gives every pair of its products once, in one direction;
    pairs are counted before the shuffle and turned round only after counting.
    """
    known = headers.select("sales_order_id")
    held = details.select("sales_order_id", "product_id").dropDuplicates().join(known, "sales_order_id", "left_semi")
    other = held.select("sales_order_id", F.col("product_id").alias("companion_id"))
    pairs = held.join(other, "sales_order_id").where("product_id < companion_id")
    counted = pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
    both_ways = counted.select(F.explode(F.array(
        F.struct("product_id", "companion_id", "orders_together"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "orders_together"),
    )).alias("pair")).select("pair.*")
    best = top_k_with_ties(both_ways, ["product_id"], "orders_together", k)
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    return best.join(orders, "product_id").select(
        "product_id", "companion_id", "orders_together", (F.col("orders_together") / F.col("_orders")).alias("share"), "rank"
    )
