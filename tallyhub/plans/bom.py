"""Bill-of-materials reports: explosion, costliest leaves, where-used, roll-up.

Only current edges (``end_date`` NULL) are followed.  The walk from a root is
level by level (:func:`walk_levels`); paths are counted per edge row rather
than enumerated, and rows are multiplied out only for the reports that must
show one row per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.operators.hierarchy import roll_down, transitive_closure, walk_levels
from tallyhub.operators.ranking import global_top_k_with_ties
from tallyhub.plans.sales import order_lines

# Rows that one array holds at most while paths are multiplied out.
PATH_BLOCK = 10_000

EDGE_COLS = ["assembly_id", "component_id", "per_assembly_qty", "end_date"]


def current_edges(bom: DataFrame) -> DataFrame:
    return bom.where(F.col("end_date").isNull()).select(*EDGE_COLS)


def _walk(bom: DataFrame, root, max_level: int) -> DataFrame:
    return walk_levels(
        current_edges(bom), root, "assembly_id", "component_id", "per_assembly_qty", max_level
    ).rows


def _one_row_per_path(rows: DataFrame) -> DataFrame:
    """Repeat each row ``paths`` times: first into blocks, which spread over tasks, then within each block."""
    last_block = F.floor((F.col("paths") - 1) / PATH_BLOCK)
    blocks = rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), last_block))).hint("rebalance")
    in_block = F.least(F.lit(PATH_BLOCK).cast("long"), F.col("paths") - F.col("_block") * PATH_BLOCK)
    return blocks.withColumn("_path", F.explode(F.sequence(F.lit(1).cast("long"), in_block)))


def bom_explosion(bom: DataFrame, root=992, max_level: int = 100) -> DataFrame:
    """All current edges reachable below ``root``, one row per path, with depth.

    Level 0 rows are the root's own edges.  A component reached along several
    paths appears once per path; quantities are shown per edge, not
    multiplied.  A walk that reaches ``max_level`` raises ``CycleError``.
    """
    rows = _walk(bom, root, max_level)
    return _one_row_per_path(rows).select(
        "assembly_id", "component_id", "per_assembly_qty", "end_date",
        F.col("level").cast("int").alias("level"),
    )


def bom_costliest_leaf(bom: DataFrame, products: DataFrame, root=992, max_level: int = 100) -> DataFrame:
    """Leaf rows of the explosion whose product has the highest list price.

    A leaf row's component never appears as an assembly in the same
    explosion.  All tied rows, one per path, are kept.
    """
    rows = _walk(bom, root, max_level)
    assemblies = rows.select(F.col("assembly_id").alias("component_id")).dropDuplicates()
    leaves = rows.join(assemblies, "component_id", "left_anti")
    priced = leaves.join(
        products.where(F.col("list_price").isNotNull()).select(
            F.col("product_id").alias("component_id"), "name", "list_price"
        ),
        "component_id",
        "inner",
    )
    top = global_top_k_with_ties(priced, "list_price", 1)
    return _one_row_per_path(top).select(
        "assembly_id", "component_id", "name", "per_assembly_qty",
        F.col("level").cast("int").alias("level"),
    )


def bom_rolled_quantity(bom: DataFrame, root=992, max_level: int = 100) -> DataFrame:
    """Units of each component needed for one unit of ``root``.

    Sum over all paths of the product of ``per_assembly_qty`` along the path.
    The walk aggregates per node at each level, so the work is bounded by
    edges times levels even when paths multiply.
    """
    rows = _walk(bom, root, max_level)
    return rows.groupBy("component_id").agg(F.sum("path_qty").cast("double").alias("total_qty"))


def bom_where_used(bom: DataFrame) -> DataFrame:
    """Every (assembly, component) pair where the component is contained in
    the assembly directly or indirectly, with the fewest levels between them."""
    edges = current_edges(bom).where(F.col("assembly_id").isNotNull())
    return transitive_closure(edges, "assembly_id", "component_id", "depth")


def material_requirements(details: DataFrame, headers: DataFrame, bom: DataFrame, max_level: int = 100) -> DataFrame:
    """Parts to buy in each month for everything ordered in it.

    A part is bought if it has no current edges of its own; an ordered product
    that is such a part counts itself.  The orders are summed per month and product
    first, then carried down the bill of materials for all months together, so
    the work grows with months times parts, not with orders or paths.  A cycle below
    an ordered product raises ``CycleError``.
    """
    lines = order_lines(details.where("order_qty > 0"), headers, ["order_date"])
    ordered = lines.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), F.col("product_id").alias("component_id")
    ).agg(F.sum("order_qty").cast("double").alias("amount"))
    edges = current_edges(bom).where(F.col("assembly_id").isNotNull())
    bought = roll_down(ordered, edges, ["year", "month"], "assembly_id", "component_id", "per_assembly_qty", max_level)
    return bought.withColumnRenamed("amount", "needed_qty")
