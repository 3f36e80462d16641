"""Walking parent-child edge tables: path counts per level and closures.

A walk proceeds one level per step, a closure doubles its chains.  Each step is a
distributed join of the current frontier; the frontier is checkpointed to the
shared folder so that the lineage stays one step long and a lost executor
recomputes at most one step.  The driver only tests whether the frontier is
empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.session import shared_dir


class CycleError(RuntimeError):
    """Raised when a walk reaches its level limit, which signals a cycle."""


@dataclass
class LevelWalk:
    """Result of :func:`walk_levels`.

    ``rows``: one row per (edge row, level) reached, with ``paths`` = number of
    distinct paths from the root that end with that edge row at that level and
    ``path_qty`` = sum over those paths of the product of quantities along them.
    """

    rows: DataFrame


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def walk_levels(
    edges: DataFrame,
    root,
    parent: str = "assembly_id",
    child: str = "component_id",
    qty: str | None = None,
    max_level: int = 100,
) -> LevelWalk:
    """Follow ``edges`` down from ``root``; level 0 is the root's own edges.

    Paths are never enumerated: the frontier is aggregated per node (number of
    paths reaching it, summed path quantity), so its size is bounded by the
    number of nodes even when shared sub-assemblies multiply the paths.  Every
    edge row, repeated rows included, keeps its own output row.

    Raises :class:`CycleError` when a row at ``max_level`` exists.
    """
    q = F.col(qty).cast("double") if qty else F.lit(1.0)
    level_rows = (
        edges.where(F.col(parent) == F.lit(root))
        .withColumn("level", F.lit(0))
        .withColumn("paths", F.lit(1).cast("long"))
        .withColumn("path_qty", q)
    )
    collected = []
    level = 0
    while True:
        frontier = _checkpoint(
            level_rows.groupBy(F.col(child).alias("_node")).agg(
                F.sum("paths").alias("_paths"), F.sum("path_qty").alias("_qty")
            )
        )
        collected.append(level_rows)
        if frontier.isEmpty():
            break
        level += 1
        level_rows = (
            edges.join(frontier, F.col(parent) == F.col("_node"), "inner")
            .withColumn("level", F.lit(level))
            .withColumn("paths", F.col("_paths"))
            .withColumn("path_qty", F.col("_qty") * q)
            .drop("_node", "_paths", "_qty")
        )
        if level >= max_level:
            if not level_rows.isEmpty():
                raise CycleError(
                    f"walk from {root!r} reached level {max_level}; the edges contain a cycle"
                )
            break
    rows = collected[0]
    for more in collected[1:]:
        rows = rows.unionByName(more)
    # One materialisation of all levels, so reports that read the walk more
    # than once (leaves, roll-ups) do not recompute every level's join.
    return LevelWalk(rows=_checkpoint(rows))


def roll_down(
    amounts: DataFrame, edges: DataFrame, by: list[str], parent: str, child: str, qty: str, max_level: int = 100
) -> DataFrame:
    """Carry amounts of ``child`` nodes down to the nodes that have no edges of their own.

    ``amounts`` has the columns ``by``, ``child`` and ``amount``.  A node's amount
    goes to each of its children, multiplied by the edge's ``qty``; what reaches
    a node from several sides in one step is added up before it goes on, so a step
    holds one row per ``by`` and node however many paths there are.

    Raises :class:`CycleError` when something is left after ``max_level`` steps.
    """
    keys = [*by, child]
    inner = edges.select(F.col(parent).alias(child)).dropDuplicates()
    steps = edges.select(F.col(parent).alias("_parent"), F.col(child).alias("_child"), F.col(qty).cast("double").alias("_qty"))
    frontier = _checkpoint(amounts)
    ends = frontier.join(inner, child, "left_anti")
    for _ in range(max_level):
        frontier = _checkpoint(
            frontier.join(steps, F.col(child) == F.col("_parent"))
            .select(*by, F.col("_child").alias(child), (F.col("amount") * F.col("_qty")).alias("amount"))
            .groupBy(*keys).agg(F.sum("amount").alias("amount"))
        )
        if frontier.isEmpty():
            return ends.groupBy(*keys).agg(F.sum("amount").alias("amount"))
        ends = ends.unionByName(frontier.join(inner, child, "left_anti"))
    raise CycleError(f"amounts are still moving after {max_level} levels; the edges contain a cycle")


def transitive_closure(
    edges: DataFrame, src: str, dst: str, depth_col: str = "depth"
) -> DataFrame:
    """All pairs (src, dst) joined by a chain of one or more edges, with the
    fewest edges on such a chain.

    Every step doubles the length of the chains.  A shortest chain of more than
    ``n`` edges starts with a shortest chain of exactly ``n``, so only those are
    extended, by every chain found so far.  The steps grow with the logarithm of
    the depth, cycles included (a node on a cycle is paired with itself).  A step
    writes only its new pairs; the result is the union of all steps.
    """
    pairs = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to"), F.lit(1).alias("_d"))
    reached = new = _checkpoint(pairs.where("_from IS NOT NULL AND _to IS NOT NULL").dropDuplicates())
    length = 1
    while True:
        longest = new.where(F.col("_d") == length).select("_from", F.col("_to").alias("_mid"))
        if longest.isEmpty():
            break
        further = reached.select(F.col("_from").alias("_mid"), "_to", (F.col("_d") + length).alias("_d"))
        extended = longest.join(further, "_mid").groupBy("_from", "_to").agg(F.min("_d").alias("_d"))
        new = _checkpoint(extended.join(reached, ["_from", "_to"], "left_anti"))
        reached = reached.unionByName(new)
        length *= 2
    return reached.select(
        F.col("_from").alias(src), F.col("_to").alias(dst), F.col("_d").cast("int").alias(depth_col)
    )
