"""Guards that refuse a kind of change (insert or delete) to a protected table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, DELETE = "I", "D"


class ChangeRefused(RuntimeError):
    """A change set held a refused change and was rejected whole."""


def guard_changes(changes: DataFrame, refused_op: str, op_col: str = "op") -> DataFrame:
    """Flag each change: ``rejected`` is true when its ``op`` is ``refused_op``."""
    return changes.withColumn(
        "rejected", F.coalesce(F.col(op_col) == F.lit(refused_op), F.lit(False))
    )


def apply_guard(
    changes: DataFrame,
    refused_op: str,
    target: str | None = None,
    on_error: str = "flag",
    op_col: str = "op",
) -> DataFrame:
    """Guard a change set, optionally writing the allowed changes to ``target``.

    ``on_error='fail'`` refuses the whole set when any change is refused: it
    raises :class:`ChangeRefused` and writes nothing.  ``'flag'`` writes the
    allowed changes and returns every change with its flag.
    """
    if on_error not in ("flag", "fail"):
        raise ValueError(f"on_error must be 'flag' or 'fail', not {on_error!r}")
    flagged = guard_changes(changes, refused_op, op_col)
    if on_error == "fail" and not flagged.where(F.col("rejected")).isEmpty():
        raise ChangeRefused(f"change set holds refused '{refused_op}' changes")
    if target is not None:
        flagged.where(~F.col("rejected")).drop("rejected").write.mode("append").parquet(target)
    return flagged


def snapshot_changes(old: DataFrame, new: DataFrame, op_col: str = "op") -> DataFrame:
    """The change set between two snapshots of a table: rows only in ``new``
    are inserts (``I``), rows only in ``old`` are deletes (``D``).

    Rows compare on every column with NULL equal to NULL; a repeated row
    counts as often as it is repeated (bag difference).
    """
    inserts = new.exceptAll(old).withColumn(op_col, F.lit(INSERT))
    deletes = old.exceptAll(new).withColumn(op_col, F.lit(DELETE))
    return inserts.unionByName(deletes)


def unclaimed_changes(events: DataFrame) -> DataFrame:
    """Change set against the unclaimed-bag table: every unclaimed record."""
    return events.where(F.col("stage") == "unclaimed").select("luggage_id", "op", "event_time")


def guard_unclaimed_deletes(events: DataFrame, on_error: str = "flag") -> DataFrame:
    """Every unclaimed-bag change with ``rejected`` true for delete requests."""
    return apply_guard(unclaimed_changes(events), DELETE, on_error=on_error)


def guard_unclaimed_inserts(events: DataFrame, on_error: str = "flag") -> DataFrame:
    """Every unclaimed-bag change with ``rejected`` true for inserts."""
    return apply_guard(unclaimed_changes(events), INSERT, on_error=on_error)
