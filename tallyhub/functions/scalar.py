"""Column expressions shared by reports and load rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Date written for an empty date string: an empty value stored in a date
# column reads back as the first day of 1900.
BLANK_DATE = "1900-01-01"

# Accepted spellings of a typed-in date: (shape of the text, parse pattern).
DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "MM-dd-yyyy"),
]

# Punctuality labels.
LATE, EARLY, ON_TIME = "Late", "Early", "On Time"

# Flight direction labels.
DEPARTING, ARRIVING = "Departing", "Arriving"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: ColumnOrName) -> Column:
    """Round an amount to a whole number, halves away from zero, as a long.

    ``round`` on a decimal rounds half up in magnitude (2.5 -> 3, -2.5 -> -3);
    a bare cast would truncate instead.  Long, not int: yearly sums pass 2^31.
    """
    return F.round(_col(c), 0).cast("long")


def id_text(c: ColumnOrName) -> Column:
    """A numeric id as text without padding."""
    return F.rtrim(_col(c).cast("string"))


def weekday_number(c: ColumnOrName) -> Column:
    """Day of week with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(_col(c))


def week_number(c: ColumnOrName) -> Column:
    """Week of the year where week 1 holds 1 January and weeks start on Sunday.

    Differs from the ISO week (``weekofyear``) around the turn of the year.
    """
    d = F.to_date(_col(c))
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def parse_typed_date(c: ColumnOrName) -> Column:
    """Typed-in date text to a date.

    Accepts ``yyyy-MM-dd``, ``MM/dd/yyyy`` and ``MM-dd-yyyy`` with surrounding
    blanks ignored, only for real calendar dates.  The empty string gives
    1900-01-01, NULL gives NULL, anything else gives NULL.
    """
    text = F.trim(_col(c))
    parsed = F.coalesce(
        *[
            F.when(text.rlike(shape), F.try_to_date(text, pattern))
            for shape, pattern in DATE_FORMATS
        ]
    )
    return F.when(text == "", F.lit(BLANK_DATE).cast("date")).otherwise(parsed)


def typed_date_is_valid(c: ColumnOrName) -> Column:
    """False only for non-empty text that is not an accepted date."""
    raw = _col(c)
    return raw.isNull() | (F.trim(raw) == "") | parse_typed_date(raw).isNotNull()


def punctuality(actual: ColumnOrName, scheduled: ColumnOrName) -> Column:
    """'Late', 'Early' or 'On Time' from two times of day (seconds after midnight).

    Compared without dates or tolerance: a delay past midnight reads 'Early',
    and a missing actual time falls through to 'On Time'.
    """
    a, s = _col(actual), _col(scheduled)
    return F.when(a > s, F.lit(LATE)).when(a < s, F.lit(EARLY)).otherwise(F.lit(ON_TIME))


def loose_equals(c: ColumnOrName, value: str) -> Column:
    """Equality ignoring case and trailing blanks (for user-supplied parameters)."""
    return F.lower(F.rtrim(_col(c))) == F.lower(F.rtrim(F.lit(value)))


def flight_direction(origin: ColumnOrName, home: str) -> Column:
    """'Departing' when the origin is the home airport, otherwise 'Arriving'."""
    return F.when(loose_equals(origin, home), F.lit(DEPARTING)).otherwise(F.lit(ARRIVING))


def whole_number_text(c: ColumnOrName) -> Column:
    """Text holding a whole number (surrounding blanks allowed) as an int, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def splice(c: ColumnOrName, start, length, replacement) -> Column:
    """Text with ``length`` characters from position ``start`` (1 = first) replaced.

    The replacement may be longer or shorter.  NULL if any argument is NULL.
    """
    return F.overlay(_col(c), F.lit(replacement), F.lit(start), F.lit(length))


def mask_digits(c: ColumnOrName, shown: int = 4) -> Column:
    """A number's digits with all but the last ``shown`` replaced by ``*``."""
    digits = F.abs(_col(c)).cast("string")
    hidden = F.length(digits) - shown
    return F.when(hidden > 0, splice(digits, 1, hidden, F.repeat(F.lit("*"), hidden))).otherwise(digits)


def violations(*checks: tuple[str, Column]) -> Column:
    """Array of the names whose check is true, sorted by name.

    Each check is ``(name, failing_condition)``; a NULL condition passes.
    """
    ordered = sorted(checks, key=lambda item: item[0])
    return F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in ordered])
    ).cast("array<string>")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minutes from ``start`` to ``end`` with fractions, for wall-clock timestamps."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)").cast("double") / 60.0
