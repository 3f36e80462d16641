"""SQL kept beside the reports as an independent statement of their results.

Each ``<name>.sql`` file next to a report's code restates, in portable SQL
over the tables registered under their own names, what that report returns.
Tests run it on a second engine and compare.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("tallyhub.plans", "tallyhub.rules")

# Streaming jobs whose final result equals a batch report's.
SAME_RESULT = {
    "stream_order_totals": "refresh_order_totals",
    "stream_checkin_limit_alerts": "bag_limit_check",
    "stream_lost_luggage": "lost_luggage",
    "stream_bag_event_dedupe": "dedupe_bag_events",
    "stream_airline_punctuality_counts": "airline_punctuality_summary",
    "stream_daily_product_qty": "daily_product_qty",
}


def result_sql(name: str) -> str | None:
    """The result SQL text for ``name``, or None when there is none."""
    name = SAME_RESULT.get(name, name)
    for package in _PACKAGES:
        path = resources.files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    return None


def result_sql_names() -> list[str]:
    """Names of all reports that have result SQL."""
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names + list(SAME_RESULT))
