"""UTC date and timestamp expressions that are independent of the session and system time zones."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight_sql(day: date) -> str:
    """Return a SQL timestamp literal for the start of ``day`` in UTC."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"


def date_array_sql(days: Iterable[date]) -> str:
    """Return a SQL array literal of ``days``, deduplicated and sorted."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
    return f"CAST(array({literals}) AS array<date>)"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ISO 8601 in UTC with second precision, e.g. ``2025-03-03T06:00:07Z``."""
    timestamp_ntz = F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_seconds({timestamp}) * INTERVAL 1 SECOND"
    )
    return F.date_format(timestamp_ntz, "yyyy-MM-dd'T'HH:mm:ss'Z'")
