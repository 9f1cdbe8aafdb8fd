"""Calendar parts of timestamps in UTC, whatever the session time zone.

Crash times are instants; days, months and hours are always taken in UTC so
results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(ts: str | Column) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp in UTC."""
    day = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(day), F.month(day))


def utc_year(ts: str | Column) -> Column:
    """Year of a timestamp in UTC."""
    return F.year(utc_date(ts))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")
