"""Calendar helpers that read timestamps in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_month_start(ts: Column) -> Column:
    """The instant at which the timestamp's calendar month begins, in UTC."""
    spark = SparkSession.getActiveSession()
    tz = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00"):
        return F.date_trunc("month", ts)
    wall = F.to_utc_timestamp(ts, tz)
    return F.from_utc_timestamp(F.date_trunc("month", wall), tz)


def utc_date(ts: Column) -> Column:
    """The timestamp's calendar day in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
