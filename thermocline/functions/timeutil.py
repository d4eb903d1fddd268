"""Time bucketing that does not depend on the session time zone.

Timestamps are instants; days and hours are always UTC calendar units,
computed from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (truncated toward zero)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return (micros / F.lit(1_000_000)).cast("bigint")


def parse_utc_timestamp(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` or ``yyyy-MM-dd HH:mm:ss`` (UTC); anything else null."""
    utc = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"), text).when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.concat(text, F.lit("+00:00")))
    # The cast gives null for a text that names no real instant (2024-02-30).
    return utc.try_cast("timestamp")
