"""Calendar expressions over epoch seconds, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(epoch_seconds="created_utc") -> Column:
    """UTC calendar date of an epoch-seconds column (independent of the
    session time zone)."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))


def month_of(epoch_seconds="created_utc") -> Column:
    """UTC month of an epoch-seconds column as ``yyyy_MM``."""
    d = day_of(epoch_seconds)
    return F.format_string("%04d_%02d", F.year(d), F.month(d))


def month_start_seconds(shard="shard") -> Column:
    """Epoch seconds of the first instant of a ``yyyy_MM`` month (UTC)."""
    c = F.col(shard) if isinstance(shard, str) else shard
    first = F.make_date(F.substring(c, 1, 4).cast("int"), F.substring(c, 6, 2).cast("int"), F.lit(1))
    return F.unix_date(first).cast("long") * F.lit(86400)
