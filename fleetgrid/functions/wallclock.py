"""Arithmetic on times without a zone.

Spark's ``timestamp_diff``, ``date_trunc`` and ``date_format`` read such times in
the session's zone, where an hour can be missing or occur twice. These
expressions use the clock reading itself and give the same result everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the clock reading."""
    seconds = F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def millis_between(first: Column, last: Column) -> Column:
    """Whole milliseconds between two clock readings."""
    micros = wall_micros(last) - wall_micros(first)
    return ((micros - micros % 1000) / 1000).cast("long")


def to_second(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``"""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def hour_start(ts: Column) -> Column:
    """The clock hour that a time falls in."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.extract(F.lit("SECOND"), ts))
