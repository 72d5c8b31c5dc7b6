"""Time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestamp_diff`` and ``timestamp_add`` with sub-day units route a
``timestamp_ntz`` through the session time zone, so on a daylight-saving day they can shift a
wall-clock time by an hour. Everything here uses only calendar fields (date, hour, minute),
``make_timestamp_ntz`` and interval addition, which Spark evaluates without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day_number(ts: Column) -> Column:
    return F.datediff(F.to_date(ts), _epoch()).cast("long")


def minute_index(ts) -> Column:
    """Whole minutes since 1970-01-01 00:00 of the minute holding ``ts``."""
    ts = _col(ts)
    return _day_number(ts) * 1440 + F.hour(ts).cast("long") * 60 + F.minute(ts).cast("long")


def hour_index(ts) -> Column:
    """Whole hours since 1970-01-01 00:00 of the hour holding ``ts``."""
    ts = _col(ts)
    return _day_number(ts) * 24 + F.hour(ts).cast("long")


def from_hour_index(idx) -> Column:
    """Inverse of :func:`hour_index`: the ``timestamp_ntz`` at the start of that hour."""
    idx = _col(idx)
    day = F.date_add(_epoch(), F.floor(idx / 24).cast("int"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.pmod(idx, F.lit(24)).cast("int"))


def minutes_between(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both are truncated to the minute first.

    10:00:59 to 10:01:00 gives 1; 10:00:00 to 10:00:59 gives 0; negative when ``end`` is earlier.
    """
    return minute_index(end) - minute_index(start)


def truncate_to_minute(ts) -> Column:
    ts = _col(ts)
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts), F.minute(ts))


def truncate_to_hour(ts) -> Column:
    ts = _col(ts)
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def nearest_hour(ts) -> Column:
    """Round to the nearest whole hour; exactly half past rounds up; NULL stays NULL."""
    return truncate_to_hour(_col(ts) + F.expr("INTERVAL 30 MINUTES"))


def add_one_month(ts) -> Column:
    """Same day and time of day one calendar month later, clamped to the month's last day."""
    ts = _col(ts)
    midnight = F.to_date(ts).cast("timestamp_ntz")
    return F.add_months(F.to_date(ts), 1).cast("timestamp_ntz") + (ts - midnight)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime`` or ``'YYYY-MM-DD HH:MM:SS'`` text, without any zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start, end) -> Column:
    """Elapsed seconds (with fraction) from ``start`` to ``end``, computed from calendar fields."""
    def secs(ts: Column) -> Column:
        return (
            _day_number(ts) * 86400
            + F.hour(ts).cast("long") * 3600
            + F.minute(ts).cast("long") * 60
            + F.date_part(F.lit("SECOND"), ts).cast("double")
        )

    return secs(_col(end)) - secs(_col(start))
