"""Scalar Column functions: time arithmetic that never depends on the session time zone, and keys."""

from radiuslens.functions.keys import NULL_KEY_PART, surrogate_key, timestamp_text
from radiuslens.functions.time import (
    add_one_month,
    from_hour_index,
    hour_index,
    minute_index,
    minutes_between,
    nearest_hour,
    ntz_literal,
    seconds_between,
    truncate_to_hour,
    truncate_to_minute,
)

__all__ = [
    "NULL_KEY_PART",
    "add_one_month",
    "from_hour_index",
    "hour_index",
    "minute_index",
    "minutes_between",
    "nearest_hour",
    "ntz_literal",
    "seconds_between",
    "surrogate_key",
    "timestamp_text",
    "truncate_to_hour",
    "truncate_to_minute",
]
