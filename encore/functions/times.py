"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction, or 'T' in place of the space.
_PLAY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def utc_timestamp_from_text(value: Column) -> Column:
    """Read play-time text as a UTC instant; null when it has another shape or is invalid.

    A 'Z' suffix makes the cast read the text as UTC whatever the session time zone.
    """
    return F.when(value.rlike(_PLAY_TIME), F.concat(value, F.lit("Z")).try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")))
