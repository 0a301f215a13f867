"""Calendar features extracted from timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(column: str, prefix: str = "") -> dict[str, Column]:
    """Extract the hour, month, day of year and both weekday numberings from a timestamp, keyed by column name.

    ``weekday`` ranges from 0 (Monday) to 6 (Sunday), and ``day_of_week`` from 1 (Sunday) to 7 (Saturday).
    Results for a ``timestamp_ntz`` column are independent of the session time zone.
    """
    timestamp = F.col(column)
    return {
        f"{prefix}hour": F.hour(timestamp),
        f"{prefix}weekday": F.weekday(timestamp),
        f"{prefix}month": F.month(timestamp),
        f"{prefix}day_of_year": F.dayofyear(timestamp),
        f"{prefix}day_of_week": F.dayofweek(timestamp),
    }
