"""Calendar columns read from naive UTC wall time.

Nothing converts time zones: hours, dates and weekdays are those of the stored
``timestamp_ntz`` value, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first, as ``weekday`` numbers them (Monday = 0).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
             "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts="period_start") -> Column:
    """Hour of day, 0-23."""
    return F.hour(_col(ts))


def date_of(ts="period_start") -> Column:
    """Calendar date of the interval start."""
    return F.to_date(_col(ts))


def weekday_name(ts="period_start") -> Column:
    """English day name with a capital initial."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, F.weekday(_col(ts)) + 1)


def is_weekend(ts="period_start") -> Column:
    """Saturday and Sunday."""
    return F.weekday(_col(ts)) >= 5


def day_type(ts="period_start") -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'."""
    return F.when(is_weekend(ts), F.lit("Weekend")).otherwise(F.lit("Weekday"))
