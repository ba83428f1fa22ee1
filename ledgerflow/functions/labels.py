"""Value tiers, recency and calendar helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three value labels, highest first. Rule-based tiers and k-means
# segments both use them.
HIGH_VALUE = "High Value"
MEDIUM_VALUE = "Medium Value"
LOW_VALUE = "Low Value"
TIER_LABELS = (HIGH_VALUE, MEDIUM_VALUE, LOW_VALUE)

# Default tier thresholds on total spend: above 1200 is high, above 600 medium.
HIGH_THRESHOLD = 1200
MEDIUM_THRESHOLD = 600


def value_tier(spent: Column, high=HIGH_THRESHOLD, medium=MEDIUM_THRESHOLD) -> Column:
    """High above ``high``, Medium above ``medium``, else Low (null spend is Low).

    Bounds are strict: a total equal to a threshold falls in the lower tier.
    ``spent`` may be a decimal, so thresholds are compared exactly.
    """
    return (
        F.when(spent > F.lit(high), F.lit(HIGH_VALUE))
        .when(spent > F.lit(medium), F.lit(MEDIUM_VALUE))
        .otherwise(F.lit(LOW_VALUE))
    )


def as_date_literal(as_of) -> Column:
    """A date literal from a ``date``, an ISO string or a Column; None is today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def recency_days(last_date: Column, as_of=None) -> Column:
    """Days from ``last_date`` to ``as_of``; negative for later dates."""
    return F.datediff(as_date_literal(as_of), last_date).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
