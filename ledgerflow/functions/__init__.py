"""Column expressions shared by the operators (all Spark built-ins)."""

from ledgerflow.functions.parsing import (
    amount_text_valid,
    date_text_valid,
    is_blank,
    parse_amount,
    parse_order_date,
    strip_ws,
)
from ledgerflow.functions.labels import (
    HIGH_VALUE,
    LOW_VALUE,
    MEDIUM_VALUE,
    TIER_LABELS,
    recency_days,
    utc_date,
    value_tier,
)

__all__ = [
    "amount_text_valid",
    "date_text_valid",
    "is_blank",
    "parse_amount",
    "parse_order_date",
    "strip_ws",
    "HIGH_VALUE",
    "MEDIUM_VALUE",
    "LOW_VALUE",
    "TIER_LABELS",
    "recency_days",
    "utc_date",
    "value_tier",
]
