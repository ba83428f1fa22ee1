"""Typing of landed order rows and quarantine of unreadable ones.

``typed_orders`` keeps every feed row and turns date and amount text into a
date and a double, null when unreadable. ``reject_unparseable`` returns the
rows whose present text could not be read, with the reason, and
``accepted_orders`` the complement. Together the two are exactly the feed.
All three are narrow projections and filters: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import (
    amount_text_valid,
    date_text_valid,
    is_blank,
    parse_amount,
    parse_order_date,
)

TYPED_COLUMNS = ["id", "customer_id", "order_date", "amount", "city", "src_file", "landed_at"]


def typed_orders(feed: DataFrame) -> DataFrame:
    """One row per feed row with typed ``order_date`` and ``amount``."""
    return feed.select(
        "id",
        "customer_id",
        parse_order_date("order_date").alias("order_date"),
        parse_amount("amount").alias("amount"),
        "city",
        "src_file",
        "landed_at",
    )


def reject_reason(date_text: Column | str = "order_date", amount_text: Column | str = "amount") -> Column:
    """'order_date', 'amount', 'order_date,amount' or null for a readable row."""
    bad_date = ~date_text_valid(date_text)
    bad_amount = ~amount_text_valid(amount_text)
    return (
        F.when(bad_date & bad_amount, F.lit("order_date,amount"))
        .when(bad_date, F.lit("order_date"))
        .when(bad_amount, F.lit("amount"))
    )


def reject_unparseable(feed: DataFrame) -> DataFrame:
    """Feed rows with an unreadable date or amount, unchanged, plus ``reason``."""
    return feed.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def accepted_orders(feed: DataFrame) -> DataFrame:
    """Typed feed rows whose texts are all readable (or missing)."""
    ok = date_text_valid("order_date") & amount_text_valid("amount")
    return typed_orders(feed.where(ok))


def feed_null_profile(feed: DataFrame) -> DataFrame:
    """Null, blank and unreadable value counts per feed column, in one scan."""
    text_cols = ["city", "order_date", "amount"]
    parsed = {"order_date": date_text_valid, "amount": amount_text_valid}
    aggs = []
    for c in ["id", "customer_id", "city", "order_date", "amount"]:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        blank = F.count_if(is_blank(c)) if c in text_cols else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"{c}__blanks"))
        bad = F.count_if(~parsed[c](c)) if c in parsed else F.lit(0).cast("bigint")
        aggs.append(bad.alias(f"{c}__unparseable"))
    wide = feed.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
            F.col(f"{c}__blanks").cast("bigint").alias("blanks"),
            F.col(f"{c}__unparseable").cast("bigint").alias("unparseable"),
        )
        for c in ["id", "customer_id", "city", "order_date", "amount"]
    ]
    return wide.select(F.inline(F.array(*rows)))
