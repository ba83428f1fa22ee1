"""Report queries over the gold and published segment tables.

All are filters and hash aggregations with map-side combine; the pages and
top lists are top-k reads (``TakeOrderedAndProject``), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import money

MAX_PAGE = 100


def _optional_eq(df: DataFrame, column: str, value) -> DataFrame:
    """Exact-match filter; None or '' means no filter."""
    if value is None or value == "":
        return df
    return df.where(F.col(column) == F.lit(value))


def _numbered(df: DataFrame, order: list[Column], start: int, count: int) -> DataFrame:
    """Rows at places start+1 .. start+count of ``order``, with ``position``."""
    top = df.orderBy(*order).limit(start + count)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col("position") > F.lit(start))


def top_customers_page(segments: DataFrame, city=None, limit: int = 10, offset: int = 0) -> DataFrame:
    """One page of rows by spend (desc, nulls last), then customer_id, then city."""
    if not isinstance(limit, int) or not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE}, got {limit!r}")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError(f"offset must be 0 or more, got {offset!r}")
    rows = _optional_eq(segments, "city", city).select("customer_id", "city", "total_spent")
    order = [
        F.col("total_spent").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
    ]
    return _numbered(rows, order, offset, limit).select("position", "customer_id", "city", "total_spent")


def label_distribution(df: DataFrame, column: str, value=None) -> DataFrame:
    """Rows per value of ``column`` (null is one group), optionally one value."""
    return _optional_eq(df, column, value).groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def customer_profile(segments: DataFrame, customer_id) -> DataFrame:
    """Every published row of one customer; empty when not found."""
    return segments.where(F.col("customer_id") == F.lit(customer_id))


def revenue_by_city(segments: DataFrame) -> DataFrame:
    """Exact sum of total spend per city (null is one city)."""
    return segments.groupBy("city").agg(F.sum(money("total_spent")).cast("double").alias("revenue"))


def top_revenue_city(segments: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` cities with the highest revenue; ties to the smaller city text."""
    order = [F.col("revenue").desc_nulls_last(), F.col("city").asc_nulls_last()]
    return _numbered(revenue_by_city(segments), order, 0, n).select("position", "city", "revenue")


def counts_by_city(df: DataFrame, label: str, city=None, value=None) -> DataFrame:
    """Rows and distinct customers per (city, ``label``), with optional filters."""
    rows = _optional_eq(_optional_eq(df, "city", city), label, value)
    return rows.groupBy("city", label).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers")
    )


def recency_distribution(gold: DataFrame, active_days: int = 90) -> DataFrame:
    """Gold rows per status: Active within ``active_days``, else Warm."""
    d = F.col("days_since_last_order")
    status = F.when(d <= F.lit(active_days), F.lit("Active")).when(d > F.lit(active_days), F.lit("Warm"))
    return gold.select(status.alias("status")).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


FEATURES = ["total_orders", "total_spent", "avg_order_value", "days_since_last_order"]


def cluster_profiles(segments: DataFrame) -> DataFrame:
    """Size and mean features of each published segment label."""
    return segments.groupBy("customer_cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in FEATURES],
    )


def multi_city_customers(gold: DataFrame) -> DataFrame:
    """Customers whose gold rows carry two or more distinct city texts."""
    rows = gold.where(F.col("customer_id").isNotNull() & F.col("city").isNotNull())
    per = rows.groupBy("customer_id").agg(F.array_sort(F.collect_set("city")).alias("city_list"))
    return per.select(
        "customer_id", F.size("city_list").cast("bigint").alias("cities"), "city_list"
    ).where(F.col("cities") >= 2)


def silver_double_counts(silver: DataFrame) -> DataFrame:
    """Order ids that silver holds in more than one (date, amount) version."""
    per = silver.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count_distinct(F.struct("order_date", "amount")).alias("versions"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.col("versions") > 1)


def stale_gold_rows(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Gold rows whose (customer_id, city) occurs in no silver row (null-safe)."""
    keys = silver.select("customer_id", "city").distinct()
    cond = F.col("g.customer_id").eqNullSafe(F.col("k.customer_id")) & F.col("g.city").eqNullSafe(
        F.col("k.city")
    )
    return gold.alias("g").join(keys.alias("k"), cond, "left_anti")


def duplicate_order_groups(bronze: DataFrame) -> DataFrame:
    """(customer, date, amount) values shared by two or more distinct ids."""
    per = bronze.where(F.col("id").isNotNull()).groupBy("customer_id", "order_date", "amount").agg(
        F.array_sort(F.collect_set("id")).alias("ids"), F.max("id").alias("kept_id")
    )
    return per.where(F.size("ids") >= 2).select("customer_id", "order_date", "amount", "ids", "kept_id")


def monthly_city_revenue(silver: DataFrame) -> DataFrame:
    """Orders, exact revenue and distinct customers per (year, month, city)."""
    return silver.groupBy("order_year", "order_month", "city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(money("amount")).cast("double").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
