"""Report and audit jobs over stored gold, silver, bronze and segment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import reports as R
from ledgerflow.operators.ranking import value_rank
from ledgerflow.plans.bronze import read_bronze
from ledgerflow.plans.layers import read_gold, read_silver
from ledgerflow.sources.tables import SEGMENT_SCHEMA, conform, read_table

# The house account, the busiest customer, as the default profile to show.
DEFAULT_PROFILE_CUSTOMER = 100000042


def read_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "segment_snapshot"), SEGMENT_SCHEMA)


def top_customers_page(spark, tables_dir, city=None, limit=10, offset=0) -> DataFrame:
    """One page of published customers by spend, optionally within one city."""
    return R.top_customers_page(read_segments(spark, tables_dir), city, limit, offset)


def cluster_distribution(spark, tables_dir, cluster=None) -> DataFrame:
    """Rows per published segment label, optionally one label only."""
    return R.label_distribution(read_segments(spark, tables_dir), "customer_cluster", cluster)


def customer_profile(spark, tables_dir, customer_id=DEFAULT_PROFILE_CUSTOMER) -> DataFrame:
    """All published rows of one customer."""
    return R.customer_profile(read_segments(spark, tables_dir), customer_id)


def revenue_by_city(spark, tables_dir) -> DataFrame:
    """Total published spend per city."""
    return R.revenue_by_city(read_segments(spark, tables_dir))


def top_revenue_city(spark, tables_dir, n=1) -> DataFrame:
    """The city or cities with the highest published revenue."""
    return R.top_revenue_city(read_segments(spark, tables_dir), n)


def cluster_counts_by_city(spark, tables_dir, city=None, cluster=None) -> DataFrame:
    """Rows and distinct customers per (city, segment label)."""
    return R.counts_by_city(read_segments(spark, tables_dir), "customer_cluster", city, cluster)


def tier_counts_by_city(spark, tables_dir, city=None, tier=None) -> DataFrame:
    """Rows and distinct customers per (city, rule-based tier) in gold."""
    return R.counts_by_city(read_gold(spark, tables_dir), "customer_segment", city, tier)


def recency_distribution(spark, tables_dir, active_days=90) -> DataFrame:
    """Gold rows per activity status."""
    return R.recency_distribution(read_gold(spark, tables_dir), active_days)


def tier_distribution(spark, tables_dir) -> DataFrame:
    """Gold rows per rule-based value tier as stored."""
    return R.label_distribution(read_gold(spark, tables_dir), "customer_segment")


def cluster_profiles(spark, tables_dir) -> DataFrame:
    """Size and average features of each published segment."""
    return R.cluster_profiles(read_segments(spark, tables_dir))


def multi_city_customers(spark, tables_dir) -> DataFrame:
    """Customers whose gold rows carry more than one city text."""
    return R.multi_city_customers(read_gold(spark, tables_dir))


def silver_double_counts(spark, tables_dir) -> DataFrame:
    """Orders that silver holds in more than one version."""
    return R.silver_double_counts(read_silver(spark, tables_dir))


def gold_stale_rows(spark, tables_dir) -> DataFrame:
    """Gold rows whose customer and city no longer occur in silver."""
    return R.stale_gold_rows(read_gold(spark, tables_dir), read_silver(spark, tables_dir))


def stale_rank_audit(spark, tables_dir) -> DataFrame:
    """Gold rows whose stored ranks differ from ranks recomputed over gold."""
    gold = read_gold(spark, tables_dir)
    ranked = value_rank(gold, "total_spent", ["city"], out="new_city_rank")
    ranked = value_rank(ranked, "total_spent", [], out="new_overall_rank")
    differs = ~F.col("city_rank").eqNullSafe(F.col("new_city_rank")) | ~F.col("overall_rank").eqNullSafe(
        F.col("new_overall_rank")
    )
    return ranked.where(differs).select(
        "customer_id", "city", "total_spent", "city_rank", "overall_rank", "new_city_rank", "new_overall_rank"
    )


def duplicate_order_groups(spark, tables_dir) -> DataFrame:
    """Distinct orders sharing customer, date and amount."""
    return R.duplicate_order_groups(read_bronze(spark, tables_dir))


def cohort_retention(spark, tables_dir) -> DataFrame:
    """Per month of first order, how many customers order again in each later month.

    Orders are first reduced to one row per customer and month, so a customer
    with very many orders stays a small group.
    """
    orders = read_silver(spark, tables_dir).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    months = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    counts = (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", since.alias("months_since"), "customers", size.alias("cohort_size"))


def monthly_city_revenue(spark, tables_dir) -> DataFrame:
    """Orders, revenue and customers per month and city from silver."""
    return R.monthly_city_revenue(read_silver(spark, tables_dir))
