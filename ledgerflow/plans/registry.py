"""Every job by name, each a function of (spark, tables_dir) -> DataFrame.

Used by the command line entry point and the tests; jobs take further
keyword parameters with documented defaults.
"""

from __future__ import annotations

from ledgerflow.plans import bronze, layers, quality, reports, scheduled

JOBS = {
    "typed_orders": bronze.typed_orders_job,
    "reject_unparseable_orders": bronze.reject_unparseable_orders,
    "feed_null_profile": bronze.feed_null_profile,
    "ingest_bronze": bronze.ingest_bronze,
    "order_history": bronze.order_history,
    "bronze_upsert_null_safe": bronze.bronze_upsert_null_safe,
    "bronze_merge_counts": bronze.bronze_merge_counts,
    "ambiguous_bronze_updates": bronze.ambiguous_bronze_updates,
    "late_order_arrivals": bronze.late_order_arrivals,
    "silver_rebuild": layers.silver_rebuild,
    "refresh_silver": layers.refresh_silver,
    "gold_rebuild": layers.gold_rebuild,
    "refresh_gold": layers.refresh_gold,
    "hourly_gold_refresh": layers.hourly_gold_refresh,
    "layer_merge_counts": layers.layer_merge_counts,
    "top_customers_from_orders": layers.top_customers_from_orders,
    "gold_schema_check": quality.gold_schema_check,
    "gold_null_rates": quality.gold_null_rates,
    "gold_rule_violations": quality.gold_rule_violations,
    "gold_quality_gate": quality.gold_quality_gate,
    "top_customers_page": reports.top_customers_page,
    "cluster_distribution": reports.cluster_distribution,
    "customer_profile": reports.customer_profile,
    "revenue_by_city": reports.revenue_by_city,
    "top_revenue_city": reports.top_revenue_city,
    "cluster_counts_by_city": reports.cluster_counts_by_city,
    "tier_counts_by_city": reports.tier_counts_by_city,
    "recency_distribution": reports.recency_distribution,
    "tier_distribution": reports.tier_distribution,
    "cluster_profiles": reports.cluster_profiles,
    "multi_city_customers": reports.multi_city_customers,
    "silver_double_counts": reports.silver_double_counts,
    "gold_stale_rows": reports.gold_stale_rows,
    "stale_rank_audit": reports.stale_rank_audit,
    "duplicate_order_groups": reports.duplicate_order_groups,
    "monthly_city_revenue": reports.monthly_city_revenue,
    "cohort_retention": reports.cohort_retention,
    "scheduled_refresh": scheduled.scheduled_refresh,
}
