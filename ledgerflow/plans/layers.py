"""Silver and gold jobs and the hourly run that chains bronze, silver and gold.

Every layer is committed before the next one reads it, so a failed step
leaves the later layers unwritten and the run can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.labels import HIGH_THRESHOLD, MEDIUM_THRESHOLD
from ledgerflow.operators.fold import ORIGIN_INSERTED, ORIGIN_KEPT, ORIGIN_UPDATED
from ledgerflow.operators.layers import (
    DEDUP_KEYS,
    GOLD_KEYS,
    gold_from_silver,
    silver_from_bronze,
)
from ledgerflow.operators.merge import (
    insert_only_counts,
    unmatched,
    upsert_counts,
    upsert_merge,
)
from ledgerflow.plans.bronze import fold_into_bronze, read_bronze, read_feed
from ledgerflow.sources.storage import LayerStore, run_dir
from ledgerflow.sources.tables import (
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    conform,
    read_table,
)

DEFAULT_AS_OF = "2027-01-01"


def read_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "silver_snapshot"), SILVER_SCHEMA)


def read_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "gold_snapshot"), GOLD_SCHEMA)


def refresh_silver_state(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """New silver: stored silver plus deduplicated bronze orders not yet in it.

    Copies of an order share the keys, so those that silver holds are left out
    before the rest is deduplicated.
    """
    return silver.unionByName(silver_from_bronze(unmatched(silver, bronze, DEDUP_KEYS)).select(*silver.columns))


def refresh_gold_state(silver: DataFrame, gold: DataFrame, as_of, high, medium, carried=()) -> DataFrame:
    """New gold: metrics recomputed from silver, upserted on (customer, city).

    ``carried`` names extra columns of ``gold`` that stay with their row.
    """
    fresh = gold_from_silver(silver, as_of, high, medium)
    return upsert_merge(gold, fresh, GOLD_KEYS, carried=carried)


def silver_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from bronze alone: one row per (customer, date, amount)."""
    return silver_from_bronze(read_bronze(spark, tables_dir))


def refresh_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert deduplicated bronze orders missing from silver; returns committed silver."""
    store = LayerStore(spark, run_dir(spark, "refresh_silver"))
    new = refresh_silver_state(read_bronze(spark, tables_dir), read_silver(spark, tables_dir))
    return store.commit("silver", new)


def gold_rebuild(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    high=HIGH_THRESHOLD,
    medium=MEDIUM_THRESHOLD,
) -> DataFrame:
    """Gold recomputed from stored silver without any stored gold."""
    return gold_from_silver(read_silver(spark, tables_dir), as_of, high, medium)


def refresh_gold(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    high=HIGH_THRESHOLD,
    medium=MEDIUM_THRESHOLD,
) -> DataFrame:
    """Recompute gold from stored silver and upsert into stored gold (committed)."""
    store = LayerStore(spark, run_dir(spark, "refresh_gold"))
    new = refresh_gold_state(
        read_silver(spark, tables_dir), read_gold(spark, tables_dir), as_of, high, medium
    )
    return store.commit("gold", new.select(*GOLD_COLUMNS))


@dataclass
class HourlyRun:
    """Committed layers of one hourly run and the counts each step reports."""

    store: LayerStore
    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame
    bronze_row_count: int
    gold_row_count: int
    bronze_target: DataFrame
    silver_target: DataFrame
    gold_target: DataFrame
    bronze_origin: dict[str, int]


def refresh_layers(
    feed: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    store: LayerStore,
    as_of=DEFAULT_AS_OF,
    high=HIGH_THRESHOLD,
    medium=MEDIUM_THRESHOLD,
) -> HourlyRun:
    """Fold landed rows into bronze, then refresh silver, then gold.

    Each layer is written and read back before the next step uses it.
    """
    b = fold_into_bronze(feed, bronze, store)
    new_silver = store.commit("silver", refresh_silver_state(b.bronze, silver))
    new_gold = store.commit(
        "gold", refresh_gold_state(new_silver, gold, as_of, high, medium).select(*GOLD_COLUMNS)
    )
    return HourlyRun(
        store,
        b.bronze,
        new_silver,
        new_gold,
        b.row_count,
        new_gold.count(),
        bronze,
        silver,
        gold,
        b.origin_counts,
    )


def run_hourly(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    high=HIGH_THRESHOLD,
    medium=MEDIUM_THRESHOLD,
    store: LayerStore | None = None,
) -> HourlyRun:
    """One hourly run over the landed files and stored layers of a folder."""
    store = store or LayerStore(spark, run_dir(spark, "hourly_gold_refresh"))
    targets = read_bronze(spark, tables_dir), read_silver(spark, tables_dir), read_gold(spark, tables_dir)
    return refresh_layers(read_feed(spark, tables_dir), *targets, store, as_of, high, medium)


def hourly_gold_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One scheduled run over stored state; returns the new gold table."""
    return run_hourly(spark, tables_dir, as_of).gold


def layer_merge_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows inserted, replaced and kept in each layer by one hourly run."""
    run = run_hourly(spark, tables_dir, as_of)
    o = run.bronze_origin
    bronze = spark.createDataFrame(
        [("bronze", o[ORIGIN_INSERTED], o[ORIGIN_UPDATED], o[ORIGIN_KEPT], run.bronze_row_count)],
        "layer string, inserted bigint, updated bigint, kept bigint, rows bigint",
    )
    # The run has refreshed both layers. Their counts need only its result and the keys of the fresh rows.
    silver = insert_only_counts(run.silver_target, run.silver).select(F.lit("silver").alias("layer"), "*")
    fresh = run.silver.select(*GOLD_KEYS).distinct()
    gold = upsert_counts(run.gold_target, fresh, GOLD_KEYS).select(F.lit("gold").alias("layer"), "*")
    out = bronze.unionByName(silver).unionByName(gold)
    return out.select("layer", *[F.col(c).cast("bigint").alias(c) for c in ("inserted", "updated", "kept", "rows")])


def top_customers_from_orders(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    n: int = 10,
    high=HIGH_THRESHOLD,
    medium=MEDIUM_THRESHOLD,
) -> DataFrame:
    """The ``n`` top customers by spend with tier and ranks, from bronze alone.

    Bronze is deduplicated as silver would be, aggregated into gold rows and
    ranked; the top ``n`` are taken with a top-k (no global sort).
    """
    gold = gold_from_silver(silver_from_bronze(read_bronze(spark, tables_dir)), as_of, high, medium)
    order = [
        F.col("overall_rank").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
    ]
    top = gold.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *GOLD_COLUMNS
    )
