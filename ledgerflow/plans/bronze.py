"""Bronze jobs: fold landed order files into the typed bronze table.

Each job takes a folder of Parquet tables holding ``order_feed`` and
``bronze_snapshot`` and returns a DataFrame; jobs that commit tables write
them under the session's shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.labels import utc_date
from ledgerflow.operators.fold import (
    ORDER_KEYS,
    ORIGIN_INSERTED,
    ORIGIN_KEPT,
    ORIGIN_UPDATED,
    fold_files,
)
from ledgerflow.sources.feed import accepted_orders, reject_reason, reject_unparseable, typed_orders
from ledgerflow.sources.feed import feed_null_profile as profile_feed
from ledgerflow.sources.storage import LayerStore, run_dir
from ledgerflow.sources.tables import (
    BRONZE_SCHEMA,
    FEED_SCHEMA,
    ORDER_COLUMNS,
    conform,
    read_table,
    table_path,
)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed rows read with the declared feed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, "order_feed"))


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "bronze_snapshot"), BRONZE_SCHEMA)


@dataclass
class BronzeRun:
    """Outcome of one bronze fold: committed bronze, quarantine and counts."""

    bronze: DataFrame
    rejected: DataFrame
    fold_state: DataFrame
    events: DataFrame
    row_count: int | None = None
    origin_counts: dict[str, int] | None = None


def fold_into_bronze(
    feed: DataFrame,
    bronze: DataFrame,
    store: LayerStore | None = None,
    null_safe: bool = False,
) -> BronzeRun:
    """Quarantine unreadable feed rows and fold the rest into ``bronze``.

    With a ``store`` the quarantine and the new bronze are committed (and the
    bronze row count reported); without one the result stays lazy.
    """
    rejected = reject_unparseable(feed)
    fold = fold_files(bronze, accepted_orders(feed), null_safe=null_safe)
    state = fold.state
    if store is None:
        return BronzeRun(state.select(*ORDER_COLUMNS), rejected, state, fold.events)
    store.commit("quarantine", rejected)
    # Provenance counts are observed while bronze is written: no second pass.
    obs = Observation("bronze_origin")
    observed = state.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("origin") == F.lit(o)).alias(o) for o in (ORIGIN_INSERTED, ORIGIN_UPDATED, ORIGIN_KEPT)],
    )
    bronze_new = store.commit("bronze", observed.select(*ORDER_COLUMNS))
    counts = obs.get
    origin = {o: counts[o] for o in (ORIGIN_INSERTED, ORIGIN_UPDATED, ORIGIN_KEPT)}
    return BronzeRun(bronze_new, store.read("quarantine"), state, fold.events, counts["rows"], origin)


def ingest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold every landed file into bronze; returns the committed bronze table."""
    store = LayerStore(spark, run_dir(spark, "ingest_bronze"))
    run = fold_into_bronze(read_feed(spark, tables_dir), read_bronze(spark, tables_dir), store)
    return run.bronze


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version each bronze order has had, and when it was valid.

    Rows with a null ``valid_to`` are bronze after all files. Those valid at a
    time t are bronze after the files landed up to t.
    """
    fold = fold_files(read_bronze(spark, tables_dir), accepted_orders(read_feed(spark, tables_dir)))
    return fold.versions.select(*ORDER_COLUMNS, "src_file", "valid_from", "valid_to")


def bronze_upsert_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze fold where null ids match null ids and changes to or from null count."""
    run = fold_into_bronze(
        read_feed(spark, tables_dir), read_bronze(spark, tables_dir), None, null_safe=True
    )
    return run.bronze


def file_order(feed: DataFrame) -> DataFrame:
    """One row per landed file with ``seq``, its 1-based place in the fold order.

    The window runs over the distinct files only (one row per landed file),
    not over order rows.
    """
    files = feed.select(*ORDER_KEYS).distinct()
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in ORDER_KEYS])
    return files.withColumn("seq", F.row_number().over(w).cast("bigint"))


def bronze_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, rejected, inserted, replaced and unchanged rows."""
    feed = read_feed(spark, tables_dir)
    run = fold_into_bronze(feed, read_bronze(spark, tables_dir))
    per_file = feed.groupBy("src_file", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reject_reason().isNotNull()).alias("rejected"),
    )
    out = (
        file_order(feed)
        .join(per_file, ["src_file", "landed_at"], "inner")
        .join(run.events, "src_file", "left")
    )
    return out.select(
        "seq",
        "src_file",
        "landed_at",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("rejected").cast("bigint").alias("rejected"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "unchanged")],
    )


def ambiguous_bronze_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids a file carries in several distinct versions while the id already exists.

    Such ids are where the bronze fold can fail: two versions of one file may
    both replace the same state row.
    """
    feed = read_feed(spark, tables_dir)
    rows = accepted_orders(feed).where(F.col("id").isNotNull())
    versions = (
        rows.select(*ORDER_KEYS, *ORDER_COLUMNS)
        .distinct()
        .groupBy("src_file", "landed_at", "id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    first = rows.groupBy("id").agg(F.min(F.struct(*ORDER_KEYS)).alias("first_file"))
    in_bronze = read_bronze(spark, tables_dir).where(F.col("id").isNotNull()).select("id").distinct()
    cand = versions.where(F.col("versions") >= 2)
    out = (
        cand.join(first, "id", "inner")
        .join(in_bronze.withColumn("in_bronze", F.lit(True)), "id", "left")
        .where(
            F.col("in_bronze").isNotNull()
            | (F.struct(*[F.col(c) for c in ORDER_KEYS]) > F.col("first_file"))
        )
    )
    return out.select("src_file", "id", F.col("versions").cast("bigint"))


def typed_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with typed date and amount (unreadable values null)."""
    return typed_orders(read_feed(spark, tables_dir))


def reject_unparseable_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose date or amount text cannot be read, with the reason."""
    return reject_unparseable(read_feed(spark, tables_dir))


def feed_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and unreadable values of the landed feed, per column."""
    return profile_feed(read_feed(spark, tables_dir))


def late_order_arrivals(spark: SparkSession, tables_dir: str, late_days: int = 7) -> DataFrame:
    """Per landing day: new orders, how many arrived late, the worst lateness."""
    rows = typed_orders(read_feed(spark, tables_dir)).where(
        F.col("id").isNotNull() & F.col("order_date").isNotNull()
    )
    known = read_bronze(spark, tables_dir).where(F.col("id").isNotNull()).select("id")
    new = rows.join(known, "id", "left_anti")
    new = new.withColumn("land_date", utc_date(F.col("landed_at"))).withColumn(
        "lateness", F.datediff(F.col("land_date"), F.col("order_date"))
    )
    return new.groupBy("land_date").agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.count_if(F.col("lateness") > F.lit(late_days)).alias("late_rows"),
        F.max("lateness").cast("int").alias("max_lateness_days"),
        F.count_if(F.col("lateness") < 0).alias("future_rows"),
    )
