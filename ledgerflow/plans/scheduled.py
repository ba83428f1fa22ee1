"""The scheduled job: ingest, transform, validate, then segment if the gate passes.

Tasks run in order and each only after the previous one succeeded. The
values each task reports are returned as (task, name, value) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.functions.labels import TIER_LABELS
from ledgerflow.operators.quality import quality_gate
from ledgerflow.plans.layers import DEFAULT_AS_OF, run_hourly
from ledgerflow.plans.segmentation import segment
from ledgerflow.sources.storage import LayerStore, run_dir

REPORT = StructType(
    [StructField("task", StringType()), StructField("name", StringType()), StructField("value", StringType())]
)


def run_scheduled(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = 3, seed: int = 42, starts: int = 10):
    """Run the four tasks; returns (reported values, hourly run, segments or None)."""
    store = LayerStore(spark, run_dir(spark, "scheduled_refresh"))
    hourly = run_hourly(spark, tables_dir, as_of, store=store)
    values = [
        ("ingest", "bronze_row_count", str(hourly.bronze_row_count)),
        ("transform", "gold_row_count", str(hourly.gold_row_count)),
    ]
    gate = quality_gate(hourly.gold)
    segments = None
    if gate.passed:
        values.append(("validate", "status", "passed"))
        values.append(("validate", "gold_row_count", str(gate.row_count)))
        dist = ";".join(f"{t}={gate.tiers[t]}" for t in TIER_LABELS)
        values.append(("validate", "segment_dist", dist))
        segments = segment(spark, hourly.gold, store, k, seed, starts).segments
        values.append(("segment", "written", "true"))
    else:
        values.append(("validate", "status", "failed"))
        values.append(("validate", "failed_stage", gate.failed_stage))
        values.append(("segment", "written", "false"))
    return values, hourly, segments


def scheduled_refresh(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The values each task of one scheduled run reports."""
    values, _, _ = run_scheduled(spark, tables_dir, as_of)
    return spark.createDataFrame(values, REPORT)
