"""Quality gate stages on built gold tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.quality import quality_gate, rule_violations
from ledgerflow.plans.quality import checked_gold, gold_quality_gate
from ledgerflow.sources.tables import GOLD_SCHEMA

ROW = (1, "A", 2, 10.0, 5.0, dt.date(2026, 1, 1), 3, "High Value", 1, 1)


def gold(spark, rows):
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def test_stages_in_order(spark):
    assert quality_gate(gold(spark, [])).failed_stage == "non_empty"
    assert quality_gate(gold(spark, [ROW]).drop("city_rank")).failed_stage == "schema"
    assert quality_gate(gold(spark, [ROW]).withColumn("city_rank", F.col("city_rank").cast("bigint"))).failed_stage == "schema"
    assert quality_gate(gold(spark, [ROW, (2, None) + ROW[2:]])).failed_stage == "null_rates"
    assert quality_gate(gold(spark, [ROW, ROW[:3] + (0.0,) + ROW[4:]])).failed_stage == "rules"
    ok = quality_gate(gold(spark, [ROW, ROW[:4] + (None,) + ROW[5:], ROW[:3] + (float("nan"),) + ROW[4:]]))
    assert ok.passed and ok.row_count == 3 and ok.tiers["High Value"] == 3
    with pytest.raises(ValueError, match="rules"):
        quality_gate(gold(spark, [ROW[:7] + ("Gold",) + ROW[8:]])).enforce()


def test_rule_violations_counts(spark):
    rows = [ROW, ROW[:8] + (0, 0), ROW[:7] + ("high value",) + ROW[8:]]
    got = {r.rule: r.violations for r in rule_violations(gold(spark, rows)).collect()}
    assert got["city_rank_min"] == 1 and got["overall_rank_min"] == 1 and got["segment_valid"] == 1


def test_failed_gate_reports_every_message(spark, tmp_path, caplog):
    rows = [ROW[:8] + (0, 0)]
    gold(spark, rows).write.parquet(str(tmp_path / "gold_snapshot.parquet"))
    assert gold_quality_gate(spark, str(tmp_path)).first().failed_stage == "rules"
    assert [r.getMessage().split(": ")[1] for r in caplog.records] == ["city_rank_min", "overall_rank_min"]
    with pytest.raises(ValueError, match="city_rank_min.*overall_rank_min"):
        checked_gold(spark, str(tmp_path))
