"""Quality jobs on the stored gold table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ledgerflow.operators import quality as Q
from ledgerflow.sources.tables import read_table

log = logging.getLogger(__name__)


def gold_schema_check(spark, tables_dir) -> DataFrame:
    """Each contract column present with the right type, missing or mistyped."""
    return Q.schema_report(spark, read_table(spark, tables_dir, "gold_snapshot"))


def gold_null_rates(spark, tables_dir, max_rate=0.0) -> DataFrame:
    """Null count and rate of the critical gold columns."""
    return Q.null_rates(read_table(spark, tables_dir, "gold_snapshot"), max_rate=max_rate)


def gold_rule_violations(spark, tables_dir) -> DataFrame:
    """Gold rows breaking each business rule."""
    return Q.rule_violations(read_table(spark, tables_dir, "gold_snapshot"))


def gold_quality_gate(spark, tables_dir, max_rate=0.0) -> DataFrame:
    """Status, failing stage, row count and tier counts of the gold gate.

    Every message of the failing stage is logged as an error. Jobs that must
    not go on with bad gold read it with ``checked_gold``.
    """
    gate = Q.quality_gate(read_table(spark, tables_dir, "gold_snapshot"), max_rate)
    for message in gate.errors:
        log.error("gold fails the stage %s: %s", gate.failed_stage, message)
    return gate.report(spark)


def checked_gold(spark, tables_dir, max_rate=0.0) -> DataFrame:
    """Stored gold; raises an error with all messages when the quality gate fails."""
    gold = read_table(spark, tables_dir, "gold_snapshot")
    Q.quality_gate(gold, max_rate).enforce()
    return gold
