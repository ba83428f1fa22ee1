"""Data-quality checks on the gold table.

Checks return report DataFrames; only ``GateResult.enforce`` raises. The gate
inspects the schema first (no scan), then answers the row count, the null
checks, the business rules and the tier counts with a single aggregate, so
gold is read once however many checks there are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerflow.functions.labels import HIGH_VALUE, LOW_VALUE, MEDIUM_VALUE, TIER_LABELS

# Gold contract: column, accepted Spark types, and how the type is named in
# reports. Extra columns, column order and nullability are not checked.
GOLD_CONTRACT = [
    ("customer_id", ("int", "bigint"), "int or bigint"),
    ("city", ("string",), "string"),
    ("total_orders", ("bigint",), "bigint"),
    ("total_spent", ("double",), "double"),
    ("avg_order_value", ("double",), "double"),
    ("days_since_last_order", ("int",), "int"),
    ("customer_segment", ("string",), "string"),
    ("city_rank", ("int",), "int"),
    ("overall_rank", ("int",), "int"),
]

# Columns that must hold no nulls.
CRITICAL_COLUMNS = ["customer_id", "city", "total_spent", "total_orders"]

# Business rules as (name, violation predicate). A null or NaN value is not a
# violation: only rows where the predicate is true count.
GOLD_RULES = [
    ("total_spent_positive", lambda: F.col("total_spent") <= 0),
    ("total_orders_positive", lambda: F.col("total_orders") <= 0),
    ("avg_order_value_positive", lambda: F.col("avg_order_value") <= 0),
    ("city_rank_min", lambda: F.col("city_rank") < 1),
    ("overall_rank_min", lambda: F.col("overall_rank") < 1),
    ("segment_valid", lambda: ~F.col("customer_segment").isin(*TIER_LABELS)),
]

STAGES = ("non_empty", "schema", "null_rates", "rules")

SCHEMA_REPORT = StructType(
    [
        StructField("position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("expected", StringType()),
        StructField("actual", StringType()),
        StructField("ok", BooleanType()),
    ]
)


def schema_findings(df: DataFrame, contract=GOLD_CONTRACT) -> list[tuple]:
    """(position, column, expected, actual, ok) per contract column; no scan."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for i, (name, accepted, expected) in enumerate(contract, start=1):
        typ = actual.get(name)
        out.append((i, name, expected, typ, typ in accepted))
    return out


def schema_report(spark: SparkSession, df: DataFrame, contract=GOLD_CONTRACT) -> DataFrame:
    return spark.createDataFrame(schema_findings(df, contract), SCHEMA_REPORT)


def schema_errors(df: DataFrame, contract=GOLD_CONTRACT) -> list[str]:
    errs = []
    for _, name, expected, typ, ok in schema_findings(df, contract):
        if typ is None:
            errs.append(f"gold lacks {name} ({expected})")
        elif not ok:
            errs.append(f"{name} is stored as {typ} where {expected} is required")
    return errs


def _null_aggs(cols) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(f"nulls__{c}") for c in cols]


def _rule_aggs(rules) -> list[Column]:
    return [F.count_if(pred()).alias(f"rule__{name}") for name, pred in rules]


def null_rates(df: DataFrame, cols=CRITICAL_COLUMNS, max_rate: float = 0.0) -> DataFrame:
    """Null count and rate per column, flagged when the rate exceeds ``max_rate``."""
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *_null_aggs(cols))
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"nulls__{c}").cast("bigint").alias("nulls"))
        for c in cols
    ]
    long = wide.select("__rows", F.inline(F.array(*rows)))
    rate = F.when(F.col("__rows") > 0, F.col("nulls") / F.col("__rows"))
    return long.select(
        "column_name",
        "nulls",
        rate.cast("double").alias("rate"),
        F.coalesce(rate > F.lit(max_rate), F.lit(False)).alias("failed"),
    )


def rule_violations(df: DataFrame, rules=GOLD_RULES) -> DataFrame:
    """Rows breaking each business rule, and whether the rule failed."""
    wide = df.agg(*_rule_aggs(rules))
    rows = [
        F.struct(F.lit(name).alias("rule"), F.col(f"rule__{name}").cast("bigint").alias("violations"))
        for name, _ in rules
    ]
    return wide.select(F.inline(F.array(*rows))).withColumn("failed", F.col("violations") > 0)


GATE_REPORT = StructType(
    [
        StructField("status", StringType()),
        StructField("failed_stage", StringType()),
        StructField("row_count", LongType()),
        StructField("high_value", LongType()),
        StructField("medium_value", LongType()),
        StructField("low_value", LongType()),
    ]
)


@dataclass
class GateResult:
    """Outcome of the quality gate: status, failing stage and its messages."""

    status: str
    failed_stage: str | None
    row_count: int
    tiers: dict[str, int] | None
    errors: list[str] = field(default_factory=list)

    @property
    def passed(self) -> bool:
        return self.status == "passed"

    def report(self, spark: SparkSession) -> DataFrame:
        t = self.tiers or {}
        row = (
            self.status,
            self.failed_stage,
            self.row_count,
            t.get(HIGH_VALUE) if self.passed else None,
            t.get(MEDIUM_VALUE) if self.passed else None,
            t.get(LOW_VALUE) if self.passed else None,
        )
        return spark.createDataFrame([row], GATE_REPORT)

    def enforce(self) -> "GateResult":
        """Raise ``ValueError`` with every message of the failing stage."""
        if not self.passed:
            raise ValueError(f"quality gate failed at {self.failed_stage}: " + "; ".join(self.errors))
        return self


def quality_gate(
    df: DataFrame, max_rate: float = 0.0, contract=GOLD_CONTRACT, rules=GOLD_RULES
) -> GateResult:
    """Run non_empty, schema, null_rates and rules in order; stop at the first failure.

    The schema is checked from metadata; the remaining checks and the tier
    counts come from one aggregate over ``df`` (only the row count when the
    schema is broken, since the other expressions would not resolve).
    """
    s_errors = schema_errors(df, contract)
    if s_errors:
        n = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        if n == 0:
            return GateResult("failed", "non_empty", 0, None, ["table is empty"])
        return GateResult("failed", "schema", n, None, s_errors)

    tier_aggs = [F.count_if(F.col("customer_segment") == F.lit(t)).alias(f"tier__{t}") for t in TIER_LABELS]
    stats = df.agg(
        F.count(F.lit(1)).alias("__rows"), *_null_aggs(CRITICAL_COLUMNS), *_rule_aggs(rules), *tier_aggs
    ).first()
    n = stats["__rows"]
    if n == 0:
        return GateResult("failed", "non_empty", 0, None, ["table is empty"])
    null_errs = []
    for c in CRITICAL_COLUMNS:
        k = stats[f"nulls__{c}"]
        if k / n > max_rate:
            null_errs.append(f"{k} of {n} rows lack {c}; the limit is {max_rate:g} of all")
    if null_errs:
        return GateResult("failed", "null_rates", n, None, null_errs)
    rule_errs = [
        f"{name}: {stats[f'rule__{name}']} violations"
        for name, _ in rules
        if stats[f"rule__{name}"] > 0
    ]
    if rule_errs:
        return GateResult("failed", "rules", n, None, rule_errs)
    tiers = {t: stats[f"tier__{t}"] for t in TIER_LABELS}
    return GateResult("passed", None, n, tiers)
