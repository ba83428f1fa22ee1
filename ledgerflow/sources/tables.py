"""Table access and the declared schemas of the order tables.

Tables live as Parquet under a folder, one ``<name>.parquet`` per table.
Readers select columns by name, so the parquet scan prunes what a job does
not use and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Landed feed rows, as read from the hourly files: text as written.
FEED_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("customer_id", LongType()),
        StructField("city", StringType()),
        StructField("order_date", StringType()),
        StructField("amount", StringType()),
        StructField("src_file", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

ORDER_COLUMNS = ["id", "customer_id", "order_date", "amount", "city"]

BRONZE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("customer_id", LongType()),
        StructField("order_date", DateType()),
        StructField("amount", DoubleType()),
        StructField("city", StringType()),
    ]
)

SILVER_SCHEMA = StructType(
    BRONZE_SCHEMA.fields
    + [StructField("order_month", IntegerType()), StructField("order_year", IntegerType())]
)

METRIC_COLUMNS = [
    "customer_id",
    "city",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "last_order_date",
]

GOLD_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("city", StringType()),
        StructField("total_orders", LongType()),
        StructField("total_spent", DoubleType()),
        StructField("avg_order_value", DoubleType()),
        StructField("last_order_date", DateType()),
        StructField("days_since_last_order", IntegerType()),
        StructField("customer_segment", StringType()),
        StructField("city_rank", IntegerType()),
        StructField("overall_rank", IntegerType()),
    ]
)
GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()

SEGMENT_SCHEMA = StructType(GOLD_SCHEMA.fields + [StructField("customer_cluster", StringType())])
SEGMENT_COLUMNS = SEGMENT_SCHEMA.fieldNames()

MODEL_RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("trained_at", TimestampType()),
        StructField("k", IntegerType()),
        StructField("seed", IntegerType()),
        StructField("starts", IntegerType()),
        StructField("features", ArrayType(StringType())),
        StructField("run_by", StringType()),
    ]
)
MODEL_SCALERS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("feature", StringType()),
        StructField("mean", DoubleType()),
        StructField("std", DoubleType()),
    ]
)
MODEL_CENTROIDS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("cluster", IntegerType()),
        StructField("center", ArrayType(DoubleType())),
    ]
)

MODEL_LABELS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("cluster", IntegerType()),
        StructField("label", StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` by name, cast to its types, in its order."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
