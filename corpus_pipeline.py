"""Clean, deduplicate, decontaminate, mix and shard a corpus, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import contaminated
from ledgerflow.llm.mixing import mix, rotating_weights
from ledgerflow.llm.ngram_join import near_duplicates
from ledgerflow.llm.quality import score_quality
from ledgerflow.llm.sharding import shard_documents
from ledgerflow.llm.tables import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier scores at least 0.7."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_quality(docs, labels.where("quality = 1")).where("score >= 0.7").drop("score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows that repeat that id and text, one stays.
    """
    groups = near_duplicates(docs)
    first = groups.where("doc_id <=> component_id").select(F.col("row_key").alias("__first")).distinct()
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    kept = keyed.join(first, F.col("__row") == F.col("__first"))
    return kept.dropDuplicates(["__row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no benchmark item, not even with other numbers or names."""
    leaks = contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    leaks = stored(leaks.select("doc_id", "text_key").distinct(), "decontamination").alias("l")
    same = F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.xxhash64("d.text") == F.col("l.text_key"))
    return docs.alias("d").join(leaks, same, "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document as often as its source's weight asks for."""
    return mix(docs, rotating_weights(docs))


def cut_into_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their shard and slot."""
    return shard_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one leaves."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus_{name}")
    return docs
