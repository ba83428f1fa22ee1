"""Cut a corpus into shards whose largest one is as small as possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of every shard after the first, for ordered group sizes.

    A binary search finds the smallest capacity at which filling shards
    greedily needs no more than ``shards``. Each cut then goes as near to an
    even share of what is left as that capacity allows.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    last = len(sizes)

    def fill(capacity: int) -> list[int]:
        """Latest end of each shard, filling from the front."""
        out, at = [], 0
        while at < last and len(out) <= shards:
            at = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
            out.append(at)
        return out

    low, high = int(max(sizes, default=0)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if len(fill(middle)) <= shards:
            high = middle
        else:
            low = middle + 1

    earliest = [last]  # of each cut from the back, so that the rest still fits
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - low, "left")))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        even = ends[at] + (ends[-1] - ends[at]) / left
        best = int(np.searchsorted(ends, even, "left"))
        if best > at and even - ends[best - 1] < ends[min(best, last)] - even:
            best -= 1
        latest = int(np.searchsorted(ends, ends[at] + low, "right")) - 1
        at = min(max(best, earliest[left - 1], at), latest)
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` to every document.

    The size is the text's UTF-8 length plus 16 bytes. The ordered atomic
    groups are the 65,536 ranges of the text's CRC-32: equal texts stay in one
    shard, and the driver sees at most one size per range. Null texts count as
    empty and stay together. ``slot`` numbers a shard's documents from 0,
    repeated rows included, in the order in which Spark reads them. Columns of
    ``docs`` with the new names are replaced.
    """
    made = ("size", "text_crc32", "shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    hashed = docs.drop(*made).withColumn("size", size).withColumn("text_crc32", F.crc32("text"))
    group = F.shiftright(F.coalesce("text_crc32", F.lit(0)), 16)
    rows = hashed.groupBy(group.alias("group")).agg(F.sum("size").alias("size")).collect()
    sizes = np.zeros(1 << 16, np.int64)
    for g, n in rows:
        sizes[g] = n
    shard = F.lit(0)
    for cut in minimax_cuts(sizes, shards):
        shard = shard + (group >= cut).cast("int")
    # Texts stay where they are: each task numbers its own rows, shard by shard.
    placed = stored(
        hashed.withColumn("shard", shard)
        .sortWithinPartitions("shard", "text_crc32", "doc_id")
        .withColumn("__at", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__at", 33)),
        "sharding",
    )
    runs = placed.groupBy("shard", "__part").agg(F.count(F.lit(1)).alias("rows"), F.min("__at").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "__part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("__start"))
    return (
        placed.join(starts, ["shard", "__part"])
        .withColumn("slot", F.col("__at") + F.col("__start"))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c not in made], *made)
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, with shards nearly equal in bytes."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    hashed = shard_documents(docs)
    return hashed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
