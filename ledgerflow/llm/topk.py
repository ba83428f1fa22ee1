"""Exact top-k inner-product search by tiled matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

_TILE = "query_id long, vec_id long, score long, shard long"


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector): every component x becomes floor(scale * x), as long.

    Rows with a null id, a null vector, or a null, infinite or NaN component
    are left out. Of rows with the same id, the smallest vector counts.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good)
        .select("vec_id", whole.alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _blocks(vectors: DataFrame, components: int, name: str) -> DataFrame:
    """Pack vectors of one length into blocks of about ``components`` numbers."""
    total = vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    blocks = max(1, -(-total // components))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    return (
        vectors.groupBy(F.size("vector").alias("width"), block.alias(name))
        .agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias(f"{name}_rows"))
    )


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores per row, ties to the first column."""
    n = scores.shape[1]
    if k >= n:
        return np.broadcast_to(np.arange(n), scores.shape)
    if np.abs(scores).max() < (1 << 62) // n:
        ranked = scores * n + np.arange(n - 1, -1, -1)
        return np.argpartition(ranked, n - k, axis=1)[:, n - k :]
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer product a @ b.T; fails if a score cannot fit a long."""
    bound = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    bound *= max(1, a.shape[1])
    if bound < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if bound < 2**62:
        return a @ b.T
    raise OverflowError("inner products of these vectors can exceed 64 bits")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 1 << 16, shard: int = 1 << 19) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product per query.

    Both inputs have (vec_id, vector), ids unique. Returns (query_id, rank from
    1, vec_id, score); ties go to the smaller id. A query is not its own
    candidate, and vectors are compared only with vectors of the same length.
    Each tile multiplies one block of queries by one shard of vectors, of about
    ``block`` and ``shard`` numbers, and keeps ``k`` rows per query. These lists are merged 16 at a time, so no task ever
    holds all the lists of a large table.
    """

    def multiply(tiles: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in tiles:
            for tile in frame.itertuples(index=False):
                q = np.array([r["vec_id"] for r in tile.block_rows])
                c = np.array([r["vec_id"] for r in tile.shard_rows])
                a = np.array([r["vector"] for r in tile.block_rows], np.int64).reshape(len(q), tile.width)
                b = np.array([r["vector"] for r in tile.shard_rows], np.int64).reshape(len(c), tile.width)
                scores = _product(a, b)
                keep = _best(scores, min(len(c), k + 1))
                rows = np.repeat(np.arange(len(q)), keep.shape[1])
                cols = keep.ravel()
                other = q[rows] != c[cols]
                rows, cols = rows[other], cols[other]
                yield pd.DataFrame(
                    {"query_id": q[rows], "vec_id": c[cols], "score": scores[rows, cols], "shard": tile.shard}
                )

    spark = vectors.sparkSession
    blocks = stored(_blocks(queries, block, "block"), "topk")
    shards = stored(_blocks(vectors, shard, "shard"), "topk")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = blocks.select("width", "block").join(shards.select("width", "shard"), "width")
    tiles = keys.repartition(parts, "block", "shard").join(blocks, ["width", "block"]).join(shards, ["width", "shard"])
    lists = tiles.mapInPandas(multiply, _TILE)
    count = shards.agg(F.max("shard")).first()[0] or 0
    while True:
        count //= 16
        lists = lists.withColumn("shard", F.floor(F.col("shard") / 16))
        best = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if not count:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20."""
    vectors = stored(quantised(spark.read.parquet(f"{tables}/embeddings.parquet")), "topk")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
