"""Draw the documents whose words resemble a target corpus most, without replacement.

Each document's weight adds up how much more frequent its words are in the
target than in the corpus. With Gumbel noise added, the highest scores are a
random draw in proportion to the weights. A distributed radix sort ranks them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import Steps

#: Letters and digits stay, A-Z in lower case, and so do all bytes beyond ASCII; the rest is blank.
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_PIECE = 1 << 20
#: Bits of a key that one pass of the sort looks at.
DIGIT = 12


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, in order, about ``_PIECE`` bytes at a time."""
    text, at = text.translate(_LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def feature_buckets(text: bytes | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words, and the number of words."""
    out, carry, total = [np.empty(0, np.int64)], [], 0
    for new in _words(text or b""):
        words, total = carry + new, total + len(new)
        for n in range(1, longest + 1):
            first = max(0, len(carry) - n + 1)  # earlier runs lie in the last piece
            runs = words[first:] if n == 1 else [b" ".join(words[i : i + n]) for i in range(first, len(words) - n + 1)]
            out.append(np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets)
        carry = words[max(0, len(words) - longest + 1) :]
    return np.concatenate(out), total


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(feature_buckets(text, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "features"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, features long")
    out = np.zeros(buckets, np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        out[bucket] = features
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target to that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus, target)])


def radix_ranked(rows: DataFrame, keys: list[str], steps: Steps) -> DataFrame:
    """Add ``rank``, from 1, of each row in ascending order of ``keys``, whole numbers from 0 up.

    Least significant digits first, every pass is a stable counting sort. Rows are
    counted per digit and block of neighbouring places. Running sums over all
    smaller digits, and over the same digit in earlier blocks, tell where each
    block's rows with a digit go. Blocks are as many as shuffle partitions, so no
    task gets more than its share, even if all rows have one digit.
    """
    spark = rows.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = steps.save("placed", rows.withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("block", F.shiftright("at", 33))
    total, *most = placed.agg(F.count(F.lit(1)), *[F.max(k) for k in keys]).first()
    size = max(1, -(-total // blocks))
    for key, largest in reversed(list(zip(keys, most))):
        for shift in range(0, (largest or 0).bit_length(), DIGIT):
            dealt = placed.withColumn("digit", F.shiftright(key, shift).bitwiseAND((1 << DIGIT) - 1))
            counts = dealt.groupBy("digit", "block").count()
            digits = counts.groupBy("digit").agg(F.sum("count").alias("all"))
            smaller = digits.select("digit", (F.sum("all").over(Window.orderBy("digit")) - F.col("all")).alias("smaller"))
            earlier = F.sum("count").over(Window.partitionBy("digit").orderBy("block")) - F.col("count")
            starts = counts.withColumn("earlier", earlier).join(F.broadcast(smaller), "digit")
            starts = starts.select("digit", "block", (F.col("smaller") + F.col("earlier")).alias("start"))
            inside = F.row_number().over(Window.partitionBy("digit", "block").orderBy("at")) - 1
            moved = dealt.withColumn("inside", inside).join(starts, ["digit", "block"])
            moved = moved.withColumn("at", F.col("start") + F.col("inside")).withColumn("block", F.floor(F.col("at") / size))
            placed = steps.save("placed", moved.select(placed.columns))
    return placed.withColumn("rank", F.col("at") + 1).drop("at", "block")


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``.

    Features are the runs of 1 to ``longest`` words, hashed into ``buckets``.
    ``target`` has the texts to resemble. Of the documents with at least ``least``
    words, ``percent`` percent are drawn: those with the highest scores, ties to
    the smaller doc_id. ``rank`` is null for all others.

    Null and blank texts have no features and weight 0. Rows without a doc_id
    share one random number and come last among equal scores. Repeated rows each
    take a rank. Other columns of ``docs`` play no part.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(rows, texts.to_pylist()):
            found, words = feature_buckets(text, longest, buckets)
            row[:] = words, len(found), gain[found].sum()
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=["n_words", "n_features", "weight"])

    steps = Steps(docs.sparkSession, "resampling")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = docs.select("doc_id", weighed(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")
    scored = steps.save("scored", scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))))

    enough = scored.where(F.col("n_words") >= least)
    high, low = F.shiftright("doc_id", 32), F.col("doc_id").bitwiseAND(0xFFFFFFFF)
    n, top, first = enough.agg(F.count(F.lit(1)), F.max("score"), F.min(high)).first()
    keys = {
        "below": F.lit(top or 0) - F.col("score"),
        "unnamed": F.col("doc_id").isNull().cast("long"),
        "high": F.coalesce(high - F.lit(first or 0), F.lit(0)),
        "low": F.coalesce(low, F.lit(0)),
    }
    ranked = radix_ranked(enough.withColumns(keys), list(keys), steps)
    drawn = F.when(F.col("rank") <= percent * n // 100, F.col("rank"))
    made = ["doc_id", "n_features", "weight", "score"]
    rest = scored.where(F.col("n_words") < least).select(*made, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*made, drawn.alias("rank")).union(rest)


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score of every document, and rank of the tenth drawn to resemble the benchmark."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return importance_ranks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
