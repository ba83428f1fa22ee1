"""Delete runs of lines that an earlier document, or part of it, already has."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import given, stored, word_count


def _windows(lines: Column, run: int, long: int) -> Column:
    """Windows of ``run`` lines, and shorter ones of at least ``long`` words.

    Each has its start, its number of lines, its smallest line hash and its hash.
    """

    def windows(known: Column) -> Column:
        def every(size: int) -> Column:
            def window(at: Column) -> Column:
                part = F.slice(known.hash, at + 1, F.lit(size))
                return F.struct(at.alias("start"), F.lit(size).alias("size"), F.array_min(part).alias("mark"), F.xxhash64(part).alias("run"))

            def enough(at: Column) -> Column:
                return F.aggregate(F.slice(known.words, at + 1, F.lit(size)), F.lit(0).cast("long"), lambda x, y: x + y) >= long

            last = F.size(known.hash) - size
            starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
            return F.transform(starts if size == run else F.filter(starts, enough), window)

        return F.concat(*[every(size) for size in range(1, run + 1)])

    hashes, words = F.transform(lines, lambda x: F.xxhash64(x)), F.transform(lines, word_count)
    return given(F.struct(hashes.alias("hash"), words.alias("words")), windows)


def _remaining(text: Column, repeated: Column) -> Column:
    """The text without the lines at these places, blank lines not counted."""

    @F.pandas_udf("text string, lines_removed int")
    def remaining(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for text, at in zip(texts, places):
            if at is None:
                out.append((text, 0))
                continue
            lines = text.split("\n")
            filled = np.flatnonzero([bool(x.strip(" ")) for x in lines])
            gone = set(filled[np.asarray(at)].tolist())
            out.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
        return pd.DataFrame(out, columns=["text", "lines_removed"])

    return remaining(text, repeated)


def drop_repeated_runs(docs: DataFrame, run: int = 3, long: int = 50) -> DataFrame:
    """Delete every run of at least ``run`` lines, or ``long`` words, that occurs earlier.

    Earlier means a smaller doc_id (null first), or further up in the same
    text. Every window of lines is hashed and compared with its first occurrence,
    so overlapping windows cover a repeated run as far as it goes. Windows whose
    smallest line hash occurs nowhere else are left out before that.
    Lines are compared exactly; blank lines do not count and stay. Rows with
    equal id and text are one document, so repeated rows get the same result.
    Null texts stay null. ``lines_removed`` is added, and replaces a column of
    that name.
    """
    docs = docs.withColumn("__text", F.xxhash64("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.trim(x)) > 0)
    spread = docs.select("doc_id", "__text", F.explode_outer(_windows(lines, run, long)).alias("w")).where("w.start >= 0")
    place = F.struct("doc_id", "__text", F.col("w.start").alias("start"))
    windows = stored(spread.select(place.alias("place"), "w.size", "w.mark", "w.run"), "line_runs")

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        ends = rows.groupBy(key).agg(F.min("place").alias("first"), F.max("place").alias("last"))
        return ends.where("first < last").drop("last")

    marked = windows.join(repeated(windows, "mark").select("mark"), "mark", "left_semi")
    later = marked.join(repeated(marked, "run"), "run").where("place > first")
    starts = later.groupBy(F.col("place.doc_id"), F.col("place.__text")).agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("place.start", F.col("place.start") + F.col("size") - 1)))).alias("__repeated")
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.__text") == F.col("s.__text"))
    joined = docs.alias("d").join(starts.alias("s"), same, "left")
    cut = joined.select("d.*", _remaining(F.col("d.text"), F.col("__repeated")).alias("__cut"))
    kept = [F.col("__cut.text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in ("__text", "lines_removed")]
    return cut.select(*kept, "__cut.lines_removed")


def documents_without_repeated_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the line runs that an earlier one has."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_runs(docs)
