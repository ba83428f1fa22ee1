"""Helpers shared by the corpus operators: stored steps, numbering, words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.storage import run_dir, shuffles_freed, stored

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


class Steps:
    """Stored steps of one job that are deleted once they are no longer needed."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = run_dir(spark, job)
        self._paths: dict[str, str] = {}
        self._written = 0

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df``, read it back, and delete the step last saved under this name."""
        self._written += 1
        path = f"{self._folder}/{name}-{self._written}"
        with shuffles_freed(self._spark):
            df.write.parquet(path)
        self.drop(name)
        self._paths[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete steps. Nothing that is still to be computed may read them."""
        for name in names:
            if name in self._paths:
                path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null and for blank text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    Spark would otherwise compute it again for every element that a
    higher-order function in ``use`` looks at.
    """
    return F.transform(F.array(value), use)[0]


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the gapless position of each row from 0, in ``order``.

    Rows are range-partitioned and sorted. The driver sees one row count per
    partition. Put a unique column last in ``order``, so that a frequent
    leading value is split over many tasks.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__at", F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftright("__at", 33)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for p, n in counts:
        starts.append((p, total))
        total += n
    offsets = spark.createDataFrame(starts, "__part long, __start long")
    return (
        placed.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__start") + F.col("__at").bitwiseAND((1 << 33) - 1))
        .drop("__part", "__start", "__at")
    )
