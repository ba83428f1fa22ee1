"""Committed layer storage in the session's shared checkpoint folder.

Parquet has no MERGE, and Spark refuses to overwrite a table that the same
plan reads. A layer is therefore written as a new version folder and only
then made current; readers see the last committed version. A failed step
leaves no new version behind, so later steps keep reading the old one.

All locations derive from the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Writing to a
machine-local folder would lose data when an executor goes away.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session that names none gets a folder in its warehouse, which its
    executors can reach as well.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", f"{warehouse}/checkpoints"))
        path = sc.getCheckpointDir()
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "ledgerflow", job, uuid.uuid4().hex)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of every write in this block as it ends.

    They would otherwise stay until the driver happens to collect garbage, so a
    job of many steps would hold the shuffles of all of them on disk.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs no more than the steps since then.
    """
    path = run_dir(df.sparkSession, step)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class LayerStore:
    """Versioned Parquet tables under one root folder.

    ``commit(name, df)`` writes a new version and returns the committed table
    read back from storage, which also cuts the lineage of ``df``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._current: dict[str, str] = {}
        self._versions: dict[str, int] = {}

    def commit(self, name: str, df: DataFrame) -> DataFrame:
        version = self._versions.get(name, 0) + 1
        path = os.path.join(self.root, name, f"v{version:06d}")
        with shuffles_freed(self.spark):
            df.write.mode("errorifexists").parquet(path)
        self._versions[name] = version
        self._current[name] = path
        return self.read(name)

    def has(self, name: str) -> bool:
        return name in self._current

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._current[name])

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """The table's current version; a table that was never written is empty."""
        return self.read(name) if self.has(name) else self.spark.createDataFrame([], schema)

    def path(self, name: str) -> str:
        return self._current[name]


class TableStore(LayerStore):
    """Tables that last from run to run under one root folder.

    A run writes new versions with ``commit`` and reads them back at once.
    Everybody else goes on reading the tables of the last finished run until
    ``finish`` makes all versions of this run current together, by renaming one
    small file. A run that stops earlier changes nothing, and the next one, in
    this or another session, continues from the last finished run. Two runs
    must not work on one store at a time: on storage whose renames are atomic,
    the later one to finish fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._log = os.path.join(root, "_runs")
        self._fs = self._Path(self._log).getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._Path(self._log))
        self.last = self._read_last()
        self._current = dict(self.last["tables"])

    def _read_last(self) -> dict:
        """The record of the last finished run; number 0 stands for none."""
        names = [f.getPath().getName() for f in self._fs.listStatus(self._Path(self._log))]
        done = sorted(n for n in names if n.endswith(".json") and not n.startswith("."))
        if not done:
            return {"run": 0, "tables": {}, "facts": {}}
        return json.loads(self.spark.read.text(os.path.join(self._log, done[-1]), wholetext=True).first()[0])

    def commit(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a table; only this run sees it until ``finish``."""
        path = os.path.join(self.root, name, f"run{self.last['run'] + 1:08d}-{uuid.uuid4().hex}")
        with shuffles_freed(self.spark):
            df.write.mode("errorifexists").parquet(path)
        self._current[name] = path
        return self.read(name)

    def finish(self, **facts) -> None:
        """Make all versions written by this run current and record its ``facts``."""
        record = {"run": self.last["run"] + 1, "tables": self._current, "facts": facts}
        final = self._Path(os.path.join(self._log, f"{record['run']:08d}.json"))
        draft = self._Path(os.path.join(self._log, f".{uuid.uuid4().hex}"))
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps(record).encode()))
        out.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"another run has finished as number {record['run']} in {self.root}")
        self.last = json.loads(json.dumps(record))

    def runs(self) -> DataFrame:
        """Number and facts (a map of texts) of every finished run."""
        files = os.path.join(self._log, "*.json")
        return self.spark.read.schema("run long, facts map<string, string>").json(files)
