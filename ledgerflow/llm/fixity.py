"""Audit a replica of web-archive records with hash trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

#: A node's hash and row count; the node covers an offset range of one file.
_NODE = ("file", "range")


def _digest(*values: Column) -> Column:
    """SHA-256 of the values, with nulls kept apart from empty texts."""
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def _combined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One hash per key over the ``hash`` column, repeated rows included.

    Each row's hash covers its own place, so adding the parts up loses no
    order, and Spark can add up before it shuffles: a range that holds most
    rows of a file stays small.
    """
    parts = [F.conv(F.substring("hash", 1 + 16 * i, 16), 16, 10).cast("decimal(20,0)") for i in range(4)]
    sums = [F.sum(p).alias(f"p{i}") for i, p in enumerate(parts)]
    added = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *sums)
    return added.select(*keys, _digest(*[F.col(c) for c in ("n", "p0", "p1", "p2", "p3")]).alias("hash"))


def _hashed(records: DataFrame) -> DataFrame:
    content = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(sorted(records.columns))]
    return records.select("file", "offset", _digest(*content).alias("hash"))


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hashes differ or stand on one side only; null keys match."""
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    both = left.withColumn("in_l", F.lit(1)).alias("l").join(
        right.withColumn("in_r", F.lit(1)).alias("r"), same, "full"
    )
    return both.where(~F.col("l.hash").eqNullSafe(F.col("r.hash"))).select(
        *[F.when(F.col("in_l") == 1, F.col(f"l.{k}")).otherwise(F.col(f"r.{k}")).alias(k) for k in keys],
        F.when(F.col("in_l").isNull(), "extra")
        .when(F.col("in_r").isNull(), "missing")
        .otherwise("altered")
        .alias("fault"),
    )


def _within(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows whose (file, range) is among ``nodes``."""
    same = F.col("a.file").eqNullSafe(F.col("b.file")) & F.col("a.range").eqNullSafe(F.col("b.range"))
    return rows.alias("a").join(nodes.alias("b"), same, "left_semi")


def audit(primary: DataFrame, replica: DataFrame, leaf_bytes: int = 1 << 20, fanout: int = 16) -> DataFrame:
    """Records of ``replica`` that are altered, missing or extra.

    Both inputs have ``file``, ``offset`` (long) and any content columns, the
    same on both sides. A record's hash covers all its columns. Leaves cover
    ``leaf_bytes`` of offsets, each parent ``fanout`` nodes below it. The audit
    compares one root per file and goes down only below roots and nodes that
    differ. Returns (file, offset, fault). Records that share an offset are
    compared as a group; a null file or offset is a place of its own.
    """
    sides = [_hashed(t).withColumn("range", F.floor(F.col("offset") / leaf_bytes)) for t in (primary, replica)]
    top = max(t.agg(F.max(F.floor(F.col("offset") / leaf_bytes))).first()[0] or 0 for t in (primary, replica))
    levels = [[stored(_combined(s, [*_NODE]), "fixity") for s in sides]]
    while top:
        top //= fanout
        placed = [
            t.withColumn("hash", _digest(F.col("range"), F.col("hash"))).withColumn("range", F.floor(F.col("range") / fanout))
            for t in levels[-1]
        ]
        levels.append([stored(_combined(t, [*_NODE]), "fixity") for t in placed])

    wrong = _differing(*levels.pop(), [*_NODE])
    for level in reversed(levels):
        parents = stored(wrong, "fixity")
        below = [t.withColumn("child", F.col("range")).withColumn("range", F.floor(F.col("range") / fanout)) for t in level]
        kept = [_within(t, parents).withColumn("range", F.col("child")) for t in below]
        wrong = _differing(*kept, [*_NODE])
    leaves = stored(wrong, "fixity")
    places = [_combined(_within(s, leaves), ["file", "offset"]) for s in sides]
    return _differing(*places, ["file", "offset"])
