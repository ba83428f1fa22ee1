"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import numbered, stored, word_count


def source_rates(sizes: DataFrame, weights: DataFrame, cap: float = 3.0) -> DataFrame:
    """Target and repetition rate of every source.

    ``sizes`` has (source, size) per document, ``weights`` one (source, weight)
    row per source. The targets share out the size of all documents by weight.
    A source gets at most ``cap`` times its own size; what is cut off goes to
    the others by weight, until none is above. Returns (source, source_size,
    target, rate). A null source is a source of its own. Empty sources get 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("t")
    table = stored(
        totals.join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")))
        .select("t.source", "source_size", F.col("weight").cast("double").alias("weight")),
        "mixing",
    )
    most = F.lit(cap) * F.col("source_size")
    share, capped = 0.0, -1
    while True:
        full = F.col("weight") * share > most
        row = table.agg(
            F.sum("source_size").alias("all"),
            F.count_if(full).alias("capped"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row["capped"] == capped or not row["all"] or not row["open"]:
            break
        share, capped = (row["all"] - row["given"]) / row["open"], row["capped"]
    target = F.least(F.col("weight") * share, most)
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return table.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def draw_limits(drawn: DataFrame, rates: DataFrame, steps: int = 4096) -> DataFrame:
    """Per source, the number below which a document's draw gives one more copy.

    ``drawn`` has (source, size, draw) per document, with draws spread evenly
    over 0 to 1. The limit is the step at which the words of all documents drawn
    below it come nearest to what the source still needs beyond floor(rate)
    copies. So it is close to the rate's fraction, but also serves sources with
    few or very unequal documents. Ties go to the lower limit.
    """
    step = F.floor(F.col("draw") * steps).cast("int")
    sums = drawn.groupBy("source", step.alias("step")).agg(F.sum("size").alias("words")).alias("d")
    need = (F.col("r.rate") - F.floor("r.rate")) * F.col("r.source_size")
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    reached = (
        sums.join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
        .select("d.source", "step", "words", need.alias("need"))
        .withColumn("upto", upto)
    )
    first = F.struct(F.col("need").alias("off"), F.lit(0.0).alias("limit"))
    this = F.struct(F.abs(F.col("upto") - F.col("need")).alias("off"), ((F.col("step") + 1) / steps).alias("limit"))
    return reached.groupBy("source").agg(F.least(F.min(first), F.min(this))["limit"].alias("limit"))


def _drawn(docs: DataFrame, weights: DataFrame, cap: float, seed: int) -> DataFrame:
    """``docs`` with the columns __size, __source_size, __target and __copies."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0**-53)
    sized = docs.withColumn("__size", word_count(F.col("text"))).withColumn("__draw", draw)
    narrow = stored(sized.select("source", F.col("__size").alias("size"), F.col("__draw").alias("draw")), "mixing")
    rates = stored(source_rates(narrow.select("source", "size"), weights, cap), "mixing")
    limits = draw_limits(narrow, rates)
    plan = stored(
        rates.alias("r")
        .join(limits.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")))
        .select("r.*", "limit"),
        "mixing",
    )
    copies = F.floor("r.rate") + F.when(F.col("__draw") < F.col("r.limit"), 1).otherwise(0)
    return (
        sized.alias("d")
        .join(plan.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
        .select(
            "d.*",
            F.col("r.source_size").alias("__source_size"),
            F.col("r.target").alias("__target"),
            copies.cast("long").alias("__copies"),
        )
    )


def draw_copies(docs: DataFrame, weights: DataFrame, cap: float = 3.0, seed: int = 42) -> DataFrame:
    """Add how often the mix takes each document.

    The new columns are ``size`` (words), ``source_size``, ``target`` and
    ``copies``: floor(rate), plus one more if the document's draw is below its
    source's limit. The draw hashes the seed, id and text, so reruns agree and
    identical rows share their draw. Documents without words have size 0 and
    follow their source's limit. Columns of ``docs`` with the new names are replaced.
    """
    made = ("size", "source_size", "target", "copies")
    drawn = _drawn(docs.drop(*made), weights, cap, seed)
    return drawn.drop("__draw").withColumnsRenamed({f"__{name}": name for name in made})


def mix(docs: DataFrame, weights: DataFrame, cap: float = 3.0, seed: int = 42) -> DataFrame:
    """The mixed corpus: each document as many times as drawn, columns unchanged."""
    drawn = _drawn(docs, weights, cap, seed).where("__copies > 0")
    copy = F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))).alias("__copy")
    return drawn.select("*", copy).select(*[F.col(f"`{c}`") for c in docs.columns])


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in code point order, null last."""
    sources = docs.select("source").distinct()
    at = numbered(sources, [F.col("source").asc_nulls_last()], "at")
    return at.select("source", (F.col("at") % 3 + 1).alias("weight"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's target."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    drawn = draw_copies(docs, rotating_weights(docs))
    return drawn.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
