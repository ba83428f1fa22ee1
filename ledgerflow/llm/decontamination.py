"""Find benchmark questions in a corpus, also edited or with other numbers and names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import given, stored

#: Units that follow a number, as whole words.
UNITS = (
    "mm|cm|m|km|in|inches|ft|feet|miles|mg|g|kg|lb|lbs|pounds|oz|ml|l|liters|litres|gallons|"
    "s|sec|seconds|min|minutes|h|hours|days|weeks|months|years|mph|kmh|percent|dollars|euros|cents"
)
_SPACE = r"[\x20\x09-\x0D]+"
#: Benchmark windows that are sent to every executor; with more, Spark joins by shuffling.
BROADCAST_WINDOWS = 2_000_000


def readings(text: Column) -> Column:
    """Three arrays with one entry for each word that holds a letter or digit.

    First the unpunctuated words in lower case; then the same with ``#`` for
    numbers and ``@`` for units after them; then also with ``^`` for a capital
    letter and the letters that follow it. Only the last depends on the case.
    """
    plain = F.regexp_replace(text, r"[^\p{L}\p{N}\x20\x09-\x0D]+", "")
    amounts = F.regexp_replace(plain, r"\p{N}+", "#")
    amounts = F.regexp_replace(amounts, rf"(?i)#({_SPACE})(?:{UNITS})(?![^\x20\x09-\x0D])", "#$1@")
    names = F.regexp_replace(amounts, r"\p{Lu}\p{L}*", "^")
    return F.array(*[F.array_remove(F.split(F.lower(x), _SPACE), "") for x in (plain, amounts, names)])


def _starts(size: Column, width: int | Column) -> Column:
    last = size - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _windows(text: Column, widths: list[int], said: bool = False) -> Column:
    """Place and hash of every different reading of the windows at every word.

    ``said`` adds the words of the window.
    """

    def windows(read: Column) -> Column:
        def every(width: int) -> Column:
            def at(i: Column) -> Column:
                hashes = F.array_distinct(F.transform(read, lambda r: F.xxhash64(F.slice(r, i + 1, F.lit(width)))))
                more = [F.slice(read[0], i + 1, F.lit(width)).alias("said")] if said else []
                return F.transform(hashes, lambda h: F.struct(i.alias("place"), h.alias("window"), *more))

            return F.flatten(F.transform(_starts(F.size(read[0]), width), at))

        return F.concat(*[every(width) for width in widths])

    return given(readings(text), windows)


def _every_window(texts: DataFrame, widths: list[int]) -> DataFrame:
    """One row (doc_id, text_key, window) per word, width and reading.

    Windows that start near the end of a text are shorter. Places are rows here,
    not elements of an array, since Spark compiles the work on rows.
    """
    # The outer form keeps Spark from computing the readings once more to filter empty ones.
    words = texts.select("doc_id", "text_key", readings(F.col("text")).alias("read"))
    places = words.select("*", F.explode_outer(_starts(F.size(F.col("read")[0]), 1)).alias("place"))
    hashes = [F.xxhash64(F.slice(F.col("read")[i], F.col("place") + 1, F.lit(width))) for width in widths for i in range(3)]
    return places.select("doc_id", "text_key", F.explode(F.array(*hashes)).alias("window"))


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, covered: float = 0.5, consistent: float = 0.8) -> DataFrame:
    """Places where ``docs`` repeat an item of ``benchmark`` (item_id, text).

    Windows of ``width`` words meet in a hash join, in each of their ``readings``;
    those with placeholders must be literal for at least half. Items of under
    ``2 * width`` words have windows of ``width - 1`` words, or of the whole item.
    A first pass finds the documents with a match, a second one the words matched.

    Matches at one distance from the item form a piece. In a piece each name or
    number of the item must stand for one value, in at least the share
    ``consistent`` of the slots. Pieces whose distances differ by less than the
    item's length, as after inserted or missing words, form an occurrence. It
    is reported if its pieces hold the share ``covered`` of the item's words, and
    ``width + 2`` words or the whole item at least, so that a common phrase is not
    enough.

    Returns (doc_id, text_key, item_id, start, windows, verbatim), with the
    text's xxhash64, the word at which the item starts by its longest piece
    (negative if its beginning is cut off) and the item's windows found.
    ``verbatim`` tells that no slot was changed. Repeated rows are reported once.
    Texts without words match nothing.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    parts = benchmark.select("item_id", readings(F.col("text")).alias("read")).withColumn("n", F.size(F.col("read")[0]))
    size = F.when(F.col("n") >= 2 * width, width).otherwise(F.least("n", F.lit(width - 1)))
    parts = stored(parts.where("n > 0").withColumn("width", size).distinct(), "decontamination")
    spread = parts.select("item_id", "n", "width", "read", F.explode(_starts(F.col("n"), F.col("width"))).alias("at"))
    spread = spread.select("item_id", "n", "width", "at", F.posexplode(F.transform("read", lambda r: F.slice(r, F.col("at") + 1, F.col("width")))).alias("reading", "part"))
    literal = F.size(F.filter("part", lambda w: ~w.isin("#", "@", "^")))
    spread = spread.where((F.col("reading") == 0) | (literal * 2 >= F.col("width")))
    asked = stored(spread.select("item_id", "n", "at", F.xxhash64("part").alias("window")).distinct(), "decontamination")
    keys = asked.select("window").distinct()
    if asked.count() <= BROADCAST_WINDOWS:
        asked, keys = F.broadcast(asked), F.broadcast(keys)
    widths = sorted(r.width for r in parts.select("width").distinct().collect()) or [width]

    seen = _every_window(texts, widths).join(keys, "window", "left_semi")
    seen = stored(seen.select("doc_id", "text_key").distinct(), "decontamination").alias("s")
    same = F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.text_key") == F.col("s.text_key"))
    near = texts.alias("t").join(seen, same, "left_semi")
    # The outer form is used for the same reason as above.
    near = near.select("doc_id", "text_key", F.explode_outer(_windows(F.col("text"), widths, said=True)).alias("w"))
    hits = near.select("doc_id", "text_key", "w.*").join(asked, "window")

    place = ["doc_id", "text_key", "item_id", "n"]
    pieces = hits.groupBy(*place, (F.col("place") - F.col("at")).alias("start")).agg(F.collect_set(F.struct("at", "said")).alias("hits"))
    pairs = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.transform(h.said, lambda w, j: F.struct((h.at + j).alias("at"), w.alias("found")))
    )))
    slots = F.transform(
        F.filter("pairs", lambda x: F.col("read")[2][x.at].isin("#", "@", "^")),
        lambda x: F.struct(F.col("read")[0][x.at].alias("asked"), x.found.alias("found")),
    )
    extra = F.size(F.array_distinct("slots")) - F.size(F.array_distinct("slots.asked"))
    pieces = pieces.withColumn("pairs", pairs).join(parts.select("item_id", "n", "read"), ["item_id", "n"]).withColumn("slots", slots)
    pieces = pieces.where(extra <= (1 - consistent) * F.size("slots")).select(
        *place, "start", F.col("hits.at").alias("ats"), F.col("pairs.at").alias("held"),
        F.forall("slots", lambda x: x.asked == x.found).alias("verbatim"),
    )

    # Each piece enters two overlapping ranges of distances, so that close ones share a range.
    cell = F.floor(F.col("start") / F.col("n"))
    both = pieces.withColumn("cell", F.explode(F.array(cell - 1, cell)))
    union = lambda name: F.size(F.array_distinct(F.flatten(F.collect_list(name))))
    found = both.groupBy(*place, "cell").agg(
        union("held").alias("held"), union("ats").alias("windows"), F.bool_and("verbatim").alias("verbatim"),
        F.max_by("start", F.struct(F.size("held"), -F.col("start"))).alias("start"),
    )
    least = F.greatest(F.ceil(covered * F.col("n")), F.least("n", F.lit(width + 2)))
    return (
        found.where(F.col("held") >= least)
        .groupBy("doc_id", "text_key", "item_id", "start")
        .agg(F.max("windows").cast("long").alias("windows"), F.bool_or("verbatim").alias("verbatim"))
    )


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Every occurrence of a benchmark item in the documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).drop("text_key")
