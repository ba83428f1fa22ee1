"""Find groups of near-duplicate texts with an exact, size-aware n-gram join.

Two texts link when their sets of five-word shingles have a Jaccard similarity
of at least 3/4. Small sets list every subset that a partner must share, so
that equal keys prove a link. Large sets scan inverted lists of their rarest
shingles, and candidates are checked on the whole sets. The size at which one
way ends and the other begins is the cheapest one for the sizes at hand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import combinations
from math import comb
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import Steps

WIDTH = 5
#: Largest set size for which subsets may be listed; beyond it their number explodes.
LARGEST_SMALL = 12
#: Shingles that are ordered by frequency instead of by hash. The order only
#: decides how much work the join does, never what it finds.
FREQUENT = 1 << 18
#: Sets that all others of a list meet in one turn, and the most turns before all remaining pairs are looked at.
HUBS = 2
TURNS = 6
#: Columns of the short sketch that list entries carry: 64 bits each.
BRIEF = [f"brief_{i}" for i in range(8)]
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


#: A word's hash adds up its bytes' values times the powers of an odd number, so
#: prefix sums give all words of a text at once. A-Z have the values of a-z.
_PIECE = 1 << 20
_VALUE = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWER = np.cumprod(np.full(_PIECE, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(_PIECE, pow(_BASE, -1, 1 << 64), np.uint64))
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _piece_hashes(piece: bytes) -> np.ndarray:
    data = np.frombuffer(piece, np.uint8)
    edge = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * _POWER[: len(data)])])
    return (sums[ends] - sums[starts]) * _INVERSE[starts % _PIECE]


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, in order.

    Long texts are taken in pieces that end between words.
    """
    out = []
    while len(text := text.lstrip()) > _PIECE:
        blanks = np.flatnonzero(_BLANK[np.frombuffer(text, np.uint8, _PIECE)])
        if len(blanks):
            end = int(blanks[-1])
            out.append(_piece_hashes(text[:end]))
        else:
            word = text.split(maxsplit=1)[0]
            end = len(word)
            out.append(np.array([xxhash.xxh3_64_intdigest(word.lower())], np.uint64))
        text = text[end:]
    return np.concatenate([*out, _piece_hashes(text)])


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a UTF-8 text.

    A-Z are lower-cased. A text with fewer than five words is one shingle; null
    and blank texts have none.
    """
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return np.empty(0, np.int64)
    width = min(WIDTH, len(hashes))
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed += (hashes[i : i + len(mixed)] ^ (hashes[i : i + len(mixed)] >> np.uint64(32))) * _MIX[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX[0]
    return _distinct(mixed.view(np.int64))


def _set_id(members: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(members.tobytes()) - (1 << 63)


def needed(a: int, b: int) -> int:
    """Shingles that linked sets of sizes ``a`` and ``b`` share at least."""
    return -(-3 * (a + b) // 7)


def sketch(members: np.ndarray) -> bytes:
    """One bit for each shingle hash modulo a power of two: whether its members are odd in number.

    A shingle that only one of two sets has flips one bit, so sketches never
    differ in more bits than the sets in shingles. They have one to two bits a member.
    """
    bits = 1 << max(6, (len(members) - 1).bit_length())
    odd = np.bincount(members & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def brief(members: np.ndarray) -> np.ndarray:
    """A sketch of the same kind with as many bits for every set, as one number for each column of ``BRIEF``."""
    bits = 64 * len(BRIEF)
    odd = np.bincount(members & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differing(a: bytes, b: bytes) -> int:
    """Shingles, at least, that only one of the two sketched sets has."""
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    while len(long) > len(short):
        long = long[: len(long) // 2] ^ long[len(long) // 2 :]
    return int(np.bitwise_count(short ^ long).sum())


def subset_keys(members: np.ndarray, largest: int) -> Iterator[tuple[int, bool]]:
    """Keys of a small set: for each partner size, all subsets of the needed size.

    The flag tells whether this set is the smaller of the two sizes.
    """
    n = len(members)
    for other in range(-(-3 * n // 4), min(largest, 4 * n // 3) + 1):
        sizes = f"{min(n, other)},{max(n, other)},".encode()
        for subset in combinations(members.tolist(), needed(n, other)):
            yield _set_id(np.frombuffer(sizes + np.array(subset).tobytes(), np.uint8)), n <= other


def boundary(sizes: dict[int, int]) -> int:
    """Largest small size, by the rows that both ways make of these sets.

    An entry of an inverted list counts tenfold, since candidates that meet
    there still have to be checked.
    """

    def cost(edge: int) -> int:
        total = 0
        for n, sets in sizes.items():
            if n <= edge:
                total += sets * sum(comb(n, needed(n, m)) for m in range(-(-3 * n // 4), min(edge, 4 * n // 3) + 1))
            if 4 * n > 3 * edge:
                total += sets * 10 * (n - -(-3 * n // 4) + 1)
        return total

    return min(range(LARGEST_SMALL + 1), key=cost)


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per text; the first of a batch also carries its frequent shingles."""
    for frame in frames:
        sets = [shingles(t) for t in frame["text"]]
        ids = [_set_id(s) for s in sets]
        distinct = dict(zip(ids, sets))
        values = np.sort(np.concatenate([np.empty(0, np.int64), *distinct.values()]))
        least = max(3, len(distinct) // 1000)
        often = values[least - 1 :][values[least - 1 :] == values[: len(values) - least + 1]] if len(values) >= least else values[:0]
        common, count = np.unique(often, return_counts=True)
        rest = [None] * (len(frame) - 1)
        described = frame.drop(columns="text").assign(set_id=ids, n=[len(x) for x in sets], sketch=[sketch(x) for x in sets], common=[common, *rest], count=[count, *rest])
        yield described.assign(**dict(zip(BRIEF, np.array([brief(x) for x in sets], np.int64).reshape(-1, len(BRIEF)).T)))


def _entries(frequent: Broadcast, edge: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Entries of the inverted lists, and subset keys, one row each.

    The last two bits of a key tell its kind: 0 a rare and 1 a frequent shingle,
    2 a subset of the larger and 3 one of the smaller set. ``at`` is a shingle's
    place in its set when all sets are ordered from rare to frequent.
    """

    def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, counts = frequent.value
        for frame in frames:
            names, keys, places, seen = [], [np.empty(0, np.int64)], [np.empty(0, np.int32)], set()
            for text in frame["text"]:
                members = shingles(text)
                n, name = len(members), _set_id(members)
                if not n or name in seen:
                    continue
                seen.add(name)
                if 4 * n > 3 * edge:
                    near = np.searchsorted(known[:-1], members)
                    count = np.where(known[near] == members, counts[near], 0)
                    first = np.argsort(count, kind="stable")[: n - -(-3 * n // 4) + 1]
                    keys.append(members[first] & ~3 | (count[first] > 0))
                    places.append(np.arange(len(first), dtype=np.int32))
                    names += [name] * len(first)
                if n <= edge:
                    found = [k & ~3 | 2 | smaller for k, smaller in subset_keys(members, edge)]
                    keys.append(np.array(found, np.int64))
                    places.append(np.zeros(len(found), np.int32))
                    names += [name] * len(found)
            yield pd.DataFrame({"key": np.concatenate(keys), "set_id": np.array(names, np.int64), "at": np.concatenate(places)})

    return entries


def _alike(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs that may be linked by their sketches."""
    for frame in pairs:
        both = zip(frame["n_a"], frame["n_b"], frame["sketch_a"], frame["sketch_b"])
        keep = [differing(x, y) <= n + m - 2 * needed(n, m) for n, m, x, y in both]
        yield frame.loc[keep, ["a", "b"]]


def _linked(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    members = lru_cache(256)(shingles)
    for frame in pairs:
        keep = []
        for a, b in zip(frame["text_a"], frame["text_b"]):
            both = np.concatenate([members(a), members(b)])
            size = len(both)
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(4 * shared >= 3 * (size - shared))
        yield frame.loc[keep, ["a", "b"]]


def components(links: DataFrame, steps: Steps) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): its smallest reachable node.

    Each round takes the smallest label among the neighbours and then the label
    of that label, so long chains shrink fast.
    """
    both = steps.save("edges", links.union(links.select("b", "a")).distinct())
    labels = steps.save("labels", both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("jumped"))
        step = steps.save(
            "labels",
            lower.join(jump, F.col("component") == F.col("via")).select("node", "old", F.least("component", "jumped").alias("component")),
        )
        labels = step.drop("old")
        if step.where("old != component").isEmpty():
            steps.drop("edges")
            return labels


def _may_link(a: str, b: str) -> Column:
    """Whether sets that meet in a list entry can be linked, if it is the first they share.

    Linked sets share at least 3/7 of their summed sizes. So many shingles must
    be left in both sets from the entry on, and their short sketches must not
    differ in more bits than the sets may differ in shingles.
    """
    shared = F.ceil((F.col(f"{a}.n") + F.col(f"{b}.n")) * 3 / 7)
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    apart = reduce(add, [F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in BRIEF])
    alike = apart <= F.col(f"{a}.n") + F.col(f"{b}.n") - 2 * shared
    return (F.col(f"{a}.component") != F.col(f"{b}.component")) & (left >= shared) & alike


def _open_entries(lists: DataFrame, links: DataFrame, steps: Steps) -> DataFrame:
    """Entries of the lists whose sets are not all in one component yet."""
    known = components(links, steps).select(F.col("node").alias("set_id"), "component")
    placed = lists.join(known, "set_id", "left").select("key", "set_id", "n", "at", *BRIEF, F.coalesce("component", "set_id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return steps.save("open", placed.join(split.select("key"), "key", "left_semi"))


def _crowded(entries: DataFrame) -> bool:
    """Whether the lists hold several times as many pairs as entries."""
    n = F.col("count")
    row = entries.groupBy("key").count().agg(F.sum(n * (n - 1) / 2).alias("pairs"), F.sum(n).alias("entries")).first()
    return (row["pairs"] or 0) > 4 * (row["entries"] or 0)


def _hub_pairs(entries: DataFrame, turn: int) -> DataFrame:
    """Pair every set with a few hubs of each list that it is in, other ones in every turn.

    Set ids are random numbers. The hubs are a list's smallest ids after flipping
    fixed bits, so near copies, which share many lists, mostly get the same ones.
    """
    flips = [((i * _BASE) >> 1) & ((1 << 63) - 1) for i in range(turn * HUBS, (turn + 1) * HUBS)]
    least = [F.min(F.col("set_id").bitwiseXOR(F.lit(x))).alias(f"h{i}") for i, x in enumerate(flips)]
    hub = F.explode(F.array_distinct(F.array(*[F.col(f"h{i}").bitwiseXOR(F.lit(x)) for i, x in enumerate(flips)])))
    chosen = entries.groupBy("key").agg(*least).select("key", hub.alias("set_id"))
    hubs = entries.join(chosen, ["key", "set_id"])
    return _pairs(entries.alias("a").join(hubs.alias("b"), (F.col("a.key") == F.col("b.key")) & _may_link("a", "b")))


def _open_pairs(entries: DataFrame) -> DataFrame:
    """All pairs that may be linked but are not yet in one component."""
    meet = (F.col("a.key") == F.col("b.key")) & (F.col("a.set_id") < F.col("b.set_id"))
    return _pairs(entries.alias("a").join(entries.alias("b"), meet & _may_link("a", "b")))


def _pairs(met: DataFrame) -> DataFrame:
    a, b = F.col("a.set_id"), F.col("b.set_id")
    return met.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _checked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, steps: Steps, name: str) -> DataFrame:
    """The pairs whose whole sets are similar enough, stored as the step ``name``.

    Most pairs are told apart by their sketches; only the others fetch their texts.
    """
    pairs = steps.save("pairs", pairs)
    steps.drop("open")
    a, b = (sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    pairs = steps.save("pairs", pairs.join(a, "a").join(b, "b").mapInPandas(_alike, "a long, b long"))
    met = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = sets.join(met, "set_id").select("set_id", "row_key")
    found = steps.save("texts", texts.join(wanted, "row_key").dropDuplicates(["set_id"]).select("set_id", "text"))
    a = found.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    b = found.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    linked = steps.save(name, pairs.join(a, "a").join(b, "b").mapInPandas(_linked, "a long, b long"))
    steps.drop("pairs", "texts")
    return linked


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id) for every row of ``docs``.

    ``row_key`` is the xxhash64 of id and text. ``component_id`` is the smallest
    doc_id that a row reaches by links. A row without shingles keeps its own id.
    Null ids name no component unless it has no other. Sets and shingles are
    told apart by 64-bit hashes.

    Equal sets are one set from the start. Sets of an inverted list are first
    compared with a few hubs, and with other ones while many pairs from different
    components are left. Then all that are left are checked, so no link is lost
    and no group is paired with itself.
    """
    spark = docs.sparkSession
    steps = Steps(spark, "ngram_join")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("binary").alias("text"))
    columns = "doc_id long, row_key long, set_id long, n int, sketch binary, common array<long>, count array<long>, "
    columns += ", ".join(f"{c} long" for c in BRIEF)
    described = steps.save("described", texts.mapInPandas(_describe, columns))
    firsts = [F.min(c).alias(to) for c, to in (("doc_id", "first_id"), ("row_key", "row_key"), ("sketch", "sketch"), *zip(BRIEF, BRIEF))]
    sets = steps.save("sets", described.where("n > 0").groupBy("set_id", "n").agg(*firsts))
    counts = described.where("common is not null").select(F.explode(F.arrays_zip("common", "count")).alias("c"))
    top = counts.groupBy("c.common").agg(F.sum("c.count").alias("count")).orderBy(F.desc("count"), "common").limit(FREQUENT)
    # The largest long closes the list, so that every search in it ends at an entry.
    most = [*sorted((r["common"], r["count"]) for r in top.collect()), ((1 << 63) - 1, 0)]
    frequent = spark.sparkContext.broadcast(tuple(np.array(most, np.int64).T.copy()))
    small = sets.where(F.col("n") <= LARGEST_SMALL * 4 // 3).groupBy("n").count().collect()
    edge = boundary({r["n"]: r["count"] for r in small})

    entries = texts.select("text").mapInPandas(_entries(frequent, edge), "key long, set_id long, at int")
    kind = F.col("key").bitwiseAND(3)
    # Entries of the other kinds can be in very long lists: they all stay, each in a window of its own.
    alone = Window.partitionBy("key", "apart")
    met = entries.withColumn("apart", F.when(kind > 0, F.col("set_id"))).select(
        "key", "set_id", "at", kind.alias("kind"), F.min("set_id").over(alone).alias("low"), F.max("set_id").over(alone).alias("high")
    )
    shared = steps.save("shared", met.where("kind > 0 or low < high").drop("low", "high"))
    subsets, lists = shared.where("kind >= 2"), shared.where("kind < 2")
    firsts = subsets.where("kind = 3").groupBy((F.col("key") - 1).alias("key")).agg(F.min("set_id").alias("b"))
    proven = subsets.withColumn("key", F.col("key").bitwiseAND(~1)).join(firsts, "key").where("set_id != b")
    proven = steps.save("proven", proven.select(F.col("set_id").alias("a"), "b").distinct())

    lists = steps.save("lists", lists.join(sets, "set_id").select("key", "set_id", "n", "at", *BRIEF))
    steps.drop("shared")
    links, turn, last = proven, 0, False
    while not last:
        entries = _open_entries(lists, links, steps)
        last = turn == TURNS or (turn > 0 and not _crowded(entries))
        pairs = _open_pairs(entries) if last else _hub_pairs(entries, turn)
        links = links.union(_checked(pairs, sets, texts, steps, f"links_{turn}"))
        turn += 1
    steps.drop("lists")
    groups = components(links, steps)

    named = sets.join(groups, F.col("set_id") == F.col("node")).select("set_id", "component", "first_id")
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    own = named.join(lowest, "component").select("set_id", "component_id")
    alone_id = sets.join(own, "set_id", "left").select("set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    alone_id = steps.save("named", alone_id)
    steps.drop("sets", "labels", "proven", *[f"links_{i}" for i in range(turn)])
    return described.join(alone_id, "set_id", "left").select(
        "doc_id", "row_key", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet")).drop("row_key")
