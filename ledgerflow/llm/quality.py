"""Score text quality with a classifier learned from good examples only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

#: Classes of bytes: 0 letters and the rest, 1 capitals, 2 digits, 3 blanks,
#: 4 line ends, 5 sentence punctuation, 6 exclamation marks, 7 other symbols.
_CLASS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate([b"", bytes(range(65, 91)), b"0123456789", b" \t", b"\n\r", b".,;:?'-\"()", b"!", b"#$%&*+/<=>@[\\]^_`{|}~"]):
    _CLASS[list(_bytes)] = _kind
_FEATURES = 64 + 5


def features(text: str | None) -> np.ndarray:
    """Shape of a whole text: rates of class pairs, repetition and length.

    None of these depends on the language. Empty and null texts give zeros.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    out = np.zeros(_FEATURES)
    words = (text or "").split()
    if len(data) < 2 or not words:
        return out
    kinds = _CLASS[data]
    out[:64] = np.sqrt(np.bincount(kinds[:-1] * np.uint8(8) + kinds[1:], minlength=64) / (len(data) - 1))
    same = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    out[64:] = np.sqrt(same), len(set(words)) / len(words), np.log(len(words)) / 10, min(1, len(data) / len(words) / 20), 1
    return out


def _described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        shapes = [features(t).astype(np.float32) for t in frame["text"]]
        yield frame.drop(columns="text").assign(features=shapes)


def _risk(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the positive and over all rows that the risk is made of.

    Per group: rows, loss if taken for negative, gradient and curvature of it,
    and the features' sum. Spark adds them up by cell.
    """
    cells = 2 + 2 * _FEATURES + _FEATURES**2

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, cells))
        for frame in frames:
            if not len(frame):
                continue
            x = np.stack(frame["features"]).astype(float)
            for group, part in enumerate((x[frame["positive"].to_numpy(bool)], x)):
                score = part @ weights
                p = 1 / (1 + np.exp(-score))
                curve = (part * (p * (1 - p))[:, None]).T @ part
                total[group] += np.concatenate([[len(part), np.logaddexp(0, score).sum()], p @ part, part.sum(0), curve.ravel()])
        yield pd.DataFrame({"cell": np.arange(2 * cells), "value": total.ravel()})

    sums = rows.mapInPandas(partial, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect()
    out = np.zeros(2 * cells)
    for cell, value in sums:
        out[cell] = value
    return out[:cells], out[cells:]


def fit(rows: DataFrame, prior: float, ridge: float = 1e-4, rounds: int = 12) -> np.ndarray:
    """Weights with the least non-negative unbiased risk, for a given prior.

    ``rows`` has ``features`` and ``positive``; all rows together are the
    unlabelled text. The risk of taking bad text for good is estimated as that of
    all text less ``prior`` times that of the positives. Newton steps lower the
    total risk, and a step that would take this estimate below zero, by more than
    chance explains, is halved.
    """
    weights = np.zeros(_FEATURES)
    step = np.zeros(_FEATURES)
    for _ in range(rounds):
        good, every = _risk(rows, weights)
        if not good[0]:
            raise ValueError("no row is labelled positive")
        chance = good[0] ** -0.5 + every[0] ** -0.5
        if every[1] / every[0] - prior * good[1] / good[0] < -chance:
            step = step / 2
            weights = weights - step
            continue
        f = _FEATURES
        gradient = every[2 : 2 + f] / every[0] - prior * good[2 + f : 2 + 2 * f] / good[0] + ridge * weights
        curvature = every[2 + 2 * f :].reshape(f, f) / every[0] + ridge * np.eye(f)
        step = -np.linalg.solve(curvature, gradient)
        step *= min(1, 10 / max(np.abs(step).max(), 1e-9))
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def estimated_prior(rows: DataFrame, weights: np.ndarray, bins: int = 1000) -> float:
    """Share of good text among all rows, from the scores' distributions.

    Above any score, all text holds at least the share of the positives times the
    prior. The estimate is the bound at the score where it is tightest after
    adding a margin for chance.
    """
    score = F.aggregate(
        F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x
    )
    place = F.floor(F.lit(bins) / (1 + F.exp(-score))).cast("int")
    table = rows.groupBy(place.alias("bin")).agg(F.count_if("positive"), F.count(F.lit(1))).toPandas().sort_values("bin", ascending=False)
    good, every = np.cumsum(table.iloc[:, 1].to_numpy(float)), np.cumsum(table.iloc[:, 2].to_numpy(float))
    margin = np.sqrt(np.log(40) / 2 / good[-1]) + np.sqrt(np.log(40) / 2 / every[-1])
    share = good / good[-1]
    all_text = every / every[-1]
    best = np.argmin((all_text + margin) / np.maximum(share, 1e-9))
    return float(min(1.0, all_text[best] / share[best]))


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add ``score``, the estimated probability that a text is good.

    ``trusted`` has the doc_id of known good documents; all of ``docs`` is the
    unlabelled text. Only the text enters the score. Every text counts whole, in
    fitting too. Null and empty texts get one common score. Repeated rows get the
    same score. A column ``score`` of ``docs`` is replaced.
    """
    docs = docs.drop("score")
    known = trusted.where("doc_id is not null").select("doc_id").distinct().withColumn("positive", F.lit(True))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    described = stored(keyed.mapInPandas(_described, "doc_id long, text_key long, features array<float>"), "quality")
    rows = stored(described.join(known, "doc_id", "left").select("features", F.coalesce("positive", F.lit(False)).alias("positive")), "quality")
    weights = fit(rows, 0.5)
    weights = fit(rows, estimated_prior(rows, weights))
    return _scored(docs, weights)


def _scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + np.exp(-features(t) @ weights)) for t in texts], dtype=float)

    return docs.withColumn("score", score("text"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned without a quarter of the labels.

    The held-out quarter is chosen by the CRC-32 of the doc_id.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = score_quality(docs, labels.where(~held_out & (F.col("quality") == 1)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
