"""The mix comes near its targets, also for sources with few documents."""

from collections import Counter

import pytest

from ledgerflow.llm import mixing


def test_every_source_comes_near_its_target(spark, sf001):
    rows = mixing.mixed_documents(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source"), "doc_id"
    ).collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
        assert r.taken <= 3 * r.size
    for docs in by_source.values():
        taken, longest = sum(r.taken for r in docs), max(r.size for r in docs)
        assert abs(taken - docs[0].target) <= longest + docs[0].source_size / 4096


def test_mix_keeps_the_values_of_clashing_columns(spark):
    # Made-up documents: repeated rows, nulls and a source without words.
    rows = [(i % 30, "a b c", "x", "own") for i in range(40)] + [(90, None, None, None), (91, "", "y", "own"), (92, "d", None, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    docs = docs.selectExpr("*", "size AS target", "1 AS copies", "2 AS `limit`", "3 AS `rate`", "4 AS draw")
    weights = mixing.rotating_weights(docs)
    drawn = Counter(r.doc_id for r in mixing.draw_copies(docs, weights).collect() for _ in range(r.copies))
    mixed = mixing.mix(docs, weights).collect()
    assert Counter(r.doc_id for r in mixed) == drawn
    assert {tuple(r) for r in mixed} <= {tuple(r) for r in docs.collect()}
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_limits_by_hand(spark):
    # Made-up sizes: 10 words are needed; the draws below 0.5 hold 11, those below 0.25 hold 4.
    drawn = spark.createDataFrame([("a", 4, 0.1), ("a", 7, 0.3), ("a", 9, 0.8), ("b", 5, 0.2)], "source string, size long, draw double")
    rates = spark.createDataFrame([("a", 20, 30.0, 1.5), ("b", 5, 5.5, 1.1)], "source string, source_size long, target double, rate double")
    assert dict(mixing.draw_limits(drawn, rates, steps=4).collect()) == {"a": pytest.approx(0.5), "b": 0.0}
