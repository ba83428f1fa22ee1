"""Corpus operators on small made-up rows, against plain Python where they have a rule."""

import os
import random
import re
import tempfile
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, fixity, line_runs, mixing, ngram_join, pseudonyms, quality, sharding, tables, topk

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n int, size string"


def sentence(rng, n):
    return " ".join(f"w{x}" for x in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near and exact copies, short, blank, null and very long ones."""
    rng = np.random.default_rng(1)
    out = [None, "", " \t\n", "One", "one two three", "one  two THREE", "É é x y z", sentence(rng, 60_000)]
    for base in range(12):
        words = sentence(rng, int(rng.integers(5, 90))).split()
        for _ in range(6):
            copy = list(words)
            for at in rng.integers(0, len(copy), int(rng.integers(0, 4))):
                copy[at] = f"new{rng.integers(0, 9)}"
            out.append(" ".join(copy))
    out = [(i, t, f"s{i % 3}" if i % 7 else None, i, "own") for i, t in enumerate(out)]
    return [*out, out[9], out[9], (None, "no id here at all", None, 0, "own"), (None, None, None, 0, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4).persist()


def reference_components(rows):
    sets = {}
    for i, text, *_ in rows:
        if i is not None:
            w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            n = min(5, len(w))
            sets[i] = {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_equal_all_pairs(docs, rows):
    expected = reference_components(rows)
    found = ngram_join.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == expected[r.doc_id]
    assert len({c for _, c in expected.values()}) < len(expected)


def test_a_group_whose_first_hubs_are_loners_is_not_paired_with_itself(spark, monkeypatch):
    # Made-up copies of one text: every other one has one new word and links with most others, the rest have two and hardly link.
    rng = random.Random(1)
    words = [f"w{rng.random()}" for _ in range(75)]
    rows = []
    for i in range(120):
        copy = list(words)
        for at in [rng.randrange(75)] if i % 2 else [rng.randrange(5, 30), rng.randrange(45, 70)]:
            copy[at] = f"x{i}-{at}"
        rows.append((i, " ".join(copy)))
    pairs, linked = [], ngram_join._checked
    monkeypatch.setattr(ngram_join, "_checked", lambda found, *args: pairs.append(found.count()) or linked(found, *args))
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == reference_components(rows)
    links = 60 * 59 // 2
    assert sum(pairs) < links


def test_near_duplicates_keep_only_the_steps_their_result_reads(spark, docs, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    monkeypatch.setattr(tables, "run_dir", lambda spark, job: f"{folder}/{job}")
    found = ngram_join.near_duplicates(docs)
    assert {name.split("-")[0] for name in os.listdir(f"{folder}/ngram_join")} == {"described", "named"}
    assert found.count() == docs.count()


def test_sketches_never_differ_in_more_bits_than_the_sets_in_shingles():
    rng = np.random.default_rng(3)
    for n, m, shared in [(1, 1, 1), (0, 3, 0), (60, 70, 55), (900, 1100, 850), (900, 1100, 0), (4000, 5000, 3900)]:
        pool = rng.integers(-(1 << 62), 1 << 62, n + m - shared)
        a, b = np.sort(pool[:n]), np.sort(pool[n - shared :])
        least = ngram_join.differing(ngram_join.sketch(a), ngram_join.sketch(b))
        assert least <= n + m - 2 * shared
        if n > 100:
            assert (least <= n + m - 2 * ngram_join.needed(n, m)) == (shared > 0)


def test_subset_keys_meet_exactly_when_sets_are_alike():
    for a, b in combinations([set(range(i, j)) for i in range(3) for j in range(i + 1, i + 9)], 2):
        keys = [set(ngram_join.subset_keys(np.array(sorted(x)), 12)) for x in (a, b)]
        smaller = {k for k, small in keys[len(a) > len(b)] if small}
        meet = bool(smaller & {k for k, _ in keys[len(a) <= len(b)]})
        assert meet == (4 * len(a & b) >= 3 * len(a | b))


def test_words_do_not_depend_on_pieces(monkeypatch):
    text = b" one TWO  three four\n" * 9 + b"x" * 80 + b" end"
    whole = ngram_join.word_hashes(text)
    monkeypatch.setattr(ngram_join, "_PIECE", 50)
    parts = ngram_join.word_hashes(text)
    assert len(whole) == len(text.split()) and (np.delete(parts, -2) == np.delete(whole, -2)).all()


def test_mix_keeps_columns_and_respects_caps(docs):
    drawn = mixing.draw_copies(docs, mixing.rotating_weights(docs)).collect()
    assert len(drawn) == docs.count() and all(r.copies <= 3 for r in drawn)
    assert all(r.size == len(WORD.findall(r.text or "")) for r in drawn)
    targets = {r.source: (r.target, r.source_size) for r in drawn}
    assert all(t <= 3 * s + 1e-6 for t, s in targets.values())
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(s for _, s in targets.values()))
    mixed = mixing.mix(docs, mixing.rotating_weights(docs))
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in drawn)


def test_smallest_capacity_is_found():
    rng = np.random.default_rng(5)
    for _ in range(60):
        sizes = rng.integers(0, 20, rng.integers(1, 9))
        shards = int(rng.integers(1, 5))

        def largest(cuts):
            edges = [0, *cuts, len(sizes)]
            return max(int(sizes[a:b].sum()) for a, b in zip(edges, edges[1:]))

        cuts = sharding.minimax_cuts(sizes, shards)
        every = combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        assert cuts == sorted(cuts) and largest(cuts) == min(largest(c) for c in every)


def test_slots_are_gapless_and_equal_texts_stay_together(docs):
    placed = sharding.shard_documents(docs, 5).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert len(placed) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_top_lists_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    good = {i: rng.integers(-2, 3, 3).astype(float) / 2 for i in range(150)}
    made = [(i, v.tolist()) for i, v in good.items()] + [(200, None), (201, [None, 1.0, 1.0]), (202, [float("nan")] * 3), (None, [1.0] * 3)]
    vectors = topk.quantised(spark.createDataFrame(made, "vec_id long, embedding array<float>")).persist()
    found = defaultdict(list)
    for r in topk.nearest(vectors, vectors.where("vec_id % 20 = 0"), 7, block=12, shard=20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    whole = {i: np.floor(64 * v) for i, v in good.items()}
    for q in range(0, 150, 20):
        assert found.pop(q) == sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
    assert not found


def test_later_line_runs_go(spark):
    run = "a a\nb b\nc c\nd d"
    texts = [(3, f"x\n{run}\ny"), (1, f"{run}\nend"), (2, "a a\nb b\nz"), (4, None), (5, ""), (6, "q\n\n\n\n\nq"), (3, f"x\n{run}\ny")]
    found = line_runs.drop_repeated_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text, r.lines_removed) for r in found) == Counter(
        [(3, "x\ny", 4), (3, "x\ny", 4), (1, f"{run}\nend", 0), (2, "a a\nb b\nz", 0), (4, None, 0), (5, "", 0), (6, "q\n\n\n\n\nq", 0)]
    )


def test_long_lines_go_without_a_run(spark):
    one, half, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 60), ("b", 30), ("c", 30)))
    texts = [(1, f"{one}\n{half}\n{other}"), (2, one), (3, f"x\n\n{half}\n{other}"), (4, half), (5, f"{one}\ny")]
    found = line_runs.drop_repeated_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == {1: (texts[0][1], 0), 2: ("", 1), 3: ("x\n", 2), 4: (half, 0), 5: ("y", 1)}


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up numbers; the first card number has a right check digit.
    texts = [(1, "pay 4539578763621486, born 2024-02-29"), (2, "4539 5787 6362 1486 or 4539578763621487"), (3, None), (4, "at 10.0.0.999")]
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(texts, "doc_id long, text string"), "k").collect()}
    card, day = re.fullmatch(r"pay (\d{16}), born (20\d\d-\d\d-\d\d)", found[1].text).groups()
    assert card != "4539578763621486" and day != "2024-02-29" and found[1].replaced == 2
    assert found[2].text.replace(" ", "") == f"{card}or4539578763621487" and found[2].replaced == 1
    assert found[3].text is None and found[4].text == "at 10.0.0.999"
    pairs = spark.range(35).select(
        pseudonyms.permuted(F.floor(F.col("id") / 7), F.col("id") % 7, F.lit(5), F.lit(7), "k", F.lit("f")).alias("p")
    )
    assert pairs.distinct().count() == 35


def test_numbers_are_found_whatever_stands_next_to_them(spark):
    # Made-up numbers; the card number has a right check digit.
    card, spaced = "4539578763621486", "4539 5787 6362 1486"
    texts = [f"{card}", f"{card} 12/27", f"{spaced} 123", f"12 {card}", f"123 {spaced}", f"{card} 12.05.2024", "at 10.0.0.1.", "at 10.0.0.1.5",
             "(743) 555-3824", "+1 743 555 3824", "743-555-3824", "020 7946 0958", f"{card} 743-555-3824"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(pseudonyms.pseudonymise(docs, "k").collect())
    assert [r.replaced for r in rows] == [1, 1, 1, 1, 1, 2, 1, 0, 1, 1, 1, 1, 2]
    new = rows[0].text
    assert new != card and rows[1].text == f"{new} 12/27" and rows[3].text == f"12 {new}"
    assert rows[2].text.replace(" ", "") == f"{new}123" and rows[4].text.replace(" ", "") == f"123{new}"
    assert re.fullmatch(r"at \d+\.\d+\.\d+\.\d+\.", rows[6].text) and rows[6].text != texts[6]
    phones = [re.sub(r"\D", "", rows[i].text)[-10:] for i in (8, 9, 10)]
    assert len(set(phones)) == 1 and phones[0] != "7435553824" and rows[11].text != texts[11]


def test_every_window_has_a_row_for_each_reading(spark):
    docs = spark.createDataFrame([(1, 1, "Ann had 3 cm, left "), (2, 2, None), (3, 3, " \n"), (4, 4, "one")], "doc_id long, text_key long, text string")
    readings = [["ann", "had", "3", "cm", "left"], ["ann", "had", "#", "@", "left"], ["^", "had", "#", "@", "left"]]
    parts = [(1, r[i : i + width]) for r in readings for width in (2, 4) for i in range(5)] + [(4, ["one"])] * 6
    expected = spark.createDataFrame(parts, "doc_id long, part array<string>").select("doc_id", F.xxhash64("part").alias("window"))
    windows = decontamination._every_window(docs, [2, 4])
    assert "Python" not in windows._jdf.queryExecution().toString() and "lambda" not in windows._jdf.queryExecution().toString()
    assert sorted(windows.where("doc_id in (1, 4)").select("doc_id", "window").collect()) == sorted(expected.collect())


def test_changed_questions_are_found(spark):
    # Made-up question and variants.
    item = "Anna buys 12 kg of red apples and gives 5 of them to her brother who eats 3"
    changed = item.replace("Anna", "Omar").replace("12", "40").replace("5", "7")
    texts = [(1, f"so {item} now"), (2, f"well then {changed}."), (3, "nothing of the kind is in here at all today"), (4, None), (5, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(9, item), (8, None), (7, "short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found.collect()} == {(1, 9, True), (2, 9, False)}


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_questions_with_inserted_or_missing_words_are_found(spark):
    # Made-up question; the copies are edited on purpose.
    item = "the old baker sells warm bread near a quiet harbour while his Daughter counts coins".split()
    texts = [item[:7] + item[8:], item[:7] + ["very", "fresh"] + item[7:], item[:11] + ["Mary", "Ann"] + item[12:], item[:6]]
    assert leaks(spark, [" ".join(["so", "then", *t, "and", "more"]) for t in texts], [" ".join(item)]) == {(0, 0), (1, 0), (2, 0)}


def test_short_questions_lists_and_other_cases_are_found(spark):
    # Made-up questions.
    items = ["Who wrote Hamlet?", "12 + 35 + 7 = 54", "Name Anna Bob Carl Dora Emil Fritz Gina Hans", "Why do large grey cats sleep under Old Wooden Tables in Summer"]
    texts = [f"well, {change(i)} so" for i in items for change in (str, str.lower, str.upper)]
    assert leaks(spark, [*texts, "9 + 35 + 7 = 51", "who wrote it"], items) == {(3 * i + j, i) for i in range(4) for j in range(3)}


def test_a_common_phrase_is_no_copy(spark):
    # Made-up questions that share six words with the text.
    items = ["at the end of the day who closes the shop", "who sings at the end of the day", "at the end of the day which of them goes home to sleep"]
    assert leaks(spark, ["they were tired at the end of the day but happy"], items) == set()


def test_damage_is_located(spark):
    # Made-up archive records; the replica is damaged on purpose.
    records = spark.range(400).selectExpr("id % 3 AS file", "id * 100000 AS offset", "concat('text ', id) AS body")
    replica = records.where("offset != 500000").withColumn("body", F.expr("if(offset = 900000, 'x', body)"))
    assert fixity.audit(records, records).count() == 0
    assert {tuple(r) for r in fixity.audit(records, replica).collect()} == {(2, 500000, "missing"), (0, 900000, "altered")}


def test_quality_is_learned_without_bad_examples(spark):
    rng = np.random.default_rng(4)
    good = [(i, sentence(rng, 40).capitalize() + ".") for i in range(300)]
    bad = [(1000 + i, "BUY NOW!! " * int(rng.integers(3, 30))) for i in range(60)]  # made-up junk
    docs = spark.createDataFrame([*good, *bad, (5000, None), (5001, "")], "doc_id long, text string")
    scored = {r.doc_id: r.score for r in quality.score_quality(docs, docs.where("doc_id < 100").select("doc_id")).collect()}
    assert np.mean([scored[i] >= 0.7 for i, _ in good]) > 0.95 and np.mean([scored[i] < 0.7 for i, _ in bad]) > 0.95
    assert scored[5000] == scored[5001]
