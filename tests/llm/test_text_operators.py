"""Fill-in-the-middle texts, importance resampling and byte-level BPE against plain Python."""

import base64
import hashlib
import math
import os
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import regex
import tiktoken

from ledgerflow.llm import byte_bpe, infill, resampling
from ledgerflow.llm.tables import Steps
from ledgerflow.llm.token_counts import SPLIT

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
FEATURE = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(data):
    return hashlib.sha256(data).hexdigest()


def draws(seed, doc_id):
    digest = sha(f"{seed}:{'' if doc_id is None else doc_id}".encode())
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    """All small documents, and made-up odd ones: null, blank, marked, repeated and very long texts."""
    odd = [None, "", " ", " \t\n\x0b ", "one", "é  è　ü\xa0 \x85x ", "a <P> b", "<", "<S <M P>", "\U0001f600's  we'LL they'll\n\n\n 12 ", "x" * 70_000,
           "naïve ​İ " * 30_000, " " * 3_000_000 + "end", "Word wORD 9word " * 9]
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    rows += [(10**10 + i, t) for i, t in enumerate(odd * 3)]
    return [*rows, rows[0], rows[0], (None, "no id " * 12), (None, None), (-5, "less than nothing " * 9)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The further columns bear names that the operators use themselves.
    named = [(i, t, "own", "own", "own", 7) for i, t in texts]
    return spark.createDataFrame(named, "doc_id long, text string, tokens string, infill string, rank string, score int").repartition(5).persist()


def expected_infill(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    h = draws(42, doc_id)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), out


def test_middles_move_to_the_end_and_back(docs, texts):
    made = infill.fill_in_middle(docs)
    assert made.columns == docs.columns
    rows = made.select("doc_id", "text", "score", "infill.*", infill.original("infill.output", "infill.form").alias("back")).collect()
    found = Counter((r.doc_id, r.text, r.n, r.form, r.prefix_chars, r.middle_chars, bytes(r.output).decode()) for r in rows)
    assert found == Counter((i, t, *expected_infill(i, t)) for i, t in texts)
    assert all(bytes(r.back).decode() == (r.text or "") and r.score == 7 for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def expected_ranks(texts, target):
    def buckets(text):
        words = FEATURE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [crc32(w.encode()) % 10_000 for w in words]

    corpus, wanted = (Counter(b for t in some for b in buckets(t)) for some in ([t for _, t in texts], target))
    all_corpus, all_wanted = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in texts:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in found)
        noise = math.floor(-1000 * math.log(-math.log((draws(2024, doc_id)[0] + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, weight + noise))
    enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    return Counter([(*r, i if i <= len(enough) // 10 else None) for i, r in enumerate(enough, 1)] + [(*r, None) for r in rows if r[1] < 20])


def test_importance_ranks_equal_a_plain_sort(spark, docs, texts, sf0001):
    target = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    found = Counter(map(tuple, resampling.importance_ranks(docs, target).collect()))
    assert found == expected_ranks(texts, [r.text for r in target.select("text").collect()])


def test_runs_of_words_do_not_depend_on_pieces(monkeypatch):
    text = b"one TWO three, four five one two"
    words = text.lower().replace(b",", b"").split()
    runs = [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    for piece in (1 << 20, 6):
        monkeypatch.setattr(resampling, "_PIECE", piece)
        found, n = resampling.feature_buckets(text, 3, 10**9)
        assert n == 7 and sorted(found) == sorted(crc32(r) % 10**9 for r in runs)


def test_radix_ranks_ties_keep_their_order(spark):
    rng = np.random.default_rng(3)
    made = [(int(a), int(b), i) for i, (a, b) in enumerate(zip(rng.integers(0, 3, 500), rng.integers(0, 40_000, 500) // 9000 * 9000))]
    rows = spark.createDataFrame(made, "a long, b long, i long").coalesce(1)
    found = resampling.radix_ranked(rows, ["a", "b"], Steps(spark, "radix")).orderBy("rank").collect()
    assert [(r.a, r.b, r.i) for r in found] == sorted(made) and [r["rank"] for r in found] == list(range(1, 501))


def test_tokens_equal_those_of_another_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    other = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    known = {}
    for _, text in texts:
        # Several million blanks in a row are too many for the other library.
        if len(text or "") < 1_000_000:
            known[text] = other.encode_ordinary(text or "")
    made = byte_bpe.encode(docs, path)
    assert made.columns == docs.columns
    rows = made.select("text", "tokens.*", byte_bpe.decoded(made["tokens.ids"], path).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert bytes(r.back).decode() == (r.text or "")
        ids, spans = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.spans, "<u4").reshape(-1, 2)
        if r.text in known:
            assert ids.tolist() == known[r.text]
        if r.text:
            assert len(ids) == len(spans) and spans[0, 0] == 0 and spans[-1, 1] == len(r.text)
            assert (spans[1:, 0] <= spans[:-1, 1]).all() and (spans[:, 0] < spans[:, 1]).all()


def test_tokens_equal_plain_merging_and_nothing_is_kept_between_texts(monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def merged(part):
        parts = [part[i : i + 1] for i in range(len(part))]
        while len(parts) > 1:
            rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[p] for p in parts]

    encoded = byte_bpe.encoder(ranks)
    text = "The naïve  \U0001f600 12345 we'll\n\n\n " + " " * 90 + "unbelievable\t\tend " + "\u3000" * 70
    expected = [i for part in regex.findall(SPLIT, text) for i in merged(part.encode())]
    for piece, blanks in ((1 << 20, 65_000), (5, 65_000), (5, 2), (1 << 20, 60)):
        monkeypatch.setattr(byte_bpe, "_PIECE", piece)
        monkeypatch.setattr(byte_bpe, "_LONG_BLANKS", re.compile(rf"\s{{{blanks},}}"))
        assert np.frombuffer(encoded(text)[0], "<u4").tolist() == expected

    tracemalloc.start()
    for i in range(20):
        encoded(" ".join(f"{x:x}" for x in range(i * 20_000, (i + 1) * 20_000)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 1_000_000


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert infill.fill_in_middle(none).count() == resampling.importance_ranks(none, none).count() == byte_bpe.encode(none, path).count() == 0
