"""Encode texts with a byte-level BPE vocabulary, and decode them again."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.token_counts import SPLIT, token_spans

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters of a text that are encoded together, at least.
_PIECE = 1 << 20
#: Blanks that are too many for the split pattern, which looks ahead after them.
_LONG_BLANKS = re.compile(f"[{_SPACE}]{{65000,}}")
#: The end of a word. The vocabulary's split never joins what lies on both sides of it.
_WORD_END = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")
#: Texts whose tokens a task holds at a time.
_TEXTS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with a base64 token and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Pieces of a text that are encoded apart, in order, each with whether it is one unit of the split.

    Only very long runs of blanks are such units: the split keeps all blanks
    but the last before a word together, and all at the end of a text.
    """
    at = 0
    while at < len(text):
        end = _WORD_END.search(text, at + _PIECE)
        end = end.end() if end else len(text)
        for run in _LONG_BLANKS.finditer(text, at, end):
            last = run.end() - (run.end() < len(text))
            if at < run.start():
                yield text[at : run.start()], False
            yield text[run.start() : last], True
            at = last
        if at < end:
            yield text[at:end], False
        at = end


def encoder(ranks: dict[bytes, int]) -> Callable[[str], tuple[bytes, bytes]]:
    """A function that gives the packed ids and spans of a text, as ``encode`` describes them."""
    by_words, whole = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (SPLIT, r"(?s:.+)"))
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = list(map(len, ranks))

    def encoded(text: str) -> tuple[bytes, bytes]:
        ids, spans, start = [], [], 0
        for piece, unit in _pieces(text):
            found = np.array((whole if unit else by_words).encode_ordinary(piece), "<u4")
            first, last = token_spans(found, lengths, piece.encode())
            ids.append(found.tobytes())
            spans.append((np.stack([first, last + 1], 1) + start).astype("<u4").tobytes())
            start += len(piece)
        return b"".join(ids), b"".join(spans)

    return encoded


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``tokens`` to every document: its ``ids`` and their ``spans``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers, the
    form in which training loaders read them. ``spans`` packs, in the same way,
    the first character of each token and the one after its last. Tokens that
    share a character split over them both count it whole. Null and empty texts
    have no tokens. A column ``tokens`` of ``docs`` is replaced.

    Long texts are encoded in pieces and a few texts are held at a time, so a
    task's memory does not grow with the number of its texts or their words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    @F.arrow_udf("ids binary, spans binary")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded = encoder(sent.value)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                found = [encoded(text or "") for text in batch[at : at + _TEXTS].to_pylist()]
                yield pa.StructArray.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], names=["ids", "spans"])

    return docs.withColumn("tokens", tokens("text"))


def decoded(ids: Column, ranks_file: str) -> Column:
    """The bytes that packed token ids stand for; empty for null.

    Bytes are joined before anything reads them as characters, so characters that
    are split over tokens come out whole.
    """
    ranks = read_ranks(ranks_file)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    sent = SparkSession.active().sparkContext.broadcast(table)

    @F.arrow_udf("binary")
    def join(packed: pa.Array) -> pa.Array:
        known = sent.value
        texts = (b"".join(map(known.__getitem__, np.frombuffer(p.as_py() or b"", "<u4").tolist())) for p in packed)
        return pa.array(texts, pa.binary())

    return join(ids)


def encoded_documents(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes decoded from them."""
    ranks = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = encode(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), ranks).select("doc_id", "tokens.ids")
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
