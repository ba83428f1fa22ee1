"""Count tokens per section of a text that is encoded as a whole."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession

#: How the vocabulary's makers split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_COUNTS = "n_tokens long, sections array<struct<start: int, end: int, tokens: int>>"


def token_spans(tokens: np.ndarray, lengths: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of every token, from the tokens' byte lengths."""
    ends = np.cumsum(lengths[tokens])
    starts = ends - lengths[tokens]
    character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1]


def attribute_tokens(docs: DataFrame, ranks_file: str, crossing: str = "first") -> DataFrame:
    """Add ``n_tokens`` and ``sections`` to every document.

    Each line of the text, with its line break, is a section: its character
    span and its number of tokens. The text is encoded once, and each token's
    character span is looked up in the sorted section spans. A token that
    crosses a boundary counts for the section of its ``first`` or ``last``
    character, so the sections add up to ``n_tokens``. Null and empty texts
    have 0 tokens and no sections. ``ranks_file`` is a vocabulary of token bytes
    in base64 with their ranks; it is read once and sent to the executors.
    Columns with the new names are replaced.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.drop("n_tokens", "sections")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=sent.value, special_tokens={})
        lengths = np.zeros(max(sent.value.values()) + 1, np.int64)
        for token, rank in sent.value.items():
            lengths[rank] = len(token)
        for frame in frames:
            totals, sections = [], []
            for text in frame["text"]:
                if not text:
                    totals.append(0)
                    sections.append([])
                    continue
                tokens = encoding.encode_to_numpy(text, disallowed_special=())
                first, last = token_spans(tokens, lengths, text.encode())
                ends = np.cumsum([len(x) + 1 for x in text.split("\n")])
                ends[-1] -= 1
                starts = np.concatenate([[0], ends[:-1]])
                if starts[-1] == ends[-1]:
                    starts, ends = starts[:-1], ends[:-1]
                owner = np.searchsorted(starts, first if crossing == "first" else last, "right") - 1
                counts = np.bincount(owner, minlength=len(starts))
                totals.append(len(tokens))
                sections.append([{"start": a, "end": b, "tokens": n} for a, b, n in zip(starts.tolist(), ends.tolist(), counts.tolist())])
            yield frame.assign(n_tokens=totals, sections=sections)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(count, f"{schema}, {_COUNTS}")


def section_tokens(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    ranks = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return attribute_tokens(docs, ranks).drop("text")
