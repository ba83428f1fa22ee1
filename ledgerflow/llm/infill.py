"""Rearrange texts so that a model learns to fill in their middle, and put them back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_PIECE = 1 << 16


def unit_ends(text: bytes) -> np.ndarray:
    """Byte offsets at which the units of a UTF-8 text end.

    A unit is a word with the white space before it. White space at the end of
    the text is a unit of its own.
    """
    if not text:
        return np.empty(0, np.int64)
    blank = _BLANK[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(blank[1:] & ~blank[:-1]) + 1, len(text))


def _reverse(data: bytearray, start: int, end: int) -> None:
    """Reverse ``data[start:end]`` in place, with a fixed amount of extra memory."""
    while end - start > 1:
        n = min((end - start) // 2, _PIECE)
        front = data[start : start + n]
        data[start : start + n] = data[end - n : end][::-1]
        data[end - n : end] = front[::-1]
        start, end = start + n, end - n


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbours ``data[start:middle]`` and ``data[middle:end]`` in place."""
    _reverse(data, start, middle)
    _reverse(data, middle, end)
    _reverse(data, start, end)


def rearranged(text: bytes, cut: int, end: int, form: str) -> bytes:
    """The text with its middle ``text[cut:end]`` last and every part marked.

    ``psm`` gives prefix, suffix, middle; ``spm`` gives suffix, prefix, middle.
    """
    data = bytearray(text)
    data[end:end] = SUFFIX
    data[cut:cut] = MIDDLE
    data[0:0] = PREFIX
    cut, end = cut + len(PREFIX), end + len(PREFIX) + len(MIDDLE)
    rotate(data, cut if form == "psm" else 0, end, len(data))
    return bytes(data)


def put_back(text: bytes, form: str) -> bytes:
    """The original of a text that ``rearranged`` made in this form."""
    if form == "plain":
        return text
    data = bytearray(text)
    if form == "psm":
        start = data.index(SUFFIX)
        rotate(data, start, data.index(MIDDLE), len(data))
    else:
        rotate(data, 0, data.index(PREFIX), len(data))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(mark)
        del data[at : at + len(mark)]
    return bytes(data)


def _characters(data: bytes) -> int:
    return int(((np.frombuffer(data, np.uint8) & 0xC0) != 0x80).sum())


def _column(values: pa.Array) -> list[bytes]:
    return [v or b"" for v in values.to_pylist()]


def _draws(seed: int, key: Column) -> list[Column]:
    """Four integers of 32 bits from the hash of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Add the column ``infill``: every document, ``share`` percent of them rearranged.

    Two cuts between units, drawn from the seed and the doc_id, part a text into
    prefix, middle and suffix; each part may be empty. ``suffix_first`` percent
    of the rearranged texts take the form ``spm``, the others ``psm``. Null and
    empty texts and texts that already hold a mark stay ``plain``.

    ``infill`` has the fields ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output`` (UTF-8 bytes). Rows without a
    doc_id share their draw, and so do repeated rows. A column ``infill`` of
    ``docs`` is replaced.
    """

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def infill(texts: pa.Array, a: pa.Array, b: pa.Array, use: pa.Array, order: pa.Array) -> pa.Array:
        rows = []
        for text, *draws in zip(_column(texts), a.to_pylist(), b.to_pylist(), use.to_pylist(), order.to_pylist()):
            ends = unit_ends(text)
            n = len(ends)
            if not text or draws[2] % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((n, "plain", None, None, text))
                continue
            cut, end = (int(ends[i - 1]) if i else 0 for i in sorted(d % (n + 1) for d in draws[:2]))
            form = "spm" if draws[3] % 100 < suffix_first else "psm"
            rows.append((n, form, _characters(text[:cut]), _characters(text[cut:end]), rearranged(text, cut, end, form)))
        types = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}
        parts = zip(*rows) if rows else [[]] * len(types)
        return pa.StructArray.from_arrays([pa.array(p, t) for p, t in zip(parts, types.values())], names=list(types))

    return docs.withColumn("infill", infill(F.col("text").cast("binary"), *_draws(seed, F.col("doc_id"))))


@F.arrow_udf(BinaryType())
def original(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The UTF-8 bytes of the texts that ``fill_in_middle`` rearranged; empty for null."""
    return pa.array([put_back(t, f or "plain") for t, f in zip(_column(outputs), forms.to_pylist())], pa.binary())


def infilled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Form and cuts of every document, with digests of the output and of the text rebuilt from it."""
    docs = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "infill.*").select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original("output", "form"), 256).alias("restored_sha256"),
    )
