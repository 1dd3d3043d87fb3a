"""Vectorised word splitting and hashing of Arrow text columns.

A text column in Arrow is one UTF-8 buffer with offsets. Word characters are a
set of byte values here, and all bytes of a non-ASCII character are 0x80 or
more, so words are found with a 256-entry table over the buffer, and hashed
with prefix sums, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text worked on at once; a longer text is taken whole.
CHUNK_BYTES = 1_000_000
#: Rows that Spark hands to Python at once. Its own 10,000 are made for short rows; as many texts are 30 MB and more.
BATCH_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Everything but the ASCII white space characters space, tab, LF, VT, FF and CR.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, lower-case ASCII letters and every non-ASCII character.
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[0x80:] = True
LETTERS_DIGITS[ord("0") : ord("9") + 1] = True
LETTERS_DIGITS[ord("a") : ord("z") + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int, inverse: bool) -> np.ndarray:
    out = np.full(n, _BASE_INVERSE if inverse else _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end], whatever stands around it."""
    room = max(1 << 20, 1 << len(data).bit_length())  # few sizes, as they are kept
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(room, False)[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(room, True)[start])


@dataclass
class Words:
    """The words of several texts, in order.

    ``data`` is the (lower-cased) UTF-8 text; word i is data[start[i]:end[i]]
    with the 64-bit hash[i]; text t owns words first[t]:first[t + 1] and bytes
    offset[t]:offset[t + 1].
    """

    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text(self, i: int, j: int) -> str:
        """Words i to j - 1 joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[i:j], self.end[i:j])).decode()


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its offsets from 0; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of each text: maximal runs of ``word_bytes``."""
    data, offset = buffers(column)
    if lower:
        data = LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(data, offset, none, none, np.zeros(0, dtype=np.uint64), np.zeros(len(column) + 1, dtype=np.int64))
    inside = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offset[:-1][offset[:-1] < offset[1:]]
    starts[edges] = inside[edges]  # a word never runs on into the next text
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, offset, start, end, span_hashes(data, start, end), np.searchsorted(start, offset))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(_BASE)
        out += hashes[i : i + n]
    return mix(out)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about CHUNK_BYTES of ``column``, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(total):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + CHUNK_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to


def map_text(
    df: DataFrame,
    new: str,
    columns_of: Callable[..., list[pa.Array]],
    keep: Sequence[str] | None = None,
    text: str = "text",
    also: Sequence[str] = (),
) -> DataFrame:
    """Add the columns ``new`` (DDL) that ``columns_of`` makes from the text column.

    ``columns_of`` gets the texts of some rows, then their values in each
    column of ``also``. ``keep`` names the input columns to return (all by
    default). An input column with the name of a new one is replaced by it.
    Sets the session's Arrow batches to BATCH_ROWS rows.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    added = StructType.fromDDL(new)
    names = {f.name.lower() for f in added}
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    schema = StructType([df.schema[c] for c in keep] + list(added))
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            column = lambda c: batch.column(batch.schema.get_field_index(c))
            old, made = [column(c) for c in keep], columns_of(*[column(c) for c in (text, *also)])
            yield pa.RecordBatch.from_arrays(
                [*old, *(a.cast(t) for a, t in zip(made, types, strict=True))], names=schema.names
            )
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks

    return df.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, text, *also])]).mapInArrow(run, schema)


def cut_words(texts: pa.Array, spans: list[list[tuple[int, int]]], word_bytes: np.ndarray) -> pa.Array:
    """The texts without the spans of words [first, last) named for each, and without what stands inside a span."""
    out = texts.to_pylist()
    for i, own in enumerate(spans):
        if own:
            words, data = split_words(texts.slice(i, 1), word_bytes), out[i].encode()
            edges = [0, *(x for a, b in own for x in (words.start[a], words.end[b - 1])), len(data)]
            out[i] = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
    return pa.array(out, pa.string())


def packed(documents: DataFrame) -> DataFrame:
    """``text``, and all other columns as ``_row``, where names of further columns can't clash with theirs."""
    others = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "text"]
    return documents.select("text", F.struct(F.lit(0).alias("_"), *others).alias("_row"))


def unpacked(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns of rows made by ``packed``, with the text as it is now."""
    return rows.select(*[F.col("text").alias(c) if c.lower() == "text" else F.col(f"_row.`{c}`") for c in columns])
