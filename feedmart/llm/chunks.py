"""Document fingerprints from content-defined chunks.

A gear hash of the last 32 bytes decides where a chunk may end, so an edit
moves only the ends near it. Chunk ends are normalised: a stricter condition
holds before the usual length, an easier one after it. A fingerprint is the
set of chunk digests, each with its chunk's length; how much of one text
another contains is measured by the lengths of the chunks they share.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.llm.tokens import buffers, map_text, mix, span_hashes

SHORTEST, USUAL, LONGEST = 16, 64, 256
#: Hash bits that must be 0 at a chunk's end, before and after the usual length.
STRICT_BITS, EASY_BITS = 7, 5
#: Hexadecimal digits of a chunk's digest and of its length.
DIGEST_DIGITS, LENGTH_DIGITS = 10, 3

_GEAR = (mix(np.arange(1001, 1257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _gear_hashes(data: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """At each byte, the sum of its text's last 32 bytes' gear values, each shifted by its distance."""
    out = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        out[width:] += out[:-width] << np.uint32(width)
    own = (offset[:-1] > 0) & (offset[:-1] < offset[1:])
    start, end, steps = offset[:-1][own][:, None], offset[1:][own][:, None], np.arange(31)
    before = out[start - 1] << (steps + 1).astype(np.uint32)  # what the texts before add to a text's first bytes
    inside = start + steps < end
    out[(start + steps)[inside]] -= before[inside]
    return out


def _ends(strict: list[int], easy: list[int], a: int, b: int) -> list[int]:
    """The chunk ends of the text data[a:b]."""
    out = []
    while b - a > SHORTEST:
        i = bisect_left(strict, a + SHORTEST)
        if i < len(strict) and strict[i] < a + USUAL:
            end = strict[i]
        else:
            i = bisect_left(easy, a + USUAL)
            end = min(easy[i] if i < len(easy) else b, a + LONGEST)
        if end >= b:
            break
        out.append(end)
        a = end
    return [*out, b]


def fingerprint(texts: pa.Array) -> list[str]:
    """Each text's chunk digests and lengths in hexadecimal digits, sorted; empty for an empty or null text."""
    data, offset = buffers(texts)
    if not len(data):
        return [""] * len(texts)
    hashes = _gear_hashes(data, offset) >> np.uint32(32 - STRICT_BITS)
    strict = (np.flatnonzero(hashes == 0) + 1).tolist()
    easy = (np.flatnonzero(hashes >> np.uint32(STRICT_BITS - EASY_BITS) == 0) + 1).tolist()
    starts, ends, first = [], [], [0]
    for a, b in zip(offset.tolist(), offset[1:].tolist()):
        if b > a:
            own = _ends(strict, easy, a, b)
            starts += [a, *own[:-1]]
            ends += own
        first.append(len(ends))
    start, end = np.array(starts), np.array(ends)
    digests = (span_hashes(data, start, end) >> np.uint64(64 - 4 * DIGEST_DIGITS)).tolist()
    chunks = [f"{d:0{DIGEST_DIGITS}x}{n:0{LENGTH_DIGITS}x}" for d, n in zip(digests, (end - start).tolist())]
    return ["".join(sorted(set(chunks[a:b]))) for a, b in zip(first, first[1:])]


def containment(one: str, other: str) -> float:
    """The share of the shorter text's chunks, by length, that the other has, from 0 to 1.

    Equal fingerprints give 1, two empty ones too; an empty and another one 0.
    """
    if one == other:
        return 1.0
    step = DIGEST_DIGITS + LENGTH_DIGITS
    a, b = ({x[i : i + step] for i in range(0, len(x), step)} for x in (one, other))
    length = lambda chunks: sum(int(c[DIGEST_DIGITS:], 16) for c in chunks)
    return length(a & b) / max(min(length(a), length(b)), 1)


def add_fingerprints(
    df: DataFrame, texts: Mapping[str, str], likeness: Mapping[str, tuple[str, str]], keep: list[str] | None = None
) -> DataFrame:
    """Add a fingerprint for each text column, and the containment of pairs of them.

    ``texts`` maps new columns to text columns, ``likeness`` new columns to
    two of those new columns.
    """
    columns = list(texts.values())

    def made(*arrays: pa.Array) -> list[pa.Array]:
        found = {name: fingerprint(a) for name, a in zip(texts, arrays)}
        near = [[containment(a, b) for a, b in zip(found[x], found[y])] for x, y in likeness.values()]
        return [*(pa.array(x, pa.string()) for x in found.values()), *(pa.array(x, pa.float64()) for x in near)]

    new = ", ".join([*(f"`{x}` string" for x in texts), *(f"`{x}` double" for x in likeness)])
    return map_text(df, new, made, keep=keep, text=columns[0], also=columns[1:])
