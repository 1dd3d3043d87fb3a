"""Benchmark decontamination: find and remove passages of test items in training texts.

Every run of ``window`` consecutive words of a test item (or the whole item,
if it is shorter) goes into a hash set that all tasks get. Each training text
is scanned once against it; a hash that is found is verified by the words
themselves.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tokens import LETTERS_DIGITS, cut_words, map_text, packed, runs, split_words, unpacked
from feedmart.session import shared_dir

#: Most test windows given to the tasks at once; more are scanned for in further passes.
WINDOWS_AT_ONCE = 200_000


def test_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per item and distinct window: item_id (text), length, hash, words."""

    def windows(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, LETTERS_DIGITS)
        out = []
        for a, b in zip(words.first, words.first[1:]):
            length = min(window, b - a)
            hashes = runs(words.hash[a:b], length).view(np.int64) if length else []
            out.append([(int(length), int(h), words.text(i, i + length)) for i, h in enumerate(hashes, a)])
        return [pa.array(out, pa.list_(pa.struct([("length", pa.int32()), ("hash", pa.int64()), ("words", pa.string())])))]

    found = map_text(benchmark, "_w array<struct<length int, hash bigint, words string>>", windows, keep=["item_id"])
    return found.select(F.col("item_id").cast("string"), F.explode("_w").alias("w")).select("item_id", "w.*").distinct()


def _scan(documents: DataFrame, windows: list, hits: str, items: str) -> DataFrame:
    """Add the positions of words inside any of ``windows`` and the ids of their items."""
    table: dict[int, dict[int, dict[str, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for w in windows:
        table[w["length"]][w["hash"]][w["words"]] |= {w["item_id"]} - {None}
    plain = {n: {h: dict(texts) for h, texts in by_hash.items()} for n, by_hash in table.items()}
    shared = documents.sparkSession.sparkContext.broadcast(plain)

    def found(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, LETTERS_DIGITS)
        hit = np.zeros(len(words.start) + 1, dtype=np.int64)
        of_text: list[set[str]] = [set() for _ in range(len(texts))]
        for length, by_hash in shared.value.items():
            hashes = runs(words.hash, length).view(np.int64)
            for i in np.flatnonzero(np.isin(hashes, np.fromiter(by_hash, np.int64, len(by_hash)))).tolist():
                text = int(np.searchsorted(words.first, i, side="right")) - 1
                same = by_hash[int(hashes[i])].get(words.text(i, i + length)) if i + length <= words.first[text + 1] else None
                if same is not None:
                    hit[i] += 1
                    hit[i + length] -= 1
                    of_text[text] |= same
        inside = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
        at = np.searchsorted(inside, words.first)
        positions = inside - np.repeat(words.first[:-1], np.diff(at))
        return [
            pa.array(np.diff(words.first)),
            pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(positions, pa.int32())),
            pa.array([sorted(x) for x in of_text], pa.list_(pa.string())),
        ]

    return map_text(documents, f"n_words bigint, {hits} array<int>, {items} array<string>", found)


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add n_words, leaked_words (positions of words in test windows) and leaked_items (their item ids, sorted).

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased. A null text has no words. The words of an item without
    an id are found, too, but add no id. The windows are passed to every
    task, up to WINDOWS_AT_ONCE; further ones take further passes, with the
    documents written to the shared folder in between, so that a larger
    benchmark needs more time but not more memory.
    """
    windows = test_windows(benchmark, window)
    passes = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    out = documents
    for k in range(passes):
        if k:
            shared_dir(documents.sparkSession)
            out = out.checkpoint()
        out = _scan(out, windows.where(F.pmod("hash", F.lit(passes)) == k).collect(), f"_hits{k}", f"_items{k}")
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{name}{k}" for k in range(passes)]))))
    return out.select(
        *[F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("n_words", "leaked_words", "leaked_items")],
        "n_words", union("_hits").alias("leaked_words"), union("_items").alias("leaked_items"),
    )


def remove_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """The documents without leaked passages, in their own columns.

    A document of which more than the share ``most`` of the words leaked is
    removed; from others, each leaked run is cut out, with what stands
    between its words. Documents without leaks stay as they are.
    """

    def cut(texts: pa.Array, leaked: pa.Array) -> list[pa.Array]:
        runs_of = [np.split(x, np.flatnonzero(np.diff(x) > 1) + 1) if x else [] for x in leaked.to_pylist()]
        return [cut_words(texts, [[(int(r[0]), int(r[-1]) + 1) for r in x] for x in runs_of], LETTERS_DIGITS)]

    found = find_leaks(packed(documents), benchmark, window).where(F.size("leaked_words") <= most * F.col("n_words"))
    return unpacked(map_text(found, "text string", cut, keep=["_row"], also=["leaked_words"]), documents.columns)
