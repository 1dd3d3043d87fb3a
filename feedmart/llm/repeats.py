"""Passages that repeat across documents, found with a suffix array of what may repeat.

A full suffix array holds every word position. Here only those are kept where
the text itself chooses one: of the WINDOW runs of RUN words in LEAST words in a
row, the one with the smallest hash. Equal passages so have equal places, about
one in ten words, and only places that several documents have can repeat. Each
is kept with hashes that reach up to WINDOW - 1 words to the left and right.
Spark sorts and groups them, so that equal ones stand together after the
smallest doc_id, and the hashes say how far each match extends to both sides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.tokens import NOT_SPACE, cut_words, map_text, mix, packed, runs, split_words, unpacked
from feedmart.session import shared_dir

RUN, WINDOW = 30, 21
#: The shortest passage reported, in words.
LEAST = RUN + WINDOW - 1
#: 64-bit words of the filter that all tasks get: 16 MB, whatever the size of the corpus.
FILTER_WORDS = 1 << 21


def _passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every LEAST words in a row: their text, their place in it, their key and the hash of them all."""
    words = split_words(texts, NOT_SPACE, lower=False)
    low = keys = runs(words.hash, RUN)
    if len(keys) < WINDOW:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    start = np.arange(len(low))
    text = np.searchsorted(words.first, start, side="right") - 1
    whole = start + LEAST <= words.first[text + 1]
    start, text = start[whole], text[whole]
    every = mix(mix(keys[start]) + keys[start + WINDOW - 1])  # the first and the last RUN words overlap
    return text, start - words.first[text], low[start].view(np.int64), every.view(np.int64)


def _lists(text: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), values)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before."""
    return np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)][: len(columns[0])]


def _repeated_keys(documents: DataFrame) -> np.ndarray:
    """A bitmap with the places of all keys that several documents have (and, by chance, of some others)."""

    def keys(texts: pa.Array) -> list[pa.Array]:
        text, _, key, _ = _passages(texts)
        new = _changes(text, key)  # neighbours mostly have the same key
        text, key = text[new], key[new]
        order = np.lexsort((key, text))  # a key counts once a text
        text, key = text[order], key[order]
        new = _changes(text, key)
        return [_lists(text[new], len(texts), pa.array(key[new]))]

    found = map_text(documents, "keys array<bigint>", keys, keep=[]).select(F.explode("keys").alias("key"))
    bits = (
        found.groupBy("key").count().where("count > 1")
        .groupBy(F.pmod("key", F.lit(FILTER_WORDS)).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(shiftright(key, 40), 64) as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(FILTER_WORDS, dtype=np.int64)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return out


def _suffixes(documents: DataFrame, repeated: np.ndarray) -> DataFrame:
    """The suffixes that may repeat, one for each place with the smallest run: doc_id, at, windows, kind.

    ``windows`` are the hashes of the passages of LEAST words that have this
    place in common, WINDOW at most, from word ``at`` on. They tell how far a
    match reaches to either side. Suffixes with equal ones are of one ``kind``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(repeated)

    def suffixes(texts: pa.Array) -> list[pa.Array]:
        text, at, key, every = _passages(texts)
        some = (shared.value[key % FILTER_WORDS] >> ((key >> 40) % 64)) & 1 == 1
        text, at, key, every = text[some], at[some], key[some], every[some]
        head = np.flatnonzero(_changes(text, key))
        since = np.arange(len(text)) - np.repeat(head, np.diff(np.r_[head, len(text)]))
        head = np.flatnonzero(since % WINDOW == 0)  # the same run may be the smallest again and again
        kind = np.add.reduceat(mix(every.view(np.uint64)), head) if len(head) else head
        windows = pa.ListArray.from_arrays(pa.array(np.r_[head, len(text)], pa.int32()), pa.array(every))
        found = pa.StructArray.from_arrays([pa.array(at[head].astype(np.int64)), windows, pa.array(kind.view(np.int64))], names=["at", "windows", "kind"])
        return [_lists(text[head], len(texts), found)]

    columns = "array<struct<at: bigint, windows: array<bigint>, kind: bigint>>"
    return map_text(documents, f"found {columns}", suffixes, keep=["doc_id"]).select("doc_id", F.explode("found").alias("s")).select("doc_id", "s.*")


def _reaches(suffixes: DataFrame) -> DataFrame:
    """For each kind of suffix, the words [low, high) that it shares, and the smallest doc_id that has them.

    The first document of each kind stands for all others, so a passage that
    many documents have is looked at once.
    """
    kinds = suffixes.groupBy("kind").agg(F.min("doc_id").alias("doc_id"), F.max("windows").alias("windows"))
    windows = kinds.select("kind", "doc_id", F.posexplode("windows").alias("low", "window"))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("other"))
    return windows.join(first, "window").groupBy("kind", "other").agg(F.min("low").alias("low"), (F.max("low") + LEAST).alias("high"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document with passages that stand in documents of smaller doc_id: doc_id, passages, also_in.

    ``passages`` are the spans of words [first, last), split at ASCII white
    space, that are part of a run of LEAST or more words shared with an
    earlier document; ``also_in`` names, for each LEAST words
    of them, the smallest doc_id that has these. Repetition within one
    document does not count. Rows of one doc_id count as one document; rows
    without doc_id are not looked at.
    """
    shared_dir(documents.sparkSession)
    known = documents.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
    suffixes = _suffixes(known, _repeated_keys(known)).checkpoint()
    matches = suffixes.select("doc_id", "at", "kind").join(_reaches(suffixes), "kind").where("doc_id > other").select(
        "doc_id", (F.col("at") + F.col("low")).alias("first"), (F.col("at") + F.col("high")).alias("last"), "other"
    )
    # spans that touch or overlap are one: a new one begins behind all that came before
    order = Window.partitionBy("doc_id").orderBy("first", "last", "other")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")
    return (
        matches.withColumn("begins", begins).withColumn("span", F.sum("begins").over(order))
        .groupBy("doc_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set("other").alias("others"))
        .groupBy("doc_id").agg(
            F.array_sort(F.collect_list(F.struct("first", "last"))).alias("passages"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("others")))).alias("also_in"),
        )
    )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents with every repeated passage left only in the one of smallest doc_id, in their own columns.

    A document of which no word is left is removed; texts without repeated
    passages, empty ones too, stay as they are.
    """
    passages = repeated_passages(documents).select(F.col("doc_id").alias("_id"), "passages")
    joined = packed(documents).join(passages, F.col("_row.doc_id") == F.col("_id"), "left")

    def cut(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        return [cut_words(texts, [[(s["first"], s["last"]) for s in x or ()] for x in spans.to_pylist()], NOT_SPACE)]

    done = map_text(joined, "text string", cut, keep=["_row", "passages"], also=["passages"])
    left = F.col("passages").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return unpacked(done.where(left), documents.columns)
