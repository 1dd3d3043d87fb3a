"""Quality classifier: an additive model of text statistics with pairwise terms.

Each text is described by a few statistics (shares of character classes, word
lengths, repetition). Cyclic boosting of shallow trees, one statistic at a
time, learns one lookup table per statistic, then one per chosen pair of
statistics. A score is the sum of the looked-up values, so every decision can
be read from the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tokens import NOT_SPACE, buffers, map_text, runs, split_words

STATISTICS = (
    "log_bytes", "letters", "capitals", "digits", "spaces", "newlines", "punctuation", "symbols", "exclamations",
    "byte_entropy", "log_words", "word_length", "word_length_deviation", "distinct_words", "top_word",
    "same_word_again", "distinct_runs",
)

_CLASSES = np.zeros((256, 8), dtype=np.float64)
_CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)], 0] = 1
_CLASSES[65:91, 1] = 1
_CLASSES[48:58, 2] = 1
_CLASSES[[32, 9, 13], 3] = 1
_CLASSES[10, 4] = 1
_CLASSES[[ord(c) for c in ".,;:?'\"()-"], 5] = 1
_CLASSES[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"], 6] = 1
_CLASSES[ord("!"), 7] = 1


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text of a column; null counts as empty, and all its shares are 0."""
    n = len(column)
    data, offset = buffers(column)
    sizes = np.diff(offset)
    counts = np.bincount(np.repeat(np.arange(n) * 256, sizes) + data, minlength=n * 256).reshape(n, 256)
    share = counts / np.maximum(sizes, 1)[:, None]
    classes = share @ _CLASSES
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)

    words = split_words(column, NOT_SPACE)
    per_text = np.diff(words.first)
    some = np.maximum(per_text, 1)
    owner = np.repeat(np.arange(n), per_text)
    length = (words.end - words.start).astype(float)
    mean = np.bincount(owner, length, n) / some
    deviation = np.sqrt(np.maximum(np.bincount(owner, length**2, n) / some - mean**2, 0))
    distinct, top = _repetition(owner, words.hash, n)
    again = np.zeros(len(owner))
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])
    three = runs(words.hash, 3)
    whole = owner[: len(three)] == owner[2:] if len(three) else np.zeros(0, dtype=bool)
    distinct_runs, _ = _repetition(owner[: len(three)][whole], three[whole], n)
    return np.column_stack([
        np.log1p(sizes), classes[:, 0], classes[:, 1] / np.maximum(classes[:, 0], 1e-9), classes[:, 2:], entropy,
        np.log1p(per_text), mean, deviation, distinct / some, top / some, np.bincount(owner, again, n) / some,
        distinct_runs / np.maximum(per_text - 2, 1),
    ])


def _repetition(owner: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per owner, how many distinct values it has, and how often the commonest occurs."""
    top = np.zeros(n)
    if not len(owner):
        return np.zeros(n), top
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])])
    np.maximum.at(top, owner[new], np.diff(np.r_[new, len(owner)]))
    return np.bincount(owner[new], minlength=n), top


@dataclass
class AdditiveModel:
    """Lookup tables over binned statistics; without any training rows every score is 0.5."""

    cuts: np.ndarray
    intercept: float = 0.0
    single: np.ndarray | None = None
    pairs: list[tuple[int, int]] = field(default_factory=list)
    paired: list[np.ndarray] = field(default_factory=list)
    coarse: int = 4

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, v, side="right") for c, v in zip(self.cuts, x.T)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        total = np.full(len(x), self.intercept)
        if self.single is not None:
            b = self.bins(x)
            total += self.single[np.arange(b.shape[1]), b].sum(axis=1)
            for (i, j), table in zip(self.pairs, self.paired):
                total += table[b[:, i] // self.coarse, b[:, j] // self.coarse]
        return 1 / (1 + np.exp(-total))


def _line_tree(g: np.ndarray, h: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """Newton steps of a tree with up to ``leaves`` leaves over ordered bins."""
    cuts = [0, len(g)]
    gain_of = lambda a, b: a * a / (b + 1.0)
    sg, sh = np.r_[0, np.cumsum(g)], np.r_[0, np.cumsum(h)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            left, right = sh[at] - sh[a], sh[b] - sh[at]
            gain = gain_of(sg[at] - sg[a], left) + gain_of(sg[b] - sg[at], right) - gain_of(sg[b] - sg[a], sh[b] - sh[a])
            gain = np.where((left >= least) & (right >= least), gain, 0)
            if len(at) and gain.max() > best[0]:
                best = (gain.max(), int(at[gain.argmax()]))
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (sg[b] - sg[a]) / (sh[b] - sh[a] + 1.0)
    return out


def _plane_tree(g: np.ndarray, h: np.ndarray, least: float) -> tuple[np.ndarray, float]:
    """A tree that cuts one side once and each half once along the other; also its gain."""
    best, table = 0.0, np.zeros_like(g)
    for turned in (False, True):
        gg, hh = (g.T, h.T) if turned else (g, h)
        for cut in range(1, len(gg)):
            steps = [_line_tree(gg[part].sum(axis=0), hh[part].sum(axis=0), 2, least) for part in (slice(cut), slice(cut, None))]
            out = np.vstack([np.tile(steps[0], (cut, 1)), np.tile(steps[1], (len(gg) - cut, 1))])
            gain = float((out * gg - out * out * hh / 2).sum())
            if gain > best:
                best, table = gain, out.T if turned else out
    return table, best


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 5, rate: float = 0.1) -> AdditiveModel:
    """Boost the tables in turn: every statistic once a round, then the pairs that explain most of the rest."""
    if not len(y):
        return AdditiveModel(np.zeros((len(STATISTICS), 0)))
    model = AdditiveModel(np.quantile(x, np.arange(1, bins) / bins, axis=0).T)
    mean = (y.sum() + 0.5) / (len(y) + 1)
    model.intercept = float(np.log(mean / (1 - mean)))
    b, total = model.bins(x), np.full(len(y), model.intercept)
    model.single = np.zeros((x.shape[1], bins))
    least = 1.0
    for _ in range(rounds):
        for i in range(x.shape[1]):
            p = 1 / (1 + np.exp(-total))
            step = rate * _line_tree(np.bincount(b[:, i], y - p, bins), np.bincount(b[:, i], p * (1 - p), bins), 4, least)
            model.single[i] += step
            total += step[b[:, i]]
    side = bins // model.coarse
    c = b // model.coarse

    def grids(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        p, cell = 1 / (1 + np.exp(-total)), c[:, i] * side + c[:, j]
        return (np.bincount(cell, v, side * side).reshape(side, side) for v in (y - p, p * (1 - p)))

    gains = {(i, j): _plane_tree(*grids(i, j), least)[1] for i, j in combinations(range(x.shape[1]), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.paired = [np.zeros((side, side)) for _ in model.pairs]
    for _ in range(rounds // 5):
        for (i, j), table in zip(model.pairs, model.paired):
            step = rate * _plane_tree(*grids(i, j), least)[0]
            table += step
            total += step[c[:, i], c[:, j]]
    return model


def in_held_out_fold(doc_id: str = "doc_id") -> F.Column:
    """Whether crc32 of the id's text leaves 1 when divided by 3 (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def train_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model to the labelled documents outside the held-out fold.

    Up to about ``max_rows`` labelled documents, picked by a hash of their
    id, have their statistics brought to the driver. A null label or id is
    left out, and so is an id with contradicting labels.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~in_held_out_fold())
        .groupBy("doc_id").agg(F.min("quality").alias("_label"), F.max("quality").alias("_other"))
        .where("_label = _other").select("doc_id", "_label")
    )
    parts = 1_000_000
    share = int(min(1.0, max_rows / max(known.count(), 1)) * parts)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share)
    # at most about max_rows ids, so the sample goes to the documents rather than they to it
    rows = map_text(
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"),
        "_x array<double>",
        lambda texts: [pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))],
        keep=["doc_id", "_label"],
    ).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.vstack(rows["_x"]) if len(rows) else np.zeros((0, len(STATISTICS)))
    return fit(x, (rows["_label"] == 1).to_numpy(dtype=float))


def score_quality(documents: DataFrame, model: AdditiveModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` from 0 to 1 (higher: better) from the whole text; null scores as empty text."""
    return map_text(documents, "score double", lambda texts: [pa.array(model.score(text_statistics(texts)))], keep=keep)
