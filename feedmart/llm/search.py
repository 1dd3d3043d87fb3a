"""Ranked lexical search for many queries at once, with the sums that queries share worked out once.

A document's score is a sum over the query's terms, and queries have many terms
in common. So pairs of terms, then pairs of pairs, that several queries hold are
sought first: each becomes a node whose partial score is the sum of two others.
All nodes make a graph that ends in the queries. Over each batch of documents
the partial scores of every node are then filled layer by layer, each once.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedmart.llm.tokens import BATCH_ROWS, LETTERS_DIGITS, chunks, map_text, split_words

#: Terms of the queries that are searched for in one pass over the documents; further queries take further passes.
TERMS_AT_ONCE = 100_000
#: Of a query's nodes that others hold too, how many are paired in each round; it bounds the time spent, not the results.
PAIRED = 32
#: Partial scores held at once by a task.
CELLS = 2_000_000


@dataclass
class Sharing:
    """How queries are summed up: node n_terms + i is the sum of two earlier ones, made layer by layer."""

    layers: list[tuple[np.ndarray, np.ndarray]]
    nodes: list[list[int]]

    def size(self, n_terms: int) -> int:
        return n_terms + sum(len(left) for left, _ in self.layers)


def share_terms(queries: list[list[int]], n_terms: int) -> Sharing:
    """Find the sums that several queries need. ``queries`` holds each one's distinct terms, from 0 to n_terms - 1."""
    left, layers, made = [set(q) for q in queries], [], n_terms
    while True:
        holders = Counter(itertools.chain.from_iterable(left))
        common = [sorted((n for n in q if holders[n] > 1), key=lambda n: (-holders[n], n))[:PAIRED] for q in left]
        pairs = Counter(pair for q in common for pair in itertools.combinations(q, 2))
        new: dict[tuple[int, int], int] = {}
        for query, nodes in zip(left, common):
            found = [p for p in itertools.combinations(nodes, 2) if pairs[p] > 1]
            for pair in sorted(found, key=lambda p: (-pairs[p], p)):
                if query.issuperset(pair):
                    query.difference_update(pair)
                    query.add(new.setdefault(pair, made + len(new)))
        if not new:
            return Sharing(layers, [sorted(q) for q in left])
        layers.append(tuple(np.array(side) for side in zip(*new)))
        made += len(new)


@dataclass
class _Search:
    """What a task needs: sorted term hashes with their weights, the sharing, and the corpus's figures."""

    terms: np.ndarray
    weights: np.ndarray
    sharing: Sharing
    n_documents: int
    n_words: int
    best: int

    def scores(self, counts: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The score of each query and document, from counts[term, document] and the documents' sizes."""
        m = 10 + (90 * n * self.n_documents) // max(self.n_words, 1)
        parts = np.zeros((self.sharing.size(len(self.terms)), len(n)), dtype=np.int64)
        term, doc = np.nonzero(counts)
        tf = counts[term, doc]
        parts[term, doc] = self.weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[doc]))
        done = len(self.terms)
        for left, right in self.sharing.layers:
            np.add(parts[left], parts[right], out=parts[done : done + len(left)])
            done += len(left)
        nodes = self.sharing.nodes
        some = np.array([i for i, q in enumerate(nodes) if q], dtype=np.int64)
        out = np.zeros((len(nodes), len(n)), dtype=np.int64)
        if len(some):
            first = np.cumsum([0] + [len(nodes[i]) for i in some])[:-1]
            out[some] = np.add.reduceat(parts[np.concatenate([nodes[i] for i in some])], first, axis=0)
        return out


def _counts(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Counts of each known term in some texts at a time: the first text's place, counts[term, text], words per text."""
    words = split_words(texts, LETTERS_DIGITS)
    at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    known = terms[at] == words.hash
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))[known]
    at, step = at[known], max(1, CELLS // (3 * len(terms)))
    for low in range(0, len(texts), step):
        n = np.diff(words.first[low : low + step + 1])
        a, b = np.searchsorted(text, [low, low + len(n)])
        cells = at[a:b] * len(n) + text[a:b] - low
        yield low, np.bincount(cells, minlength=len(terms) * len(n)).reshape(len(terms), len(n)), n


def _corpus_figures(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """How many documents have words, how many words these have, and how many documents hold each term."""
    known = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value) + 2, dtype=np.int64)
        for batch in chunks(batches):
            for _, counts, n in _counts(batch["text"], known.value):
                total += np.r_[(counts > 0).sum(axis=1), (n > 0).sum(), n.sum()]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["at", "n"])

    found = documents.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms) + 2, dtype=np.int64)
    total[found["at"].to_numpy()] = found["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def _first_of_each(item: np.ndarray, score: np.ndarray, doc: np.ndarray, best: int) -> tuple[np.ndarray, ...]:
    """The ``best`` rows of each item, by descending score, then doc."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    first = np.searchsorted(item, item)
    kept = np.arange(len(item)) - first < best
    return item[kept], score[kept], doc[kept]


def _search(documents: DataFrame, queries: list[Row], best: int) -> DataFrame:
    """The best documents of each of ``queries``, by its place in the list. They are few enough for one pass."""
    terms = np.unique(np.concatenate([np.array(q["terms"], dtype=np.int64) for q in queries]).view(np.uint64))
    n_documents, n_words, held = _corpus_figures(documents, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
    of_query = [np.searchsorted(terms, np.array(q["terms"], dtype=np.int64).view(np.uint64)).tolist() for q in queries]
    search = _Search(terms, weights, share_terms(of_query, len(terms)), n_documents, n_words, best)
    shared = documents.sparkSession.sparkContext.broadcast(search)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, none = shared.value, np.zeros(0, dtype=np.int64)
        kept, least = (none, none, none), np.ones(len(search.sharing.nodes), dtype=np.int64)
        for batch in chunks(batches):
            ids = batch["doc_id"].to_numpy()
            for low, counts, n in _counts(batch["text"], search.terms):
                scores = search.scores(counts, n)
                item, doc = np.nonzero(scores >= least[:, None])
                new = item, scores[item, doc], ids[low + doc]
                kept = _first_of_each(*[np.r_[old, more] for old, more in zip(kept, new)], search.best)
                full = np.bincount(kept[0], minlength=len(least)) == search.best
                last = np.searchsorted(kept[0], np.flatnonzero(full), side="right") - 1
                least[full] = kept[1][last]  # a document with less can't be among an item's best any more
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept], names=["item", "score", "doc_id"])
        pa.default_memory_pool().release_unused()

    found = documents.select("doc_id", "text").mapInArrow(run, "item bigint, score bigint, doc_id bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """Queries with TERMS_AT_ONCE terms together, or one that has more."""
    block, n = [], 0
    for query in queries.toLocalIterator():
        if block and n + len(query["terms"]) > TERMS_AT_ONCE:
            yield block
            block, n = [], 0
        block.append(query)
        n += len(query["terms"])
    if block:
        yield block


def rank_documents(documents: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each item's text: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. A document gains for each of the item's distinct terms, the
    more so the rarer the term and the more often it stands in a short
    document; all sums are whole numbers. Equal scores are ranked by doc_id.
    Documents that score 0 aren't ranked, so an item without terms has no rows.

    Null texts have no terms. Documents without doc_id aren't looked at, and
    repeated rows are ranked one after the other. Rows of one item_id, which
    may be null, are one item with the terms of all. Texts are taken whole. The
    documents are read twice for every TERMS_AT_ONCE terms of the items.
    """
    spark = documents.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    documents = documents.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")

    def terms(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, LETTERS_DIGITS)
        return [pa.array([np.unique(words.hash[a:b]).view(np.int64) for a, b in zip(words.first, words.first[1:])], pa.list_(pa.int64()))]

    queries = (
        map_text(items.select("item_id", "text"), "terms array<bigint>", terms, keep=["item_id"])
        .select("item_id", F.explode("terms").alias("term")).groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
        .sort("item_id")
    )
    columns = ["item_id", "rank", "doc_id", "score"]
    number = StructField("item", LongType())
    found = spark.createDataFrame([], StructType.fromDDL("rank int, doc_id bigint, score bigint").add(items.schema["item_id"])).select(columns)
    for block in _blocks(queries):
        ids = spark.createDataFrame([(i, q["item_id"]) for i, q in enumerate(block)], StructType([number, items.schema["item_id"]]))
        found = found.unionByName(_search(documents, block, best).join(F.broadcast(ids), "item").select(columns))
    return found
