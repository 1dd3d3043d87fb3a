"""Ranked search against a plain Python version. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from feedmart.llm import search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(documents, items, best=10):
    """Every item scored against every document, one by one."""
    docs = [(i, Counter(terms(text))) for i, text in documents if i is not None]
    held = Counter(t for _, c in docs for t in c)
    n_docs, n_words = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for i, counts in docs:
            m = 10 + 90 * counts.total() * n_docs // n_words if n_words else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in wanted if counts[t]
            )
            if score:
                scores.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best])]
    return out


def found(spark, documents, items, best=10):
    docs = spark.createDataFrame(documents, "doc_id bigint, text string").repartition(3)
    docs = docs.withColumns({"score": F.lit("x"), "rank": F.lit("y")})  # names the result has, too
    rows = search.rank_documents(docs, spark.createDataFrame(items, "item_id string, text string"), best).collect()
    return [tuple(r) for r in rows]


def made_up(seed, n, longest):
    draw = random.Random(seed)
    words = ["it", "The", "RIVER", "été", "x1", "stone,", "moss", "owl;owl", "fern", "ÉTÉ"] + [f"w{i}" for i in range(40)]
    return [" ".join(draw.choices(words, weights=range(50, 0, -1), k=draw.randint(0, longest))) for _ in range(n)]


def test_ranks_as_one_by_one(spark):
    docs = [*enumerate(made_up(1, 300, 60)), (300, None), (301, ""), (None, "river"), (302, "-- !"), (303, "moss " * 5000)]
    docs += [(400 + i, docs[7][1]) for i in range(20)]  # equal scores
    items = [(str(i), t) for i, t in enumerate(made_up(2, 40, 25))] + [("a", None), ("b", "absent"), ("0", "moss owl"), (None, "fern it")]
    assert sorted(found(spark, docs, items), key=str) == sorted(ranked(docs, items), key=str)


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 20)
    docs, items = [*enumerate(made_up(3, 50, 30))], [(str(i), t) for i, t in enumerate(made_up(4, 8, 15))]
    assert sorted(found(spark, docs, items, 3)) == sorted(ranked(docs, items, 3))


def test_empty_tables(spark):
    assert found(spark, [], [("a", "owl")]) == [] and found(spark, [(1, "owl")], []) == []


def test_shared_sums_add_up_to_each_query():
    draw = random.Random(5)
    queries = [draw.sample(range(60), draw.randint(0, 30)) for _ in range(50)]
    queries += [queries[3]] * 3
    plan = search.share_terms(queries, 60)
    holds = [Counter([t]) for t in range(60)]
    for left, right in plan.layers:
        holds += [holds[a] + holds[b] for a, b in zip(left, right)]
    assert [sum((holds[n] for n in nodes), Counter()) for nodes in plan.nodes] == [Counter(q) for q in queries]
    work = sum(len(left) for left, _ in plan.layers) + sum(max(len(nodes) - 1, 0) for nodes in plan.nodes)
    assert work < 0.8 * sum(max(len(q) - 1, 0) for q in queries)
