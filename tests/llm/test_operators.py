"""Each text-corpus operator on small rows that the test makes, against a plain Python version or a known answer.

All texts, chats, pages and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmart.llm import chat, chunks, decontaminate, licenses, mix, near_copies, quality, repeats, urls
from feedmart.llm import components as graph
from feedmart.llm.components import components

DOCUMENTS = "doc_id bigint, text string, source string"
#: Columns with names that the operators use for their own results.
CLASHING = {"score": 7, "n_words": 7, "passages": 7, "node": 7, "size": 7, "start": 7, "layout": 7}


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 8))) for _ in range(n)]


def frame(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source) for i, t in enumerate(texts)], DOCUMENTS)


def with_clashes(df):
    return df.withColumns({name: F.lit(value) for name, value in CLASHING.items()})


# ---------------------------------------------------------------- quality


def test_quality_separates_held_out_texts(spark):
    good = [" ".join(prose(i, 60)).capitalize() + "." for i in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in prose(1000 + i, 60)) for i in range(150)]
    docs = frame(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(5, 1), (6, None), (None, 1)], "doc_id bigint, quality int")
    model = quality.train_quality(docs, labels)
    rows = quality.score_quality(with_clashes(docs), model).where(quality.in_held_out_fold()).select("doc_id", "score").collect()
    right = [(r.score >= 0.5) == (r.doc_id < 150) for r in rows if r.doc_id < 300]
    assert len(right) > 50 and np.mean(right) > 0.95
    empty = {r.score for r in quality.score_quality(docs, model).where("doc_id >= 300").collect()}
    assert len(empty) == 1 and 0 <= empty.pop() <= 1


def test_quality_without_labels_scores_a_half(spark):
    docs = frame(spark, ["some text", None])
    model = quality.train_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5, 0.5]


# ---------------------------------------------------------------- benchmark passages


def test_leaks_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "WINDOWS_AT_ONCE", 5)  # so that several passes are needed
    long, short = prose(1, 14), prose(2, 4)
    clean = prose(3, 40)
    docs = [" ".join([*clean[:9], *(w.upper() for w in long[2:13]), *clean[9:]]), "; ".join(short), " ".join(clean), "", None, " ".join(long[:9])]
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short)), (3, None), (4, "!?"), (1, " ".join(long))], "item_id bigint, text string")
    found = decontaminate.find_leaks(with_clashes(frame(spark, docs)), items).orderBy("doc_id").collect()
    assert [(r.leaked_words, r.leaked_items) for r in found] == [
        (list(range(9, 20)), ["1"]), ([0, 1, 2, 3], ["2"]), ([], []), ([], []), ([], []), ([], []),
    ]
    kept = decontaminate.remove_leaks(with_clashes(frame(spark, docs)), items).orderBy("doc_id").collect()
    assert [r.doc_id for r in kept] == [0, 2, 3, 4, 5]
    assert kept[0].text.split() == clean and kept[0].n_words == 7 and kept[1].text == docs[2]


# ---------------------------------------------------------------- near copies


def similar_by_hand(texts, k, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set()))
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    return low, [len(s) for s in sets]


@pytest.mark.parametrize("block", [1000, 7])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)  # 7: groups are split into blocks
    draw, base, texts = random.Random(4), prose(5, 80), []
    for i in range(40):
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(80)] = f"new{draw.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(prose(100 + i, 30)) for i in range(10)] + ["one two", "ONE  two", "", None, " \n", "x"]
    want, sizes = similar_by_hand(texts, 3, 85)
    got = near_copies.near_copies(with_clashes(frame(spark, texts))).orderBy("doc_id").collect()
    assert [(r.component_id, r.n_shingles) for r in got] == list(zip(want, sizes))


def test_large_groups_are_connected_by_their_own_links(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 50)
    monkeypatch.setattr(near_copies, "components", None)  # no search through all groups
    members = spark.range(400).select(F.xxhash64("id").alias("node"), F.lit(1).cast("bigint").alias("band"))
    values = members.select("node", F.lit(b"x").alias("value"))
    links = near_copies.linked_in_groups(members, "band", values, "value", lambda nodes, _: np.full(len(nodes), nodes.min()))
    smallest = members.agg(F.min("node")).first()[0]
    found = links.distinct().collect()
    assert len(found) == 399 and {r.b for r in found} == {smallest}


def test_one_of_each_group_stays(spark):
    same = " ".join(prose(6, 50))
    rows = [(3, same, "a"), (1, same + " end", "a"), (1, same + " end", "a"), (9, "other", None), (None, same, "b")]
    kept = near_copies.one_of_each(with_clashes(spark.createDataFrame(rows, DOCUMENTS)))
    assert sorted((r.doc_id or 0, r.node) for r in kept.collect()) == [(0, 7), (1, 7), (9, 7)]
    assert near_copies.near_copies(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_components_that_are_stars_take_one_look(spark, monkeypatch):
    written, stored = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda table, label: written.append(label) or stored(table, label))
    links = spark.createDataFrame([(i, i % 5) for i in range(5, 90)], "a bigint, b bigint")
    found = components(links)
    assert {r.node: r.component for r in found.collect()} == {i: i % 5 for i in range(90)}
    assert len(written) <= 3


def test_texts_that_are_not_compared_are_left_out_before_the_join(spark):
    rows, wanted = frame(spark, ["some text"] * 2000), spark.range(0, 2000, 10).toDF("doc_id")
    found = {r.doc_id for r in near_copies._likely_among(rows, wanted, "doc_id").collect()}
    assert found >= set(range(0, 2000, 10)) and len(found) < 220


# ---------------------------------------------------------------- repeated passages


def test_repeated_passages_equal_a_plain_search(spark):
    shared, other = prose(7, 70), prose(8, 49)
    texts = [
        " ".join([*prose(11, 30), *shared, *prose(12, 30)]), " ".join([*prose(13, 5), *shared, *other]),
        " ".join([*prose(14, 60), *other]), " ".join(shared), " ".join(prose(15, 300)), "", None, " ".join([*shared[:55], *prose(16, 9)]),
    ]
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w = (t or "").split()
        grams = [tuple(w[j : j + 50]) for j in range(len(w) - 49)]
        want[i] = sorted({k for j, g in enumerate(grams) if g in seen for k in range(j, j + 50)})
        seen |= set(grams)
    found = repeats.repeated_passages(with_clashes(frame(spark, texts))).collect()
    assert {r.doc_id: [k for p in r.passages for k in range(p["first"], p["last"])] for r in found} == {i: w for i, w in want.items() if w}
    left = {r.doc_id: r for r in repeats.remove_repeats(with_clashes(frame(spark, texts))).collect()}
    assert sorted(left) == [0, 1, 2, 4, 5, 6, 7] and left[0].text == texts[0] and left[0].passages == 7
    assert left[1].text.split() == [*prose(13, 5), *other] and left[7].text.split() == prose(16, 9)


def test_repeated_passages_of_few_words_and_periods(spark):
    """Made-up texts cut from each other, some of which repeat a few words over and over."""
    draw, base = random.Random(9), prose(70, 400)
    texts = [" ".join(base), "a " * 300, "b " * 20 + "a " * 90, " ".join(["x", "y", "z"] * 50), " ".join(["y", "z", "x"] * 40)]
    for _ in range(60):
        cuts = [draw.randrange(340) for _ in range(4)]
        texts.append(" ".join(w for c in cuts for w in [*base[c : c + draw.choice([49, 50, 51, 60])], *prose(draw.randrange(10**6), draw.randrange(3))]))
    texts += [texts[7]] * 5
    first, want = {}, {}
    for i, t in enumerate(texts):
        w = t.split()
        grams = [tuple(w[j : j + 50]) for j in range(len(w) - 49)]
        hit = [(j, first[g]) for j, g in enumerate(grams) if first.get(g, i) != i]
        for g in grams:
            first.setdefault(g, i)
        if hit:
            want[i] = sorted({k for j, _ in hit for k in range(j, j + 50)}), sorted({d for _, d in hit})
    found = repeats.repeated_passages(frame(spark, texts).repartition(4)).collect()
    assert {r.doc_id: ([k for p in r.passages for k in range(*p)], r.also_in) for r in found} == want


def test_repeated_passages_behind_many_shorter_lines(spark):
    shared = prose(60, 60)
    lines = [" ".join([*prose(200 + i, 9), *shared[5:54], *prose(300 + i, 9)]) for i in range(12)]  # 49 words each
    twice = [*shared, *prose(61, 20), *shared[6:53], *prose(62, 20)]
    texts = [" ".join(twice), *lines, *[" ".join([*prose(400 + i, 4), *shared]) for i in range(30)]]
    found = repeats.repeated_passages(frame(spark, texts).repartition(5)).collect()
    assert {r.doc_id: ([tuple(p) for p in r.passages], r.also_in) for r in found} == {i: ([(4, 64)], [0]) for i in range(13, 43)}


# ---------------------------------------------------------------- mixing


def test_mix_meets_targets_and_takes_no_text_more_than_twice(spark):
    rows = [(i, " ".join(prose(i, 100 + i % 50)), ["big", "big", "mid", None][i % 4]) for i in range(200)]
    rows += [(500, "", "big"), (501, None, "empty"), (3, rows[3][1], None)]
    mixed, documents = mix.mix(with_clashes(spark.createDataFrame(rows, DOCUMENTS)))
    taken: dict[tuple[int, int], int] = {}
    for block in mixed.collect():
        assert sum(p.n_words for p in block.parts) <= mix.BLOCK_WORDS
        for p in block.parts:
            assert p.n_words == len(p.text.split())
            taken[block.source_no, p.start] = taken.get((block.source_no, p.start), 0) + p.n_words
    per_source: dict[int, list[float]] = {}
    for d in documents.collect():
        words = taken.get((d.source_no, d.start), 0) if d.size else 0
        assert words <= 2 * d.size
        own = per_source.setdefault(d.source_no, [0, d.target])
        own[0] += words
    assert len(per_source) == 4 and all(abs(got - target) <= 0.05 * target + mix.BLOCK_WORDS for got, target in per_source.values())
    assert mix.mixed_blocks(spark.createDataFrame([], DOCUMENTS)).count() == 0


@pytest.mark.parametrize("big", [0, 40_000])
def test_small_sources_come_near_their_targets(spark, big):
    """Targets worked out here: weights 3, 1, 2 in turn, at most twice the source's size, the excess dealt again."""
    size = {"a": 20, "b": 130, "c": 300, "d": big, "e": 1}
    size = {s: n for s, n in size.items() if n}
    weight = dict(zip(size, [3, 1, 2, 3, 1]))
    target, left = {}, 1.5 * sum(size.values())
    while len(target) < len(size):
        rest = {s: left * weight[s] / sum(w for x, w in weight.items() if x not in target) for s in size if s not in target}
        full = {s: 2 * size[s] for s, n in rest.items() if n > 2 * size[s]}
        target |= full or rest
        left -= sum(full.values())
    rows = [(i, " ".join(prose(i, min(500, n - k))), s) for i, (s, n, k) in enumerate((s, n, k) for s, n in size.items() for k in range(0, n, 500))]
    mixed, _ = mix.mix(spark.createDataFrame(rows, DOCUMENTS))
    taken = {r.source: r.n for r in mixed.select("source", F.explode("parts").alias("p")).groupBy("source").agg(F.sum("p.n_words").alias("n")).collect()}
    assert all(abs(taken[s] - t) <= max(0.1 * t, 1) for s, t in target.items()), (taken, target)


def test_permuted_is_a_permutation(spark):
    for n in (1, 2, 97):
        got = spark.range(n).select(mix.permuted(F.col("id"), F.lit(n).cast("bigint"), F.lit(5).cast("bigint")).alias("x")).collect()
        assert sorted(r.x for r in got) == list(range(n))


# ---------------------------------------------------------------- URLs


def test_url_rules_and_word_model(spark):
    names = ["gardenbooks", "casino-win", "casinowin", "bookgarden"]
    rows = [(i, f"http://www.{names[i % 3]}.example.com/{i}") for i in range(60)]
    rows += [(100, "http://A.Site.org/x/y?q#z"), (101, None), (102, "site.org/x"), (103, "http://site.org"), (104, "http://mysite.org/x/")]
    texts = frame(spark, ["garden books win garden books win book", None])
    rules = [("block", "org", "/"), ("allow", "site.org", "/x")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), texts, rules).collect()}
    assert [got[i].verdict for i in (0, 1, 2)] == ["allow", "block", "block"]
    assert (got[100].host, got[100].path, got[100].rule, got[100].verdict) == ("a.site.org", "/x/y", "site.org/x", "allow")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (101, 102, 103)] == [("", "", None), ("", "", None), ("site.org", "", None)]
    assert (got[104].rule, got[104].verdict) == ("org/", "block")


def test_labelled_urls_teach_what_to_block(spark):
    """Made-up labels: hosts about gold are bad, though no listed word tells so; one about poker is good."""
    labels = [(f"http://goldrush{w}.org/{i}", True) for i, w in enumerate(["now", "today", "win"] * 5)]
    labels += [(f"http://garden{w}.org/", False) for w in ["now", "today", "poker"] * 5] + [(None, True), ("http://x.org", None)]
    pages = spark.createDataFrame([(0, "http://freegoldrush.org/"), (1, "http://pokergarden.org/"), (2, None), (3, "http://garden.org/now")], "page_id bigint, url string")
    texts = frame(spark, ["gold rush garden now today free win poker " * 3])
    got = urls.judge_urls(pages, texts, [], spark.createDataFrame(labels, "url string, blocked boolean")).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "block", "allow"]
    empty = urls.judge_urls(pages, texts, [], spark.createDataFrame([], "url string, blocked boolean")).collect()
    assert {r.verdict for r in empty} == {"allow"}


def test_rare_words_split_names_too(spark):
    letters = "abcdefghijklmnop"
    usual = [f"{a}{b}{c}{d}" for a in letters for b in letters for c in letters for d in letters][:60_000]
    texts = frame(spark, [" ".join(usual * 2), "quartz violin"])
    names = spark.createDataFrame([("quartzviolin",), ("q",)], "name string")
    got = {r[0]: r[1] for r in urls.split_names(names, urls.word_counts(texts)).collect()}
    assert got == {"quartzviolin": ["quartz", "violin"], "q": ["q"]}


# ---------------------------------------------------------------- fingerprints


def test_fingerprints_survive_edits(spark):
    text = " ".join(prose(20, 600))
    moved = "a few words in front of " + text
    other = " ".join(prose(21, 600))
    df = spark.createDataFrame([(0, text, text), (1, text, moved), (2, text, other), (3, "", None), (4, "", text)], "doc_id bigint, a string, b string")
    got = chunks.add_fingerprints(df, {"fa": "a", "fb": "b"}, {"near": ("fa", "fb")}).orderBy("doc_id").collect()
    assert got[0].fa == got[0].fb and [r.near for r in got][::2] == [1.0, 0.0, 0.0] and got[3].near == 1.0
    assert got[1].near > 0.9


def test_equal_texts_have_equal_fingerprints_behind_any_other():
    texts = [" ".join(prose(500 + i, 1 + i % 40)) for i in range(300)]
    alone = [chunks.fingerprint(pa.array([t]))[0] for t in texts]
    assert chunks.fingerprint(pa.array(texts)) == alone
    assert chunks.fingerprint(pa.array(["", None, "x", *texts[::-1]]))[3:] == alone[::-1]


# ---------------------------------------------------------------- chats


def test_chat_layouts_become_turns(spark):
    records = [
        '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":null}],"id":3}',
        '{"conversations":[{"from":"human","value":"hi"},{"from":"gpt","value":"ho"}]}',
        '{"instruction":"add","input":"1 2","output":"3"}', '{"instruction":"add","output":"3"}',
        '{"prompt":"p","completion":"c"}', '{"system_prompt":"s","prompt":"p","response":"r"}', '{"unknown":1}', None,
    ]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "id int, json string").withColumn("record", F.parse_json("json"))
    got = [[tuple(t) for t in r.turns] if r.turns is not None else None for r in chat.canonical_turns(df).orderBy("id").select("turns").collect()]
    assert got == [
        [("user", "hi"), ("assistant", "")], [("user", "hi"), ("assistant", "ho")], [("user", "add\n1 2"), ("assistant", "3")],
        [("user", "add"), ("assistant", "3")], [("user", "p"), ("assistant", "c")],
        [("system", "s"), ("user", "p"), ("assistant", "r")], None, None,
    ]


def test_chat_text_reads_back_exactly(spark):
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<=|", "<==|x", "a<", "|b", "", None, "\n\n", "<|nl|>"]
    rows = [(1, i, role, t) for i, t in enumerate(odd) for role in ("assistant",)] + [(2, 0, "us\ner", "x"), (2, 1, None, "y"), (None, None, "user", "z")]
    done = chat.format_chats(chat.from_turn_rows(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")))
    got = {r.conv_id: r for r in done.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("assistant", t or "") for t in odd]
    assert [tuple(t) for t in got[2].turns] == [("us\ner", "x"), ("", "y")] and len(got[None].turns) == 1


# ---------------------------------------------------------------- licenses


def test_license_notices_are_found_once(spark):
    clean = " ".join(prose(30, 200))
    texts = [f"{clean} Licensed under CC BY-NC 4.0. {clean}", "released under the mit license", clean, None, "", "licensed under the sun"]
    got = licenses.find_licenses(with_clashes(frame(spark, texts))).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license, r.first_word, r.last_word) for r in got] == [(0, "CC-BY-NC", 200, 206), (1, "MIT", 0, 4)]


def test_licenses_with_like_names_are_told_apart(spark):
    want = {
        "Licensed under the GNU Lesser General Public License": "LGPL", "Licensed under the GNU Lesser Public License": "LGPL",
        "licensed under the GNU Affero General Public License": "AGPL", "Licensed under the GNU General Public License": "GPL",
        "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND", "Licensed under CC BY 3.0": "CC-BY", "Licensed under CC BY-SA 4.0": "CC-BY-SA",
        "Released under the BSD License": "BSD", "Released under the ISC License": "ISC", "Licensed under CC0 1.0": "CC0",
        "Distributed under the Eclipse Public License": "EPL", "(c) A. Writer. All rights reserved.": "All-rights-reserved",
    }
    got = licenses.find_licenses(frame(spark, [f"some words {t} and more" for t in want])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in got] == list(enumerate(want.values()))


# ---------------------------------------------------------------- pages
