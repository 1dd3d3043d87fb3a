"""URL filters: rules for hosts and paths, and a word model for all other URLs.

Names in hosts are often words run together. A unigram model of words splits
them (the likeliest split, by Viterbi), and multinomial naive Bayes scores the
words of host and path. It learns from labelled URLs. Without any, it learns
from the URLs at hand: those with a word of BLOCKED_WORDS in the host are
examples of what to block, the others of what to allow.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tokens import map_text
from feedmart.session import shared_dir

#: Words that mark hosts for gambling, pharmacy spam, adult content, tracking and malware.
BLOCKED_WORDS = (
    "adult ads adserver bet bets betting casino escort gambling jackpot malware phishing pharmacy pills poker porn"
    " sex slots spam torrent tracker tracking viagra warez xxx"
).split()

#: The longest word that texts teach, in letters.
LONGEST_WORD = 24

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host after the first ``://`` (A-Z lower-cased) and the path up to ``?`` or ``#``; empty without them."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(part("://([^/?#]*)"), UPPER, LOWER), part("://[^/?#]*([^?#]*)")


def _letter_runs(text: str) -> Column:
    return F.filter(F.split(F.translate(text, UPPER, LOWER), "[^a-z]+"), lambda w: w != "")


def word_counts(texts: DataFrame) -> DataFrame:
    """All ASCII words of the texts, lower-cased, with their counts."""
    words = texts.select(F.explode(_letter_runs("text")).alias("word"))
    return words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count()


def likeliest_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The words of a run of letters by a unigram model; an unknown word gets less likely with each letter."""
    all_words = log(total)
    scores = {w: log(n) - all_words for w, n in counts.items()}
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max(
            (best[a][0] + scores.get(name[a:end], -all_words - 2.3 * (end - a)), a) for a in range(max(0, end - LONGEST_WORD), end)
        ))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1] : end])
        end = best[end][1]
    return out[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct ``name`` with its ``words``. A name meets the counts of all words that it holds."""
    total = (counts.agg(F.sum("count")).first()[0] or 0) + 1
    usual = total // 10_000 + 1  # for the words named by hand, that texts may lack
    pieces = names.where(F.length("name") > 1).select("name", F.expr(
        "explode(array_distinct(flatten(transform(sequence(1, length(name) - 1), i -> transform("
        f"sequence(2, least({LONGEST_WORD}, length(name) - i + 1)), n -> substring(name, i, n))))))"
    ).alias("word"))
    known = pieces.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "count")).alias("known"))

    def split(runs: pa.Array, known_of: pa.Array) -> list[pa.Array]:
        out = []
        for name, rows in zip(runs.to_pylist(), known_of.to_pylist()):
            own = {r["word"]: r["count"] for r in rows or ()}
            out.append(likeliest_split(name, own | {w: max(own.get(w, 0), usual) for w in BLOCKED_WORDS if w in name}, total))
        return [pa.array(out, pa.list_(pa.string()))]

    return map_text(names.join(known, "name", "left"), "words array<string>", split, keep=["name"], text="name", also=["known"])


def word_scores(words: DataFrame, by_hand: Sequence[str]) -> DataFrame:
    """Per word, the log of how much likelier it is in a URL to block.

    ``words`` has those of each address, with how many ``bad`` and ``good``
    URLs have it. Words of ``by_hand`` that no URL has count as bad.
    """
    by_hand = words.sparkSession.createDataFrame([(w,) for w in by_hand], "word string")
    counted = words.select("bad", "good", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    unseen = by_hand.join(counted, "word", "left_anti").select("word", F.lit(1).alias("bad"), F.lit(0).alias("good"))
    every = counted.unionByName(unseen)
    bad, good = every.agg(F.sum("bad") + F.count("*"), F.sum("good") + F.count("*")).first()
    return every.select("word", (F.log((F.col("bad") + 1) / bad) - F.log((F.col("good") + 1) / good)).alias("word_score"))


def _address_scores(parts: DataFrame, texts: DataFrame, labelled: DataFrame | None) -> tuple[DataFrame, float]:
    """The score of each distinct host and path that has letters, and the score that all URLs start with."""
    urls = parts.select("host", "path")
    if labelled is not None:
        known = labelled.where("blocked IS NOT NULL").select(*[c.alias(n) for c, n in zip(host_and_path(), ("host", "path"))], "blocked")
        told = known.groupBy("host", "path").agg(F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good")).checkpoint()
        urls = urls.unionByName(told.select("host", "path"))
    of = lambda part, host: F.transform(_letter_runs(part), lambda w: F.struct(w.alias("name"), F.lit(host).alias("in_host")))
    runs = urls.groupBy("host", "path").agg(F.count("*").alias("n")).select(
        "host", "path", "n", F.explode(F.concat(of("host", True), of("path", False))).alias("r")
    ).select("host", "path", "n", "r.*")
    split = split_names(runs.select("name").distinct(), word_counts(texts).checkpoint())
    blocked = F.col("in_host") & F.arrays_overlap("words", F.array(*map(F.lit, BLOCKED_WORDS)))
    words = runs.join(split, "name").groupBy("host", "path", "n").agg(
        F.flatten(F.collect_list("words")).alias("words"), F.bool_or(blocked).alias("marked")
    ).checkpoint()
    if labelled is None:
        taught = words.select("words", F.when(F.col("marked"), F.col("n")).otherwise(0).alias("bad"), F.when(F.col("marked"), 0).otherwise(F.col("n")).alias("good"))
        bad = taught.agg(F.sum("bad")).first()[0] or 0
        good = parts.count() - bad
    else:
        taught = words.join(told, ["host", "path"])
        bad, good = (n or 0 for n in told.agg(F.sum("bad"), F.sum("good")).first())
    start = log((bad + 1) / (good + 1))
    of_word = word_scores(taught, BLOCKED_WORDS if labelled is None else ())
    scored = words.select("host", "path", F.explode("words").alias("word")).join(of_word, "word").groupBy("host", "path")
    # added in order of size, so that equal URLs have equal scores in every run
    added = F.aggregate(F.array_sort(F.collect_list("word_score")), F.lit(start), lambda done, x: done + x)
    return scored.agg(added.alias("score")), start


def judge_urls(
    pages: DataFrame, texts: DataFrame, rules: Sequence[tuple[str, str, str]], labelled: DataFrame | None = None
) -> DataFrame:
    """Per page: page_id, host, path, rule and verdict (allow or block).

    ``rules`` are (verdict, host, start of the path). A rule fits its host and
    all subdomains; of several that fit, the longest wins, and its verdict
    stands. Other URLs get the word model's, learned from ``labelled`` (url,
    blocked), or without it from all pages, and from the words of ``texts``. A URL without words, or null, is judged by how
    common URLs to block are.
    """
    shared_dir(pages.sparkSession)
    host, path = host_and_path()
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scores, start = _address_scores(parts, texts, labelled)
    scored = parts.join(scores, ["host", "path"], "left").withColumn("score", F.coalesce("score", F.lit(start)))
    rule = verdict = F.lit(None).cast("string")
    for action, name, begin in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(begin)
        rule, verdict = F.when(fits, name + begin).otherwise(rule), F.when(fits, action).otherwise(verdict)
    own = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "score")
