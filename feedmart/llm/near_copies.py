"""Near-duplicate documents by HyperMinHash sketches and exact comparison.

A document is its set of distinct word shingles. Documents with equal sets
are one node from the start. Each node's set is sketched: hashes fall into
buckets, and a bucket keeps, of its smallest hash, the number of leading zero
bits and a few mantissa bits, 16 bits in all. Bands of buckets bring similar
nodes together; the estimate from all buckets, corrected for chance
collisions, drops the others. Nodes that remain linked form clusters, within
which whole sets are compared. No pair of a cluster is written out: each task
gives at most one link for each node it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.components import components, stored
from feedmart.llm.tokens import NOT_SPACE, map_text, mix, runs, split_words
from feedmart.session import shared_dir

BUCKETS = 96
MANTISSA_BITS = 10
#: Buckets in a band. At a similarity of 0.85, a band agrees with a chance of 0.85^4, and all 24 fail to once in 5e7 pairs.
BAND = 4
#: Nodes compared at once; larger groups are split into blocks.
BLOCK = 1000
#: About so many nodes of a large group, its smallest, are in all of its blocks, so that what is like them gets connected.
SHOWN = 16
#: 64-bit words of the filter that leaves out most documents of which the text isn't needed again.
FILTER_WORDS = 1 << 19


def shingle_sets(texts: pa.Array, words_each: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a text of fewer words is one shingle."""
    words = split_words(texts, NOT_SPACE)
    shingles = runs(words.hash, words_each)
    out = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        short = 0 < b - a < words_each
        out.append(runs(words.hash[a:b], b - a) + np.uint64(b - a) if short else np.unique(shingles[a : max(a, b - words_each + 1)]))
    return out


def node_of(values: np.ndarray) -> int | None:
    """64 bits that stand for a set; none for the empty set."""
    return int(mix(mix(values).sum(keepdims=True) + np.uint64(len(values))).view(np.int64)[0]) if len(values) else None


def sketch(values: np.ndarray) -> np.ndarray:
    """16 bits for each bucket: leading zeros of its smallest hash and the bits after; 0 if it is empty."""
    spread = mix(values + np.uint64(1))
    bucket, rest = (spread % np.uint64(BUCKETS)).astype(np.int64), mix(spread)
    low = np.full(BUCKETS, 2**64 - 1, dtype=np.uint64)
    np.minimum.at(low, bucket, rest)
    used = np.bincount(bucket, minlength=BUCKETS) > 0
    # a double holds the position of the highest bit and the bits below it, cut to 53
    mantissa, exponent = np.frexp((low >> np.uint64(11)).astype(np.float64) + 1)
    bits = ((mantissa * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)
    return np.where(used, ((54 - exponent).clip(0, 62) + 1) * 2**MANTISSA_BITS + bits, 0).astype(np.uint16)


def sketched(documents: DataFrame, words_each: int = 3) -> DataFrame:
    """Per document: doc_id, n_shingles, node (a hash of the set; null if empty), registers (the sketch)."""

    def columns(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, words_each)
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([node_of(s) for s in sets], pa.int64()),
            pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
        ]

    return map_text(documents, "n_shingles bigint, node bigint, registers binary", columns, keep=["doc_id"])


def in_blocks(members: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Deal the nodes of each group to blocks of about BLOCK; each block of a group also gets the same few of its nodes.

    ``sizes`` has the number of nodes, ``_n``, of each group of two or more.
    """
    parts = F.ceil(F.col("_n") / BLOCK)
    shown = (parts > 1) & (F.col("node") / 2.0**64 + 0.5 < SHOWN / F.col("_n"))  # nodes are hashes, so evenly spread
    blocks = F.when(shown, F.sequence(F.lit(0).cast("bigint"), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), parts)))
    return members.join(sizes, key).select(key, "node", F.explode(blocks).alias("_block"))


def still_apart(members: DataFrame, key: str, sizes: DataFrame, links: DataFrame) -> DataFrame | None:
    """Blocks in which those nodes of large groups meet that ``links`` do not connect yet.

    Nodes linked with the same one are a part. As links lead to the smallest
    node, which is in all blocks, a part mostly reaches through the whole group.
    The largest part is the main one. All others meet each other and the main
    one, whose nodes need not meet among themselves. A group that is connected
    as a whole gives no rows; if all are, there is no table.
    """
    large = sizes.where(F.col("_n") > BLOCK).select(key)
    part_of = links.join(large, key).groupBy(key, F.col("a").alias("node")).agg(F.min("b").alias("_part"))
    joined = members.join(large, key).join(part_of, [key, "node"], "left")
    found = stored(joined.select(key, "node", F.coalesce("_part", "node").alias("_part")), "parts")
    main = (
        found.groupBy(key, "_part").agg(F.count("*").alias("_n")).groupBy(key)
        .agg(F.max(F.struct("_n", "_part")).alias("_main"), F.sum("_n").alias("_all")).where("_all > _main._n")
    )
    main = stored(main, "main")
    if main.isEmpty():
        return None
    n_main, n_rest = F.ceil(F.col("_main._n") / BLOCK), F.ceil((F.col("_all") - F.col("_main._n")) / BLOCK)
    upto = lambda n: F.sequence(F.lit(0).cast("bigint"), n - 1)
    own = lambda n: F.pmod(F.xxhash64("node"), n)
    with_main = lambda i, j: n_rest * (n_rest + i) + j
    of_main = F.transform(upto(n_rest), lambda j: with_main(own(n_main), j))
    of_rest = F.concat(
        F.transform(upto(n_rest), lambda j: F.least(own(n_rest), j) * n_rest + F.greatest(own(n_rest), j)),
        F.transform(upto(n_main), lambda i: with_main(i, own(n_rest))),
    )
    blocks = F.when(F.col("_part") == F.col("_main._part"), of_main).otherwise(of_rest)
    return found.join(main, key).select(key, "node", F.explode(blocks).alias("_block"))


#: Takes some nodes and the bytes kept for each; gives for each node the smallest one that it is connected with, or itself.
LinksOf = Callable[[np.ndarray, np.ndarray], np.ndarray]


def linked_in_groups(members: DataFrame, key: str, values: DataFrame, value: str, links_of: LinksOf) -> DataFrame:
    """Links (a, b) that connect what ``links_of`` links within each group of ``members`` (node, and ``key`` of the group).

    ``values`` has the bytes to compare for each node. Large groups are mostly
    close copies, which their first blocks connect; only what these leave
    apart is compared again.
    """
    sizes = stored(members.groupBy(key).agg(F.count("node").alias("_n")).where("_n > 1"), "sizes")
    links = linked_in_blocks(in_blocks(members, key, sizes).join(values, "node"), key, value, links_of)
    if not sizes.where(F.col("_n") > BLOCK).isEmpty():
        links = stored(links, "links")
        apart = still_apart(members, key, sizes, links)
        if apart is not None:
            links = links.unionByName(linked_in_blocks(apart.join(values, "node"), key, value, links_of))
    return links.select("a", "b")


def linked_in_blocks(rows: DataFrame, key: str, value: str, links_of: LinksOf) -> DataFrame:
    """Links (``key``, a, b) that ``links_of`` finds among the rows of each block of each key."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            starts, ids = np.zeros(1, dtype=int), rest[[key, "_block"]].to_numpy()
            if len(ids):
                starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]).any(axis=1)])
            yield linked(rest, starts)
            rest = rest.iloc[starts[-1] :]  # its group may go on in the next frame
        if rest is not None:
            yield linked(rest, np.array([0, len(rest)]))

    def linked(frame: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        nodes, values = frame["node"].to_numpy(), frame[value].to_numpy()
        low = nodes.copy()
        for a, b in zip(starts, starts[1:]):
            if b - a > 1:
                low[a:b] = links_of(nodes[a:b], values[a:b])
        return pd.DataFrame({key: frame[key], "a": nodes, "b": low})[low != nodes]

    dealt = rows.select(key, "_block", "node", value).repartition(key, "_block").sortWithinPartitions(key, "_block")
    return dealt.mapInPandas(run, f"{key} bigint, a bigint, b bigint")


def _smallest_connected(nodes: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each node the smallest one of those that ``near`` connects it with, over any steps.

    ``near`` gets a row and later ones, and returns those of them that it is
    linked with. Rows already connected with it are left out, as a link to them
    would change nothing; so a group of close copies is soon done.
    """
    group = np.arange(len(nodes))
    for i in range(len(nodes) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        later = near(i, others) if len(others) else others
        if len(later):
            group[np.isin(group, group[later])] = group[i]
    low = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(low, group, nodes)
    return low[group]


def _alike(least: float) -> LinksOf:
    """Links between sketches whose estimated similarity may come from a true one of ``least``."""

    def links(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        registers = np.frombuffer(b"".join(values), dtype=np.uint16).reshape(len(nodes), BUCKETS)
        used = registers > 0
        chance = 2.0**-MANTISSA_BITS / 2  # of equal bits where the smallest hashes differ

        def near(i: int, others: np.ndarray) -> np.ndarray:
            either = (used[i] | used[others]).sum(axis=1)
            same = ((registers[i] == registers[others]) & used[i]).sum(axis=1)
            estimate = (same / either - chance) / (1 - chance)
            spread = np.sqrt(least * (1 - least) / either)
            return others[estimate >= least - 5.5 * spread]

        return _smallest_connected(nodes, near)

    return links


def _similar(percent: int) -> LinksOf:
    """Links between whole sets of which the intersection is at least ``percent`` of the union."""

    def links(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in values]
        sizes = np.array([len(s) for s in sets])
        shingles, code = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(code, kind="stable")
        owners, first = owner[order], np.searchsorted(code[order], np.arange(len(shingles) + 1))
        ends = np.r_[0, np.cumsum(sizes)]
        marked = np.zeros(len(shingles), dtype=bool)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            own = code[ends[i] : ends[i + 1]]
            # sets of sizes too far apart can't be alike enough
            others = others[100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])]
            a, n = first[own], first[own + 1] - first[own]
            if sizes[others].sum() < n.sum():  # look through the other sets, or through the owners of this one's shingles
                marked[own] = True
                both = np.array([np.count_nonzero(marked[code[ends[j] : ends[j + 1]]]) for j in others.tolist()], dtype=np.int64)
                marked[own] = False
            else:
                at = np.repeat(a - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
                both = np.bincount(owners[at], minlength=len(sets))[others]
            return others[100 * both >= percent * (sizes[i] + sizes[others] - both)]

        return _smallest_connected(nodes, near)

    return links


def _likely_among(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The rows with a value of ``column`` that ``wanted`` has, and a few others by chance, found without a shuffle of ``rows``."""
    place = F.pmod(F.xxhash64(column), F.lit(64 * FILTER_WORDS))
    bits = (
        wanted.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("_at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("_bits"))
    )
    known = rows.withColumn("_place", place).join(F.broadcast(bits), F.shiftright("_place", 6) == F.col("_at"))
    return known.where("shiftright(_bits, cast(_place & 63 as int)) & 1 = 1").select(*rows.columns)


def near_copies(documents: DataFrame, words_each: int = 3, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id it is linked with, over any steps).

    Two documents are linked if their shingle sets' intersection has at least
    ``percent`` per cent of the union's size, which is confirmed on whole
    sets. Texts without words are linked with nothing. Every input row gives
    one output row; a null doc_id sorts after all others, and is the
    component of its row only if no linked row has an id.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    own = sketched(documents.select("doc_id", "text"), words_each).checkpoint()
    nodes = stored(
        own.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("registers").alias("registers")),
        "nodes",
    )
    empty = "0" * (4 * BAND)
    bands = [F.hex(F.substring("registers", 2 * BAND * i + 1, 2 * BAND)) for i in range(BUCKETS // BAND)]
    keys = nodes.select("node", F.posexplode(F.array(*bands))).where(F.col("col") != empty)
    keys = keys.select("node", F.xxhash64("pos", "col").alias("band"))
    clusters = components(linked_in_groups(keys, "band", nodes.drop("doc_id"), "registers", _alike(percent / 100)))
    wanted = stored(clusters.join(nodes, "node").select("doc_id", "node"), "wanted")

    def whole_sets(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, words_each)
        return [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([node_of(s) for s in sets], pa.int64())]

    # an id may belong to several texts; only the one that the node stands for counts
    whole = map_text(
        _likely_among(documents.select("doc_id", "text"), wanted, "doc_id").join(wanted, "doc_id"), "shingles binary, own bigint", whole_sets,
        keep=["node"],
    ).where("own = node").select("node", "shingles")
    links = linked_in_groups(clusters, "component", whole, "shingles", _similar(percent))
    joined = own.drop("registers").join(components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    ).drop("node")
    smallest = joined.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each linked group, the one of smallest doc_id stays.

    Rows that repeat both doc_id and text stay once. Rows without doc_id stay.
    """
    found = near_copies(documents, words_each, percent)
    rest = found.where("doc_id <> component_id").select("doc_id").distinct()
    same = Window.partitionBy("doc_id", "_text").orderBy("_text")
    return (
        documents.join(rest, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
        .withColumn("_row", F.row_number().over(same)).where("_row = 1 OR doc_id IS NULL")
        .select(*[F.col(f"`{c}`") for c in documents.columns])
    )
