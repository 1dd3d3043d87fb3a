"""Mixing sources to target weights, with DataFrame functions only.

The words of each source form one long stream, document after document in
hashed order, cut into blocks of equal length. The mix has shards of slots.
Draws decide how many of a source's slots each shard gets; its slots are
numbered over all shards and mapped to its blocks by a pseudorandom
permutation, a new one for each time it runs through its blocks. Slots and
blocks are then joined by source and block number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
#: A source of fewer blocks is cut into shorter ones, down to a word, so that whole blocks can still meet its target.
LEAST_BLOCKS = 20
SHARD_SLOTS = 32_768
#: Documents, and their words, ordered in one task; a source of more is dealt over several units.
UNIT_DOCUMENTS, UNIT_WORDS = 20_000, 4_000_000
#: Tables of at most so many short rows may go to all tasks; larger ones are joined by a shuffle.
SMALL_ROWS = 100_000
#: A source gives each of its blocks at most this often.
MOST_TIMES = 2


def _shared_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def sizes(documents: DataFrame) -> DataFrame:
    """Add ``size``, the number of words between ASCII white space (0 for a null text)."""
    return documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"))


def source_targets(sized: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Per source: source_no, source_size, n_documents, target in words, block_words and n_blocks.

    Sources take the weights in turn, by code point, null last. Together they
    get ``share`` times all words; none gets more than MOST_TIMES its own
    size, and what it can't use goes to the others by weight. That level is
    found from running sums over the sources, the soonest full ones first.
    """
    each = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    found = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
        .withColumn("source_no", F.row_number().over(each)).withColumn("_weight", weight)
        .withColumn("_most", F.col("source_size") * F.lit(float(MOST_TIMES)))
    )
    every = Window.partitionBy()
    full = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(every) * F.lit(share)
    level = (total - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    return (
        found.withColumn("_level", level).withColumn("_level", F.max("_level").over(every))
        .withColumn("target", F.least("_most", F.col("_weight") * F.col("_level")))
        .withColumn("n_blocks", F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(LEAST_BLOCKS)))
        .withColumn("block_words", F.greatest(F.ceil(F.col("source_size") / F.col("n_blocks")), F.lit(1)))
        .withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("block_words")))
        .select("source", "source_no", "source_size", "n_documents", "target", "block_words", "n_blocks")
    )


def placed(sized: DataFrame, sources: DataFrame, units: DataFrame) -> DataFrame:
    """Add the source's figures and ``start``, the number of words before the document in its source's stream.

    Documents are dealt to units by a hash, so that a large source is ordered
    in many tasks; ``units`` has the words before each unit. Only rows of
    equal doc_id and size can change places between runs.
    """
    upto = Window.partitionBy("source_no", "_unit").orderBy("_hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        _in_units(sized, sources).withColumn("_within", F.coalesce(F.sum("size").over(upto), F.lit(0)))
        .join(units, ["source_no", "_unit"]).withColumn("start", F.col("_before") + F.col("_within"))
        .drop("_hash", "_unit", "_within", "_before", "n_documents", "n_blocks")
    )


def _in_units(sized: DataFrame, sources: DataFrame) -> DataFrame:
    joined = sized.withColumnRenamed("source", "_source").join(sources, F.col("_source").eqNullSafe(F.col("source")))
    unit = F.pmod("_hash", F.ceil(F.greatest(F.col("n_documents") / UNIT_DOCUMENTS, F.col("source_size") / UNIT_WORDS)))
    return joined.drop("_source").withColumn("_hash", F.xxhash64("doc_id", "size")).withColumn("_unit", unit)


def unit_offsets(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """The number of words before each unit of documents in its source's stream."""
    before = Window.partitionBy("source_no").orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    return _in_units(sized, sources).groupBy("source_no", "_unit").agg(F.sum("size").alias("_words")).select(
        "source_no", "_unit", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before")
    )


def slots(sources: DataFrame) -> DataFrame:
    """One row per slot of the mix: shard, position (to sort by within the shard), source_no, block.

    A source gets as many slots as its blocks need to hold its target, and each
    is dealt to a shard at random. So a shard's counts are multinomial, while
    the totals, also those of small sources, are exact.
    """
    n_slots = F.round(F.col("target") * F.col("n_blocks") / F.col("source_size")).cast("bigint")
    each = sources.where("source_size > 0").select(
        "source_no", "n_blocks", F.least(n_slots, F.col("n_blocks") * MOST_TIMES).alias("n_slots")
    ).where("n_slots > 0")
    shards = F.ceil(F.sum("n_slots").over(Window.partitionBy()) / SHARD_SLOTS)
    runs = each.withColumn("n_shards", shards).withColumn(
        "first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_slots") - 1, F.lit(SHARD_SLOTS).cast("bigint")))
    )
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows here, but many slots come of them
    numbered = (
        runs.repartition(tasks, "source_no", "first")
        .withColumn("k", F.explode(F.sequence("first", F.least(F.col("first") + SHARD_SLOTS, F.col("n_slots")) - 1)))
        .withColumn("time", F.floor(F.col("k") / F.col("n_blocks")))
    )
    return numbered.select(
        F.pmod(F.xxhash64("k", "source_no"), "n_shards").alias("shard"), F.xxhash64("source_no", "k").alias("position"), "source_no",
        permuted(F.pmod("k", "n_blocks"), F.col("n_blocks"), F.xxhash64("source_no", "time")).alias("block"),
    )


def permuted(index: Column, n: Column, key: Column, rounds: int = 16) -> Column:
    """A keyed permutation of 0 to n - 1: in each round, numbers that add up to a key may change places
    (the swap-or-not shuffle of Hoang, Morris and Rogaway)."""

    def swap(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, i), n) - x, n)
        return F.when(F.pmod(F.xxhash64(key, i, F.greatest(x, other)), F.lit(2)) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("bigint"), swap)


def blocks(stream: DataFrame) -> DataFrame:
    """The blocks of each source: source_no, block, and parts (start, doc_id, n_words, text) in order."""
    words = F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    width = F.col("block_words")
    first, last = F.floor(F.col("start") / width), F.floor((F.col("start") + F.col("size") - 1) / width)

    def part(block: Column) -> Column:
        begin = F.greatest(block * width - F.col("start"), F.lit(0)).cast("int")
        end = F.least((block + 1) * width - F.col("start"), F.col("size")).cast("int")
        text = F.array_join(F.slice("_words", begin + 1, end - begin), "")
        return F.struct(block.alias("block"), (end - begin).cast("bigint").alias("n_words"), text.alias("text"))

    parts = stream.where("size > 0").withColumn("_words", words).select(
        "source_no", "source", "start", "doc_id", F.explode(F.transform(F.sequence(first, last), part)).alias("p")
    )
    return parts.groupBy("source_no", F.col("p.block").alias("block")).agg(
        F.first("source").alias("source"),
        F.array_sort(F.collect_list(F.struct("start", "doc_id", "p.n_words", "p.text"))).alias("parts"),
    )


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """The mixed corpus, and how each document stands in its source's stream.

    The mix has shard, position, source and parts (start, doc_id, n_words,
    text); sorted by position, a shard is a training file. The second table
    has doc_id, size, source_size, target, source_no and start for every
    document. Documents without words give nothing to the mix; a null source
    is a source. Equal inputs give equal mixes. Other columns are left out.
    """
    shared_dir(documents.sparkSession)
    sized = sizes(documents.select("doc_id", "source", "text"))
    narrow = sized.drop("text").checkpoint()
    sources = _shared_if_small(source_targets(narrow, weights, share).checkpoint())
    units = _shared_if_small(unit_offsets(narrow, sources).checkpoint())
    stream = blocks(placed(sized, sources, units))
    mixed = stream.join(slots(sources).hint("merge"), ["source_no", "block"]).select("shard", "position", "source_no", "source", "parts")
    return mixed, placed(narrow, sources, units)


def mixed_blocks(documents: DataFrame) -> DataFrame:
    """The mix as training blocks: shard, position, source, n_words, text and doc_ids, documents parted by a blank line."""
    mixed, _ = mix(documents)
    return mixed.select(
        "shard", "position", "source",
        F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["n_words"]).alias("n_words"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "\n\n").alias("text"),
        F.transform("parts", lambda p: p["doc_id"]).alias("doc_ids"),
    )
