"""Hard negatives for contrastive training: rows of other labels that score just under an anchor's positives.

Each positive asks for the best negatives in its own window of scores, and the
windows of one anchor overlap. Their upper limits cut the scores into slots
that don't. Each slot's best rows are kept while the vectors are compared, tile
by tile; the best under any limit are then the first of all lower slots.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import shared_dir

#: Numbers of a tile's vectors; tiles of anchors have a quarter as many.
TILE_VALUES = 1 << 19
#: Scores held at once by a task.
CELLS = 1 << 20


def _matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(scale * x), with zeros after the end of shorter ones."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner products of whole numbers."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2**53:  # doubles hold every sum exactly
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``most`` highest allowed scores of each line; of equal ones the leftmost."""
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    most = min(most, scores.shape[1])
    line, column = np.nonzero(allowed & (masked >= np.partition(masked, -most, axis=1)[:, -most, None]))
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    kept = np.arange(len(line)) - np.searchsorted(line, line) < most
    return line[kept], column[kept]


def _compare(anchors: DataFrame, rows: DataFrame, schema: str, find) -> DataFrame:
    """Every anchor with every row, as tiles: ``find`` gets both tables and gives the rows of ``schema``."""
    return anchors.groupBy("of_anchors", "of_rows").cogroup(rows.groupBy("of_anchors", "of_rows")).applyInArrow(find, schema)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``low`` to ``high`` % of the positive.

    ``vectors`` has vec_id, label and embedding; ``anchors`` says which of them
    are anchors. A row's score is its inner product with the anchor, both in
    whole numbers, floor(``scale`` * x). An anchor's positives are the first
    ``positives`` other rows of its label. Higher scores come first, ties by
    smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows without vec_id, label or embedding, or with a component that is null
    or not finite, take no part. Rows of one vec_id count as one, with the
    smallest label and embedding. Missing components at the end of shorter
    embeddings count as 0. Scores must fit 57 bits.

    Anchors and rows are dealt to tiles of bounded size, and each task compares
    two tiles, so neither side is ever held whole.
    """
    shared_dir(vectors.sparkSession)
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    known = (
        vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding", anchors.alias("is_anchor"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~unusable)
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row")).select("vec_id", "row.*")
        .checkpoint()
    )
    width, n, n_anchors = known.agg(F.max(F.size("embedding")), F.count("*"), F.count_if("is_anchor")).first()
    width = max(width or 1, 1)
    row_tiles, anchor_tiles = (-(-count * width // TILE_VALUES) or 1 for count in (n, 4 * n_anchors))
    place = lambda tiles: F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")
    all_of = lambda tiles: F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    rows = known.drop("is_anchor").withColumn("of_rows", place(row_tiles)).withColumn("of_anchors", all_of(anchor_tiles))
    asked = known.where("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("embedding").alias("own"), place(anchor_tiles).alias("of_anchors")
    )
    tiled = lambda df: df.withColumn("of_rows", all_of(row_tiles))

    def blocks(left: pa.Table, right: pa.Table):
        """Some anchors at a time: their places, their scores with all rows, and the rows in order of vec_id."""
        right = right.sort_by("vec_id")
        a, b = _matrix(left["own"], width, scale), _matrix(right["embedding"], width, scale)
        step = max(1, CELLS // max(len(b), 1))
        for at in range(0, len(a) if len(b) else 0, step):
            yield slice(at, at + step), _products(a[at : at + step], b), right

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        for some, scores, right in blocks(left, right):
            ids, others = left["anchor_id"].to_numpy()[some], right["vec_id"].to_numpy()
            same = left["own_label"].to_numpy()[some, None] == right["label"].to_numpy()
            line, column = _best(scores, same & (ids[:, None] != others), positives)
            parts.append((ids[line], others[column], scores[line, column]))
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(columns, names=["anchor_id", "positive_id", "positive_score"])

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        limits = left["limits"].combine_chunks()
        lengths = np.diff(limits.offsets.to_numpy())
        limit = np.zeros((len(left), positives), dtype=np.int64)
        limit[np.arange(positives) < lengths[:, None]] = limits.flatten().to_numpy()
        for some, scores, right in blocks(left, right):
            ids, others, own, has = left["anchor_id"].to_numpy()[some], right["vec_id"].to_numpy(), limit[some], lengths[some]
            other = left["own_label"].to_numpy()[some, None] != right["label"].to_numpy()
            least = low * own[np.arange(len(own)), has - 1]
            other &= 100 * scores >= least[:, None]  # under all windows
            for slot in range(positives):
                inside = other & (slot < has)[:, None] & (100 * scores <= high * own[:, slot, None])
                if slot + 1 < positives:
                    inside &= (slot + 1 >= has)[:, None] | (100 * scores > high * own[:, slot + 1, None])
                line, column = _best(scores, inside, negatives)
                parts.append((ids[line], np.full(len(line), slot), others[column], scores[line, column]))
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, dtype=np.int64)] * 4
        return pa.table(columns, names=["anchor_id", "slot", "negative_id", "score"])

    found = _compare(tiled(asked), rows, "anchor_id bigint, positive_id bigint, positive_score bigint", find_positives)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        found.withColumn("slot", F.row_number().over(order) - 1).where(F.col("slot") < positives)
        .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "positive_id", "positive_score"))).alias("positives"))
        .checkpoint()
    )
    limited = asked.join(chosen.select("anchor_id", F.col("positives.positive_score").alias("limits")), "anchor_id")
    found = _compare(tiled(limited), rows, "anchor_id bigint, slot bigint, negative_id bigint, score bigint", find_negatives)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "negative_id")
    slots = (
        found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= negatives)
        .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "negative_id", "slot"))).alias("slots"))
    )
    under = F.slice(F.filter("slots", lambda n: n["slot"] >= F.col("p.slot")), 1, negatives)  # the first of this slot and all lower ones
    inside = F.filter(under, lambda n: -100 * n["minus"] >= low * F.col("p.positive_score"))
    return (
        chosen.join(slots, "anchor_id").withColumn("p", F.explode("positives"))
        .select("anchor_id", "p", F.posexplode(inside).alias("at", "n"))
        .select("anchor_id", "p.positive_id", (F.col("at") + 1).alias("rank"), "n.negative_id", "p.positive_score", (-F.col("n.minus")).alias("negative_score"))
    )
