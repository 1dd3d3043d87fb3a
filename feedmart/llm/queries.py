"""Ready-to-run jobs of this package: each takes (spark, root) and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import decontaminate, licenses, mix, near_copies, pieces, quality, repeats, search, urls

#: Which URLs are decided by hand: verdict, host with its subdomains, start of the path.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from the labelled documents outside the held-out third."""
    documents = _read(spark, root, "documents")
    model = quality.train_quality(documents, _read(spark, root, "labels"))
    return quality.score_quality(documents, model, keep=["doc_id"]).select(
        "doc_id",
        quality.in_held_out_fold().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words stand in 10-word passages of benchmark items, and which items."""
    found = decontaminate.find_leaks(_read(spark, root, "documents").select("doc_id", "text"), _read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("leaked_words").cast("bigint").alias("n_hit"),
        F.size("leaked_items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaked_items").cast("binary"), 256).alias("items_sha256"),
        (F.size("leaked_words") > 0).alias("contaminated"),
    )


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the smallest doc_id it is linked with by shared 3-word shingles, and whether it is that one."""
    found = near_copies.near_copies(_read(spark, root, "documents"))
    return found.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages of 50 or more words that an earlier document has, where they are, and in which others."""
    return repeats.repeated_passages(_read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its words and how many of them the weighted mix of sources takes, counted in the mix's blocks."""
    mixed, documents = mix.mix(_read(spark, root, "documents"))
    taken = (
        mixed.select("source_no", F.explode("parts").alias("part"))
        .groupBy("source_no", F.col("part.start").alias("start"))
        .agg(F.sum("part.n_words").alias("taken"))
    )
    empty = F.col("size") == 0  # an empty document starts where the next one does
    return documents.join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(empty, 0).otherwise(F.coalesce("taken", F.lit(0))).cast("bigint").alias("taken"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block every page's URL, by SITE_RULES or else by the words of host and path."""
    return urls.judge_urls(_read(spark, root, "pages"), _read(spark, root, "documents"), SITE_RULES)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in documents: which, how complete, and where."""
    return licenses.find_licenses(_read(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return search.rank_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"), best=10)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, and of the text that these give back.

    The model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(_read(spark, root, "documents").select("doc_id", "text"), model).drop("text")
    return pieces.decode(encoded, model, into="decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
