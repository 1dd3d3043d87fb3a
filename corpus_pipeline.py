"""From raw documents to a training mix: good texts, once each, without benchmark items, mixed by source.

``run`` applies STAGES in order, and writes what each returns to the shared
folder before the next one reads it, so that a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import decontaminate, mix, near_copies, quality, repeats
from feedmart.llm.tokens import packed, unpacked
from feedmart.session import new_workspace


def _own_columns(done: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars, if there is one, as the text now is."""
    counted = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done
    return counted.select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that the quality classifier finds likelier good than bad."""
    model = quality.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return unpacked(quality.score_quality(packed(docs), model).where("score >= 0.5"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 50 or more words only where they first occur."""
    return _own_columns(repeats.remove_repeats(docs), docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """No passages of benchmark items."""
    return _own_columns(decontaminate.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training blocks with the sources mixed by weight."""
    return mix.mixed_blocks(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark", cut_benchmark),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of ``<sf_dir>/documents.parquet``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_workspace(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
