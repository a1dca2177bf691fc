"""Approximate profiles of the training corpus and approximate neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic import workspace
from seedtopic.functions import text as tx
from seedtopic.operators import corpus as cp
from seedtopic.operators import neighbours as nb
from seedtopic.plans import vectors as vj
from seedtopic.sources import tables


def _training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.training_tokens(tables.forum_comments(spark, data_dir), keep=())


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct training tokens, beside the exact count of
    words frequent enough to be trained."""
    tokens = cp.explode_elements(_training_tokens(spark, data_dir), "filtered_tokens", "token")
    counts = tokens.groupBy("token").agg(F.count("*").alias("n"))
    return counts.agg(F.approx_count_distinct("token", rsd).alias("n_distinct"), F.count_if(F.col("n") >= 5).alias("n_vocabulary"))


def approx_top_tokens(spark: SparkSession, data_dir: str, k: int = 100, tracked: int = 10000) -> DataFrame:
    """The ``k`` most frequent non-empty training tokens with estimated counts.

    Spark's frequent-items sketch never undercounts, and overcounts by less than
    a thousandth of all tokens with ``tracked`` items or more."""
    tokens = cp.explode_elements(_training_tokens(spark, data_dir), "filtered_tokens", "token")
    top = tokens.where(F.col("token") != "").agg(F.expr(f"approx_top_k(token, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("token"), F.col("count").alias("est_n"))


def approx_token_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per topic, approximate 50th, 90th and 99th percentiles of tokens per comment."""
    df = cp.scoring_text(tables.forum_comments(spark, data_dir), keep=())
    x = F.size(tx.tokenize("clean_body"))
    per_topic = df.select("topic", x.alias("x")).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("x").cast("bigint").alias("max_tokens"),
    )
    return per_topic.select(
        "topic",
        "n_comments",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        "max_tokens",
    )


def word_index(spark: SparkSession, data_dir: str) -> str:
    """The folder of the index of the word-vector table, built once for each version of the table."""
    signature = workspace.input_signature(spark, [tables.table_path(data_dir, "word_vectors")])
    path = workspace.keyed_dir(spark, "word-index", signature)
    if workspace.latest_version(spark, path) is None:
        nb.build_word_index(tables.word_vectors(spark, data_dir), path)
    return workspace.require_version(spark, path)


def approx_nearest_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` nearest neighbours of each active seed through a stored index of word groups."""
    found = nb.indexed_nearest_words(word_index(spark, data_dir), vj.active_seeds(spark, data_dir), tables.word_vectors(spark, data_dir), k)
    return found.select("topic", "seed_word", "word", "similarity")
