"""Explicit schemas and readers for the comment tables.

Every reader takes the folder that holds the tables and reads
``<folder>/<table>.parquet`` with a fixed schema, so no job depends on schema
inference and column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORUM_COMMENTS_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("edited_utc", T.TimestampType()),
        T.StructField("retrieved_on", T.TimestampType()),
        T.StructField("score", T.LongType()),
        T.StructField("ups", T.LongType()),
        T.StructField("downs", T.LongType()),
        T.StructField("controversiality", T.IntegerType()),
        T.StructField("gilded", T.IntegerType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("archived", T.BooleanType()),
    ]
)

COMMENT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

TOPIC_SEEDS_SCHEMA = T.StructType(
    [
        T.StructField("seed_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("seed_word", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

WORD_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

TOPIC_JUDGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("judgment_id", T.LongType()),
        T.StructField("comment_id", T.StringType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("judged_at", T.TimestampType()),
    ]
)

WORD_LOOKUPS_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("typed_word", T.StringType()),
        T.StructField("typed_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "forum_comments": FORUM_COMMENTS_SCHEMA,
    "comment_feed": COMMENT_FEED_SCHEMA,
    "topic_seeds": TOPIC_SEEDS_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
    "word_lookups": WORD_LOOKUPS_SCHEMA,
    "topic_judgments": TOPIC_JUDGMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def forum_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments")


def comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_feed")


def topic_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_seeds")


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


def word_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lookups")


def topic_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_judgments")


RAW_COMMENT_SCHEMA = T.StructType(
    [T.StructField("body", T.StringType()), T.StructField("subreddit", T.StringType())]
)


def read_comments_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read comments stored as JSON lines with a fixed schema.

    Fields outside the schema are ignored and a malformed line reads as nulls,
    which the deletion filter then drops.
    """
    return spark.read.schema(schema or RAW_COMMENT_SCHEMA).json(path)
