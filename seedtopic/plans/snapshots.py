"""Snapshot jobs: current comments, repeats, hourly volume and feed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic import workspace
from seedtopic.operators import snapshots as sn
from seedtopic.plans import feed as feed_jobs
from seedtopic.sources import models, tables


def current_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump reduced to the newest snapshot of each comment."""
    return sn.current_snapshots(tables.forum_comments(spark, data_dir))


def drop_repeated_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats removed; every distinct snapshot kept."""
    df = tables.forum_comments(spark, data_dir).select("comment_id", "retrieved_on", "body", "score")
    return sn.distinct_snapshots(df)


def hourly_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comments per community and UTC creation hour."""
    df = tables.forum_comments(spark, data_dir)
    return (
        df.groupBy("subreddit", sn.hour_start("created_utc").alias("hour_start"))
        .agg(F.countDistinct("comment_id").alias("n_comments"))
    )


MERGED_COLUMNS = list(sn.CURRENT_COLUMNS) + ["source"]


def merge_comment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ingested feed into the current comments, newest snapshot per comment.

    The result follows from the dump and the feed alone, so merging the same
    feed again changes nothing.  It is stored as the newest version of the
    merged table, which readers take in place of the previous one.
    """
    updates = feed_jobs.accepted_feed_rows(tables.comment_feed(spark, data_dir))
    merged = sn.upsert_snapshots(tables.forum_comments(spark, data_dir), updates)
    path = workspace.keyed_dir(spark, "current-comments", data_dir)
    models.write_table(merged.select(*MERGED_COLUMNS), path)
    return models.read_table(spark, path)


# Reference SQL (DuckDB).
CURRENT_COMMENTS_SQL = (
    "SELECT comment_id, subreddit, author, body, created_utc, retrieved_on, score FROM ("
    "SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_on DESC) AS rn "
    "FROM forum_comments) WHERE rn = 1"
)
DISTINCT_SNAPSHOTS_SQL = "SELECT DISTINCT comment_id, retrieved_on, body, score FROM forum_comments"
HOURLY_VOLUME_SQL = (
    "SELECT subreddit, to_timestamp(floor(epoch(created_utc) / 3600) * 3600) AS hour_start, "
    "count(DISTINCT comment_id) AS n_comments FROM forum_comments GROUP BY ALL"
)


MERGED_COMMENTS_SQL = (
    "SELECT comment_id, subreddit, author, body, created_utc, retrieved_on, score, source FROM ("
    "SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_on DESC, "
    "CASE WHEN source = 'feed' THEN 1 ELSE 0 END DESC, arrived_at DESC NULLS LAST, "
    "feed_file DESC NULLS LAST, line_no DESC NULLS LAST) AS rn FROM ("
    "SELECT comment_id, subreddit, author, body, created_utc, retrieved_on, score, 'dump' AS source, "
    "NULL::TIMESTAMPTZ AS arrived_at, NULL::VARCHAR AS feed_file, NULL::BIGINT AS line_no FROM forum_comments "
    "UNION ALL SELECT comment_id, subreddit, author, body, created_utc, retrieved_on, score, 'feed' AS source, "
    f"arrived_at, feed_file, line_no FROM ({feed_jobs.ACCEPTED_FEED_ROWS_SQL}) "
    "WHERE comment_id IS NOT NULL AND retrieved_on IS NOT NULL)) WHERE rn = 1"
)
