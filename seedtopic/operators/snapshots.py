"""Snapshot handling: newest row per comment, exact repeats, and upserts.

A comment can appear many times in the dump (exact repeats and later
snapshots), and one comment's copies may be a large share of all rows.
Reductions are therefore aggregations (``max_by`` over the ordering keys), which
Spark combines inside each input partition before the shuffle on
``comment_id``: a hot comment sends at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_COLUMNS = ("comment_id", "subreddit", "author", "body", "created_utc", "retrieved_on", "score")


def newest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` values (compared left
    to right, nulls lowest).  Rows tied on every ordering value must be copies.

    One aggregation on the key, combined before the shuffle.
    """
    cols = df.columns
    best = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_best")
    )
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def current_snapshots(comments: DataFrame, columns: Sequence[str] = CURRENT_COLUMNS) -> DataFrame:
    """Newest snapshot (greatest ``retrieved_on``) of every comment, markers kept."""
    newest = newest_per_key(comments.select(*columns), "comment_id", [F.col("retrieved_on")])
    return newest.select(*columns)


def distinct_snapshots(comments: DataFrame) -> DataFrame:
    """One row per (comment_id, retrieved_on); such rows are copies of each other."""
    return comments.dropDuplicates(["comment_id", "retrieved_on"])


SOURCE_RANK = {"dump": 0, "feed": 1}


UPDATE_ORDER = ("retrieved_on", "arrived_at", "feed_file", "line_no")


def newest_updates(updates: DataFrame) -> DataFrame:
    """The feed row of each comment that wins over its other feed rows.

    Rows without ``comment_id`` or ``retrieved_on`` can't update a comment.
    """
    usable = updates.where(F.col("comment_id").isNotNull() & F.col("retrieved_on").isNotNull())
    return newest_per_key(usable, "comment_id", [F.col(c) for c in UPDATE_ORDER])


def upsert_snapshots(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge feed rows into a comment table, keeping the newest snapshot per comment.

    ``current`` holds comment rows (source ``dump`` unless it already has a
    ``source`` column, as a previously merged table does); ``updates`` holds
    ingested feed rows with ``arrived_at``, ``feed_file`` and ``line_no``.  On
    equal ``retrieved_on`` a feed row wins over a dump row; among feed rows the
    latest ``arrived_at``, then the greatest ``feed_file`` and ``line_no`` win.
    Merging the same updates again changes nothing.
    """
    cols = list(CURRENT_COLUMNS)
    if "source" not in current.columns:
        current = current.withColumn("source", F.lit("dump"))
    for c in ("arrived_at", "feed_file", "line_no"):
        if c not in current.columns:
            current = current.withColumn(c, F.lit(None).cast(updates.schema[c].dataType))
    cand_cols = cols + ["source", "arrived_at", "feed_file", "line_no"]
    feed = updates.where(F.col("comment_id").isNotNull() & F.col("retrieved_on").isNotNull())
    feed = feed.withColumn("source", F.lit("feed"))
    candidates = current.select(*cand_cols).unionByName(feed.select(*cand_cols))
    rank = F.when(F.col("source") == "feed", 1).otherwise(0)
    order = [F.col("retrieved_on"), rank, F.col("arrived_at"), F.col("feed_file"), F.col("line_no")]
    return newest_per_key(candidates, "comment_id", order)


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)
