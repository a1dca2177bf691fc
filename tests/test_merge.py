"""Merging feed updates into the comments, as a whole and one micro-batch at a time."""

from datetime import datetime, timedelta

from seedtopic.operators import snapshots as sn
from seedtopic.plans import snapshots
from seedtopic.sources import tables
from seedtopic.streaming import feed as streams
from tests.oracle import assert_same

DAY = datetime(2020, 1, 1)
UPDATES = (
    "feed_file string, line_no bigint, arrived_at timestamp, comment_id string, subreddit string, "
    "author string, body string, created_utc timestamp, retrieved_on timestamp, score bigint"
)


def update(line_no, comment_id, body, day):
    """A made-up feed row that was retrieved ``day`` days after the dump."""
    return ("f", line_no, DAY, comment_id, "Music", "someone", body, DAY, DAY + timedelta(days=day), 0)


def made_up_dump(spark):
    rows = [(c, "Music", "someone", "dump text", DAY, DAY, 0) for c in ("a", "b", "b", "c")]
    return spark.createDataFrame(
        rows, "comment_id string, subreddit string, author string, body string, created_utc timestamp, retrieved_on timestamp, score bigint"
    )


def test_merge_twice_is_a_no_op(spark, sf001):
    first = snapshots.merge_comment_updates(spark, sf001)
    assert_same(first, snapshots.MERGED_COMMENTS_SQL, sf001)
    second = snapshots.merge_comment_updates(spark, sf001)
    assert sorted(first.collect()) == sorted(second.collect())


def test_merge_forgets_a_replaced_feed(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for name in ("forum_comments", "comment_feed"):
        spark.read.parquet(tables.table_path(sf001, name)).write.parquet(tables.table_path(folder, name))
    assert snapshots.merge_comment_updates(spark, folder).where("source = 'feed'").count() > 0
    feed = spark.read.parquet(tables.table_path(sf001, "comment_feed"))
    feed.limit(0).write.mode("overwrite").parquet(tables.table_path(folder, "comment_feed"))
    assert snapshots.merge_comment_updates(spark, folder).where("source = 'feed'").count() == 0


def test_newest_snapshot_wins(spark):
    updates = [update(1, "a", "[deleted]", 1), update(2, "b", "older", -1), update(3, "c", "same time", 0), update(4, None, "no id", 1)]
    merged = sn.upsert_snapshots(made_up_dump(spark), spark.createDataFrame(updates, UPDATES)).collect()
    assert {r["comment_id"]: (r["body"], r["source"]) for r in merged} == {
        "a": ("[deleted]", "feed"), "b": ("dump text", "dump"), "c": ("same time", "feed")
    }
    assert len(merged) == 3


def test_micro_batches_write_only_their_rows(spark, tmp_path):
    arrived, changes = str(tmp_path / "ingest"), str(tmp_path / "changes")
    for rows in ([update(1, "a", "first", 1), update(2, "a", "second", 2)], [update(3, "d", "new", 1)]):
        spark.createDataFrame(rows, UPDATES).write.mode("append").parquet(f"{arrived}/comments")
        streams.await_all([streams.start_merge(spark, arrived, changes, str(tmp_path / "checkpoint"))])
    assert sorted(r["body"] for r in spark.read.parquet(changes).collect()) == ["new", "second"]
    merged = streams.merged_comments(spark, made_up_dump(spark), changes).collect()
    assert {r["comment_id"]: r["body"] for r in merged} == {"a": "second", "b": "dump text", "c": "dump text", "d": "new"}
