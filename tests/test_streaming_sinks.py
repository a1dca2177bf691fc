"""Streams of the feed: repeated lines are dropped, and a replayed micro-batch doesn't double counts."""

import datetime as dt

from seedtopic.sources import tables
from seedtopic.streaming import feed as sf


def test_latest_attempt_of_each_batch_wins(spark, tmp_path):
    # Made-up counts: batch 0 written twice (a replay with corrected values),
    # batch 1 updates one key.
    table = str(tmp_path / "counts")
    write = sf._write_batch(table)
    write(spark.createDataFrame([("a", 1), ("b", 1)], "token string, n long"), 0)
    write(spark.createDataFrame([("a", 2), ("b", 1)], "token string, n long"), 0)
    write(spark.createDataFrame([("b", 5)], "token string, n long"), 1)
    got = {r["token"]: r["n"] for r in sf.latest_counts(spark, table, ["token"]).collect()}
    assert got == {"a": 2, "b": 5}


def test_first_delivery_of_each_line_stays(spark, tmp_path):
    """Repeats within an arrival and across a restart, with made-up comments."""
    landing, out, checkpoints = (str(tmp_path / n) for n in ("landing", "out", "checkpoints"))

    def line(name):
        return f'{{"id": "{name}", "created_utc": 1280000000, "body": "made up"}}'

    def arrive(rows):
        rows = [(file, no, text, dt.datetime(2010, 8, day)) for file, no, text, day in rows]
        spark.createDataFrame(rows, tables.COMMENT_FEED_SCHEMA).write.mode("append").parquet(landing)
        queries = sf.start_ingest(spark, landing, out, checkpoints)
        sf.await_all(queries)
        return queries[1].lastProgress

    progress = arrive([("b", 1, line("x"), 3), ("b", 2, line("x") + " ", 2), ("a", 9, line("x"), 2), ("a", 3, line("y"), 4), ("a", 4, "no comment", 1)])
    # Spark's own de-duplication, as one Python call for each line is too slow for a large feed
    assert [state.operatorName for state in progress.stateOperators] == ["dedupe"]
    # each partition stores its state in every micro-batch, so the session's number, meant for batch jobs, is too slow
    assert progress.stateOperators[0].numShufflePartitions == sf.STATE_PARTITIONS
    arrive([("0", 1, line("x"), 1), ("c", 1, line("z"), 5), ("c", 2, line("z"), 5)])
    found = spark.read.parquet(f"{out}/comments").select("feed_file", "line_no", "comment_id").collect()
    assert sorted(map(tuple, found)) == [("a", 3, "y"), ("a", 9, "x"), ("c", 1, "z")]
