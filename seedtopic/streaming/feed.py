"""Streaming ingest of the comment feed and the streams that read its output.

The feed arrives as files of ``(feed_file, line_no, line, arrived_at)`` rows in a
landing folder.  ``start_ingest`` parses each line with the batch parser, sends
rejected lines to a quarantine table and keeps the first delivery of every
accepted line, recognised by a SHA-256 of the trimmed line: of equal lines in a
micro-batch the earliest by ``(arrived_at, feed_file, line_no)`` stays, and Spark's
streaming de-duplication drops it if an earlier micro-batch had it.  That state lives
in the checkpoint, so a restart recognises repeats delivered before the stop.

Downstream streams (scoring, hourly volume, vocabulary counts) read the typed
comment table as a file stream, so each keeps its own checkpoint and can be
restarted independently.  Sinks are exactly-once: file sinks for appended rows
and, for running counts, one folder per micro-batch attempt; readers take the
latest attempt of every micro-batch, so a replayed micro-batch never doubles.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seedtopic import workspace
from seedtopic.operators import corpus as cp
from seedtopic.operators import snapshots as sn
from seedtopic.sources import feed as fp
from seedtopic.sources import tables

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("comment_id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("retrieved_on", T.TimestampType()),
        T.StructField("score", T.LongType()),
        T.StructField("edited_utc", T.TimestampType()),
    ]
)
_ORDER = ["arrived_at", "feed_file", "line_no"]
#: Groups of keys whose equal lines are compared together; one group is one call, whatever number of lines it has.
KEY_GROUPS = 1024
#: Partitions of a stream's rows and state.  Each stores its state in every micro-batch, which takes a third of a
#: second however few rows it has.  A stream keeps the number that it first started with.
STATE_PARTITIONS = 24


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


@contextmanager
def state_partitions(spark: SparkSession, n: int = STATE_PARTITIONS) -> Iterator[None]:
    """Streams that start inside deal their rows and state into ``n`` partitions; they copy the setting when they start."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, n)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows, oldest files first.

    The lines are dealt to all tasks, since only one task can read a file of a single row group.
    """
    reader = spark.readStream.schema(tables.COMMENT_FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir).repartition(STATE_PARTITIONS)


def _earliest_of_each(order: list[str]):
    """Build the step as a closure, so executors need only Arrow."""

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if kept is None else pa.concat_tables([kept, rows])
            rows = rows.sort_by([(c, "ascending") for c in ["_key", *order]])
            keys = rows["_key"].combine_chunks()
            kept = rows.filter(pa.concat_arrays([pa.array([True]), pc.not_equal(keys[1:], keys[:-1])])) if len(keys) else rows
        if kept is not None:
            yield from kept.to_batches()

    return earliest


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """Accepted rows, each distinct line text only at its first delivery."""
    accepted = parsed.where(F.col("reason").isNull())
    typed = accepted.select(
        F.sha2(fp.trimmed_line(F.col("line")), 256).alias("_key"),
        "feed_file",
        "line_no",
        "arrived_at",
        *fp.typed_fields(F.col("_obj")),
    )
    keyed = T.StructType([T.StructField("_key", T.StringType()), *TYPED_SCHEMA.fields])
    groups = typed.groupBy(F.pmod(F.xxhash64("_key"), F.lit(KEY_GROUPS)))
    return groups.applyInArrow(_earliest_of_each(_ORDER), keyed).dropDuplicates(["_key"]).drop("_key")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the quarantine and typed-comment streams; returns both queries.

    Typed rows are appended to ``out_dir/comments`` and rejected lines with their
    reason to ``out_dir/quarantine``.  ``files_per_trigger`` caps the files one
    micro-batch reads.
    """
    use_rocksdb_state(spark)
    parsed = fp.parse_lines(read_feed_stream(spark, landing_dir, files_per_trigger))
    bad = parsed.where(F.col("reason").isNotNull()).select("feed_file", "line_no", "reason", "line")
    with state_partitions(spark):
        q1 = _trigger(
            bad.writeStream.format("parquet")
            .option("path", f"{out_dir}/quarantine")
            .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
            .outputMode("append"),
            available_now,
            interval,
        ).start()
        q2 = _trigger(
            first_deliveries(parsed)
            .writeStream.format("parquet")
            .option("path", f"{out_dir}/comments")
            .option("checkpointLocation", f"{checkpoint_dir}/comments")
            .outputMode("append"),
            available_now,
            interval,
        ).start()
    return [q1, q2]


def read_typed_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.readStream.schema(TYPED_SCHEMA).parquet(f"{out_dir}/comments")


def start_scoring(
    spark: SparkSession,
    ingest_dir: str,
    topic_models,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Score arriving topic-community comments with the stored models (loaded
    once when the query starts) and append the predictions."""
    stream = read_typed_stream(spark, ingest_dir)
    topic_models.word_model()
    topic_models.classifier()
    scored = topic_models.score(stream, keep=("feed_file", "line_no", "comment_id", "subreddit"))
    out = scored.select("feed_file", "line_no", "comment_id", "subreddit", "predicted_topic")
    return _trigger(
        out.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append"),
        available_now,
        interval,
    ).start()


def _write_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = workspace.new_version("x").rsplit("/", 1)[1].replace("v-", "a")
        batch.write.parquet(f"{table_dir}/batch_id={batch_id}/attempt={attempt}")

    return write


def start_running_counts(
    counts: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Write the rows a running aggregate changed in each micro-batch to a folder
    of their own; a replayed micro-batch writes a new attempt, and readers use
    only the latest attempt of each micro-batch, so counts never double."""
    with state_partitions(counts.sparkSession):
        return _trigger(
            counts.writeStream.outputMode("update")
            .foreachBatch(_write_batch(table_dir))
            .option("checkpointLocation", checkpoint_dir),
            available_now,
            interval,
        ).start()


def hourly_volume(typed: DataFrame) -> DataFrame:
    """Running count of rows per community and UTC creation hour (no watermark:
    late comments still count in their own hour)."""
    rows = typed.where(F.col("subreddit").isNotNull())
    return rows.groupBy("subreddit", sn.hour_start("created_utc").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_comments")
    )


def vocabulary_counts(typed: DataFrame) -> DataFrame:
    """Running occurrence count of every non-empty training token."""
    tokens = cp.training_tokens(typed, keep=())
    exploded = cp.explode_elements(tokens, "filtered_tokens", "token").where(F.col("token") != "")
    return exploded.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def latest_counts(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """The current value of every key: its row from the latest attempt of the
    latest micro-batch that changed it."""
    df = spark.read.parquet(table_dir)
    latest = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    df = df.join(latest, ["batch_id", "attempt"], "left_semi")
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return ranked.drop("_rn", "batch_id", "attempt")


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def start_merge(
    spark: SparkSession,
    ingest_dir: str,
    changes_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the newest row of every comment in each micro-batch to ``changes_dir``.

    A micro-batch writes only what it brings, never the table of all comments;
    ``merged_comments`` puts both together.  A replayed micro-batch appends its
    rows once more, which changes no result.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        _write_batch(changes_dir)(sn.newest_updates(batch), batch_id)

    stream = read_typed_stream(spark, ingest_dir)
    return _trigger(
        stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir),
        available_now,
        interval,
    ).start()


def merged_comments(spark: SparkSession, comments: DataFrame, changes_dir: str) -> DataFrame:
    """The current comments: ``comments`` with all changes that ``start_merge`` has written.

    Store the result from time to time and start a new folder of changes over it,
    so that the changes stay few.
    """
    return sn.upsert_snapshots(comments, spark.read.parquet(changes_dir))
