"""Batch jobs over the raw comment feed: parse, quarantine and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic import workspace
from seedtopic.sources import feed as fp
from seedtopic.sources import tables

INGEST_COLUMNS = [
    "feed_file", "line_no", "comment_id", "link_id", "parent_id", "subreddit", "author", "body",
    "created_utc", "retrieved_on", "score", "edited_utc",
]


def parse_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with typed fields; lines that are not one JSON object give nulls."""
    fp.accept_repeated_keys(spark)
    feed = tables.comment_feed(spark, data_dir)
    parsed = feed.withColumn("_obj", fp.parse_object(F.col("line")))
    obj = F.col("_obj")
    return parsed.select(
        "feed_file",
        "line_no",
        fp.string_field(obj, "id").alias("comment_id"),
        fp.string_field(obj, "subreddit").alias("subreddit"),
        fp.string_field(obj, "body").alias("body"),
        fp.epoch_field(obj, "created_utc", allow_digit_string=True).alias("created_utc"),
        fp.epoch_field(obj, "retrieved_on").alias("retrieved_on"),
        fp.integer_field(obj, "score").alias("score"),
    )


def rejected_lines(feed: DataFrame) -> DataFrame:
    parsed = fp.parse_lines(feed)
    return parsed.where(F.col("reason").isNotNull()).select("feed_file", "line_no", "reason", "line")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that cannot become comments, with the first failing reason,
    written to a quarantine table under the shared folder and read back."""
    bad = rejected_lines(tables.comment_feed(spark, data_dir))
    path = workspace.job_dir(spark, "quarantine")
    bad.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def accepted_feed_rows(feed: DataFrame) -> DataFrame:
    """Accepted feed lines, typed, with repeated deliveries removed.

    A repeat is a line whose text (trailing whitespace removed) equals an
    earlier accepted line's; the earliest by ``arrived_at``, ``feed_file``,
    ``line_no`` is kept.  The choice is an aggregation keyed by the text, which
    Spark combines before the shuffle, so a line delivered very many times sends
    one row per input partition.
    """
    parsed = fp.parse_lines(feed).where(F.col("reason").isNull())
    typed = parsed.select(
        fp.trimmed_line(F.col("line")).alias("_key"),
        "feed_file",
        "line_no",
        "arrived_at",
        *fp.typed_fields(F.col("_obj")),
    )
    cols = [c for c in typed.columns if c != "_key"]
    first = typed.groupBy("_key").agg(
        F.min_by(F.struct(*cols), F.struct("arrived_at", "feed_file", "line_no")).alias("_first")
    )
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in cols])


def ingest_feed(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Write rejected lines to ``out_dir/quarantine`` and typed rows to
    ``out_dir/comments``; returns the typed table as read back."""
    rejected_lines(feed).write.mode("error").parquet(f"{out_dir}/quarantine")
    accepted_feed_rows(feed).select(*INGEST_COLUMNS, "arrived_at").write.mode("error").parquet(
        f"{out_dir}/comments"
    )
    return spark.read.parquet(f"{out_dir}/comments")


def ingest_comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, quarantine, de-duplicate and store the feed as typed comment rows."""
    out_dir = workspace.job_dir(spark, "ingest")
    return ingest_feed(spark, tables.comment_feed(spark, data_dir), out_dir).select(*INGEST_COLUMNS)


# Reference SQL (DuckDB).  A line is an object when its trimmed text is valid
# JSON of type OBJECT; fields are typed with json_type.
_WS = r"[ \t\n\x0B\f\r]"


def _str(field: str) -> str:
    return f"CASE WHEN json_type(obj, '$.{field}') = 'VARCHAR' THEN json_extract_string(obj, '$.{field}') END"


def _int(field: str) -> str:
    return (
        f"CASE WHEN json_type(obj, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(obj, '$.{field}') AS BIGINT) END"
    )


_CREATED_OK = (
    "coalesce(json_type(obj, '$.created_utc') IN ('BIGINT', 'UBIGINT') OR "
    "(json_type(obj, '$.created_utc') = 'VARCHAR' AND "
    "regexp_full_match(json_extract_string(obj, '$.created_utc'), '[0-9]+')), false)"
)
_PARSED = (
    "SELECT feed_file, line_no, line, arrived_at, t, obj, "
    f"CASE WHEN line IS NULL OR regexp_full_match(line, '{_WS}*') THEN 'empty' "
    "WHEN obj IS NULL THEN 'not_json' "
    f"WHEN ({_str('id')}) IS NULL OR ({_str('id')}) = '' THEN 'missing_id' "
    f"WHEN NOT {_CREATED_OK} THEN 'bad_created_utc' END AS reason FROM ("
    "SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS obj FROM ("
    f"SELECT *, regexp_replace(line, '{_WS}+$', '') AS t FROM comment_feed))"
)
_CREATED = (
    f"to_timestamp(coalesce({_int('created_utc')}, CASE WHEN json_type(obj, '$.created_utc') = 'VARCHAR' AND "
    "regexp_full_match(json_extract_string(obj, '$.created_utc'), '[0-9]+') THEN "
    "TRY_CAST(json_extract_string(obj, '$.created_utc') AS BIGINT) END))"
)
_EDITED = (
    "to_timestamp(CASE WHEN json_type(obj, '$.edited') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN CAST(json_extract(obj, '$.edited') AS DOUBLE) END)"
)
PARSED_LINES_SQL = (
    f"SELECT feed_file, line_no, {_str('id')} AS comment_id, {_str('subreddit')} AS subreddit, "
    f"{_str('body')} AS body, {_CREATED} AS created_utc, to_timestamp({_int('retrieved_on')}) AS retrieved_on, "
    f"{_int('score')} AS score FROM ({_PARSED})"
)
REJECTED_LINES_SQL = f"SELECT feed_file, line_no, reason, line FROM ({_PARSED}) WHERE reason IS NOT NULL"
ACCEPTED_FEED_ROWS_SQL = (
    f"SELECT feed_file, line_no, arrived_at, {_str('id')} AS comment_id, {_str('link_id')} AS link_id, "
    f"{_str('parent_id')} AS parent_id, {_str('subreddit')} AS subreddit, {_str('author')} AS author, "
    f"{_str('body')} AS body, {_CREATED} AS created_utc, to_timestamp({_int('retrieved_on')}) AS retrieved_on, "
    f"{_int('score')} AS score, {_EDITED} AS edited_utc FROM ("
    "SELECT *, row_number() OVER (PARTITION BY t ORDER BY arrived_at, feed_file, line_no) AS rn "
    f"FROM ({_PARSED}) WHERE reason IS NULL) WHERE rn = 1"
)
INGESTED_FEED_SQL = (
    "SELECT feed_file, line_no, comment_id, link_id, parent_id, subreddit, author, body, created_utc, "
    f"retrieved_on, score, edited_utc FROM ({ACCEPTED_FEED_ROWS_SQL})"
)
