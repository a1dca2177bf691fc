"""Corpus jobs over ``forum_comments``: filters, cleaning, tokens and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedtopic.functions import text as tx
from seedtopic.operators import corpus as cp
from seedtopic.sources import tables

KEYS = ("comment_id", "retrieved_on")


def drop_deleted_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose raw body is present and not exactly a deletion marker."""
    return cp.drop_deleted(tables.forum_comments(spark, data_dir)).select(*KEYS, "body")


def filter_topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments of the five topic communities, names matched exactly."""
    return cp.filter_communities(tables.forum_comments(spark, data_dir)).select(*KEYS, "subreddit")


def collapse_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.forum_comments(spark, data_dir)
    return df.select(*KEYS, tx.collapse_newlines("body").alias("body_out"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.forum_comments(spark, data_dir)
    return df.select(*KEYS, tx.strip_urls("body").alias("body_out"))


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.forum_comments(spark, data_dir)
    return df.select(*KEYS, tx.strip_symbols("body").alias("body_out"))


def clean_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned training text of every usable comment."""
    return cp.training_text(tables.forum_comments(spark, data_dir))


def prepare_scoring_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text and lower-case true topic of the topic-community comments."""
    return cp.scoring_text(tables.forum_comments(spark, data_dir))


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cp.training_text(tables.forum_comments(spark, data_dir))
    return df.select(*KEYS, tx.tokenize("clean_body").alias("tokens"))


def training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-word-free token sequences that word-vector training reads."""
    return cp.training_tokens(tables.forum_comments(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cp.scoring_tokens(tables.forum_comments(spark, data_dir), keep=KEYS)
    return df.select(*KEYS, "topic", "tokens", tx.remove_stop_words("tokens").alias("kept_tokens"))


def token_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cp.training_tokens(tables.forum_comments(spark, data_dir))
    out = cp.explode_elements(df, "filtered_tokens", "token", keep=KEYS, position="position")
    return out.select(*KEYS, "position", "token")


def training_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cp.training_tokens(tables.forum_comments(spark, data_dir))
    return df.agg(F.coalesce(F.sum(F.size("filtered_tokens")), F.lit(0)).cast("bigint").alias("n_tokens"))


def corpus_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count of the cleaned corpus and its two columns (text, community)."""
    df = cp.drop_deleted(tables.forum_comments(spark, data_dir)).select("body", "subreddit")
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("bigint").alias("n_columns")
    )


def comments_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cp.scoring_text(tables.forum_comments(spark, data_dir))
    return df.groupBy("topic").agg(F.count(F.lit(1)).alias("n_comments"))


def vocabulary(tokens: DataFrame, col: str = "filtered_tokens", min_count: int = 5) -> DataFrame:
    """Tokens occurring at least ``min_count`` times (occurrences, not rows)."""
    counts = cp.explode_elements(tokens, col, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words frequent enough to receive a trained vector."""
    return vocabulary(cp.training_tokens(tables.forum_comments(spark, data_dir)))


def preview_comments(spark: SparkSession, data_dir: str, n: int = 5, width: int = 50) -> DataFrame:
    """A look at the corpus: ``n`` cleaned comments cut to ``width`` characters."""
    df = cp.training_text(tables.forum_comments(spark, data_dir))
    return df.select("comment_id", F.substring("clean_body", 1, width).alias("preview")).limit(n)


def training_sentences(spark: SparkSession, data_dir: str, max_length: int = 1000) -> DataFrame:
    """Training token sequences cut into sentences of at most ``max_length`` tokens."""
    df = cp.training_tokens(tables.forum_comments(spark, data_dir))
    return cp.sentences(df, "filtered_tokens", max_length, keep=KEYS)


def top_tokens_per_topic(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-stop-word tokens of each topic community.

    Counting is a partial aggregate per (topic, token); the per-topic ranking
    then runs on the counts, with a per-partition limit before its shuffle.
    """
    df = cp.scoring_tokens(tables.forum_comments(spark, data_dir), keep=(), drop_stop_words=True)
    counts = (
        cp.explode_elements(df, "tokens", "token", keep=["topic"])
        .where(F.col("token") != "")
        .groupBy("topic", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("topic").orderBy(F.col("n").desc(), F.col("token"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("topic", "rank", "token", "n")


def comment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of dirt counts over the whole dump.

    Everything is computed in one grouping by ``comment_id`` (the distinct
    snapshot count is the single distinct aggregate) followed by a global sum.
    """
    df = tables.forum_comments(spark, data_dir)
    body = F.col("body")
    markers = list(cp.DELETION_MARKERS)
    usable = body.isNotNull() & ~body.isin(*markers)
    blank_after = usable & tx.is_blank(tx.clean_text(body))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    per_comment = df.groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(body.isNull()).alias("n_null_body"),
        count_if(body == "[deleted]").alias("n_deleted"),
        count_if(body == "[removed]").alias("n_removed"),
        count_if(~body.isin(*markers) & F.trim(body).isin(*markers)).alias("n_marker_variants"),
        count_if(blank_after).alias("n_blank_after_cleaning"),
        F.countDistinct("retrieved_on").alias("n_snapshots"),
        count_if(body.contains("http://") | body.contains("https://")).alias("n_with_url"),
    )
    total = per_comment.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in (
                "n_rows", "n_null_body", "n_deleted", "n_removed", "n_marker_variants",
                "n_blank_after_cleaning", "n_snapshots", "n_with_url",
            )
        ],
        F.count(F.lit(1)).alias("n_comments"),
    )
    return total.select(
        "n_rows", "n_null_body", "n_deleted", "n_removed", "n_marker_variants",
        "n_blank_after_cleaning",
        (F.col("n_rows") - F.col("n_snapshots")).alias("n_exact_repeats"),
        (F.col("n_snapshots") - F.col("n_comments")).alias("n_later_snapshots"),
        "n_with_url",
    )


# Reference SQL (DuckDB, tables registered as views under their names).
_USABLE = "body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')"
_TOPIC_COMMUNITY = "subreddit IN ('Music', 'gaming', 'politics', 'programming', 'science')"
_TRAINING_TOKENS = (
    f"SELECT comment_id, retrieved_on, {tx.sql_remove_stop_words(tx.sql_tokenize(tx.sql_clean('body')))} "
    f"AS filtered_tokens FROM forum_comments WHERE {_USABLE}"
)
_SCORING_TEXT = (
    f"SELECT comment_id, retrieved_on, {tx.sql_clean('body')} AS clean_body, lower(subreddit) AS topic "
    f"FROM forum_comments WHERE {_USABLE} AND {_TOPIC_COMMUNITY}"
)

USABLE_COMMENTS_SQL = f"SELECT comment_id, retrieved_on, body FROM forum_comments WHERE {_USABLE}"
TOPIC_COMMUNITY_COMMENTS_SQL = (
    f"SELECT comment_id, retrieved_on, subreddit FROM forum_comments WHERE {_TOPIC_COMMUNITY}"
)
COLLAPSED_NEWLINES_SQL = (
    r"SELECT comment_id, retrieved_on, regexp_replace(body, '[\r\n]+', ' ', 'g') AS body_out FROM forum_comments"
)
URLS_STRIPPED_SQL = (
    r"SELECT comment_id, retrieved_on, regexp_replace(body, 'https?://[^ \t\n\x0B\f\r]+', '', 'g') AS body_out "
    "FROM forum_comments"
)
SYMBOLS_STRIPPED_SQL = (
    r"SELECT comment_id, retrieved_on, regexp_replace(body, '[^a-zA-Z0-9 \t\n\x0B\f\r'']', '', 'g') AS body_out "
    "FROM forum_comments"
)
CLEAN_TEXT_SQL = (
    f"SELECT comment_id, retrieved_on, {tx.sql_clean('body')} AS clean_body FROM forum_comments WHERE {_USABLE}"
)
SCORING_CORPUS_SQL = _SCORING_TEXT
COMMENT_TOKENS_SQL = (
    f"SELECT comment_id, retrieved_on, {tx.sql_tokenize(tx.sql_clean('body'))} AS tokens "
    f"FROM forum_comments WHERE {_USABLE}"
)
TRAINING_TOKENS_SQL = _TRAINING_TOKENS
STOP_WORDS_REMOVED_SQL = (
    f"SELECT comment_id, retrieved_on, topic, tokens, {tx.sql_remove_stop_words('tokens')} AS kept_tokens "
    f"FROM (SELECT comment_id, retrieved_on, topic, {tx.sql_tokenize('clean_body')} AS tokens "
    f"FROM ({_SCORING_TEXT}))"
)
TOKEN_OCCURRENCES_SQL = (
    "SELECT comment_id, retrieved_on, CAST(generate_subscripts(filtered_tokens, 1) - 1 AS INTEGER) AS position, "
    f"unnest(filtered_tokens) AS token FROM ({_TRAINING_TOKENS})"
)
TRAINING_TOKEN_COUNT_SQL = (
    f"SELECT CAST(coalesce(sum(len(filtered_tokens)), 0) AS BIGINT) AS n_tokens FROM ({_TRAINING_TOKENS})"
)
CORPUS_SHAPE_SQL = (
    f"SELECT count(*) AS n_rows, CAST(2 AS BIGINT) AS n_columns FROM forum_comments WHERE {_USABLE}"
)
COMMENTS_PER_TOPIC_SQL = f"SELECT topic, count(*) AS n_comments FROM ({_SCORING_TEXT}) GROUP BY topic"
TRAINING_VOCABULARY_SQL = (
    f"SELECT word, count(*) AS n FROM (SELECT unnest(filtered_tokens) AS word FROM ({_TRAINING_TOKENS})) "
    "GROUP BY word HAVING count(*) >= 5"
)
TRAINING_SENTENCES_SQL = (
    "SELECT comment_id, retrieved_on, CAST(chunk_no AS INTEGER) AS chunk_no, "
    "filtered_tokens[chunk_no * 1000 + 1 : chunk_no * 1000 + 1000] AS tokens "
    f"FROM ({_TRAINING_TOKENS}) t, "
    "LATERAL (SELECT unnest(range(0, CAST(ceil(len(t.filtered_tokens) / 1000.0) AS BIGINT))) AS chunk_no) c"
)
TOP_TOKENS_PER_TOPIC_SQL = (
    "SELECT topic, CAST(rank AS INTEGER) AS rank, token, n FROM ("
    "SELECT topic, token, n, row_number() OVER (PARTITION BY topic ORDER BY n DESC, token) AS rank FROM ("
    "SELECT topic, token, count(*) AS n FROM ("
    f"SELECT topic, unnest({tx.sql_remove_stop_words(tx.sql_tokenize('clean_body'))}) AS token "
    f"FROM ({_SCORING_TEXT})) WHERE token <> '' GROUP BY topic, token)) WHERE rank <= 20"
)
QUALITY_REPORT_SQL = (
    "SELECT count(*) AS n_rows, "
    "count(*) FILTER (WHERE body IS NULL) AS n_null_body, "
    "count(*) FILTER (WHERE body = '[deleted]') AS n_deleted, "
    "count(*) FILTER (WHERE body = '[removed]') AS n_removed, "
    "count(*) FILTER (WHERE body NOT IN ('[deleted]', '[removed]') "
    "AND trim(body, ' ') IN ('[deleted]', '[removed]')) AS n_marker_variants, "
    f"count(*) FILTER (WHERE {_USABLE} AND regexp_full_match({tx.sql_clean('body')}, "
    f"'{tx.SQL_WHITESPACE}*')) AS n_blank_after_cleaning, "
    "count(*) - count(DISTINCT (comment_id, retrieved_on)) AS n_exact_repeats, "
    "count(DISTINCT (comment_id, retrieved_on)) - count(DISTINCT comment_id) AS n_later_snapshots, "
    "count(*) FILTER (WHERE body LIKE '%http://%' OR body LIKE '%https://%') AS n_with_url "
    "FROM forum_comments"
)
