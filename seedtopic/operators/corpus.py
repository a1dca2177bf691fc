"""Corpus steps: deletion filter, community filter, cleaning and token sequences.

Both filters look at raw values before any cleaning or lower-casing, as the
training and scoring steps require.  Everything is a ``where`` plus a
``select`` of native expressions, so Catalyst merges the steps into one
projection and pushes the filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedtopic.functions import text as tx

DELETION_MARKERS = ("[deleted]", "[removed]")

# The five communities whose comments carry a topic, matched case-sensitively.
TOPIC_COMMUNITIES = ("Music", "gaming", "politics", "programming", "science")


def drop_deleted(df: DataFrame, col: str = "body", markers: Iterable[str] = DELETION_MARKERS) -> DataFrame:
    """Drop null text and text exactly equal to a deletion marker."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*markers))


def filter_communities(
    df: DataFrame, col: str = "subreddit", communities: Iterable[str] = TOPIC_COMMUNITIES
) -> DataFrame:
    """Keep rows whose community is exactly one of the topic communities."""
    return df.where(F.col(col).isin(*communities))


def training_text(comments: DataFrame, keep: Iterable[str] = ("comment_id", "retrieved_on")) -> DataFrame:
    """Usable comments with their cleaned text as ``clean_body``."""
    return drop_deleted(comments).select(*keep, tx.clean_text("body").alias("clean_body"))


def scoring_text(
    comments: DataFrame,
    keep: Iterable[str] = ("comment_id", "retrieved_on"),
    communities: Iterable[str] = TOPIC_COMMUNITIES,
) -> DataFrame:
    """Usable comments of the topic communities: cleaned text and lower-case topic."""
    kept = filter_communities(drop_deleted(comments), communities=communities)
    return kept.select(
        *keep, tx.clean_text("body").alias("clean_body"), F.lower("subreddit").alias("topic")
    )


def training_tokens(
    comments: DataFrame,
    keep: Iterable[str] = ("comment_id", "retrieved_on"),
    drop_empty: bool = False,
) -> DataFrame:
    """Token sequences for word-vector training: cleaned, tokenized, stop words removed.

    The cleaned text is projected first and tokenized from that column, so the
    cleaning expressions run once per row.
    """
    keep = list(keep)
    cleaned = drop_deleted(comments).select(*keep, tx.clean_text("body").alias("_clean"))
    tokens = tx.tokenize("_clean", drop_empty=drop_empty)
    return cleaned.select(*keep, tx.remove_stop_words(tokens).alias("filtered_tokens"))


def scoring_tokens(
    comments: DataFrame,
    keep: Iterable[str] = ("comment_id", "retrieved_on"),
    drop_stop_words: bool = False,
    drop_empty: bool = False,
    communities: Iterable[str] | None = TOPIC_COMMUNITIES,
) -> DataFrame:
    """Comments of some communities (None: of all) with ``topic`` and the ``tokens`` that get embedded."""
    keep = list(keep)
    kept = drop_deleted(comments)
    if communities is not None:
        kept = filter_communities(kept, communities=communities)
    cleaned = kept.select(*keep, F.lower("subreddit").alias("topic"), tx.clean_text("body").alias("_clean"))
    tokens = tx.tokenize("_clean", drop_empty=drop_empty)
    if drop_stop_words:
        tokens = tx.remove_stop_words(tokens)
    return cleaned.select(*keep, "topic", tokens.alias("tokens"))


def sentences(df: DataFrame, col: str, max_length: int = 1000, keep: Iterable[str] = ()) -> DataFrame:
    """Cut token arrays into chunks of at most ``max_length`` tokens.

    ``chunk_no`` numbers the chunks of one array from 0; empty arrays give none.
    """
    n_chunks = F.ceil(F.size(col) / F.lit(max_length)).cast("int")
    nonempty = computed_once(df).where(F.size(col) > 0).select(
        *keep, F.col(col).alias("_tokens"), n_chunks.alias("_n")
    )
    chunked = explode_elements(
        nonempty, F.sequence(F.lit(0), F.col("_n") - 1), "chunk_no", keep=[*keep, "_tokens"]
    )
    return chunked.select(
        *keep,
        "chunk_no",
        F.slice("_tokens", F.col("chunk_no") * max_length + 1, F.lit(max_length)).alias("tokens"),
    )


def computed_once(df: DataFrame) -> DataFrame:
    """Keep later filters from re-running the expressions behind ``df``'s columns.

    Catalyst moves a filter below a projection by substituting each projected
    column with the expression that computes it.  When that expression is costly
    and the filter refers to it several times (a JSON parse read by a chain of
    type checks), the filter evaluates it again and again for every row.  A
    generator is a boundary that filters do not cross, so re-emitting each row
    through a one-element ``inline`` makes every value computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def explode_elements(
    df: DataFrame,
    array: Column | str,
    alias: str,
    keep: Iterable[str | Column] = (),
    position: str | None = None,
) -> DataFrame:
    """One row per element of an array (no row for an empty or null array).

    Written as ``posexplode_outer`` followed by dropping its placeholder row:
    the generated code then evaluates the array expression once per input row,
    where plain ``explode`` of a computed array can evaluate it again for every
    element, which is quadratic in the length of long comments.
    """
    arr = F.col(array) if isinstance(array, str) else array
    pos = position or "_pos"
    out = df.select(*keep, F.posexplode_outer(arr).alias(pos, alias)).where(F.col(pos).isNotNull())
    return out if position else out.drop(pos)


def token_pipeline(input_col: str = "clean_body", output_col: str = "filtered_tokens"):
    """Tokenizing and stop-word removal as an MLlib ``Pipeline`` of the stock
    ``Tokenizer`` and ``StopWordsRemover``, for saving tokenization together
    with models.  Fitting it learns nothing.  It gives the same tokens as
    ``training_tokens``, whose native expressions are faster inside jobs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StopWordsRemover, Tokenizer

    raw = f"_{output_col}_raw"
    return Pipeline(
        stages=[
            Tokenizer(inputCol=input_col, outputCol=raw),
            StopWordsRemover(inputCol=raw, outputCol=output_col),
        ]
    )
