"""The jobs over a folder of tables: ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``.

Each job applies one operator of this package to the whole table and reduces
texts and token lists to digests, so that results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic.llm import byte_bpe, decontamination, exact_dedup, html_text, language_model, line_dedup, near_dedup, nearest_vectors, quality, sharding
from seedtopic.llm import repeated_passages as passages
from seedtopic.llm import source_audit
from seedtopic.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Rows of this fold (of 4) are never learned from, so scores there show how well the model generalises.
QUALITY_FOLDS, HELD_OUT = 4, 2
#: A document is good if its score is at least this.
GOOD_SCORE = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when equal texts are reduced to the newest."""
    return exact_dedup.exact_copies(_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 24 shards of nearly equal bytes."""
    shards = sharding.balanced_shards(_table(spark, data_dir, "documents"), 24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is found in benchmark items, and in which."""
    found = decontamination.find_benchmark_passages(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because many documents repeat them."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("doc.text", 256).alias("kept_sha256"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Learn quality from the labelled documents outside the held-out fold."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").where(quality.fold("doc_id", QUALITY_FOLDS) != HELD_OUT)
    return quality.train_quality_model(labels.join(_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, judged by its text."""
    scored = quality.score_quality(_table(spark, data_dir, "documents").select("doc_id", "text"), quality_model(spark, data_dir))
    return scored.select(
        "doc.doc_id",
        (quality.fold("doc.doc_id", QUALITY_FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and the text they decode to."""
    encoded = byte_bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks_path())
    counted = encoded.select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids"
    )
    decoded = byte_bpe.decode_ids(counted, ranks_path())
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that are nearly equal, and the document of each class that stays."""
    return near_dedup.near_copies(_table(spark, data_dir, "documents")).drop("t1", "t2")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = _table(spark, data_dir, "pages")
    found = html_text.extract_text(pages.select("page_id", "url", "html"), html_text.train_page_model())
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


#: Documents of this fold (of 7) are scored but never learned from.
LANGUAGE_FOLDS = 7


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the text of each document is to a model of all other documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = quality.fold("doc_id", LANGUAGE_FOLDS) == HELD_OUT
    scored = language_model.score_texts(docs, docs.where(~F.coalesce(held_out, F.lit(False))))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def word_use_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words typical of each."""
    found = source_audit.source_divergence(_table(spark, data_dir, "documents"))
    return found.select("lang", "source", "part", "item", "value", "rank")


#: Every so many-th vector is looked up.
LOOKED_UP = 100


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all embeddings to every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % LOOKED_UP == 0))
