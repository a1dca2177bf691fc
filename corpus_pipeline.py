"""Turn raw documents into token ids for training a language model.

Bad documents go first, then lines that many documents repeat, near copies and
documents that give away benchmark items.  What is left is encoded, and decoded
again to prove that nothing was lost.

Every stage takes (spark, docs, data_dir), where ``docs`` has the columns of
``documents``, and returns the same columns, except for the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic.llm import byte_bpe, decontamination, line_dedup, near_dedup, quality, queries
from seedtopic.sources.tables import table_path
from seedtopic.workspace import job_dir, remove_job_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text looks like those that people labelled as bad."""
    scored = quality.score_quality(docs, queries.quality_model(spark, data_dir))
    return scored.where(F.col("score") >= queries.GOOD_SCORE).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents repeat; ``n_chars`` follows the text."""
    return line_dedup.drop_repeated_lines(docs).select("doc.*").withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the newest document of each class of near copies."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is found in benchmark items."""
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document; ``intact``: they decode to the very same text."""
    encoded = byte_bpe.encode_texts(docs, queries.ranks_path())
    digest = F.sha2(F.coalesce("doc.text", F.lit("")).cast("binary"), 256)
    # the exchange ends the encoding tasks, so that a core never holds an encoder and a decoder at once
    encoded = encoded.select("doc.doc_id", digest.alias("digest"), "ids").repartition("doc_id", "digest")
    decoded = byte_bpe.decode_ids(encoded.withColumn("token_ids", F.col("ids")), queries.ranks_path())
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", (F.sha2("decoded", 256) == F.col("digest")).alias("intact")
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs, before = spark.read.parquet(table_path(data_dir, "documents")), None
    for _, stage in STAGES:
        path = job_dir(spark, "corpus-pipeline")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_job_dir(spark, before)
        before = path
    return docs
