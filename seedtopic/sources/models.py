"""Storage of word models, classifiers and keyword tables.

Every store writes a new version folder under the given path and marks it
ready when complete; loads read the newest ready version.  Replacing an earlier
model therefore never deletes it, and a reader never sees a half-written one.

Word models are MLlib ``Word2VecModel`` objects.  A plain ``(word, vector)``
table can be stored as such a model: the table is written in the model's
persisted layout (a one-line JSON metadata file and a Parquet ``data`` folder of
``word string, vector array<float>``), so ``Word2VecModel.load`` restores it with
its input and output column names and ``transform`` embeds text with it.
"""

from __future__ import annotations

import dataclasses
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic import workspace

WORD2VEC_CLASS = "org.apache.spark.ml.feature.Word2VecModel"


def save_vectors_as_word_model(
    spark: SparkSession,
    vectors: DataFrame,
    path: str,
    dim: int,
    input_col: str = "tokens",
    output_col: str = "features",
) -> None:
    """Store a ``(word, vector array<float>)`` table as a Word2Vec model at
    ``path``, replacing an earlier model there.  Words must be unique."""
    version = workspace.new_version(path)
    uid = f"Word2Vec_{uuid.uuid4().hex[:12]}"
    metadata = {
        "class": WORD2VEC_CLASS,
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": uid,
        "paramMap": {"inputCol": input_col, "outputCol": output_col, "vectorSize": dim},
        "defaultParamMap": {
            "maxIter": 1,
            "maxSentenceLength": 1000,
            "minCount": 5,
            "numPartitions": 1,
            "outputCol": f"{uid}__output",
            "seed": 42,
            "stepSize": 0.025,
            "vectorSize": 100,
            "windowSize": 5,
        },
    }
    spark.createDataFrame([(json.dumps(metadata),)], "value string").coalesce(1).write.text(
        f"{version}/metadata"
    )
    vectors.select(
        F.col("word").cast("string").alias("word"), F.col("vector").cast("array<float>").alias("vector")
    ).write.parquet(f"{version}/data")
    workspace.mark_ready(spark, version)


def save_word_model(model: Word2VecModel, path: str) -> None:
    """Store a word model at ``path`` as a new version."""
    spark = model.getVectors().sparkSession
    version = workspace.new_version(path)
    model.write().save(version)
    workspace.mark_ready(spark, version)


def load_word_model(path: str, spark: SparkSession | None = None) -> Word2VecModel:
    """Load the newest stored version of the word model at ``path``."""
    spark = spark or SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    return Word2VecModel.load(workspace.require_version(spark, path))


def word_model_vectors(model: Word2VecModel) -> DataFrame:
    """The model's vocabulary as ``(word, vector array<float>)``; MLlib keeps
    32-bit vectors, so the conversion is exact."""
    return model.getVectors().select(
        "word", vector_to_array("vector", "float32").alias("vector")
    )


def save_classifier(model: PipelineModel, path: str, spark: SparkSession) -> None:
    version = workspace.new_version(path)
    model.write().save(version)
    workspace.mark_ready(spark, version)


def load_classifier(path: str, spark: SparkSession) -> PipelineModel:
    return PipelineModel.load(workspace.require_version(spark, path))


def write_table(df: DataFrame, path: str) -> str:
    """Store a table at ``path`` as a new version; returns the version folder."""
    version = workspace.new_version(path)
    df.write.parquet(version)
    workspace.mark_ready(df.sparkSession, version)
    return version


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(workspace.require_version(spark, path))


def write_keywords(keywords: DataFrame, path: str) -> None:
    """Store ``(word, label)`` rows as Parquet, replacing earlier output."""
    write_table(keywords.select("word", "label"), path)


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "word string, label string")


@dataclass(frozen=True)
class ModelSet:
    """The folders of a word model, of the keywords found in it and of the classifier trained on these."""

    word_model: str
    keywords: str
    classifier: str


def publish_models(spark: SparkSession, chosen: ModelSet, path: str) -> None:
    """Make ``chosen`` the current set of models at ``path``.

    The three folders are named in one record that counts once it is complete, so
    readers switch from all old models to all new ones, also if a job stops halfway.
    """
    write_table(spark.createDataFrame([dataclasses.astuple(chosen)], "word_model string, keywords string, classifier string"), path)


def published_models(spark: SparkSession, path: str) -> ModelSet:
    return ModelSet(**read_table(spark, path).first().asDict())
