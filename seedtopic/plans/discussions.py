"""Topics beyond the plain label of a comment: whole threads, all communities, comments about nothing of all this, and reasons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedtopic import workspace
from seedtopic.operators import classify as cl
from seedtopic.operators import corpus as cp
from seedtopic.operators import snapshots as sn
from seedtopic.plans.topics import TopicModels
from seedtopic.sources import models, tables


def thread_vectors(comments: DataFrame) -> DataFrame:
    """One vector per thread from the vectors of its comments.

    Takes ``link_id, n_tokens, features`` of each comment and returns ``link_id,
    n_comments, n_tokens, features``: the mean of the comments' vectors with their
    tokens as weights, which equals the vector of the joined text.  Spark combines
    the means before the shuffle, so a huge thread sends one row from each partition.
    """
    # a comment without tokens has a zero vector; its weight of 1 is taken out again below
    weight = F.greatest("n_tokens", F.lit(1)).cast("double")
    summed = comments.groupBy("link_id").agg(
        F.count("*").alias("n_comments"), F.sum("n_tokens").alias("n_tokens"), F.sum(weight).alias("weight"), Summarizer.mean(F.col("features"), weight).alias("mean")
    )
    scale = F.when(F.col("n_tokens") > 0, F.col("weight") / F.col("n_tokens")).otherwise(0.0)
    return summed.select("link_id", "n_comments", "n_tokens", F.transform(vector_to_array("mean"), lambda x: x * scale).alias("features"))


def label_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One topic for every discussion thread, from the text of all its comments.

    Counts the newest text of each comment, of all communities; deleted and removed
    ones don't count.  Returns ``link_id, n_comments, n_tokens, predicted_topic,
    probability``, stored as the table of thread topics.
    """
    m = TopicModels(spark, data_dir)
    current = sn.current_snapshots(tables.forum_comments(spark, data_dir), ("comment_id", "link_id", "subreddit", "body", "retrieved_on"))
    vectors = m.comment_vectors(current, keep=("link_id",), communities=None)
    threads = thread_vectors(vectors.select("link_id", F.size("tokens").cast("long").alias("n_tokens"), "features"))
    labelled = cl.predict(m.classifier(), threads)
    path = workspace.job_dir(spark, "thread-topics")
    labelled.select("link_id", "n_comments", "n_tokens", F.col("predicted_label").alias("predicted_topic"), "probability").write.parquet(path)
    return spark.read.parquet(path)


def topic_mix_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many comments of each community speak of each active topic, to find further communities for a topic.

    Labels the newest text of each comment of all communities.  Returns ``subreddit,
    topic, n_comments, n_topic, topic_share``, also for topics that no comment got.
    """
    m = TopicModels(spark, data_dir)
    topics = sorted(row["topic"] for row in m.active_seeds().select("topic").distinct().collect())
    current = sn.current_snapshots(tables.forum_comments(spark, data_dir), ("comment_id", "subreddit", "body", "retrieved_on"))
    scored = m.score(current, keep=("subreddit",), communities=None)
    counts = [F.struct(F.lit(t).alias("topic"), F.count_if(F.col("predicted_topic") == t).alias("n_topic")) for t in topics]
    mixed = scored.groupBy("subreddit").agg(F.count("*").alias("n_comments"), F.array(*counts).alias("topics"))
    return mixed.select("subreddit", "n_comments", F.inline("topics")).select(
        "subreddit", "topic", "n_comments", "n_topic", (F.col("n_topic") / F.col("n_comments")).alias("topic_share")
    )


#: What most comments are about: none of the topics.
OTHER = "other"
#: Probabilities are compared in so many ranges at once.
RANGES = 1000


def best_limit(judged: DataFrame) -> float:
    """The least probability at which a topic should count, else it is ``other``.

    ``judged``: ``topic`` (by people), ``best_topic`` and ``probability`` of the
    classifier.  The limit is 0, one of the probabilities or 2, whichever makes most
    answers right; ties go to the smallest.  Lowering the limit past a row wins it if its
    topic is right and loses it if people said ``other``; these gains are summed from
    the top, within ranges of probabilities at once, and only a row for each range leaves Spark.
    """
    gain = F.when(F.col("topic") == F.col("best_topic"), 1).when(F.col("topic") == OTHER, -1).otherwise(0)
    gains = judged.groupBy("probability").agg(F.sum(gain).alias("gain")).withColumn("range", F.floor(F.col("probability") * RANGES))
    down = Window.partitionBy("range").orderBy(F.desc("probability")).rowsBetween(Window.unboundedPreceding, 0)
    summed = gains.withColumn("won", F.sum("gain").over(down))
    ranges = summed.groupBy("range").agg(
        F.max("won").alias("most"), F.min_by("probability", F.struct(-F.col("won"), "probability")).alias("limit"), F.sum("gain").alias("gain")
    )
    won, found = 0, [(0, -2.0)]
    for row in ranges.orderBy(F.desc("range")).collect():
        found.append((won + row["most"], -row["limit"]))
        won += row["gain"]
    return -max([*found, (won, 0.0)])[1]


def label_comments_or_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the comments of all communities with a topic, or ``other`` where the classifier isn't sure enough.

    How sure it must be is chosen on the judgments of people.  Takes the newest text of
    each comment and returns ``comment_id, subreddit, best_topic, probability, min_probability, final_topic``.
    """
    m = TopicModels(spark, data_dir)
    current = sn.current_snapshots(tables.forum_comments(spark, data_dir), ("comment_id", "subreddit", "body", "retrieved_on"))
    path = workspace.job_dir(spark, "best-topics")
    scored = m.score(current, keep=("comment_id", "subreddit"), communities=None)
    scored.select("comment_id", "subreddit", F.col("predicted_topic").alias("best_topic"), "probability").write.parquet(path)
    scored = spark.read.parquet(path)
    judgments = tables.topic_judgments(spark, data_dir).where("topic is not null").select("comment_id", "topic")
    limit = F.lit(best_limit(scored.join(judgments, "comment_id")))
    final = F.when(F.col("probability") >= limit, F.col("best_topic")).otherwise(OTHER)
    return scored.select("*", limit.alias("min_probability"), final.alias("final_topic"))


def word_contributions(vectors: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """How much one occurrence of each word speaks for each class: ``word, speaks_for array<double>``.

    That is the word's margin for the class, without intercept, minus its mean margin over all classes.
    """
    above_mean = coefficients - coefficients.mean(axis=0)

    @F.arrow_udf("array<double>")
    def weigh(found: pa.Array) -> pa.Array:
        values = cl.margins(found, above_mean, 0)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(above_mean), values.ravel())

    return vectors.select("word", weigh(F.col("vector").cast("array<double>")).alias("speaks_for"))


def explain_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each comment spoke for or against its predicted topic.

    Takes the newest text of each comment of the topic communities and returns
    ``comment_id, word, n, predicted_topic, contribution`` for every known word in it.  The
    contributions of a comment add up to the margin of its topic over the mean of all
    topics, both without intercepts.
    """
    m = TopicModels(spark, data_dir)
    indexer, regression = cl.parts(m.classifier())
    current = sn.current_snapshots(tables.forum_comments(spark, data_dir), ("comment_id", "subreddit", "body", "retrieved_on"))
    labelled = cl.predict(m.classifier(), m.comment_vectors(current, keep=("comment_id",)))
    topic = F.col("prediction").cast("int").alias("topic")
    words = cp.explode_elements(cp.computed_once(labelled.select("comment_id", "tokens", topic)), "tokens", "word", keep=["comment_id", "topic", F.size("tokens").alias("size")])
    counted = words.groupBy("comment_id", "topic", "size", "word").agg(F.count("*").alias("n"))
    known = word_contributions(models.word_model_vectors(m.word_model()), regression.coefficientMatrix.toArray())
    contribution = F.col("n") * F.get("speaks_for", F.col("topic")) / F.col("size")
    label = F.get(F.array(*map(F.lit, indexer.labels)), F.col("topic"))
    return counted.join(known, "word").select("comment_id", "word", "n", label.alias("predicted_topic"), contribution.alias("contribution"))
