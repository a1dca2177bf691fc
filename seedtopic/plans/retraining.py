"""Choosing between topic models: retraining after new data, and the settings of the classifier."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic import workspace
from seedtopic.operators import classify as cl
from seedtopic.operators import corpus as cp
from seedtopic.plans.topics import StoredModels, TopicModels
from seedtopic.sources import models, tables


def published_path(spark: SparkSession, data_dir: str) -> str:
    """Where the set of models that is in use for the comments of ``data_dir`` is recorded."""
    return workspace.keyed_dir(spark, "published-models", data_dir)


def current_models(spark: SparkSession, data_dir: str) -> StoredModels:
    """The set of models that ``retrain_topic_models`` kept last, for labelling comments in tables or streams."""
    return StoredModels(spark, models.published_models(spark, published_path(spark, data_dir)))


def retrain_topic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain everything on the comments with all feed updates, and keep the better set of models.

    Old and new models label the current text of every comment that people judged
    to be about one of the active topics; the set with more right answers is kept,
    the new one on a tie.  The old models stay as they are, and the kept word
    model, keywords and classifier become current together.  Returns one row for
    each set: ``model, n_judgments, n_correct, accuracy, kept``.
    """
    old, new = TopicModels(spark, data_dir), TopicModels(spark, data_dir, with_feed=True)
    candidates = {"old": old.model_set(), "new": new.model_set()}
    topics = new.active_seeds().select("topic").distinct()
    judged = tables.topic_judgments(spark, data_dir).join(topics, "topic", "left_semi").select("comment_id", F.col("topic").alias("judged_topic"))
    judged = cp.drop_deleted(new.comments()).select("comment_id", "subreddit", "body").join(judged, "comment_id")
    rows = []
    for name, stored in candidates.items():
        scored = StoredModels(spark, stored).score(judged, keep=("judged_topic",), communities=None)
        rows.append((name, *scored.agg(F.count("*"), F.count_if(F.col("judged_topic") == F.col("predicted_topic"))).first()))
    kept = "new" if rows[1][2] >= rows[0][2] else "old"
    models.publish_models(spark, candidates[kept], published_path(spark, data_dir))
    schema = "model string, n_judgments long, n_correct long, accuracy double, kept boolean"
    return spark.createDataFrame([(name, n, right, right / n if n else None, name == kept) for name, n, right in rows], schema)


#: Penalties and shares of L1 in them that are tried.
PENALTIES = (0.001, 0.01, 0.1, 0.3)
L1_SHARES = (0.0, 0.5, 0.8)
#: Classifiers trained at the same time; each takes many very small jobs.
TRAINED_AT_ONCE = 6
#: Comments created from then on test the choice and never influence it.
TEST_FROM = dt.datetime(2010, 7, 21, tzinfo=dt.timezone.utc)


def tune_keyword_classifier(spark: SparkSession, data_dir: str, test_from: dt.datetime = TEST_FROM) -> DataFrame:
    """Choose the classifier's penalty on earlier comments and test it on later ones.

    One classifier for each penalty and L1 share is trained on all keywords.
    Each comment of the topic communities gets its vector once, and one matrix
    product compares it with all classifiers.  The highest accuracy on the
    earlier comments wins, on a tie the larger penalty, then the larger share;
    that classifier is stored with its label dictionary.  Returns one row for each
    setting: ``reg_param, l1_ratio, n_tuning, n_test, tuning_accuracy, test_accuracy, chosen``.
    """
    m = TopicModels(spark, data_dir)
    settings = [(penalty, share) for penalty in PENALTIES for share in L1_SHARES]
    train = m.keyword_features().persist()
    try:
        with ThreadPool(TRAINED_AT_ONCE) as pool:
            trained = pool.starmap(lambda penalty, share: cl.train_classifier(train, reg_param=penalty, elastic_net=share), settings)
    finally:
        train.unpersist()
    labels = cl.parts(trained[0])[0].labels
    later = F.col("created_utc") >= F.lit(test_from)
    vectors = m.comment_vectors(m.comments().withColumn("later", later), keep=("later",))
    guesses = vectors.select("later", "topic", cl.best_classes(F.col("features"), [cl.parts(model)[1] for model in trained]).alias("guesses"))
    truth = F.array_position(F.array(*map(F.lit, labels)), F.col("topic")) - 1
    right = [F.count_if(F.col("guesses")[k] == truth).alias(str(k)) for k in range(len(settings))]
    counts = {row["later"]: row for row in guesses.groupBy("later").agg(F.count("*").alias("n"), *right).collect()}
    n_tuning, n_test = (counts[part]["n"] if part in counts else 0 for part in (False, True))

    def accuracy(part: bool, k: int) -> float | None:
        return counts[part][str(k)] / counts[part]["n"] if part in counts else None

    chosen = max(range(len(settings)), key=lambda k: (accuracy(False, k) or 0, settings[k]))
    m.save_tuned_classifier(trained[chosen])
    schema = "reg_param double, l1_ratio double, n_tuning long, n_test long, tuning_accuracy double, test_accuracy double, chosen boolean"
    rows = [(*pair, n_tuning, n_test, accuracy(False, k), accuracy(True, k), k == chosen) for k, pair in enumerate(settings)]
    return spark.createDataFrame(rows, schema)


def keyword_similarity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does it help to weight each keyword by its similarity to its seed?

    Trains a second classifier on the same keywords, with their similarities as
    weights (negative ones as 0), and lets both label the comments of the topic
    communities.  Returns one row for each ``weighting``, ``none`` and ``similarity``:
    ``n_keywords, n_comments, n_correct, label_accuracy``.
    """
    m = TopicModels(spark, data_dir)
    plain = m.predictions().select("true_topic", "predicted_topic")
    train = m.keyword_features().withColumn("weight", F.greatest("similarity", F.lit(0.0))).persist()
    try:
        weighted = cl.train_classifier(train, weight_col="weight")
        n_keywords = train.count()
    finally:
        train.unpersist()
    scored = m.score(m.comments(), keep=(), classifier=weighted).select("true_topic", "predicted_topic")

    def summary(weighting: str, predictions: DataFrame) -> DataFrame:
        right = F.count_if(F.col("true_topic") == F.col("predicted_topic"))
        counts = predictions.agg(F.count("*").alias("n_comments"), right.alias("n_correct"))
        return counts.select(
            F.lit(weighting).alias("weighting"), F.lit(n_keywords).cast("long").alias("n_keywords"), "n_comments", "n_correct",
            F.try_divide("n_correct", "n_comments").alias("label_accuracy"),
        )

    return summary("none", plain).unionByName(summary("similarity", scored))
