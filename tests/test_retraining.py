"""Choosing between models: retraining on merged comments, tuning and weighting the classifier."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from seedtopic.operators import classify as cl
from seedtopic.operators import corpus as cp
from seedtopic.plans import retraining, snapshots, topics
from seedtopic.plans.topics import TopicModels
from seedtopic.sources import models, tables


def copy_tables(spark, data_dir, path, **changed):
    """The given tables with some of them replaced; returns the folder."""
    for name in tables.SCHEMAS:
        table = changed.get(name, tables.read_table(spark, data_dir, name))
        table.coalesce(1).write.parquet(tables.table_path(str(path), name))
    return str(path)


@pytest.fixture(scope="module")
def retrained(spark, sf001):
    return {row["model"]: row for row in retraining.retrain_topic_models(spark, sf001).collect()}


def test_retraining_counts_every_usable_judgment(spark, sf001, retrained):
    text = {r["comment_id"]: r["body"] for r in snapshots.merge_comment_updates(spark, sf001).collect()}
    active = {r["topic"] for r in tables.topic_seeds(spark, sf001).where("active").collect()}
    judgments = tables.topic_judgments(spark, sf001).collect()
    n = sum(j["topic"] in active and text.get(j["comment_id"]) not in (None, *cp.DELETION_MARKERS) for j in judgments)
    assert n > 0 and {row["n_judgments"] for row in retrained.values()} == {n}
    for row in retrained.values():
        assert row["accuracy"] == row["n_correct"] / n


def test_the_better_models_become_current(spark, sf001, retrained):
    better = "new" if retrained["new"]["n_correct"] >= retrained["old"]["n_correct"] else "old"
    assert [name for name, row in retrained.items() if row["kept"]] == [better]
    expected = TopicModels(spark, sf001, with_feed=better == "new")
    current = retraining.current_models(spark, sf001)
    assert current.stored == expected.model_set()
    assert sorted(current.keywords().collect()) == sorted(expected.keywords().collect())
    comments = expected.comments().limit(200)
    assert sorted(current.score(comments).collect()) == sorted(expected.score(comments).collect())


def test_a_stopped_retraining_leaves_the_old_set(spark, sf001, tmp_path, monkeypatch):
    """The job dies after it has stored new word vectors, and again before the new set is complete."""
    data_dir = copy_tables(spark, sf001, tmp_path, topic_judgments=tables.topic_judgments(spark, sf001).limit(0))
    old = TopicModels(spark, data_dir).model_set()
    models.publish_models(spark, old, retraining.published_path(spark, data_dir))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for step, broken in ((TopicModels, "extract_keywords"), (models, "publish_models")):
        with monkeypatch.context() as patch:
            patch.setattr(step, broken, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                retraining.retrain_topic_models(spark, data_dir)
        current = retraining.current_models(spark, data_dir)
        assert current.stored == old
        assert current.classifier().stages and current.keywords().count() == 250
    # without any judgments the new models are kept
    rows = sorted(tuple(r) for r in retraining.retrain_topic_models(spark, data_dir).collect())
    assert rows == [("new", 0, 0, None, True), ("old", 0, 0, None, False)]
    assert retraining.current_models(spark, data_dir).stored != old


@pytest.fixture(scope="module")
def tuned(spark, sf001):
    return retraining.tune_keyword_classifier(spark, sf001).collect()


def test_tuning_agrees_with_the_standard_classifier(spark, sf001, tuned):
    rows = tuned
    assert {(r["reg_param"], r["l1_ratio"]) for r in rows} == {(p, s) for p in (0.001, 0.01, 0.1, 0.3) for s in (0.0, 0.5, 0.8)}
    standard = next(r for r in rows if (r["reg_param"], r["l1_ratio"]) == (0.3, 0.8))
    right = standard["tuning_accuracy"] * standard["n_tuning"] + standard["test_accuracy"] * standard["n_test"]
    evaluated = topics.evaluate_comment_topics(spark, sf001).first()
    assert standard["n_tuning"] + standard["n_test"] == evaluated["n_comments"]
    assert abs(right / evaluated["n_comments"] - evaluated["label_accuracy"]) < 1e-9
    best = max(rows, key=lambda r: (r["tuning_accuracy"], r["reg_param"], r["l1_ratio"]))
    assert [r for r in rows if r["chosen"]] == [best]
    m = TopicModels(spark, sf001)
    scored = m.score(m.comments().where(F.col("created_utc") < F.lit(retraining.TEST_FROM)), classifier=m.tuned_classifier())
    assert abs(scored.agg(F.avg((F.col("true_topic") == F.col("predicted_topic")).cast("int"))).first()[0] - best["tuning_accuracy"]) < 1e-9


def test_later_comments_never_change_the_choice(spark, sf001, tmp_path, tuned):
    """Give all later comments of two communities the other one's name: only test accuracies may change."""
    comments = tables.forum_comments(spark, sf001)
    swapped = F.when(F.col("created_utc") < F.lit(retraining.TEST_FROM), F.col("subreddit")).otherwise(
        F.when(F.col("subreddit") == "politics", "Music").when(F.col("subreddit") == "Music", "politics").otherwise(F.col("subreddit"))
    )
    data_dir = copy_tables(spark, sf001, tmp_path, forum_comments=comments.withColumn("subreddit", swapped))

    changed = retraining.tune_keyword_classifier(spark, data_dir).collect()
    assert [(r["tuning_accuracy"], r["chosen"]) for r in changed] == [(r["tuning_accuracy"], r["chosen"]) for r in tuned]
    assert [r["test_accuracy"] for r in changed] != [r["test_accuracy"] for r in tuned]


def test_similarity_weights(spark, sf001):
    rows = {r["weighting"]: r for r in retraining.keyword_similarity_weights(spark, sf001).collect()}
    evaluated = topics.evaluate_comment_topics(spark, sf001).first()
    assert set(rows) == {"none", "similarity"}
    assert rows["none"]["label_accuracy"] == pytest.approx(evaluated["label_accuracy"], abs=1e-12)
    assert {(r["n_keywords"], r["n_comments"]) for r in rows.values()} == {(250, evaluated["n_comments"])}
    stored = TopicModels(spark, sf001).keyword_features()
    assert stored.where("similarity is null or abs(similarity) > 1").count() == 0


@pytest.fixture(scope="module")
def labelled_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(label, Vectors.dense(rng.normal(size=3) + 3 * k), float(i % 3)) for i in range(60) for k, label in enumerate("abc")]
    return spark.createDataFrame(rows, ["label", "features", "weight"]).coalesce(1)


def test_only_ratios_of_weights_matter(labelled_vectors):
    def coefficients(rows):
        return cl.parts(cl.train_classifier(rows, reg_param=0.01, weight_col="weight"))[1].coefficientMatrix.toArray()

    plain = coefficients(labelled_vectors)
    assert np.allclose(coefficients(labelled_vectors.withColumn("weight", F.col("weight") * 7)), plain, atol=1e-4)
    assert np.allclose(coefficients(labelled_vectors.where("weight > 0")), plain, atol=1e-4)


def test_many_classifiers_at_once(labelled_vectors):
    trained = [cl.train_classifier(labelled_vectors, reg_param=p) for p in (0.01, 5.0)]
    found = labelled_vectors.select(cl.best_classes(F.col("features"), [cl.parts(m)[1] for m in trained]).alias("best")).collect()
    for k, model in enumerate(trained):
        assert [r["best"][k] for r in found] == [int(r["prediction"]) for r in cl.predict(model, labelled_vectors).collect()]


def test_linear_model_held_as_constants(spark):
    vectors = spark.createDataFrame([([1.0, 0.0],), ([0.0, 0.0],), ([-2.0, 5.0],)], "features array<double>")
    found = [r[0] for r in vectors.select(cl.score_linear(F.col("features"), [[0.0, 1.0], [2.0, 1.0]], [0.5, 0.5])).collect()]
    assert [r["index"] for r in found] == [1.0, 0.0, 0.0]
    assert np.allclose([r["probability"] for r in found], [1 / (1 + np.exp(-2)), 0.5, 1 / (1 + np.exp(-4))])
