"""Topics of threads and of all communities."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from seedtopic.operators import classify as cl
from seedtopic.operators import corpus as cp
from seedtopic.operators import embed as em
from seedtopic.plans import discussions, snapshots
from seedtopic.plans.topics import TopicModels
from seedtopic.sources import tables


def current_tokens(spark, data_dir):
    threads = tables.forum_comments(spark, data_dir).select("comment_id", "link_id").distinct()
    current = cp.drop_deleted(snapshots.current_comments(spark, data_dir)).join(threads, "comment_id")
    return cp.scoring_tokens(current, keep=("comment_id", "link_id"), communities=None)


def test_thread_topics_equal_those_of_the_joined_text(spark, sf001):
    found = {r["link_id"]: r for r in discussions.label_threads(spark, sf001).collect()}
    m = TopicModels(spark, sf001)
    joined = current_tokens(spark, sf001).groupBy("link_id").agg(F.count("*").alias("n"), F.flatten(F.collect_list("tokens")).alias("tokens"))
    expected = cl.predict(m.classifier(), em.embed(joined, m.word_model(), as_array=False)).collect()
    assert len(found) == len(expected)
    for row in expected:
        got = found[row["link_id"]]
        assert (got["n_comments"], got["n_tokens"], got["predicted_topic"]) == (row["n"], len(row["tokens"]), row["predicted_label"])
        assert abs(got["probability"] - row["probability"]) < 1e-9


def test_a_single_comment_gives_its_thread_its_topic(spark, sf001):
    m = TopicModels(spark, sf001)
    tokens = current_tokens(spark, sf001)
    alone = em.embed(tokens.join(tokens.groupBy("link_id").agg(F.min("comment_id").alias("comment_id")), ["link_id", "comment_id"]), m.word_model(), as_array=False)
    threads = discussions.thread_vectors(alone.select("link_id", F.size("tokens").cast("long").alias("n_tokens"), "features"))
    found, expected = (sorted(cl.predict(m.classifier(), rows).select("link_id", "predicted_label").collect()) for rows in (threads, alone))
    assert found and found == expected


def test_thread_vectors(spark):
    rows = [("a", 3, [1.0, 2.0]), ("a", 0, [0.0, 0.0]), ("a", 1, [5.0, -2.0]), ("b", 0, [0.0, 0.0])]
    frame = spark.createDataFrame([(t, n, Vectors.dense(v)) for t, n, v in rows], ["link_id", "n_tokens", "features"])
    found = {r["link_id"]: r for r in discussions.thread_vectors(frame).collect()}
    assert (found["a"]["n_comments"], found["a"]["n_tokens"], found["b"]["n_tokens"]) == (3, 4, 0)
    assert np.allclose(found["a"]["features"], [2.0, 1.0]) and found["b"]["features"] == [0.0, 0.0]


def test_topic_mix(spark, sf001):
    rows = discussions.topic_mix_per_community(spark, sf001).collect()
    m = TopicModels(spark, sf001)
    scored = m.score(snapshots.current_comments(spark, sf001), keep=("subreddit",), communities=None)
    counts = {(r["subreddit"], r["predicted_topic"]): r["count"] for r in scored.groupBy("subreddit", "predicted_topic").count().collect()}
    topics = {r["topic"] for r in m.active_seeds().collect()}
    assert {(r["subreddit"], r["topic"]) for r in rows} == {(s, t) for s, _ in counts for t in topics}
    totals = {s: sum(n for (other, _), n in counts.items() if other == s) for s, _ in counts}
    for r in rows:
        n = counts.get((r["subreddit"], r["topic"]), 0)
        assert (r["n_comments"], r["n_topic"], r["topic_share"]) == (totals[r["subreddit"]], n, n / totals[r["subreddit"]])


def right_answers(rows, limit):
    return sum((best if p >= limit else "other") == topic for topic, best, p in rows)


@pytest.mark.parametrize("seed", range(6))
def test_best_limit(spark, seed):
    """Made-up judgments, some with equal probabilities."""
    draw = random.Random(seed)
    rows = [(draw.choice(["a", "b"] + ["other"] * (seed % 4)), draw.choice("ab"), draw.randrange(2000) / 2000) for _ in range((5, 60, 400)[seed % 3])]
    limits = [0.0, 2.0, *(p for _, _, p in rows)]
    expected = max(limits, key=lambda x: (right_answers(rows, x), -x))
    assert discussions.best_limit(spark.createDataFrame(rows, "topic string, best_topic string, probability double")) == expected


def test_best_limit_without_judgments(spark):
    assert discussions.best_limit(spark.createDataFrame([], "topic string, best_topic string, probability double")) == 0


def test_topic_or_other(spark, sf001):
    rows = {r["comment_id"]: r for r in discussions.label_comments_or_other(spark, sf001).collect()}
    assert len(rows) == cp.drop_deleted(snapshots.current_comments(spark, sf001)).count()
    limit = {r["min_probability"] for r in rows.values()}
    assert len(limit) == 1
    assert all(r["final_topic"] == (r["best_topic"] if r["probability"] >= r["min_probability"] else "other") for r in rows.values())
    judged = [(j["topic"], rows[j["comment_id"]]) for j in tables.topic_judgments(spark, sf001).collect() if j["topic"] and j["comment_id"] in rows]
    judged = [(topic, r["best_topic"], r["probability"]) for topic, r in judged]
    assert right_answers(judged, limit.pop()) == max(right_answers(judged, x) for x in [0, 2, *(p for _, _, p in judged)])


def test_contributions_add_up_to_the_margin(spark, sf001):
    found = discussions.explain_comment_topics(spark, sf001)
    sums = {r["comment_id"]: r for r in found.groupBy("comment_id").agg(F.sum("contribution").alias("sum"), F.first("predicted_topic").alias("topic")).collect()}
    m = TopicModels(spark, sf001)
    indexer, regression = cl.parts(m.classifier())
    coefficients = regression.coefficientMatrix.toArray()
    vectors = m.comment_vectors(snapshots.current_comments(spark, sf001), keep=("comment_id",)).collect()
    assert found.count() == found.select("comment_id", "word").distinct().count() > 0
    for row in vectors:
        values = coefficients @ row["features"].toArray()
        if row["comment_id"] in sums:
            got = sums[row["comment_id"]]
            assert abs(got["sum"] - (values[indexer.labels.index(got["topic"])] - values.mean())) < 1e-6
        else:
            assert not values.any()
    words = {r["word"] for r in found.where(F.col("comment_id") == vectors[0]["comment_id"]).collect()}
    assert words <= set(vectors[0]["tokens"])
