"""Properties of the trained word model, keywords, classifier and predictions."""


import pytest
from pyspark.sql import functions as F

from seedtopic.plans import corpus, topics
from seedtopic.plans import feed as feed_jobs
from seedtopic.sources import models, tables

TOPICS = {"music", "gaming", "politics", "programming", "science"}


@pytest.fixture(scope="module")
def data_dir(sf001):
    return sf001


def test_word_vectors_cover_exactly_the_vocabulary(spark, data_dir):
    vectors = topics.train_word_vectors(spark, data_dir)
    vocab = corpus.training_vocabulary(spark, data_dir)
    assert {r["word"] for r in vectors.collect()} == {r["word"] for r in vocab.collect()}
    lengths = vectors.select(F.size("vector").alias("n")).distinct().collect()
    assert [r["n"] for r in lengths] == [50]
    bad = vectors.where(F.exists("vector", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))).count()
    assert bad == 0


def test_pinned_training_repeats(spark, data_dir):
    m = topics.TopicModels(spark, data_dir)
    first = {r["word"]: r["vector"] for r in models.word_model_vectors(m.train_word_model()).collect()}
    second = {r["word"]: r["vector"] for r in models.word_model_vectors(m.train_word_model()).collect()}
    assert first == second


def test_keywords_per_active_seed(spark, data_dir):
    kw = topics.extract_topic_keywords(spark, data_dir)
    counts = {r["label"]: r["n"] for r in kw.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {t: 50 for t in TOPICS}
    seeds = {r["label"]: r["label"] for r in kw.collect()}
    assert kw.where(F.col("word") == F.col("label")).count() == 0
    assert len(seeds) == 5
    assert kw.count() == kw.distinct().count()


def test_classifier_metrics_laws(spark, data_dir):
    row = topics.train_keyword_classifier(spark, data_dir).first()
    assert abs(row["accuracy"] - row["weighted_true_positive_rate"]) < 1e-12
    assert abs(row["accuracy"] - row["weighted_recall"]) < 1e-12
    coef = topics.classifier_coefficients(spark, data_dir).orderBy("label_index").collect()
    assert [r["label_index"] for r in coef] == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert [r["label"] for r in coef] == sorted(TOPICS)
    assert all(len(r["coefficients"]) == 50 for r in coef)
    assert all(r["n_nonzero"] == sum(1 for x in r["coefficients"] if x != 0) for r in coef)


def test_predictions_cover_the_scoring_corpus(spark, data_dir):
    preds = topics.classify_comments(spark, data_dir)
    corpus_rows = corpus.prepare_scoring_corpus(spark, data_dir)
    assert preds.count() == corpus_rows.count()
    assert preds.where(F.col("predicted_topic").isNull()).count() == 0
    assert {r[0] for r in preds.select("predicted_topic").distinct().collect()} <= TOPICS
    got = preds.groupBy("comment_id", "subreddit", "true_topic").count()
    want = corpus_rows.join(
        tables.forum_comments(spark, data_dir).select("comment_id", "retrieved_on", "subreddit").distinct(),
        ["comment_id", "retrieved_on"],
    ).groupBy("comment_id", "subreddit", F.col("topic").alias("true_topic")).count()
    assert sorted(got.collect()) == sorted(want.collect())


def test_evaluation_and_counts_agree(spark, data_dir):
    ev = topics.evaluate_comment_topics(spark, data_dir).first()
    conf = topics.comment_confusion_matrix(spark, data_dir).collect()
    n = sum(r["n_comments"] for r in conf)
    diag = sum(r["n_comments"] for r in conf if r["true_topic"] == r["predicted_topic"])
    assert ev["n_comments"] == n
    assert abs(ev["label_accuracy"] - diag / n) < 1e-12
    assert 0.0 <= ev["indexed_accuracy"] <= 1.0
    counts = topics.predicted_topic_counts(spark, data_dir).collect()
    assert sum(r["n_comments"] for r in counts) == n
    per_topic = {r["topic"]: r["n_comments"] for r in corpus.comments_per_topic(spark, data_dir).collect()}
    by_truth = {}
    for r in conf:
        by_truth[r["true_topic"]] = by_truth.get(r["true_topic"], 0) + r["n_comments"]
    assert by_truth == per_topic


def test_top_comments_are_distinct_and_ordered(spark, data_dir):
    top = topics.top_comments_per_topic(spark, data_dir).collect()
    by_topic = {}
    for r in top:
        by_topic.setdefault(r["predicted_topic"], []).append(r)
    for rows in by_topic.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        keys = [(r["comment_id"], r["retrieved_on"]) for r in rows]
        assert len(keys) == len(set(keys))
        probs = [r["probability"] for r in rows]
        assert probs == sorted(probs, reverse=True)
        assert all(0 < p <= 1 for p in probs)


def test_rescoring_equals_scoring_everything(spark, data_dir):
    got = topics.rescore_changed_comments(spark, data_dir)
    m = topics.TopicModels(spark, data_dir)
    dump = tables.forum_comments(spark, data_dir)
    updates = feed_jobs.accepted_feed_rows(tables.comment_feed(spark, data_dir))
    from seedtopic.operators import snapshots as sn

    merged = sn.upsert_snapshots(dump, updates)
    scored = m.score(merged, keep=("comment_id", "subreddit", "retrieved_on")).select(
        "comment_id", "subreddit", F.col("retrieved_on").alias("body_retrieved_on"), "predicted_topic"
    )
    assert sorted(got.collect()) == sorted(scored.collect())
    assert got.count() == got.select("comment_id").distinct().count()


def test_only_changed_texts_lack_a_stored_topic(spark):
    # made-up comments and predictions
    comments = spark.createDataFrame([("a", "same"), ("b", "changed"), ("c", "new")], "comment_id string, body string")
    scored = spark.createDataFrame([("a", "same", "music"), ("a", "same", "music"), ("b", "before", "gaming")], "comment_id string, body string, predicted_topic string")
    found = topics.with_stored_topics(comments, scored.withColumn("body_sha256", F.sha2("body", 256)).drop("body"))
    assert sorted((r["comment_id"], r["predicted_topic"]) for r in found.collect()) == [("a", "music"), ("b", None), ("c", None)]


def test_models_from_json_lines(spark, data_dir, tmp_path):
    comments = tables.forum_comments(spark, data_dir)
    path = str(tmp_path / "dump")
    comments.select(F.col("comment_id").alias("id"), "subreddit", "body", F.unix_seconds("retrieved_on").alias("retrieved_on")).write.json(path)
    m = topics.TopicModels(spark, data_dir, comments_json=path)
    assert m.predictions().count() == corpus.prepare_scoring_corpus(spark, data_dir).count()
    assert m.root != topics.TopicModels(spark, data_dir).root


def test_predictions_beat_the_most_frequent_topic(spark, data_dir):
    out = topics.weak_topic_labeling(spark, data_dir)
    right = out.where("true_topic = predicted_topic").count()
    assert right > out.groupBy("true_topic").count().agg(F.max("count")).first()[0]


def test_weak_labeling_rows(spark, data_dir):
    out = topics.weak_topic_labeling(spark, data_dir)
    assert out.columns == ["comment_id", "true_topic", "predicted_topic"]
    assert out.count() == corpus.prepare_scoring_corpus(spark, data_dir).count()
    assert {r[0] for r in out.select("predicted_topic").distinct().collect()} <= TOPICS


def test_scoring_without_stop_words_rows(spark, data_dir):
    out = topics.score_without_stop_words(spark, data_dir)
    assert out.count() == corpus.prepare_scoring_corpus(spark, data_dir).count()
    assert out.where(F.col("predicted_topic").isNull()).count() == 0


def test_word_lookups(spark, data_dir):
    from seedtopic.sources import tables

    typed = {r["lookup_id"] for r in tables.word_lookups(spark, data_dir).collect()}
    found = topics.seed_keyword_search(spark, data_dir).collect()
    assert {r["lookup_id"] for r in found} == typed
    assert all((r["rank"] == 0) == (r["word"] is None) for r in found)
    one = topics.seed_keyword_search(spark, data_dir, word=" Music\t").collect()
    assert sorted(r["rank"] for r in one) == list(range(1, 51))
    with pytest.raises(topics.UnknownWordError, match="nosuchword"):
        topics.seed_keyword_search(spark, data_dir, word="nosuchword")


def test_retraining_renews_what_was_made_from_the_old_model(spark, data_dir):
    m = topics.TopicModels(spark, data_dir, topics.Settings(seed=7))
    m.predictions()
    before = {name: m._path(name) for name in topics.MADE_FROM}
    m.train_word_model()
    assert not m._ready("keywords")
    m.predictions()
    assert all(m._path(name) != path for name, path in before.items())


def test_missing_active_seed_fails_expansion(spark, tmp_path, data_dir):
    # A made-up seed table whose active seed is not a word of the comments.
    src = tables.topic_seeds(spark, data_dir)
    odd_dir = str(tmp_path / "tables")
    for name in ("forum_comments", "word_vectors", "topic_judgments", "comment_feed"):
        spark.read.parquet(tables.table_path(data_dir, name)).write.parquet(tables.table_path(odd_dir, name))
    src.withColumn("active", F.col("seed_word") == "starwhorlz").write.parquet(tables.table_path(odd_dir, "topic_seeds"))
    from seedtopic.operators.neighbours import MissingSeedError

    with pytest.raises(MissingSeedError, match="starwhorlz"):
        topics.extract_topic_keywords(spark, odd_dir)
