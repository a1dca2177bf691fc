"""Approximate queries against exact counts computed by brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seedtopic import workspace
from seedtopic.functions import text as tx
from seedtopic.operators import corpus as cp
from seedtopic.operators import neighbours as nb
from seedtopic.plans import corpus, sketches, vectors
from seedtopic.sources import tables


def _tokens(spark, data_dir):
    return cp.explode_elements(corpus.training_tokens(spark, data_dir), "filtered_tokens", "token")


def test_vocabulary_size_estimate(spark, sf001):
    row = sketches.approx_vocabulary_size(spark, sf001).first()
    exact = _tokens(spark, sf001).select("token").distinct().count()
    assert abs(row["n_distinct"] - exact) <= 0.05 * exact
    assert row["n_vocabulary"] == corpus.training_vocabulary(spark, sf001).count()


def test_top_tokens_error_bounds(spark, sf001):
    got = {r["token"]: r["est_n"] for r in sketches.approx_top_tokens(spark, sf001).collect()}
    counts = {
        r["token"]: r["n"]
        for r in _tokens(spark, sf001).where(F.col("token") != "").groupBy("token").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    n_total = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[99]
    slack = 0.001 * n_total
    assert len(got) == min(100, len(counts))
    for token, est in got.items():
        assert counts[token] <= est <= counts[token] + slack
        assert counts[token] >= c100 - slack
    for token, c in counts.items():
        if c > c100 + slack:
            assert token in got


def test_token_count_quantiles_rank_bounds(spark, sf001):
    got = {r["topic"]: r for r in sketches.approx_token_count_quantiles(spark, sf001).collect()}
    df = cp.scoring_text(tables.forum_comments(spark, sf001), keep=())
    xs = {}
    for r in df.select("topic", F.size(tx.tokenize("clean_body")).alias("x")).collect():
        xs.setdefault(r["topic"], []).append(r["x"])
    assert set(got) == set(xs)
    for topic, values in xs.items():
        values.sort()
        n = len(values)
        row = got[topic]
        assert row["n_comments"] == n and row["max_tokens"] == values[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (topic, col)
            lo, hi = (q - 0.01) * n, (q + 0.01) * n
            assert any(lo <= r <= hi for r in ranks) or (min(ranks) <= hi and max(ranks) >= lo), (topic, col, v)


def test_approximate_neighbours_recall(spark, sf001):
    approx = sketches.approx_nearest_words(spark, sf001).collect()
    exact = vectors.nearest_words(spark, sf001).collect()
    exact_sim = {(r["topic"], r["word"]): r["similarity"] for r in exact}
    by_topic = {}
    for r in exact:
        by_topic.setdefault(r["topic"], set()).add(r["word"])
    got = {}
    for r in approx:
        got.setdefault(r["topic"], set()).add(r["word"])
        if (r["topic"], r["word"]) in exact_sim:
            assert abs(r["similarity"] - exact_sim[(r["topic"], r["word"])]) < 1e-6
    for topic, words in by_topic.items():
        assert len(got.get(topic, set()) & words) >= 0.9 * len(words), topic
        assert len(got[topic]) <= 50


@pytest.fixture(scope="module")
def many_words(spark, sf001):
    """80,440 made-up words: 40 with nearly the same vector for each word of the given table."""
    rows = tables.word_vectors(spark, sf001).orderBy("word").collect()
    rng = np.random.default_rng(3)
    noisy = [(f"{r['word']}{k}" if k else r["word"], (np.array(r["vector"]) * (1 + 0.3 * rng.normal(size=50) * bool(k))).tolist()) for r in rows for k in range(40)]
    return spark.createDataFrame(noisy, "word string, vector array<float>").repartition(8).persist()


def test_indexed_neighbours_in_a_large_vocabulary(spark, sf001, many_words, tmp_path):
    seeds = vectors.active_seeds(spark, sf001)
    nb.build_word_index(many_words, str(tmp_path))
    index = workspace.require_version(spark, str(tmp_path))
    found = nb.indexed_nearest_words(index, seeds, many_words)
    assert_same_neighbours(found, nb.nearest_words(many_words, seeds))
    compared = []
    within = nb._in_reach
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(nb, "_in_reach", lambda *args: compared.append(within(*args)) or compared[-1])
        nb.indexed_nearest_words(index, seeds, many_words)
    assert sum(rows.count() for rows in compared) < 0.5 * 5 * many_words.count()


def assert_same_neighbours(found, expected):
    def key(r):
        return r["topic"], r["seed_word"], r["rank"], r["word"]

    found, expected = (sorted(rows.collect(), key=key) for rows in (found, expected))
    assert [key(r) for r in found] == [key(r) for r in expected]
    assert np.allclose([r["similarity"] for r in found], [r["similarity"] for r in expected], atol=1e-9)


@pytest.mark.parametrize("k", [1, 3, 20])
def test_indexed_neighbours_of_odd_vectors(spark, tmp_path, k):
    """Zero vectors, opposite and equal ones, a zero seed and fewer words than asked for."""
    rows = [("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [-1.0, 0.0]), ("d", [0.0, 0.0]), ("e", [0.0, 0.0]), ("f", [1.0, 1.0]), ("g", [0.0, -3.0])]
    words = spark.createDataFrame(rows, "word string, vector array<float>")
    seeds = spark.createDataFrame([("t", "a"), ("t", "d"), ("u", "g")], "topic string, seed_word string")
    nb.build_word_index(words, str(tmp_path))
    assert_same_neighbours(nb.indexed_nearest_words(workspace.require_version(spark, str(tmp_path)), seeds, words, k), nb.nearest_words(words, seeds, k))
