"""Vectors and numbered labels of the keywords that the classifier learns from."""

import re
import warnings

import numpy as np
import pytest

from seedtopic.operators.classify import AllZeroCoefficientsWarning, train_classifier
from seedtopic.plans import labels, vectors
from seedtopic.sources import tables


def test_training_set_against_plain_python(spark, sf001):
    known = {r["word"]: np.array(r["vector"], dtype=float) for r in tables.word_vectors(spark, sf001).collect()}
    keywords = {(r["word"], r["label"]) for r in vectors.seed_keywords(spark, sf001).collect()}
    rows = labels.keyword_training_set(spark, sf001).collect()
    assert {(r["word"], r["label"]) for r in rows} == keywords
    order = sorted({label for _, label in keywords})
    assert {(r["label"], r["label_index"]) for r in rows} == {
        (r["label"], r["label_index"]) for r in labels.index_keyword_labels(spark, sf001).collect()
    }
    assert {r["label_index"] for r in rows} == set(map(float, range(len(order))))
    for r in rows:
        tokens = re.split(r"\s", r["word"].lower())
        want = sum((known.get(t, np.zeros(50)) for t in tokens), np.zeros(50)) / len(tokens)
        np.testing.assert_allclose(r["features"], want, atol=1e-6)


def test_upper_case_keyword_gets_the_lower_case_vector(spark, tmp_path):
    # made-up words: "Music" is the nearest word of the seed, and "music" has another vector
    def vector(x, y):
        return [float(x), float(y)] + [0.0] * 48

    words = [("seed", vector(1, 0)), ("Music", vector(1, 0.1)), ("music", vector(0, 1))]
    spark.createDataFrame(words, "word string, vector array<float>").write.parquet(tables.table_path(str(tmp_path), "word_vectors"))
    seeds = spark.createDataFrame([(1, "music", "seed", True)], "seed_id long, topic string, seed_word string, active boolean")
    seeds.write.parquet(tables.table_path(str(tmp_path), "topic_seeds"))
    found = {r["word"]: r["features"] for r in vectors.embed_keywords(spark, str(tmp_path)).collect()}
    assert found["Music"] == found["music"] == vector(0, 1)


def test_vectors_of_another_length_are_named(spark, tmp_path):
    rows = [("good", [1.0] * 50), ("long", [1.0] * 51), ("short", [1.0]), ("none", None)]
    spark.createDataFrame(rows, "word string, vector array<float>").write.parquet(tables.table_path(str(tmp_path), "word_vectors"))
    with pytest.raises(ValueError, match=r"\['long', 'none', 'short'\]"):
        vectors.table_word_model(spark, str(tmp_path))


def test_warning_when_the_penalty_leaves_no_coefficient(spark):
    # made-up vectors of two labels that are easy to tell apart
    rows = [("a", [1.0, 0.0]), ("a", [0.9, 0.1]), ("b", [0.0, 1.0]), ("b", [0.1, 0.9])]
    train = spark.createDataFrame(rows, "label string, features array<double>")
    with pytest.warns(AllZeroCoefficientsWarning):
        train_classifier(train, reg_param=100.0)
    with warnings.catch_warnings():
        warnings.simplefilter("error", AllZeroCoefficientsWarning)
        train_classifier(train, reg_param=0.01)
