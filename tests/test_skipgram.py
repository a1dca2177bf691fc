"""Training word vectors in many tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from seedtopic.operators import skipgram as sg
from seedtopic.plans import corpus


def vectors_by_word(rows):
    return {r["word"]: np.array(r["vector"]) for r in rows.collect()}


def test_vectors_do_not_depend_on_row_order(spark, sf001):
    tokens = corpus.training_tokens(spark, sf001).select("filtered_tokens")
    first = vectors_by_word(sg.train_word_vectors(tokens, "filtered_tokens", partitions=5))
    again = vectors_by_word(sg.train_word_vectors(tokens.repartition(7).orderBy(F.rand(1)), "filtered_tokens", partitions=5))
    assert set(first) == set(again)
    assert max(np.abs(first[w] - again[w]).max() for w in first) < 1e-4


def test_words_of_one_topic_come_together(spark):
    """Made-up sentences about two subjects, a third of them equal."""
    draw = np.random.default_rng(0)
    subjects = [[f"{name}{k}" for k in range(12)] for name in ("fish", "star")]
    rows = [(draw.choice(subjects[k % 2], 8).tolist() if k % 3 else subjects[0][:8],) for k in range(6000)]
    vectors = vectors_by_word(sg.train_word_vectors(spark.createDataFrame(rows, "tokens array<string>"), "tokens", dim=10))
    unit = {w: v / np.linalg.norm(v) for w, v in vectors.items()}
    near, far = (np.mean([unit[a] @ unit[b] for a in subjects[0] for b in other if a != b]) for other in subjects)
    assert near > far + 0.5


def test_every_repeat_is_dealt(spark):
    rows = [(["a", "b", "x"],)] * 37 + [(["b", "a"],)] * 3 + [(["a", "c"],), (["a"],), ([],), (None,), (["x", "a", None, "c"],)]
    dealt = sg.dealt_sentences(spark.createDataFrame(rows, "t array<string>"), "t", ["a", "b", "c"], 8).collect()
    found = {}
    for r in dealt:
        found.setdefault(tuple(r["words"]), []).append((r["slice"], r["times"]))
    assert {words: sum(n for _, n in parts) for words, parts in found.items()} == {(0, 1): 37, (1, 0): 3, (0, 2): 2}
    assert sorted(n for _, n in found[0, 1]) == [4, 4, 4, 5, 5, 5, 5, 5]
    assert all(len({k for k, _ in parts}) == len(parts) for parts in found.values())


def test_neighbour_pairs():
    words, sentence = np.array([7, 8, 9, 7, 5]), np.array([0, 0, 0, 1, 1])
    reach = np.array([1, 2, 2, 2, 1])
    pairs = sorted(zip(*(x.tolist() for x in sg.neighbour_pairs(words, sentence, reach, np.arange(5)))))
    expected = [(words[i], words[j]) for i in range(5) for j in range(5) if i != j and abs(i - j) <= reach[i] and sentence[i] == sentence[j]]
    assert pairs == sorted(expected)


def test_training_step_equals_a_loop_over_pairs(monkeypatch):
    """Each group of pairs looks every vector up once and changes it once."""
    draw, changed = np.random.default_rng(5), []
    sentences = [draw.integers(0, 30, n) for n in (40, 1, 2, 60, 25)]
    often = np.cumsum(np.full(30, 1 / 30))
    found, expected = sg.Vectors.new(30, 6, 1), sg.Vectors.new(30, 6, 1)
    change = sg.Vectors.change
    monkeypatch.setattr(sg.Vectors, "change", lambda self, rows, *rest: (changed.append(rows.copy()), change(self, rows, *rest)))
    sg.train_on(found, sentences, often, 3, 0.4, np.random.default_rng(9))

    draw, words = np.random.default_rng(9), np.concatenate(sentences)
    sentence = np.repeat(np.arange(5), [len(s) for s in sentences])
    word, near = sg.neighbour_pairs(words, sentence, draw.integers(1, 4, len(words)), np.arange(len(words)))
    groups = range(0, len(word), sg.PAIRS)
    drawn = np.searchsorted(often, draw.random(len(groups) * sg.DRAWN)).reshape(-1, sg.DRAWN)
    for k, start in enumerate(groups):
        gradients = np.zeros_like(expected.values)
        for a, b in zip(word[start : start + sg.PAIRS], near[start : start + sg.PAIRS]):
            for other, true, weight in [(b, 1, 1), *((d, 0, sg.DRAWN_WEIGHT / sg.DRAWN) for d in drawn[k])]:
                v, u = expected.values[a], expected.values[30 + other]
                error = weight * (true - 1 / (1 + np.exp(-np.clip(v @ u, -8, 8))))
                gradients[a] += error * u
                gradients[30 + other] += error * v
        expected.learned += (gradients**2).mean(axis=1)
        expected.values += gradients * (0.4 / np.sqrt(expected.learned + 1e-8))[:, None]
    assert len(groups) > 1 and len(changed) == len(groups)
    assert all(len(set(rows.tolist())) == len(rows) for rows in changed)
    assert np.allclose(found.values, expected.values, atol=1e-4)


@pytest.mark.parametrize("rows", [[], [(None,)], [(["rare", "words"],)]])
def test_no_frequent_words(spark, rows):
    assert sg.train_word_vectors(spark.createDataFrame(rows, "tokens array<string>"), "tokens").collect() == []


def test_changes_sent_grow_no_faster_than_the_text():
    for n_tokens, n_words in ((10**6, 3_000), (10**7, 18_000), (10**8, 110_000), (10**9, 10**6)):
        assert sg.training_tasks(n_tokens, n_words) * n_words <= n_tokens / sg.TOKENS_PER_WORD + n_words


def test_changes_are_averaged_by_how_often_a_task_saw_the_word():
    before = sg.Vectors.new(1500, 2, 1)
    tasks = []
    for seen, change in ((3, 1.0), (0, 5.0)):
        after = before.copy()
        after.values[[7, 2000]] += change
        after.learned[[7, 2000]] += change
        tasks.append(sg.changes_in_blocks(before, after, np.full(1500, seen)))
    blocks = pa.Table.from_batches(tasks)
    assert blocks.num_rows == 4
    for block, word in ((0, 7), (1, 2000)):
        found = sg.average_changes(blocks.filter(pc.equal(blocks["block"], block))).to_pylist()[0]
        assert (found["word"], found["learned"]) == ([word], [6.0])
        assert np.allclose(found["change"], (4 * 1.0 + 1 * 5.0) / 5)
