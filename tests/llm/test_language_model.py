import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from seedtopic.llm import language_model
from seedtopic.llm.language_model import count_tokens, make_vocabulary, score_texts


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def two_languages(seed, count):
    """Made-up text in one of two languages with words of their own."""
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in "klm" for b in ("ung", "eit", "ich")] if seed % 2 else [f"{a}{b}" for a in "rst" for b in ("ion", "oux", "ais")]
    return " ".join(draw.choice(words) + draw.choice(["", "", "", str(draw.randrange(500))]) for _ in range(count))


@pytest.mark.parametrize("frequent", [1 << 17, 20])
def test_counts_and_base_score(table, odd_rows, monkeypatch, frequent):
    """Rare words are looked up by a join; the result is the same however few words are broadcast."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    training = [(k, two_languages(k, 40)) for k in range(60)] + odd_rows[:20] + [(900, None), (901, "")]
    rows = odd_rows + [(k, two_languages(k, 30)) for k in range(300, 340)] + [(500, "never seen"), (501, "\x00 \x1f")]
    counts = Counter(t for _, text in training for t in tokens(text))
    total, distinct = counts.total(), len(counts)
    found = score_texts(table(rows).withColumnRenamed("doc", "row_number"), table(training)).collect()
    assert len(found) == len(rows)
    expected = {-1 if i is None else i: tokens(t) for i, t in rows}
    for r in found:
        own = expected[-1 if r.doc_id is None else r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert -math.inf < r.score < 0


def test_better_than_counts_on_unseen_texts(table):
    training = table([(k, two_languages(k, 100)) for k in range(400)])
    found = score_texts(table([(k, two_languages(k, 100)) for k in range(1000, 1060)]), training).collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found) + 0.1 * sum(r.n_tokens for r in found)


def test_probabilities_add_up(table):
    """Over all words and one unseen word of each class, the chances within the classes sum to 1."""
    counts = count_tokens(table([(k, two_languages(k, 50)) for k in range(50)]))
    words = make_vocabulary(counts)
    sums = np.zeros(language_model.CLASSES)
    ending = {np.uint64(r.token % 2**64): r.ending for r in counts.collect()}
    for token, n, own in zip(words.hashes, words.counts, words.own_class, strict=True):
        place = own if own >= 0 else ending[token]
        sums[place] += (n + 1) / 10 ** words.log_size[place]
    sums[language_model.OWN_CLASS :] += 10 ** -words.log_size[language_model.OWN_CLASS :]
    assert np.allclose(sums, 1)


def test_no_training_and_no_rows(table):
    assert [r.base_score for r in score_texts(table([(1, "some words")]), table([])).collect()] == [0]
    assert score_texts(table([]), table([(1, "a")])).count() == 0


def test_the_word_before_tells_the_next_one(table):
    """Made-up texts of 300 pairs of words; words of other pairs are as frequent, but don't follow each other."""
    draw = random.Random(5)

    def text(shift):
        return " ".join(f"first{k}x second{(k + shift) % 300}x" for k in (draw.randrange(300) for _ in range(50)))

    training = table([(k, text(0)) for k in range(200)])
    found = {r.doc_id: r.score / r.n_tokens for r in score_texts(table([(k, text(k % 2)) for k in range(40)]), training).collect()}
    assert min(s for k, s in found.items() if k % 2 == 0) > max(s for k, s in found.items() if k % 2) + 0.5


def test_chances_after_a_word_add_up():
    share = np.array([0.5, 0.2, 0.2, 0.1])
    group = np.uint64(7 << language_model.WORD_BITS)
    seen = np.array([0, 0, 0, 2, 5 << language_model.WORD_BITS, 9 << language_model.WORD_BITS], np.uint64)
    counts = language_model.PairCounts.of(np.where(seen < 4, seen + group, seen))
    chances = counts.chance(np.arange(4, dtype=np.uint64) + group, share)
    assert chances == pytest.approx([(3 - 0.75 + 1.5 * 0.5) / 4, 1.5 * 0.2 / 4, (1 - 0.75 + 1.5 * 0.2) / 4, 1.5 * 0.1 / 4])
    assert chances.sum() == pytest.approx(1)
    assert counts.chance(np.arange(4, dtype=np.uint64) + np.uint64(8 << language_model.WORD_BITS), share) == pytest.approx(share)
