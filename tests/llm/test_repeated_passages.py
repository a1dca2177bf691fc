import random
from collections import defaultdict

import pytest

from seedtopic.llm import repeated_passages as module
from seedtopic.llm.repeated_passages import repeated_passages
from tests.llm.test_decontamination import words


def unique_prose(seed, count):
    """Made-up prose that shares no long passage with any other."""
    draw = random.Random(seed)
    return " ".join(draw.choice("abcdefgh") + str(draw.randrange(300)) for _ in range(count))


def brute_force(rows, least=50):
    """Ids and word ranges of all passages that another document holds too."""
    homes = defaultdict(set)
    own = [(i, words(t)) for i, t in rows]
    for i, w in own:
        for k in range(len(w) - least + 1):
            homes[tuple(w[k : k + least])].add(i)
    found = set()
    for i, w in own:
        covered = {k + n for k in range(len(w) - least + 1) if len(homes[tuple(w[k : k + least])]) > 1 for n in range(least)}
        start = None
        for k in range(len(w) + 1):
            if k in covered and start is None:
                start = k
            if k not in covered and start is not None:
                found.add((i, start, k))
                start = None
    return found


@pytest.mark.parametrize(("group_rows", "frequent"), [(1 << 14, 1 << 12), (4, 20)])
def test_same_passages_as_a_plain_search(table, monkeypatch, group_rows, frequent):
    """The result is the same if frequent passages are dealt to several tasks."""
    monkeypatch.setattr(module, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(module, "FREQUENT_CORES", frequent)
    shared = [unique_prose(10_000 + k, n) for k, n in enumerate((49, 50, 51, 60, 75, 120, 400))]
    rows = [(k, unique_prose(k, 20 + 9 * (k % 50))) for k in range(150)]
    for k in range(90):
        rows.append((1000 + k, f"{unique_prose(2000 + k, 7 * (k % 13))} {shared[k % 7]}\n{unique_prose(3000 + k, 5 * (k % 11))}"))
    rows += [(2000, rows[3][1]), (2001, rows[40][1]), (2002, unique_prose(7, 80) + " . " + unique_prose(7, 80)), (2003, None), (2004, "")]
    found = repeated_passages(table(rows, 5)).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in found} == brute_force(rows)
    texts = {i: set(words(t)) for i, t in rows}
    assert all(r.other_id != r.doc_id and len(texts[r.doc_id] & texts[r.other_id]) > 20 for r in found)


def test_passage_in_most_documents(table):
    notice = unique_prose(1, 70)
    rows = [(k, f"{unique_prose(100 + k, 30)} {notice} {unique_prose(5000 + k, 30)}") for k in range(3000)]
    found = {r.doc_id: (r.first_word, r.end_word) for r in repeated_passages(table(rows, 8)).collect()}
    assert found.keys() == set(range(3000))
    # words beside the notice can agree by chance
    assert all(27 <= first <= 30 and 100 <= end <= 103 for first, end in found.values())


def test_passage_repeated_within_a_document(table):
    """Every occurrence counts, also if the only other document follows all of them in any order."""
    passage = unique_prose(1, 60)
    for many, once in ((1, 2), (2, 1)):
        rows = [(many, " ".join(f"{passage} {unique_prose(10 + k, 20)}" for k in range(100))), (once, f"{passage} {unique_prose(5, 20)}")]
        rows += [(100 + k, unique_prose(100 + k, 90)) for k in range(20)]
        found = {(r.doc_id, r.first_word, r.end_word) for r in repeated_passages(table(rows)).collect()}
        assert found == brute_force(rows)
        assert len(found) == 101


def test_rare_passages_that_end_in_a_frequent_phrase(table):
    phrase = unique_prose(1, 20)
    rare = [f"{unique_prose(10_000 + k, 35)} {phrase}" for k in range(100)]
    rows = [(k, f"{rare[k % 100]} {unique_prose(20_000 + k, 30)}") for k in range(200)]
    rows += [(1000 + k, f"{unique_prose(30_000 + k, 30)} {phrase} {unique_prose(40_000 + k, 30)}") for k in range(2000)]
    found = {(r.doc_id, r.first_word, r.end_word) for r in repeated_passages(table(rows)).collect()}
    assert found == brute_force(rows)
    assert len(found) == 200


def test_passages_of_another_length(table):
    rows = [(k, f"{unique_prose(k, 10)} {unique_prose(900 + k % 3, 8 + 4 * (k % 3))} {unique_prose(100 + k, 10)}") for k in range(30)]
    found = {(r.doc_id, r.first_word, r.end_word) for r in repeated_passages(table(rows), least=12).collect()}
    assert found == brute_force(rows, 12)
    with pytest.raises(ValueError, match="12 words"):
        repeated_passages(table(rows), least=11)


def test_odd_rows_and_no_rows(table, odd_rows):
    assert repeated_passages(table(odd_rows)).where("n_words < 50").count() == 0
    assert repeated_passages(table([])).count() == 0
