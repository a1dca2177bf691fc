import random
from collections import Counter

import numpy as np

from seedtopic.llm import near_dedup
from seedtopic.llm.near_dedup import drop_near_copies, near_copies, regions, shared_runs, signatures, similarities
from tests.llm.conftest import prose
from tests.llm.test_decontamination import words


def bag(text):
    own = words(text)
    return Counter(tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))) if own else Counter()


def similarity(a, b):
    return (a & b).total() / (a | b).total() if a or b else 0


def edited(text, edits, seed):
    draw, parts = random.Random(seed), text.split(" ")
    for k in range(edits):
        parts[draw.randrange(len(parts))] = f"changed{seed}x{k}"
    return " ".join(parts)


def classes_by_brute_force(rows):
    """Rows in one class share a number: equal texts, and chains of texts with a similarity of 0.8 or more."""
    bags, label = [bag(t) for _, t in rows], list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if label[i] != label[j] and ((a or "") == (rows[j][1] or "") or similarity(bags[i], bags[j]) >= 0.8):
                label = [label[j] if x == label[i] else x for x in label]
    return label


def test_classes_match_comparing_all_pairs(table, odd_rows):
    rows = [r for r in odd_rows if r[0] != 205]
    for k in range(12):
        base = prose(9000 + k, 120 + 20 * k)
        rows += [(1000 + 20 * k + c, edited(base, c, c)) for c in range(9)]
    rows += [(5000, "two words"), (5001, "Two, WORDS!"), (5002, "two"), (5003, None)]
    label = classes_by_brute_force(rows)
    found = near_copies(table(rows)).collect()
    assert len(found) == len(rows)
    largest = {x: max(-1 if i is None else i for (i, _), y in zip(rows, label, strict=True) if x == y) for x in set(label)}
    expected = {-1 if i is None else i: largest[x] for (i, _), x in zip(rows, label, strict=True)}
    assert {-1 if r.doc_id is None else r.doc_id: -1 if r.class_id is None else r.class_id for r in found} == expected
    sizes = Counter(largest[x] for x in label)
    assert all(r.class_size == sizes[-1 if r.class_id is None else r.class_id] for r in found)
    assert Counter(r.class_id for r in found if r.kept) == Counter(set(r.class_id for r in found))

    docs = table(rows)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in left.collect()) == sorted(sizes)


def test_one_class_holds_most_rows(table):
    base = prose(1, 100)
    rows = [(k, edited(base, 1, k) if k % 2 else base) for k in range(600)] + [(1000 + k, prose(100 + k, 60)) for k in range(50)]
    sizes = Counter(r.class_size for r in near_copies(table(rows)).where("kept").collect())
    assert sizes == {600: 1, 1: 50}


def test_signatures_agree_as_often_as_texts_are_similar():
    base = " ".join(f"w{k % 400}" for k in range(900))
    others = [edited(base, n, n) for n in (5, 20, 60)] + [base + " " + base, base]
    own = signatures([base.encode()])[0]
    agree = (signatures([t.encode() for t in others]) == own).mean(axis=1)
    exact = np.array([similarity(bag(base), bag(t)) for t in others])
    assert np.allclose(similarities([base.encode()] * 5, [t.encode() for t in others]), exact)
    assert np.abs(agree - exact).max() < 0.15
    assert (signatures([b"", None, b"?!"]) == 0).all()


def test_no_rows(table):
    assert near_copies(table([])).count() == 0
    assert drop_near_copies(table([])).count() == 0


def labels_of(similar):
    """The least row that each row is linked to, directly or by others."""
    label = np.arange(len(similar))
    while True:
        least = np.where(similar, label, len(label)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def test_close_copies_in_a_large_family(table):
    """2,000 made-up form letters, most just below the threshold, with copies at 0.81 to 0.9 among them."""
    base, draw = [f"w{k}" for k in range(420)], random.Random(1)
    letters = []
    for k in range(1000):
        letter = list(base)
        for place in draw.sample(range(420), 6):
            letter[place] = f"own{k}x{place}"
        near = list(letter)
        for place in draw.sample(range(420), draw.choice([5, 9, 11])):
            near[place] = f"copy{k}x{place}"
        letters += [" ".join(letter), " ".join(near)]
    hashes = [regions([t.encode()])[0] for t in letters]
    size, shared = np.array([len(h) for h in hashes]), shared_runs(hashes)
    exact = shared / (size[:, None] + size - shared)
    family = exact[::2, ::2][np.triu_indices(1000, 1)]
    assert 0.73 < np.quantile(family, 0.05) and np.quantile(family, 0.95) < 0.79
    found = {r.doc_id: r.class_id for r in near_copies(table(list(enumerate(letters)))).collect()}
    label = labels_of(exact >= 0.8)
    one, other = np.nonzero(np.triu(exact >= 0.8, 1))
    linked = np.mean([found[a] == found[b] for a, b in zip(one.tolist(), other.tolist())])
    assert linked > 0.999
    assert all(label[a] == label[b] for a, b in found.items())


def test_small_tiles_find_the_same(table, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 3)
    monkeypatch.setattr(near_dedup, "TILE_RUNS", 50)
    rows = [(1000 * k + c, edited(prose(70 + k, 90), c % 12, c)) for k in range(4) for c in range(25)]
    label = classes_by_brute_force(rows)
    found = [r.class_id for r in near_copies(table(rows)).orderBy("doc_id").collect()]
    assert len(set(zip(label, found))) == len(set(label)) == len(set(found))
