import hashlib
from collections import Counter, defaultdict

from seedtopic.llm.exact_dedup import COUNTERS, cut_to, exact_copies


def test_decisions_match_grouping_by_text(table, odd_rows):
    groups = defaultdict(list)
    for i, text in odd_rows:
        groups[text or ""].append(-1 if i is None else i)
    found = exact_copies(table(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    kept = Counter()
    for row in found:
        ids = by_digest[row.text_sha256]
        assert row.group_size == len(ids)
        assert (-1 if row.keep_id is None else row.keep_id) == max(ids)
        if row.kept:
            assert row.doc_id == row.keep_id
            kept[row.text_sha256] += 1
    assert kept == dict.fromkeys(by_digest, 1)


def test_one_text_in_most_rows(table):
    rows = [(k, "the same" if k % 3 else f"text {k}") for k in range(3000)]
    kept = {r.doc_id for r in exact_copies(table(rows, 8)).where("kept").collect()}
    assert kept == {k for k in range(3000) if k % 3 == 0} | {2999}


def test_no_rows(table):
    assert exact_copies(table([])).count() == 0


def test_summary_never_loses_a_frequent_value():
    stream = ["often"] * 500 + [f"once {k}" for k in range(3 * COUNTERS)]
    counts = Counter()
    for start in range(0, len(stream), 700):
        counts.update(stream[start : start + 700])
        counts = cut_to(counts, 40)
        assert len(counts) <= 40
    assert 500 - len(stream) / 41 <= counts["often"] <= 500
