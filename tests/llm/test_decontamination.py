import re

import pytest

from seedtopic.llm import decontamination
from seedtopic.llm.decontamination import decontaminate, find_benchmark_passages, is_contaminated
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items, size=13):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        target = words(item_text)
        n = min(size, len(target))
        windows = {tuple(target[k : k + n]) for k in range(len(target) - n + 1)} if n else set()
        for k in range(len(own) - n + 1):
            if tuple(own[k : k + n]) in windows:
                hit |= set(range(k, k + n))
                found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def items():
    rows = [(k, prose(1000 + k, 12 + k)) for k in range(12)]
    return rows + [(50, "Tiny ITEM"), (51, None), (52, ""), (53, "?!"), (None, prose(2000, 30)), (1, rows[1][1])]


@pytest.fixture(scope="module")
def rows(odd_rows, items):
    passages = [t for _, t in items if t]
    planted = [(300 + k, prose(k, 40) + passages[k % len(passages)] + prose(k + 1, 10 * k)) for k in range(40)]
    joined = " ".join(words(passages[3])[:13]).upper() + "\n" + " ".join(words(passages[4])[2:])
    return odd_rows + planted + [(400, joined), (401, "a tiny item, tiny - item")]


@pytest.mark.parametrize("block_bytes", [1 << 25, 200])
def test_marks_the_same_words_as_a_plain_search(spark, table, rows, items, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(table(rows), benchmark).select("doc.doc_id", "doc.text", "n_words", "n_hit", "items").collect()
    assert len(found) == len(rows)
    expected = {text: brute_force(text, items) for text in {t for _, t in rows}}
    for row in found:
        assert (row.n_words, row.n_hit, row["items"]) == expected[row.text]
    assert sum(r.n_hit > 0 for r in found) > 30


def test_removes_documents_or_passages(spark, table, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = table(rows)
    bad = {r.doc_id for r in find_benchmark_passages(docs, benchmark).where(is_contaminated()).select("doc.doc_id").collect()}
    left = decontaminate(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _ in rows} - bad
    cleaned = decontaminate(docs, benchmark, remove="passages")
    assert cleaned.columns == docs.columns
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert words(texts[401]) == ["a"]
    assert texts[200] is None
    plain = dict(rows)
    for i, text in texts.items():
        n_words, n_hit, _ = brute_force(plain[i], items)
        assert len(words(text)) == n_words - n_hit


def test_empty_tables(spark, table, rows):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(table(rows), nothing).where("n_hit > 0").count() == 0
    assert find_benchmark_passages(table([]), nothing).count() == 0
