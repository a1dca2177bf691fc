"""The jobs over a folder of tables: every column against plain Python, on a small folder with odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from seedtopic.llm import queries
from seedtopic.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from tests.llm.test_decontamination import words


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(folder):
    """The text of each document by its id; ids are unique."""
    rows = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r["text"] for r in rows}


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def check(frame, types, key, expected):
    """The frame starts with these columns and types, and has exactly the expected rows by key."""
    assert frame.dtypes[: len(types)] == types
    rows = [tuple(r)[: len(types)] for r in frame.collect()]
    found = {r[:key] if key > 1 else r[0]: r[key:] for r in rows}
    assert len(found) == len(rows) and found == expected


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_benchmark_passages(spark, folder, texts):
    windows = defaultdict(set)
    for r in pq.read_table(f"{folder}/benchmark.parquet").to_pylist():
        item = words(r["text"])
        for k in range(max(1, len(item) - 12) if item else 0):
            windows[tuple(item[k : k + 13])].add(str(r["item_id"]))
    sizes, expected = {len(w) for w in windows}, {}
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for n in sizes:
            for k in range(len(own) - n + 1):
                if found := windows.get(tuple(own[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        expected[doc_id] = (len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(own))
    assert any(row[-1] for row in expected.values())
    types = [("doc_id", "bigint"), ("n_words", "bigint"), ("n_hit", "bigint"), ("n_items", "bigint"), ("items_sha256", "string"), ("contaminated", "boolean")]
    check(queries.benchmark_passages(spark, folder), types, 1, expected)


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    expected = {i: (max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    types = [("doc_id", "bigint"), ("keep_id", "bigint"), ("group_size", "bigint"), ("kept", "boolean"), ("text_sha256", "string")]
    check(queries.exact_copies(spark, folder), types, 1, expected)


def test_balanced_shards(spark, folder, texts):
    frame = queries.balanced_shards(spark, folder)
    assert frame.dtypes[:7] == [("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"), ("shard", "int"), ("slot", "bigint"), ("grown_shard", "int")]
    rows = frame.collect()
    raw = {i: (t or "").encode() for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in raw.items()}
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    slots, size, home = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
        home[texts[r.doc_id] or ""].add(r.shard)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in home.values())
    groups = Counter()
    for i, t in raw.items():
        groups[t] += len(t) + 8
    assert max(size.values()) <= sum(size.values()) / 24 + max(groups.values())


def test_text_probability(spark, folder, texts):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + [None] for i, t in texts.items()}
    counts = Counter(t for i, own in tokens.items() if fold(i, 7) != 2 for t in own)
    total = counts.total()
    frame = queries.text_probability(spark, folder)
    assert frame.dtypes[:7] == [("doc_id", "bigint"), ("held_out", "boolean"), *((c, "bigint") for c in ("n_tokens", "n_known", "train_tokens")), ("base_score", "double"), ("score", "double")]
    rows = {r.doc_id: r for r in frame.collect()}
    assert rows.keys() == texts.keys()
    for i, own in tokens.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 7) == 2, len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel=1e-9)
        assert r.score < 0


def test_repeated_lines(spark, folder, texts):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    homes = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            homes[key(line)].add(i)
    expected = {}
    for i, own in lines.items():
        kept = [x for x in own if len(key(x)) < 40 or len(homes[key(x)]) < 5 or max(homes[key(x)]) == i]
        expected[i] = (len(own), len(own) - len(kept), sha256("\n".join(kept)))
    types = [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    check(queries.repeated_lines(spark, folder), types, 1, expected)


def test_page_texts(spark, folder):
    frame = queries.page_texts(spark, folder)
    assert frame.dtypes[:4] == [("page_id", "bigint"), ("url", "string"), ("text", "string"), ("n_chars", "bigint")]
    rows = {r.page_id: r for r in frame.collect()}
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    assert {i: r.url for i, r in rows.items()} == {p["page_id"]: p["url"] for p in pages}
    assert all(len(r.text) == r.n_chars and not re.search(r"[\t\r]|  |\n{3}|^\s|\s$", r.text) for r in rows.values())
    assert all((rows[p["page_id"]].text != "") == bool(p["html"]) for p in pages)


def test_document_quality(spark, folder, texts):
    frame = queries.document_quality(spark, folder)
    assert frame.dtypes[:4] == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = {r.doc_id: r for r in frame.collect()}
    assert rows.keys() == texts.keys()
    assert all(r.held_out == (fold(i, 4) == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for i, r in rows.items())


def test_token_ids(spark, folder, texts):
    with open(queries.ranks_path(), "rb") as file:
        encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(file.read()), special_tokens={})
    ids = {i: encoding.encode_ordinary(t or "") for i, t in texts.items()}
    expected = {i: (len(x), sha256(" ".join(map(str, x))), sha256(texts[i] or "")) for i, x in ids.items()}
    types = [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    check(queries.token_ids(spark, folder), types, 1, expected)


def test_near_embeddings(spark, folder):
    rows = {r["vec_id"]: r["embedding"] for r in pq.read_table(f"{folder}/embeddings.parquet").to_pylist()}
    usable = {i: np.array(v, dtype=float) for i, v in rows.items() if v is not None and None not in v}
    usable = {i: v for i, v in usable.items() if np.isfinite(v).all() and v.any()}
    frame = queries.near_embeddings(spark, folder)
    assert frame.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in frame.collect()}
    asked = [i for i in usable if i % 100 == 0]
    assert len(found) == 10 * len(asked) > 0
    for q in asked:
        near = sorted((np.sqrt(((usable[q] - v) ** 2).sum()), i) for i, v in usable.items() if i != q)[:10]
        assert [found[q, k + 1][0] for k in range(10)] == [i for _, i in near]
        assert [found[q, k + 1][1] for k in range(10)] == pytest.approx([s for s, _ in near])


def test_word_use_by_source(spark, folder):
    from tests.llm.test_source_audit import expected_rows

    rows = pq.read_table(f"{folder}/documents.parquet", columns=["text", "lang", "source"]).to_pylist()
    frame = queries.word_use_by_source(spark, folder)
    assert frame.dtypes == [*((c, "string") for c in ("lang", "source", "part", "item")), ("value", "bigint"), ("rank", "int")]
    assert sorted(tuple(r) for r in frame.collect()) == expected_rows([tuple(r.values()) for r in rows], 30, 50)


def test_near_copies(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.near_copies(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    sizes, home = Counter(r.class_id for r in rows.values()), {}
    assert all(r.class_size == sizes[r.class_id] and r.kept == (i == r.class_id) for i, r in rows.items())
    assert all(home.setdefault(texts[i] or "", r.class_id) == r.class_id for i, r in rows.items())
