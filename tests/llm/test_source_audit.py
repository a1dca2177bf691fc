import random
import re
from collections import Counter

import numpy as np
import pytest

from seedtopic.llm import source_audit
from seedtopic.llm.source_audit import share, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string, value string, shard string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def expected_rows(rows, min_docs, top_terms):
    """The definition, one number after another."""
    docs, n, groups = Counter(), Counter(), set()
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        found = TERM.findall(lower(text))
        groups.add((lang, source))
        docs.update((lang, t) for t in set(found))
        n.update((lang, source, t) for t in found)
    out = []
    for lang, source in groups:
        kept = [t for g, t in docs if g == lang and docs[g, t] >= min_docs]
        others = [s for g, s in groups if g == lang]
        total = {s: sum(n[lang, s, t] for t in kept) for s in others}

        def part(count, of):
            return 1 + 1_000_000_000 * (count + 5) // (of + 5 * len(kept))

        def own(s, t):
            return part(n[lang, s, t], total[s])

        pairs = [(-sum(abs(own(source, t) - own(s, t)) for t in kept), s) for s in others if s != source]
        whole = {t: part(sum(n[lang, s, t] for s in others), sum(total.values())) for t in kept}
        terms = [(whole[t] - own(source, t), t) for t in kept if n[lang, source, t] and own(source, t) > whole[t]]
        for name, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
            out += [(lang, source, name, item, -value, rank + 1) for rank, (value, item) in enumerate(items)]
    return sorted(out)


def found_rows(frame, **settings):
    return sorted(tuple(r) for r in source_divergence(frame, **settings).select("lang", "source", "part", "item", "value", "rank").collect())


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["The", "the", "Zürich", "ÉTÉ", "été", "a", "b1c", "x\x00y", "don't", "語", "𝒳", "rare"]
    made = []
    for _ in range(300):
        lang, source = draw.choice("ab"), draw.choice(["web", "web", "web", "news", "Ünion"])
        made.append((draw.choice([" ", "\n", "-- "]).join(draw.choices(words, k=draw.randint(0, 30))), lang, source))
    return made + [(None, "a", "empty"), ("", "a", None), ("the", None, None), ("the the", "few", "x"), ("a", "few", "y"), made[0], made[0], ("word " * 50_000, "a", "web")]


def test_matches_the_definition(spark, rows):
    frame = spark.createDataFrame([(k, *r, "t", "1", "v", "0") for k, r in enumerate(rows)], SCHEMA).repartition(4)
    assert found_rows(frame, min_docs=20, top_terms=4) == expected_rows(rows, 20, 4)


def test_many_shards(spark, rows, monkeypatch):
    monkeypatch.setattr(source_audit, "SHARD_CELLS", 8)
    frame = spark.createDataFrame([(k, *r, "t", "1", "v", "0") for k, r in enumerate(rows)], SCHEMA)
    assert found_rows(frame, min_docs=5, top_terms=3) == expected_rows(rows, 5, 3)


def test_empty_table(spark):
    assert found_rows(spark.createDataFrame([], SCHEMA)) == []


def test_shares_are_exact():
    draw = random.Random(1)
    pairs = [(draw.randint(0, total), total) for total in (draw.randint(1, 10 ** draw.randint(1, 15)) for _ in range(500))] + [(7, 7)]
    count, total = np.array(pairs).T
    assert share(count, total).tolist() == [1 + 10**9 * c // t for c, t in pairs]
