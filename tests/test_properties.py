"""Property checks over generated text.  Each example is a batch of strings run
through one Spark job; the strings are generated, not real comments."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seedtopic.functions import text as tx
from seedtopic.operators import corpus as cp
from seedtopic.operators import labels as lb
from seedtopic.sources import tables

PIECES = st.sampled_from(
    ["a", "Zq", "don't", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c", "é", "…", "&gt;", "http://x.example/a b",
     "https://y.example", "HTTP://Z", "www.q", "!", "'", "9", "[deleted]", "—", "😀"]
)
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=40)
KEPT_ONLY = re.compile(r"^[A-Za-z0-9' \t\n\x0b\x0c\r]*$")

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts=TEXTS)
def test_cleaning_is_idempotent_and_keeps_only_allowed_characters(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(tx.clean_text("t").alias("c"))
    rows = once.select("c", tx.clean_text("c").alias("cc")).collect()
    for r in rows:
        assert r["c"] == r["cc"]
        assert KEPT_ONLY.match(r["c"])
        assert "\r" not in r["c"] and "\n" not in r["c"]


@SETTINGS
@given(texts=st.lists(st.lists(st.sampled_from(["a", "B", "c'd", " ", "  "]), max_size=10).map("".join), min_size=1, max_size=40))
def test_tokens_join_back_to_the_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", tx.tokenize("t").alias("k")).collect():
        if r["t"].strip(" ") == "" and r["t"] != "":
            assert r["k"] == []
        else:
            assert " ".join(r["k"]) == r["t"].lower().rstrip(" ")


@SETTINGS
@given(labels=st.lists(st.sampled_from(["music", "gaming", "x", "Zeta", "b"]), min_size=1, max_size=30))
def test_decoding_undoes_encoding(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    names = lb.dictionary_labels(lb.label_dictionary(df))
    back = df.select(lb.decode(lb.encode(F.col("label"), names), names).alias("d")).collect()
    assert [r["d"] for r in back] == labels or sorted(r["d"] for r in back) == sorted(labels)
    counts = {x: labels.count(x) for x in set(labels)}
    assert names == sorted(counts, key=lambda x: (-counts[x], x.encode()))


def test_untidy_json_lines_read_as_nulls(spark, tmp_path):
    # Made-up JSON lines: a valid record with an extra field, a line that is
    # not JSON, and a record with no text field.
    path = tmp_path / "comments.jsonl"
    path.write_text(
        json.dumps({"body": "hello there", "subreddit": "Music", "extra": 1})
        + "\nthis is not json\n"
        + json.dumps({"subreddit": "gaming"})
        + "\n"
    )
    df = tables.read_comments_json(spark, str(path))
    rows = df.collect()
    assert len(rows) == 3
    assert sorted([r["body"] for r in rows], key=lambda b: (b is None, b or "")) == ["hello there", None, None]
    assert [r["body"] for r in cp.drop_deleted(df).collect()] == ["hello there"]
