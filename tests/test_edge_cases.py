"""Hand-made edge cases for cleaning, tokens, neighbours, pooling, labels,
metrics, accuracies and feed parsing.  All rows are made up for these tests."""

import math

import pytest
from pyspark.sql import functions as F

from seedtopic.functions import text as tx
from seedtopic.operators import corpus as cp
from seedtopic.operators import embed as em
from seedtopic.operators import labels as lb
from seedtopic.operators import metrics as mt
from seedtopic.operators import neighbours as nb
from seedtopic.sources import feed as fp
from seedtopic.sources import models

COMMENTS = [
    (1, "I love this album!\r\nDon't stop", "Music"),
    (2, "see https://example.com/a?b=1 patch", "gaming"),
    (3, "[deleted]", "politics"),
    (4, "[removed]", "science"),
    (5, None, "gaming"),
    (6, "[deleted] ", "science"),
    (7, "C++ isn’t well-known &gt; café", "programming"),
    (8, "!!!", "politics"),
    (9, "? ?", "science"),
    (10, "HTTP://A.B www.c.d", "music"),
    (11, "[doc](http://example.com) the\tend", "pics"),
]
CLEAN = {
    1: "I love this album Don't stop",
    2: "see  patch",
    6: "deleted ",
    7: "C isnt wellknown gt caf",
    8: "",
    9: " ",
    10: "HTTPAB wwwcd",
    11: "doc the\tend",
}
KEPT = {
    1: ["love", "album", "stop"],
    2: ["see", "", "patch"],
    6: ["deleted"],
    7: ["c", "isnt", "wellknown", "gt", "caf"],
    8: [""],
    9: [],
    10: ["httpab", "wwwcd"],
    11: ["doc", "end"],
}


@pytest.fixture(scope="module")
def comments(spark):
    return spark.createDataFrame(COMMENTS, "id bigint, body string, subreddit string")


def test_cleaning_and_training_tokens(comments):
    cleaned = {r["id"]: r["clean_body"] for r in cp.training_text(comments, keep=["id"]).collect()}
    assert cleaned == CLEAN
    tokens = {r["id"]: r["filtered_tokens"] for r in cp.training_tokens(comments, keep=["id"]).collect()}
    assert tokens == KEPT
    assert sum(len(v) for v in tokens.values()) == 17


def test_topic_filter_sees_raw_community_names(comments):
    kept = {r["id"] for r in cp.scoring_text(comments, keep=["id"]).collect()}
    assert kept == {1, 2, 6, 7, 8, 9}


def test_tokenize_matches_mllib_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer

    texts = ["", " ", "  a  b ", "A\tB\n", "x", " a", "\x0bq", "a\x0c\x0cb  ", "Ünïcode  Text"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ours = [r[0] for r in df.select(tx.tokenize("t")).collect()]
    theirs = [r[0] for r in Tokenizer(inputCol="t", outputCol="o").transform(df).select("o").collect()]
    assert ours == theirs
    nulls = spark.createDataFrame([(None,)], "t string").select(tx.tokenize("t")).first()[0]
    assert nulls is None


def test_stop_word_list_is_sparks(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(tx.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_stop_word_removal_matches_mllib(spark):
    from pyspark.ml.feature import StopWordsRemover

    rows = [(["The", "", "cat", "don't", "DON'T", "it's", "the", "x"],), ([],)]
    df = spark.createDataFrame(rows, "t array<string>")
    ours = [r[0] for r in df.select(tx.remove_stop_words("t")).collect()]
    theirs = [r[0] for r in StopWordsRemover(inputCol="t", outputCol="o").transform(df).select("o").collect()]
    assert ours == theirs


@pytest.fixture(scope="module")
def small_vectors(spark):
    rows = [
        ("music", [1.0, 0.0]),
        ("song", [4.0, 3.0]),
        ("sound", [1.0, 1.0]),
        ("physics", [3.0, 4.0]),
        ("science", [0.0, 1.0]),
        ("noise", [-1.0, 0.0]),
    ]
    return spark.createDataFrame(rows, "word string, vector array<float>")


def _seeds(spark, pairs):
    return spark.createDataFrame(pairs, "topic string, seed_word string")


def test_nearest_words_small_table(spark, small_vectors):
    got = nb.nearest_words(small_vectors, _seeds(spark, [("music", "music"), ("science", "science")]), 2)
    rows = {(r["topic"], r["rank"]): (r["word"], round(r["similarity"], 6)) for r in got.collect()}
    assert rows == {
        ("music", 1): ("song", 0.8),
        ("music", 2): ("sound", 0.707107),
        ("science", 1): ("physics", 0.8),
        ("science", 2): ("sound", 0.707107),
    }
    labelled = nb.label_keywords(got).collect()
    assert sorted((r["word"], r["label"]) for r in labelled if r["word"] == "sound") == [
        ("sound", "music"),
        ("sound", "science"),
    ]
    all_music = nb.nearest_words(small_vectors, _seeds(spark, [("music", "music")]), 50).orderBy("rank").collect()
    assert len(all_music) == 5
    assert (all_music[-1]["word"], all_music[-1]["similarity"]) == ("noise", -1.0)


def test_missing_seed_is_named(spark, small_vectors):
    with pytest.raises(nb.MissingSeedError, match="jazz"):
        nb.nearest_words(small_vectors, _seeds(spark, [("music", "music"), ("jazz", "jazz")]), 2)


def test_nearest_words_agree_with_find_synonyms(spark, small_vectors, tmp_path):
    path = str(tmp_path / "model")
    models.save_vectors_as_word_model(spark, small_vectors, path, 2)
    model = models.load_word_model(path)
    syn = {r["word"]: r["similarity"] for r in model.findSynonyms("music", 3).collect()}
    ours = nb.nearest_words(small_vectors, _seeds(spark, [("music", "music")]), 3).collect()
    assert {r["word"] for r in ours} == set(syn)
    for r in ours:
        assert abs(r["similarity"] - syn[r["word"]]) < 1e-5


def test_pooling_divides_by_all_tokens(spark, small_vectors, tmp_path):
    path = str(tmp_path / "pool-model")
    models.save_vectors_as_word_model(spark, small_vectors, path, 2)
    model = models.load_word_model(path)
    cases = [
        ["music", "science"],
        ["song", "jazz"],
        ["music", "music", "science", "jazz"],
        ["jazz"],
        [],
    ]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, tokens array<string>")
    got = {r["i"]: [round(x, 6) for x in r["features"]] for r in em.embed(df, model).collect()}
    assert got == {0: [0.5, 0.5], 1: [2.0, 1.5], 2: [0.5, 0.25], 3: [0.0, 0.0], 4: [0.0, 0.0]}


def test_vector_table_round_trip(spark, small_vectors, tmp_path):
    path = str(tmp_path / "rt-model")
    models.save_vectors_as_word_model(spark, small_vectors, path, 2)
    models.save_vectors_as_word_model(spark, small_vectors, path, 2)
    back = models.load_word_model(path)
    assert back.getInputCol() == "tokens" and back.getOutputCol() == "features"
    assert sorted(models.word_model_vectors(back).collect()) == sorted(small_vectors.collect())


def test_label_encoding(spark):
    df = spark.createDataFrame([("c",), ("c",), ("b",), ("a",)], "label string")
    d = lb.label_dictionary(df)
    assert [(r["label"], r["label_index"]) for r in d.orderBy("label_index").collect()] == [
        ("c", 0.0),
        ("a", 1.0),
        ("b", 2.0),
    ]
    labels = lb.dictionary_labels(d)
    enc = df.select(lb.encode(F.col("label"), labels).alias("i"))
    dec = enc.select(lb.decode(F.col("i"), labels).alias("label"))
    assert sorted(r[0] for r in dec.collect()) == sorted(r[0] for r in df.collect())
    bad = spark.createDataFrame([("q",)], "label string").select(lb.encode(F.col("label"), labels))
    with pytest.raises(Exception, match="label not in the dictionary"):
        bad.collect()
    with pytest.raises(Exception, match="index not in the dictionary"):
        spark.createDataFrame([(3.0,)], "i double").select(lb.decode(F.col("i"), labels)).collect()


def test_dictionary_order_matches_string_indexer(spark):
    from pyspark.ml.feature import StringIndexer

    rows = [(x,) for x in "b a c a b d d d".split()]
    df = spark.createDataFrame(rows, "label string")
    ours = lb.dictionary_labels(lb.label_dictionary(df))
    theirs = StringIndexer(inputCol="label", outputCol="i", stringOrderType="frequencyDesc").fit(df).labels
    assert ours == list(theirs)


def test_weighted_metrics(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 1.0)]
    df = spark.createDataFrame(pairs, "truth double, pred double")
    row = mt.weighted_metrics(mt.confusion(df)).first()
    expected = {
        "accuracy": 0.5,
        "weighted_false_positive_rate": 0.333333,
        "weighted_true_positive_rate": 0.5,
        "weighted_f_measure": 0.466667,
        "weighted_precision": 0.444444,
        "weighted_recall": 0.5,
    }
    assert {k: round(row[k], 6) for k in expected} == expected
    one_class = mt.weighted_metrics(mt.confusion(spark.createDataFrame(pairs[:3], "truth double, pred double")))
    assert math.isnan(one_class.first()["weighted_false_positive_rate"])


def test_weighted_metrics_agree_with_mllib(spark):
    from pyspark.mllib.evaluation import MulticlassMetrics

    pairs = [(float(i % 4), float((i * 7) % 5 % 4)) for i in range(60)]
    df = spark.createDataFrame(pairs, "truth double, pred double")
    ours = mt.weighted_metrics(mt.confusion(df)).first()
    m = MulticlassMetrics(df.select("pred", "truth").rdd.map(tuple))
    assert abs(ours["accuracy"] - m.accuracy) < 1e-12
    assert abs(ours["weighted_false_positive_rate"] - m.weightedFalsePositiveRate) < 1e-12
    assert abs(ours["weighted_true_positive_rate"] - m.weightedTruePositiveRate) < 1e-12
    assert abs(ours["weighted_f_measure"] - m.weightedFMeasure()) < 1e-12
    assert abs(ours["weighted_precision"] - m.weightedPrecision) < 1e-12
    assert abs(ours["weighted_recall"] - m.weightedRecall) < 1e-12


@pytest.mark.parametrize(
    "truth,pred,indexed,label",
    [("aaabb", "bbbaa", 1.0, 0.0), ("aaabb", "aabbb", 0.2, 0.8), ("aaabb", "aaaab", 0.8, 0.8)],
)
def test_two_accuracies(spark, truth, pred, indexed, label):
    df = spark.createDataFrame(list(zip(truth, pred)), "truth string, pred string")
    row = mt.accuracies(mt.confusion(df)).first()
    assert round(row["indexed_accuracy"], 6) == indexed
    assert round(row["label_accuracy"], 6) == label


def test_untidy_feed_lines(spark):
    # Made-up feed lines: a valid record with an extra field, text that is not
    # JSON, a record without id, trailing text, two objects, an array, a number
    # as id, a digit-string creation time and a float creation time.
    lines = [
        '{"id": "a1", "created_utc": 1280000000, "extra": [1, 2], "body": "d\\u00e9j\\u00e0"}   ',
        "not json at all",
        '{"body": "no id", "created_utc": 1280000000}',
        '{"id": "a2", "created_utc": 1280000000} trailing',
        '{"id": "a3", "created_utc": 1}{"id": "a4", "created_utc": 2}',
        '[{"id": "a5", "created_utc": 1}]',
        '{"id": 77, "created_utc": 1280000000}',
        '{"id": "a6", "created_utc": "1280000000", "score": 3.0}',
        '{"id": "a7", "created_utc": 1.28e9}',
        "   ",
        '{"id": "", "created_utc": 1}',
    ]
    df = spark.createDataFrame([(f"f{i}", i, line) for i, line in enumerate(lines)], "feed_file string, line_no bigint, line string")
    parsed = fp.parse_lines(df)
    got = {r["line_no"]: r["reason"] for r in parsed.select("line_no", "reason").collect()}
    assert got == {
        0: None,
        1: "not_json",
        2: "missing_id",
        3: "not_json",
        4: "not_json",
        5: "not_json",
        6: "missing_id",
        7: None,
        8: "bad_created_utc",
        9: "empty",
        10: "missing_id",
    }
    typed = parsed.where(F.col("reason").isNull()).select("line_no", *fp.typed_fields(F.col("_obj")))
    rows = {r["line_no"]: r for r in typed.collect()}
    assert rows[0]["body"] == "déjà" and rows[0]["comment_id"] == "a1"
    assert rows[7]["created_utc"] == rows[0]["created_utc"]
    assert rows[7]["score"] is None


def test_sentences_restore_tokens(spark):
    arrays = [(1, [str(i) for i in range(2500)]), (2, []), (3, ["x"]), (4, None)]
    df = spark.createDataFrame(arrays, "id int, t array<string>")
    chunks = cp.sentences(df, "t", 1000, keep=["id"]).collect()
    by_id = {}
    for r in sorted(chunks, key=lambda r: (r["id"], r["chunk_no"])):
        by_id.setdefault(r["id"], []).extend(r["tokens"])
    assert by_id == {1: [str(i) for i in range(2500)], 3: ["x"]}
    assert max(len(r["tokens"]) for r in chunks) == 1000


def test_explode_elements_equals_explode(spark):
    rows = [(1, ["a", None, "b"]), (2, []), (3, None), (4, ["c"]), (5, ["", ""])]
    df = spark.createDataFrame(rows, "id int, arr array<string>")
    plain = df.select("id", F.posexplode("arr").alias("pos", "x")).collect()
    ours = cp.explode_elements(df, "arr", "x", keep=["id"], position="pos").select("id", "pos", "x").collect()
    assert sorted(plain, key=str) == sorted(ours, key=str)
    no_pos = cp.explode_elements(df, "arr", "x", keep=["id"])
    assert no_pos.columns == ["id", "x"] and no_pos.count() == len(plain)


def test_token_pipeline_equals_native_tokens(spark, sf001):
    from seedtopic.sources import tables

    text = cp.training_text(tables.forum_comments(spark, sf001))
    native = {(r["comment_id"], r["retrieved_on"]): r["filtered_tokens"] for r in cp.training_tokens(tables.forum_comments(spark, sf001)).collect()}
    piped = cp.token_pipeline().fit(text).transform(text).collect()
    assert len(piped) == len(native) or len(piped) >= len(native)
    for r in piped:
        assert r["filtered_tokens"] == native[(r["comment_id"], r["retrieved_on"])]


def test_preview_rows_come_from_the_corpus(spark, sf001):
    from seedtopic.plans import corpus

    rows = corpus.preview_comments(spark, sf001).collect()
    assert len(rows) == 5
    text = {}
    for r in corpus.clean_comment_text(spark, sf001).collect():
        text.setdefault(r["comment_id"], set()).add(r["clean_body"][:50])
    for r in rows:
        assert r["preview"] in text[r["comment_id"]]


def test_feed_lines_with_odd_endings_and_numbers(spark):
    """Made-up feed lines: trailing text after an object, huge numbers and a time in microseconds."""
    from seedtopic.sources.feed import parse_lines, typed_fields

    good = '{"id":"x","created_utc":1280000000'
    lines = {
        "plain": good + "}",
        "blanks": good + "} \t" + " " * 80_000,
        "bracket": good + "}]",
        "junk": good + "}] junk",
        "two": good + "}," + good + "}",
        "micro": good + "000000}",
        "repeated": good + ',"score":1,"score":2}',
        "huge": good + ',"score":123456789012345678901234}',
    }
    rows = parse_lines(spark.createDataFrame(list(lines.items()), "name string, line string"))
    found = {r["name"]: r for r in rows.select("name", "reason", *typed_fields(F.col("_obj"))).collect()}
    assert {k: r["reason"] for k, r in found.items()} == dict.fromkeys(lines) | dict.fromkeys(("bracket", "junk", "two"), "not_json")
    assert found["micro"]["created_utc"] is None
    assert found["plain"]["created_utc"] == found["huge"]["created_utc"] is not None
    assert found["huge"]["score"] is None
    assert found["repeated"]["score"] == 2


def test_similarity_limits_and_repeated_seeds(spark):
    """Made-up vectors: equal ones, a zero vector and a seed that is listed twice."""
    from seedtopic.operators import neighbours as nb

    words = [("a", [0.1, 0.7, 0.3]), ("b", [0.1, 0.7, 0.3]), ("c", [-0.1, -0.7, -0.3]), ("d", [0.5, 0.0, 0.1]), ("zero", [0.0] * 3)]
    vectors = spark.createDataFrame(words, "word string, vector array<float>")
    seeds = spark.createDataFrame([("t", "a"), ("t", "a")], "topic string, seed_word string")
    found = nb.nearest_words(vectors, seeds, 10).collect()
    assert sorted(r["word"] for r in found) == ["b", "c", "d", "zero"]
    assert all(-1 <= r["similarity"] <= 1 for r in found)
    looked_up = spark.createDataFrame([("a",), ("none",), (None,)], "looked_up string")
    assert [r["word"] for r in nb.similar_words(looked_up, vectors, 4).orderBy("rank").collect()] == ["b", "d", "zero", "c"]


def test_comments_from_json_lines(spark, tmp_path):
    """Made-up lines: one JSON object counts, whatever its order and spacing; a value of another type is null."""
    lines = [
        '{"id":"a","subreddit":"Music","body":"one\\ntwo"}', '  { "body" : "caf\\u00e9", "extra": [1], "id": "b" }  ',
        '{"id":7,"body":5,"subreddit":"gaming"}', '{"id":"c","body":"cut', "", "[1]", '{"id":"d","body":"x"} {"id":"e"}', '{"body":"no id"}\r{"id":"f","body":""}',
    ]
    (tmp_path / "lines.jsonl").write_text("\n".join(lines), encoding="utf-8")
    found = fp.read_comment_lines(spark, str(tmp_path)).collect()
    rows = [("a", "Music", "one\ntwo"), ("b", None, "café"), (None, "gaming", None), (None, None, "no id"), ("f", None, "")]
    assert sorted(((r["comment_id"], r["subreddit"], r["body"]) for r in found), key=repr) == sorted(rows + [(None, None, None)] * 4, key=repr)
