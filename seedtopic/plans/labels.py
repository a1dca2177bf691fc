"""Label encoding jobs and the centroid stand-in model over the vector table."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic import workspace
from seedtopic.operators import classify as cl
from seedtopic.operators import labels as lb
from seedtopic.plans import vectors as vj

KEYS = ("comment_id", "retrieved_on")


def topic_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword labels numbered by falling frequency, ties alphabetically."""
    return lb.label_dictionary(vj.seed_keywords(spark, data_dir))


def index_keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    kw = vj.seed_keywords(spark, data_dir)
    labels = lb.dictionary_labels(lb.label_dictionary(kw))
    return kw.select("word", "label", lb.encode(F.col("label"), labels).alias("label_index"))


def keyword_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords with their vectors and numbered labels: the classifier's rows."""
    workspace.shared_root(spark)
    emb = vj.embed_keywords(spark, data_dir).checkpoint()  # read for the labels and for the rows
    labels = lb.dictionary_labels(lb.label_dictionary(emb))
    return emb.select("word", "label", "features", lb.encode(F.col("label"), labels).alias("label_index"))


def centroid_coefficients(training_set: DataFrame) -> list[list[float]]:
    """Per label index, the element-wise mean of its keyword vectors.

    One vector mean per label; only the label-by-dimension matrix reaches the
    driver.
    """
    means = training_set.groupBy("label_index").agg(
        Summarizer.mean(array_to_vector("features")).alias("c")
    )
    rows = means.orderBy("label_index").collect()
    return [[float(x) for x in r["c"].toArray()] for r in rows]


def score_with_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score comment vectors with the centroid stand-in model (zero intercepts)."""
    coef = centroid_coefficients(keyword_training_set(spark, data_dir))
    emb = vj.embed_comments(spark, data_dir)
    scored = emb.select(*KEYS, "topic", cl.score_linear(F.col("features"), coef).alias("best"))
    return scored.select(*KEYS, "topic", F.col("best.index").alias("predicted_index"), "best.probability")


def decode_predicted_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid predictions decoded to topic names through the label dictionary."""
    labels = lb.dictionary_labels(topic_label_dictionary(spark, data_dir))
    scored = score_with_centroids(spark, data_dir)
    return scored.select(*KEYS, "topic", lb.decode(F.col("predicted_index"), labels).alias("predicted_topic"))


# Reference SQL (DuckDB).
LABEL_DICTIONARY_SQL = (
    "SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS label_index, "
    f"count(*) AS n FROM ({vj.SEED_KEYWORDS_SQL}) GROUP BY label"
)
INDEXED_KEYWORDS_SQL = (
    f"SELECT k.word, k.label, d.label_index FROM ({vj.SEED_KEYWORDS_SQL}) k "
    f"JOIN ({LABEL_DICTIONARY_SQL}) d USING (label)"
)
_CENTROID_SCORES = (
    f"WITH kw AS ({INDEXED_KEYWORDS_SQL}), "
    "kwf AS (SELECT kw.label_index, coalesce(w.vector::DOUBLE[], list_transform(range(50), lambda i: 0.0)) AS f "
    "FROM kw LEFT JOIN word_vectors w ON w.word = lower(kw.word)), "
    "cent AS (SELECT label_index, list(v ORDER BY i) AS c FROM (SELECT label_index, i, avg(f[i + 1]) AS v "
    "FROM kwf, range(50) r(i) GROUP BY label_index, i) GROUP BY label_index), "
    f"tok AS (SELECT row_number() OVER () AS rid, * FROM ({vj._SCORING_TOKENS})), "
    "ex AS (SELECT rid, unnest(tokens) AS t FROM tok), "
    "sums AS (SELECT ex.rid, r.i, sum(w.vector[r.i + 1]::DOUBLE) AS s FROM ex JOIN word_vectors w ON w.word = ex.t, "
    "range(50) r(i) GROUP BY ex.rid, r.i), "
    "marg AS (SELECT tok.rid, cent.label_index, coalesce(sum(sums.s / len(tok.tokens) * cent.c[sums.i + 1]), 0.0) AS m "
    "FROM tok CROSS JOIN cent LEFT JOIN sums ON sums.rid = tok.rid GROUP BY tok.rid, cent.label_index), "
    "ranked AS (SELECT rid, label_index, m, row_number() OVER (PARTITION BY rid ORDER BY m DESC, label_index) AS r, "
    "max(m) OVER (PARTITION BY rid) AS mx FROM marg), "
    "best AS (SELECT rid, any_value(label_index) FILTER (WHERE r = 1) AS predicted_index, "
    "1.0 / sum(exp(m - mx)) AS probability FROM ranked GROUP BY rid) "
)
CENTROID_SCORES_SQL = (
    f"{_CENTROID_SCORES} SELECT tok.comment_id, tok.retrieved_on, tok.topic, best.predicted_index, best.probability "
    "FROM tok JOIN best USING (rid)"
)
DECODED_CENTROID_TOPICS_SQL = (
    f"{_CENTROID_SCORES}, dict AS ({LABEL_DICTIONARY_SQL}) SELECT tok.comment_id, tok.retrieved_on, tok.topic, "
    "dict.label AS predicted_topic FROM tok JOIN best USING (rid) JOIN dict ON dict.label_index = best.predicted_index"
)
