"""Agreement between annotator topics and community topics.

Every job reads the same pairs: one row per judgment with a topic whose comment
is in the dump; ``truth`` is the annotator's topic and ``pred`` the comment's
community mapped to its topic, or ``other``.  The dump is first cut down to the
judged comments with a semi join, so only those rows are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic.operators import corpus as cp
from seedtopic.operators import metrics as mt
from seedtopic.sources import tables


def community_topic(subreddit: str = "subreddit"):
    c = F.col(subreddit)
    return F.when(c.isin(*cp.TOPIC_COMMUNITIES), F.lower(c)).otherwise(F.lit("other"))


def judgment_pairs(judgments: DataFrame, comments: DataFrame) -> DataFrame:
    """(truth, pred) per judgment with a topic whose comment is in the dump."""
    judged = judgments.where(F.col("topic").isNotNull()).select("comment_id", "topic")
    judged_ids = judged.select("comment_id").distinct()
    communities = (
        comments.select("comment_id", "subreddit")
        .join(judged_ids, "comment_id", "left_semi")
        .dropDuplicates(["comment_id"])
    )
    return judged.join(communities, "comment_id").select(
        F.col("topic").alias("truth"), community_topic().alias("pred")
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return judgment_pairs(tables.topic_judgments(spark, data_dir), tables.forum_comments(spark, data_dir))


def judgment_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.confusion(_pairs(spark, data_dir))


def judgment_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.weighted_metrics(mt.confusion(_pairs(spark, data_dir)))


def judgment_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.label_accuracy(mt.confusion(_pairs(spark, data_dir)))


def judgment_indexed_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.indexed_accuracy(mt.confusion(_pairs(spark, data_dir)))


def per_topic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.per_label(mt.confusion(_pairs(spark, data_dir)))


def annotator_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged comments whose annotators gave two or more distinct topics."""
    j = tables.topic_judgments(spark, data_dir).where(F.col("topic").isNotNull())
    per_comment = j.groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("n_judgments"),
        F.sort_array(F.collect_set("topic")).alias("topics"),
    )
    return per_comment.select(
        "comment_id", "n_judgments", F.size("topics").cast("bigint").alias("n_topics"), "topics"
    ).where(F.col("n_topics") >= 2)


def per_annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator: judgments with a topic on dump comments, how many agree
    with the comment's community topic, and that share, to spot annotators
    whose labels drift from the communities."""
    judged = tables.topic_judgments(spark, data_dir).where(F.col("topic").isNotNull())
    comments = tables.forum_comments(spark, data_dir)
    ids = judged.select("comment_id").distinct()
    communities = (
        comments.select("comment_id", "subreddit").join(ids, "comment_id", "left_semi").dropDuplicates(["comment_id"])
    )
    pairs = judged.join(communities, "comment_id").select("annotator", "topic", community_topic().alias("pred"))
    per = pairs.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("n_judgments"),
        F.sum(F.when(F.col("topic") == F.col("pred"), 1).otherwise(0)).cast("bigint").alias("n_agree"),
    )
    return per.withColumn("agreement", F.col("n_agree") / F.col("n_judgments"))


# Reference SQL (DuckDB).
_PAIRS = (
    "WITH pairs AS (SELECT j.topic AS truth, CASE WHEN c.subreddit IN "
    "('Music', 'gaming', 'politics', 'programming', 'science') THEN lower(c.subreddit) ELSE 'other' END AS pred "
    "FROM topic_judgments j JOIN (SELECT comment_id, any_value(subreddit) AS subreddit FROM forum_comments "
    "GROUP BY comment_id) c USING (comment_id) WHERE j.topic IS NOT NULL)"
)
_CLASSES = (
    ", tot AS (SELECT count(*) AS big_n FROM pairs), "
    "t AS (SELECT truth AS c, count(*) AS n FROM pairs GROUP BY 1), "
    "p AS (SELECT pred AS c, count(*) AS m FROM pairs GROUP BY 1), "
    "hit AS (SELECT truth AS c, count(*) AS tp FROM pairs WHERE truth = pred GROUP BY 1)"
)
JUDGMENT_CONFUSION_SQL = f"{_PAIRS} SELECT truth, pred, count(*) AS n FROM pairs GROUP BY truth, pred"
JUDGMENT_WEIGHTED_METRICS_SQL = (
    f"{_PAIRS}{_CLASSES}, cls AS (SELECT t.c, t.n, coalesce(p.m, 0) AS m, coalesce(hit.tp, 0) AS tp "
    "FROM t LEFT JOIN p USING (c) LEFT JOIN hit USING (c)) "
    "SELECT sum(tp) / any_value(big_n) AS accuracy, "
    "CASE WHEN count(*) <= 1 THEN 'nan'::DOUBLE ELSE sum(n / big_n * (m - tp) / (big_n - n)) END "
    "AS weighted_false_positive_rate, "
    "sum(n / big_n * tp / n) AS weighted_true_positive_rate, "
    "sum(n / big_n * 2 * tp / (n + m)) AS weighted_f_measure, "
    "sum(CASE WHEN m > 0 THEN n / big_n * tp / m ELSE 0 END) AS weighted_precision, "
    "sum(n / big_n * tp / n) AS weighted_recall FROM cls, tot"
)
JUDGMENT_LABEL_ACCURACY_SQL = (
    f"{_PAIRS} SELECT count(*) AS n, avg(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END)::DOUBLE "
    "AS label_accuracy FROM pairs"
)
JUDGMENT_INDEXED_ACCURACY_SQL = (
    f"{_PAIRS}, tr AS (SELECT truth, row_number() OVER (ORDER BY count(*) DESC, truth) AS ti FROM pairs "
    "GROUP BY truth), pr AS (SELECT pred, row_number() OVER (ORDER BY count(*) DESC, pred) AS pi FROM pairs "
    "GROUP BY pred) SELECT avg(CASE WHEN ti = pi THEN 1.0 ELSE 0.0 END)::DOUBLE AS indexed_accuracy "
    "FROM pairs JOIN tr USING (truth) JOIN pr USING (pred)"
)
PER_TOPIC_AGREEMENT_SQL = (
    f"{_PAIRS}{_CLASSES}, labels AS (SELECT c FROM t UNION SELECT c FROM p) "
    "SELECT labels.c AS topic, coalesce(t.n, 0) AS n_true, coalesce(p.m, 0) AS n_pred, "
    "coalesce(hit.tp, 0) AS tp, CASE WHEN coalesce(p.m, 0) > 0 THEN coalesce(hit.tp, 0) / p.m END AS precision, "
    "CASE WHEN coalesce(t.n, 0) > 0 THEN coalesce(hit.tp, 0) / t.n END AS recall, "
    "2 * coalesce(hit.tp, 0) / (coalesce(t.n, 0) + coalesce(p.m, 0)) AS f1 "
    "FROM labels LEFT JOIN t USING (c) LEFT JOIN p USING (c) LEFT JOIN hit USING (c)"
)
ANNOTATOR_DISAGREEMENT_SQL = (
    "SELECT comment_id, count(*) AS n_judgments, count(DISTINCT topic) AS n_topics, "
    "list_sort(list_distinct(list(topic))) AS topics FROM topic_judgments WHERE topic IS NOT NULL "
    "GROUP BY comment_id HAVING count(DISTINCT topic) >= 2"
)
PER_ANNOTATOR_AGREEMENT_SQL = (
    "SELECT j.annotator, count(*) AS n_judgments, "
    "count(*) FILTER (WHERE j.topic = CASE WHEN c.subreddit IN "
    "('Music', 'gaming', 'politics', 'programming', 'science') THEN lower(c.subreddit) ELSE 'other' END) AS n_agree, "
    "count(*) FILTER (WHERE j.topic = CASE WHEN c.subreddit IN "
    "('Music', 'gaming', 'politics', 'programming', 'science') THEN lower(c.subreddit) ELSE 'other' END) / count(*) "
    "AS agreement FROM topic_judgments j JOIN (SELECT comment_id, any_value(subreddit) AS subreddit "
    "FROM forum_comments GROUP BY comment_id) c USING (comment_id) WHERE j.topic IS NOT NULL GROUP BY j.annotator"
)
