"""Multiclass metrics derived from one confusion table.

The data is aggregated once into ``(truth, pred, n)`` counts; every metric is
then computed from that table, whose size is bounded by the square of the
number of labels, so no metric re-reads the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion(df: DataFrame, truth: str = "truth", pred: str = "pred") -> DataFrame:
    """Row count per (truth, pred) pair that occurs."""
    return (
        df.groupBy(F.col(truth).alias("truth"), F.col(pred).alias("pred"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _class_totals(conf: DataFrame) -> DataFrame:
    """Per label: rows with that truth (n_true), with that prediction (n_pred), both (tp)."""
    as_truth = conf.select(
        F.col("truth").alias("label"),
        F.col("n").alias("n_true"),
        F.lit(0).cast("bigint").alias("n_pred"),
        F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(0).alias("tp"),
    )
    as_pred = conf.select(
        F.col("pred").alias("label"),
        F.lit(0).cast("bigint").alias("n_true"),
        F.col("n").alias("n_pred"),
        F.lit(0).cast("bigint").alias("tp"),
    )
    return (
        as_truth.unionByName(as_pred)
        .groupBy("label")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_true", "n_pred", "tp")])
    )


def per_label(conf: DataFrame) -> DataFrame:
    """Per-label precision, recall and F1 (null where the denominator is zero)."""
    t = _class_totals(conf)
    return t.select(
        F.col("label").alias("topic"),
        "n_true",
        "n_pred",
        "tp",
        F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).alias("precision"),
        F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true")).alias("recall"),
        (2 * F.col("tp") / (F.col("n_true") + F.col("n_pred"))).alias("f1"),
    )


def weighted_metrics(conf: DataFrame) -> DataFrame:
    """Accuracy and the weighted FPR, TPR, F-measure (beta 1), precision and recall.

    Sums run over true classes with weight ``n / N``; a class never predicted
    adds 0 to precision; FPR is NaN when there is only one true class.
    """
    t = _class_totals(conf).where(F.col("n_true") > 0)
    total = t.agg(
        F.sum("n_true").alias("N"),
        F.sum("tp").alias("TP"),
        F.count(F.lit(1)).alias("K"),
        F.collect_list(F.struct("n_true", "n_pred", "tp")).alias("classes"),
    )
    N = F.col("N").cast("double")

    def wsum(term):
        return F.aggregate(
            F.col("classes"), F.lit(0.0), lambda acc, c: acc + (c["n_true"] / N) * term(c)
        )

    fpr = F.when(F.col("K") <= 1, F.lit(float("nan"))).otherwise(
        wsum(lambda c: (c["n_pred"] - c["tp"]) / (N - c["n_true"]))
    )
    recall = wsum(lambda c: c["tp"] / c["n_true"])
    return total.select(
        (F.col("TP") / N).alias("accuracy"),
        fpr.alias("weighted_false_positive_rate"),
        recall.alias("weighted_true_positive_rate"),
        wsum(lambda c: 2 * c["tp"] / (c["n_true"] + c["n_pred"])).alias("weighted_f_measure"),
        wsum(lambda c: F.when(c["n_pred"] > 0, c["tp"] / c["n_pred"]).otherwise(0.0)).alias(
            "weighted_precision"
        ),
        recall.alias("weighted_recall"),
    )


def frequency_ranks(counts: DataFrame, label: str, n: str) -> DataFrame:
    """Number labels 0, 1, ... by falling count, ties by label (byte order).

    ``counts`` has one row per label, so the single-partition window runs over a
    table as small as the label set.
    """
    w = Window.orderBy(F.col(n).desc(), F.col(label))
    return counts.select(label, n, (F.row_number().over(w) - 1).cast("double").alias("index"))


def label_accuracy(conf: DataFrame) -> DataFrame:
    """Share of rows whose predicted label equals the true label (null if no rows)."""
    return conf.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.sum(F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(0)) / F.sum("n")).alias(
            "label_accuracy"
        ),
    )


def indexed_accuracy(conf: DataFrame) -> DataFrame:
    """Share of rows whose true and predicted labels have the same frequency rank.

    Truth and prediction are each numbered by their own frequency order, so
    equal numbers need not mean equal labels.
    """
    truth_rank = frequency_ranks(
        conf.groupBy("truth").agg(F.sum("n").alias("cnt")), "truth", "cnt"
    ).select("truth", F.col("index").alias("truth_index"))
    pred_rank = frequency_ranks(
        conf.groupBy("pred").agg(F.sum("n").alias("cnt")), "pred", "cnt"
    ).select("pred", F.col("index").alias("pred_index"))
    ranked = conf.join(truth_rank, "truth").join(pred_rank, "pred")
    return ranked.agg(
        (
            F.sum(F.when(F.col("truth_index") == F.col("pred_index"), F.col("n")).otherwise(0))
            / F.sum("n")
        ).alias("indexed_accuracy")
    )


def accuracies(conf: DataFrame) -> DataFrame:
    """Row count, label accuracy and frequency-rank accuracy in one row."""
    truth_rank = frequency_ranks(
        conf.groupBy("truth").agg(F.sum("n").alias("cnt")), "truth", "cnt"
    ).select("truth", F.col("index").alias("truth_index"))
    pred_rank = frequency_ranks(
        conf.groupBy("pred").agg(F.sum("n").alias("cnt")), "pred", "cnt"
    ).select("pred", F.col("index").alias("pred_index"))
    ranked = conf.join(truth_rank, "truth").join(pred_rank, "pred")
    total = F.sum("n")
    return ranked.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("n"),
        (F.sum(F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(0)) / total).alias(
            "label_accuracy"
        ),
        (F.sum(F.when(F.col("truth_index") == F.col("pred_index"), F.col("n")).otherwise(0)) / total).alias(
            "indexed_accuracy"
        ),
    )
