"""Topic classifier: training on keyword vectors and scoring text vectors.

The classifier is MLlib's multinomial logistic regression; it is stored
together with its label dictionary (a ``StringIndexerModel``) as one
``PipelineModel``.  Scoring is ``transform``: the coefficients travel with the
plan and every row is scored where it lies, without a shuffle.

Linear models held as constants, such as the centroids of keyword vectors or
many candidate classifiers, are scored with the same rules: margin = dot product,
probability = softmax, best class = largest margin with ties going to the smallest
index.  One matrix product over an Arrow batch gives all margins.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedtopic.operators.labels import decode

log = logging.getLogger(__name__)

# Standard classifier settings: elastic net with strength 0.3
# and L1 share 0.8 on standardized features, at most 500 iterations.
MAX_ITER = 500
REG_PARAM = 0.3
ELASTIC_NET = 0.8
TOLERANCE = 1e-6


class AllZeroCoefficientsWarning(UserWarning):
    """The penalty removed every coefficient; only intercepts decide."""


def train_classifier(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    standardize: bool = True,
    tol: float = TOLERANCE,
    weight_col: str | None = None,
) -> PipelineModel:
    """Fit the label dictionary and a multinomial logistic regression.

    ``features_col`` may hold an ML vector or a double array.  ``weight_col``: how
    much each row counts, in relation to the others.  Warns when every
    coefficient is zero, which a strong penalty causes without any error.
    """
    if dict(train.dtypes)[features_col].startswith("array"):
        train = train.withColumn(features_col, array_to_vector(features_col))
    indexer = StringIndexer(
        inputCol=label_col, outputCol="label_index", stringOrderType="frequencyDesc", handleInvalid="error"
    ).fit(train)
    indexed = indexer.transform(train)
    lr = LogisticRegression(
        featuresCol=features_col,
        labelCol="label_index",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        standardization=standardize,
        tol=tol,
        family="multinomial",
    )
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    lr = lr.fit(indexed)
    if not lr.coefficientMatrix.toArray().any():
        msg = "every classifier coefficient is zero; predictions come from the intercepts alone"
        warnings.warn(msg, AllZeroCoefficientsWarning, stacklevel=2)
        log.warning(msg)
    return PipelineModel(stages=[indexer, lr])


def parts(model: PipelineModel) -> tuple[StringIndexerModel, LogisticRegressionModel]:
    indexer, lr = model.stages
    return indexer, lr


def training_metrics(model: PipelineModel, spark) -> DataFrame:
    """The six weighted metrics of the fit, measured on its training rows."""
    _, lr = parts(model)
    s = lr.summary
    row = (
        float(s.accuracy),
        float(s.weightedFalsePositiveRate),
        float(s.weightedTruePositiveRate),
        float(s.weightedFMeasure()),
        float(s.weightedPrecision),
        float(s.weightedRecall),
    )
    schema = (
        "accuracy double, weighted_false_positive_rate double, weighted_true_positive_rate double, "
        "weighted_f_measure double, weighted_precision double, weighted_recall double"
    )
    return spark.createDataFrame([row], schema)


def coefficient_rows(model: PipelineModel, spark) -> DataFrame:
    """One row per class: label, index, intercept, coefficients and nonzero count."""
    indexer, lr = parts(model)
    coef = lr.coefficientMatrix.toArray()
    icpt = lr.interceptVector.toArray()
    rows = [
        (label, float(i), float(icpt[i]), [float(x) for x in coef[i]], int((coef[i] != 0).sum()))
        for i, label in enumerate(indexer.labels)
    ]
    schema = "label string, label_index double, intercept double, coefficients array<double>, n_nonzero int"
    return spark.createDataFrame(rows, schema)


def predict(model: PipelineModel, df: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``prediction`` (index), ``predicted_label`` and ``probability`` (of the
    predicted class) to rows holding a text vector."""
    indexer, lr = parts(model)
    if dict(df.dtypes)[features_col].startswith("array"):
        df = df.withColumn(features_col, array_to_vector(features_col))
    lr = lr.copy().setFeaturesCol(features_col).setPredictionCol("_pred").setProbabilityCol(
        "_prob"
    ).setRawPredictionCol("_raw")
    scored = lr.transform(df)
    labels = list(indexer.labels)
    return (
        scored.withColumn("prediction", F.col("_pred"))
        .withColumn("predicted_label", decode(F.col("_pred"), labels))
        .withColumn("probability", F.element_at(vector_to_array("_prob"), F.col("_pred").cast("int") + 1))
        .drop("_pred", "_prob", "_raw")
    )


def margins(features: pa.Array, coefficients: np.ndarray, intercepts: np.ndarray | float) -> np.ndarray:
    """The margin of each class for each row of double arrays, by one matrix product."""
    width = coefficients.shape[1]
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) @ coefficients.T + intercepts


def score_linear(features: Column, coefficients: Sequence[Sequence[float]], intercepts: Sequence[float] | None = None) -> Column:
    """Best class and its softmax probability, ``struct<index double, probability double>``, for a
    linear model held as constants; ties in margin go to the smallest index."""
    matrix = np.array(coefficients, dtype=float)
    offsets = np.zeros(len(matrix)) if intercepts is None else np.array(intercepts, dtype=float)

    @F.arrow_udf("struct<index: double, probability: double>")
    def score(vectors: pa.Array) -> pa.Array:
        found = margins(vectors, matrix, offsets)
        share = 1 / np.exp(found - found.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(found.argmax(axis=1).astype(float)), pa.array(share)], ["index", "probability"])

    return score(features)


def best_classes(features: Column, models: Sequence[LogisticRegressionModel]) -> Column:
    """The class that each of several models gives an ML vector, ``array<int>``, by one matrix product for all of them."""
    matrix = np.concatenate([m.coefficientMatrix.toArray() for m in models])
    offsets = np.concatenate([m.interceptVector.toArray() for m in models])
    n = len(models)

    @F.arrow_udf("array<int>")
    def classify(vectors: pa.Array) -> pa.Array:
        best = margins(vectors, matrix, offsets).reshape(len(vectors), n, -1).argmax(axis=2).astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * n, best.ravel())

    return classify(vector_to_array(features))
