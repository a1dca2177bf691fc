"""Text vectors: the average of word vectors with unknown words diluting it.

A text's vector is the sum of the vectors of its tokens that are in the
vocabulary divided by the number of all its tokens (unknown and empty tokens
count in the divisor); a text with no tokens gets the zero vector.

``Word2VecModel.transform`` broadcasts the vocabulary with the model and embeds
every row where it lies, also in streams.  MLlib keeps the vocabulary on the
driver while it trains, so a model's size is bounded by ``min_count``.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def embed(
    df: DataFrame,
    model: Word2VecModel,
    tokens_col: str = "tokens",
    out_col: str = "features",
    as_array: bool = True,
) -> DataFrame:
    """Add the averaged vector of ``tokens_col`` as ``out_col`` (double array or
    ML vector)."""
    tmp = f"_{out_col}_vec"
    safe = f"_{out_col}_tokens"
    model = model.copy().setInputCol(safe).setOutputCol(tmp)
    # MLlib's embedding function is not null-safe, and Spark may evaluate it
    # on rows that an earlier filter would drop, so a null array becomes [].
    staged = df.withColumn(safe, F.coalesce(F.col(tokens_col), F.array().cast("array<string>")))
    out = model.transform(staged).drop(safe)
    if as_array:
        return out.withColumn(out_col, vector_to_array(F.col(tmp))).drop(tmp)
    return out.withColumnRenamed(tmp, out_col)
