"""Label dictionaries: numbering labels by frequency and decoding numbers.

Labels are numbered 0.0, 1.0, ... by falling row count, ties by label in byte
order, as ``StringIndexer`` with ``frequencyDesc`` does.  A dictionary has one
row per class, so applying it uses a constant array in the plan; a label or
number outside the dictionary raises an error rather than getting a new value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedtopic.operators.metrics import frequency_ranks


def label_dictionary(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label, label_index, n)`` for every distinct label of ``df``."""
    counts = df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    ranked = frequency_ranks(counts, "label", "n")
    return ranked.select("label", F.col("index").alias("label_index"), "n")


def dictionary_labels(dictionary: DataFrame) -> list[str]:
    """Labels in index order (one row per class reaches the driver)."""
    rows = dictionary.orderBy("label_index").select("label").collect()
    return [r["label"] for r in rows]


def encode(label: Column, labels: list[str]) -> Column:
    """The label's index as a double; a label outside ``labels`` is an error."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), label)
    return F.when(pos > 0, (pos - 1).cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("label not in the dictionary: "), F.coalesce(label, F.lit("null"))))
    )


def decode(index: Column, labels: list[str]) -> Column:
    """The label of an index; an index outside the dictionary is an error."""
    i = index.cast("int")
    ok = (index == i.cast("double")) & (i >= 0) & (i < len(labels))
    return F.when(ok, F.element_at(F.array(*[F.lit(x) for x in labels]), i + 1)).otherwise(
        F.raise_error(F.concat(F.lit("index not in the dictionary: "), F.coalesce(index.cast("string"), F.lit("null"))))
    )
