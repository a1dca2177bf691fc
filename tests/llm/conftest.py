import random

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        # names that operators use for their own columns
        *(T.StructField(name, T.StringType()) for name in ("id", "doc", "score", "row", "n", "shard", "ids", "pos")),
    ]
)


def prose(seed: int, words: int) -> str:
    """Made-up prose for tests: words from a small vocabulary, some with accents, in lines of varying length."""
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("Lo", "mi", "TA", "né", "zü", "42") for b in ("ra", "ken", "s", "", "Ömil", "'t")]
    return "".join(draw.choice(vocabulary) + draw.choice([" "] * 12 + [", ", ".\n", "  "]) for _ in range(words))


@pytest.fixture(scope="session")
def table(spark):
    """Make a table of documents from (doc_id, text) pairs, with further columns that hold null."""

    def make(rows, partitions=3):
        return spark.createDataFrame([(i, t) + (None,) * 8 for i, t in rows], SCHEMA).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and very long texts, repeated texts and rows, and a row without an id."""
    rows = [(k, prose(k % 40, 5 + 7 * (k % 40))) for k in range(100)]
    rows += [(200, None), (201, ""), (202, ""), (203, " \n\t "), (204, "!?"), (205, prose(7, 60_000)), (None, prose(3, 26))]
    return rows + [rows[5], rows[5]]
