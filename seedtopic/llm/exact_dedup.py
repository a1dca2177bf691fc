"""Exact de-duplication that stays even when one text makes up much of the corpus.

Each text is reduced to its SHA-256 digest.  A Misra-Gries summary of every
partition finds the digests that could be frequent; their exact counts and
winners are few enough to be broadcast, so the many copies of a frequent text
are decided where they lie.  All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedtopic.workspace import shared_root

#: A digest with more than this share of all rows is always treated as frequent.
FREQUENT_SHARE = 1 / 1000
#: Counters of a summary.  At most 1 / (FREQUENT_SHARE - 1 / (COUNTERS + 1)) = 1,334 digests can qualify.
COUNTERS = 4000


def cut_to(counts: Counter, size: int) -> Counter:
    """Reduce a Misra-Gries summary to ``size`` counters by lowering all of them alike."""
    if len(counts) <= size:
        return counts
    least = sorted(counts.values(), reverse=True)[size]
    return Counter({k: v - least for k, v in counts.items() if v > least})


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Digests that can have more than ``FREQUENT_SHARE`` of all rows, and no more than 1,334.

    A summary undercounts by at most rows / (COUNTERS + 1), also when the
    summaries of all partitions are added up, so no frequent digest is missed.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts = cut_to(counts, COUNTERS)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())}
        )

    least = digests.count() * (FREQUENT_SHARE - 1 / (COUNTERS + 1))
    summed = digests.select("digest").mapInArrow(summarise, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return summed.where(F.col("n") >= least).select("digest")


def _winners(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(
        F.max("id").alias("keep_id"),
        F.coalesce(F.max_by("row", "id"), F.max("row")).alias("keep_row"),
        F.count("*").alias("group_size"),
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row whether it stays when equal texts are reduced to one.

    Returns ``id_col``, ``keep_id`` (of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``, one row for each input row.

    * Texts are compared whole and unchanged; a null text counts as empty.
    * Of equal texts the row with the largest id stays.  A null id is smaller
      than any other.  If a row repeats with its id, exactly one of the repeats stays.
    * Other columns are ignored, whatever their names.  An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    digests = docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    frequent = frequent_digests(digests)
    winners = _winners(digests.join(F.broadcast(frequent), "digest", "left_semi")).checkpoint()
    few = digests.join(F.broadcast(winners), "digest")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti")
    rest = rest.join(_winners(rest), "digest")
    return few.unionByName(rest).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
