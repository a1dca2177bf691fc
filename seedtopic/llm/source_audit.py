"""How much the sources of each language differ in the words they use.

Arrow splits and counts the words of many texts at once; Spark adds the partial
counts up.  The counts of frequent terms are then dealt into shards of whole
terms.  A shard is a table of sources by terms, so it can compare all sources of
a language for its terms, and the shards' results only have to be added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedtopic.llm.words import text_chunks
from seedtopic.workspace import shared_root

#: What lies between terms: all ASCII characters but letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Text bytes counted at once.  Arrow needs about 20 bytes for each.
COUNTED_BYTES = 4 << 20
#: Counts (sources by terms) that a shard holds.
SHARD_CELLS = 1 << 16
#: Added to each count, so that a term that a source lacks still has a share.
SMOOTHING = 5
#: Shares are whole numbers of this part of all occurrences.
UNIT = 1000**3

COUNTS_SCHEMA = "lang string, source string, term string, n long, docs long"
FOUND_SCHEMA = "lang string, source string, part string, item string, value long"


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term per language and source, and the documents that hold it; a row without term for each group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", row_cost=16, size=COUNTED_BYTES):
            terms = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), BETWEEN_TERMS)
            found = pa.table({"doc": pc.list_parent_indices(terms), "term": pc.list_flatten(terms)})
            found = found.filter(pc.not_equal(found["term"], ""))
            words = found["term"].combine_chunks().dictionary_encode()
            lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
            in_docs = pa.table({"doc": found["doc"], "term": words.indices}).group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
            groups = pa.table({"lang": lang.indices, "source": source.indices})
            rows = groups.take(in_docs["doc"]).append_column("term", in_docs["term"]).append_column("n", in_docs["count_all"])
            counts = rows.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
            bare = groups.group_by(["lang", "source"], use_threads=False).aggregate([([], "count_all")])
            for table, term, n, n_docs in (
                (counts, words.dictionary.take(counts["term"]), counts["n_sum"], counts["n_count"]),
                (bare, pa.nulls(len(bare), pa.string()), pa.repeat(0, len(bare)), pa.repeat(0, len(bare))),
            ):
                named = [lang.dictionary.take(table["lang"]), source.dictionary.take(table["source"])]
                columns = dict(zip(("lang", "source", "term", "n", "docs"), [*named, term, n, n_docs]))
                yield from pa.table(columns).combine_chunks().to_batches()

    texts = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = texts.mapInArrow(count, COUNTS_SCHEMA)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * count / total) for 0 <= count <= total < 2**63 / 1000, in exact integers."""
    value, rest = np.zeros_like(count), count
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        value = value * 1000 + digits
    return value + 1


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language, from the columns ``text``, ``lang`` and ``source``.

    A term is a run of letters and of characters beyond ASCII, with A-Z as a-z.  Terms
    in at least ``min_docs`` documents of a language are kept there.  A group is a
    language with a source.  Each kept term has a share in each group and in the whole
    language, smoothed and in billionths.  Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: ``item`` is another source of the language, ``value`` the sum of the
      differences between the shares of both, over all kept terms;
    * part ``term``: ``item`` is a kept term that the group holds, with a larger share than
      in the language; ``value`` is the difference.  Only the first ``top_terms`` of a group.

    Ranks follow falling values, then items in byte order.  Null texts, languages and
    sources count as empty strings.  Repeated rows are separate documents.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    counts = term_counts(docs).checkpoint()
    by_term = counts.where(F.col("term").isNotNull()).groupBy("lang", "term")
    kept = by_term.agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")).where(F.col("docs") >= min_docs)
    kept = kept.select("lang", "term", F.inline("sources")).checkpoint()
    n_terms = kept.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where(F.col("term").isNull()).select("lang", "source").join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left")
    groups = groups.fillna(0, ["total", "n_terms"]).checkpoint()
    cells = groups.agg(F.sum("n_terms")).first()[0] or 0
    shards = cells // SHARD_CELLS + 1

    def compare(counts: pa.Table, groups: pa.Table) -> pa.Table:
        return _compare_sources(counts, groups, top_terms)

    dealt = kept.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    everywhere = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(compare, FOUND_SCHEMA)
    merged = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = merged.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def _compare_sources(counts: pa.Table, groups: pa.Table, top_terms: int) -> pa.Table:
    """The part of all values of one language that some of its terms make up."""
    sources = groups["source"].combine_chunks()
    names = np.array(sources.to_pylist(), dtype=object)
    total = groups["total"].to_numpy() + SMOOTHING * groups["n_terms"].to_numpy()
    terms, term = np.unique(np.array(counts["term"].to_pylist(), dtype=object), return_inverse=True)
    n = np.zeros((len(names), len(terms)), dtype=np.int64)
    n[pc.index_in(counts["source"], value_set=sources).to_numpy(), term] = counts["n"].to_numpy()
    rows = []
    if len(terms):
        shares = share(n + SMOOTHING, total[:, None])
        overall = share(n.sum(axis=0) + SMOOTHING, groups["total"].to_numpy().sum() + SMOOTHING * groups["n_terms"][0].as_py())
    else:
        shares = n
    for k, name in enumerate(names):
        others = np.flatnonzero(np.arange(len(names)) != k)
        rows.append((name, "pair", names[others], np.abs(shares[others] - shares[k]).sum(axis=1)))
        if len(terms):
            more = shares[k] - overall
            typical = np.flatnonzero((n[k] > 0) & (more > 0))
            typical = typical[np.argsort(-more[typical], kind="stable")[:top_terms]]
            rows.append((name, "term", terms[typical], more[typical]))
    sizes = [len(items) for _, _, items, _ in rows]
    columns = {
        "lang": pa.repeat(groups["lang"][0], sum(sizes)),
        "source": pa.array(np.repeat(np.array([r[0] for r in rows], dtype=object), sizes), pa.string()),
        "part": pa.array(np.repeat([r[1] for r in rows], sizes), pa.string()),
        "item": pa.array(np.concatenate([r[2] for r in rows]), pa.string()),
        "value": pa.array(np.concatenate([r[3] for r in rows]), pa.int64()),
    }
    return pa.table(columns)
