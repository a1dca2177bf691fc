"""Drop lines that many documents repeat, such as menus, notices and signatures.

Line hashes are range-partitioned and sorted by document and position, so the
first row of a hash belongs to the document that keeps the line.  The result is
one sparse bitmap of dropped lines for each document that loses any; texts are
not shuffled until a caller applies the bitmaps.  Lines that are too frequent for
one partition are found beforehand and decided by partial aggregation instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedtopic.workspace import shared_root

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The sketch misjudges a count by at most 3.5 / 16,384 of all lines, so 2,000 items include every hash with over 1/1,000 of them.
FREQUENT, TRACKED = 2000, 10000


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal: no blanks at the ends, A-Z as a-z."""
    line = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Find the lines that each document loses.

    A line of at least ``min_chars`` characters that is found in at least
    ``min_docs`` documents stays only in the document with the largest id.

    Returns ``id``, ``text_hash`` and ``dropped``, a map from k to the 64 bits of
    the lines 64 k to 64 k + 63; only documents and stretches that lose lines have one.

    * Rows with the same id count as one document; rows without an id together count as one with the smallest id.
    * All lines of the document that keeps a line stay, also if it repeats the line.
    """
    shared_root(docs.sparkSession)
    key = line_key(F.col("line"))
    lines = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(lines_of(F.col(text_col))).alias("pos", "line"))
        .where(F.octet_length("line") >= min_chars)
        .select("id", "text_hash", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
        .checkpoint()
    )
    frequent = F.broadcast(_frequent(lines))
    few_keys = _drop_frequent(lines.join(frequent, "h1", "left_semi"), min_docs)
    others = _drop_ordered(lines.join(frequent, "h1", "left_anti"), min_docs)
    return _bitmaps(few_keys.unionByName(others))


def _frequent(lines: DataFrame) -> DataFrame:
    top = lines.agg(F.expr(f"approx_top_k(h1, {FREQUENT}, {TRACKED})").alias("top"))
    return top.select(F.explode("top.item").alias("h1"))


def _drop_frequent(lines: DataFrame, min_docs: int) -> DataFrame:
    keepers = lines.groupBy("h1", "h2").agg(F.count_distinct(F.struct("id")).alias("n"), F.max("id").alias("keep_id"))
    lost = lines.join(F.broadcast(keepers.where(F.col("n") >= min_docs)), ["h1", "h2"])
    return lost.where(~F.col("id").eqNullSafe(F.col("keep_id"))).select("id", "text_hash", "pos")


def _drop_ordered(lines: DataFrame, min_docs: int) -> DataFrame:
    same = Window.partitionBy("h1", "h2")
    ordered = same.orderBy(F.col("id").desc())  # without the position, so that the rank counts documents, not lines
    return (
        lines.repartitionByRange("h1", "h2")
        .withColumns({"keep_id": F.first("id").over(ordered), "n": F.dense_rank().over(ordered)})
        .withColumn("n", F.max("n").over(same))
        .where((F.col("n") >= min_docs) & ~F.col("id").eqNullSafe(F.col("keep_id")))
        .select("id", "text_hash", "pos")
    )


def _bitmaps(lost: DataFrame) -> DataFrame:
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = lost.groupBy("id", "text_hash", F.expr("pos div 64").cast("int").alias("k")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("k", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Remove from every text the lines that ``dropped_lines`` finds.

    Returns each input row as struct ``doc`` with its new text, ``n_lines``
    (before) and ``n_dropped``.  A text that loses nothing is unchanged, but null becomes empty.
    """
    lost = dropped_lines(docs, id_col, text_col, **options)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("doc_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("doc_hash") == F.col("text_hash"))
    joined = rows.join(lost.hint("shuffle_hash"), same, "left")
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    lines = lines_of(text)
    bits = F.transform(F.sequence(F.lit(0), F.expr("size(lines) div 64").cast("int")), lambda k: F.coalesce(F.element_at("dropped", k), F.lit(0)))
    kept = F.filter("lines", lambda line, at: F.getbit(F.element_at("bits", (F.floor(at / 64) + 1).cast("int")), at % 64) == 0)
    return (
        joined.withColumn("lines", lines)
        .withColumn("bits", F.when(F.col("dropped").isNotNull(), bits))
        .withColumn("kept", F.when(F.col("dropped").isNotNull(), kept).otherwise(F.col("lines")))
        .select(
            F.col("doc").withField(f"`{text_col}`", F.array_join("kept", "\n")).alias("doc"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )
