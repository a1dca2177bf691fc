"""Cleaning of comment text, character by character."""

import re

from pyspark.sql import functions as F

from seedtopic.functions import text as tx


def test_symbols_are_stripped_by_a_table_of_single_characters(spark):
    """Ranges and classes such as \\s take Java about nine times as long as listed characters."""
    assert re.findall(r"\w-\w|\\[sdwSDW]", tx.KEPT_CHARACTERS) == []
    texts = [f"a{chr(c)}{chr(c)}b" for c in [*range(0x300), 0x2028, 0x3000, 0xFF21, 0x1F600]]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", tx.strip_symbols(F.col("text")).alias("kept")).collect()
    assert [r.kept for r in found] == [re.sub(r"[^a-zA-Z0-9 \t\n\x0b\f\r']", "", r.text) for r in found]
