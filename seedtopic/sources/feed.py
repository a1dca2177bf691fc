"""Parser for raw comment-feed lines (one JSON object per line).

Each line is parsed once into a Spark VARIANT, as the first element of an array
whose second element is the line's own digest.  A line that closes the array
early, or that holds more than one value, doesn't leave the digest in second
place, so it is recognised as no JSON object.  Fields are then
read by name with an explicit type check, so a number where a string is expected
(or the reverse) gives null instead of a silent conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic.functions.text import BLANKS
from seedtopic.operators.corpus import computed_once

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")

#: Seconds from 1970 to the first and last second of the years 1 to 9999.
EPOCH_RANGE = (-62135596800, 253402300799)

REASONS = ("empty", "not_json", "missing_id", "bad_created_utc")

STRING_FIELDS = {
    "comment_id": "id",
    "link_id": "link_id",
    "parent_id": "parent_id",
    "subreddit": "subreddit",
    "author": "author",
    "body": "body",
}


def trimmed_line(line: Column) -> Column:
    """The line with trailing whitespace removed."""
    return F.rtrim(line, F.lit(BLANKS))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let this session's JSON parser take objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(line: Column) -> Column:
    """VARIANT of the line if it is exactly one JSON object, else null."""
    digest = F.sha2(line, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), trimmed_line(line), F.lit(',"'), digest, F.lit('"]')))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    one = (F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == digest)
    is_object = F.schema_of_variant(first).startswith("OBJECT")
    return F.when(one & is_object, first)


def field_type(obj: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def string_field(obj: Column, name: str) -> Column:
    return F.when(field_type(obj, name) == "STRING", F.try_variant_get(obj, f"$.{name}", "string"))


def is_integer(kind: Column) -> Column:
    """Whether a variant's type is an integer; those beyond bigint are decimals without a fraction."""
    return kind.isin(*INTEGER_TYPES) | kind.rlike(r"^DECIMAL\((19|[23]\d),\s*0\)$")


def to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null outside the years 1 to 9999, such as for microseconds."""
    return F.timestamp_seconds(F.when(seconds.between(*EPOCH_RANGE), seconds))


def integer_field(obj: Column, name: str) -> Column:
    return F.when(is_integer(field_type(obj, name)), F.try_variant_get(obj, f"$.{name}", "bigint"))


def epoch_field(obj: Column, name: str, allow_digit_string: bool = False) -> Column:
    """Epoch seconds (a JSON integer, optionally a string of digits) as a timestamp."""
    seconds = integer_field(obj, name)
    if allow_digit_string:
        text = string_field(obj, name)
        seconds = F.coalesce(seconds, F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint")))
    return to_timestamp(seconds)


def numeric_epoch_field(obj: Column, name: str) -> Column:
    """Any JSON number as epoch seconds; other types give null."""
    t = field_type(obj, name)
    is_number = F.greatest(*[t.startswith(p) for p in NUMBER_PREFIXES])
    return to_timestamp(F.when(is_number, F.try_variant_get(obj, f"$.{name}", "double")))


def created_utc_ok(obj: Column) -> Column:
    t = field_type(obj, "created_utc")
    digits = (t == "STRING") & F.try_variant_get(obj, "$.created_utc", "string").rlike("^[0-9]+$")
    return F.coalesce(is_integer(t) | digits, F.lit(False))


def rejection_reason(line: Column, obj: Column) -> Column:
    """First reason that applies, or null for an accepted line."""
    comment_id = string_field(obj, "id")
    return (
        F.when(line.isNull() | line.rlike(r"^\s*\z"), F.lit("empty"))
        .when(obj.isNull(), F.lit("not_json"))
        .when(comment_id.isNull() | (comment_id == ""), F.lit("missing_id"))
        .when(~created_utc_ok(obj), F.lit("bad_created_utc"))
    )


def parse_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_obj`` (the parsed object or null) and ``reason`` (null if accepted).

    The result is fenced so that filters on ``reason`` do not parse lines again.
    """
    accept_repeated_keys(feed.sparkSession)
    parsed = feed.withColumn("_obj", parse_object(F.col(line_col)))
    return computed_once(parsed.withColumn("reason", rejection_reason(F.col(line_col), F.col("_obj"))))


def typed_fields(obj: Column) -> list[Column]:
    """The typed comment columns read from a parsed object."""
    cols = [string_field(obj, src).alias(dst) for dst, src in STRING_FIELDS.items()]
    cols += [
        epoch_field(obj, "created_utc", allow_digit_string=True).alias("created_utc"),
        epoch_field(obj, "retrieved_on").alias("retrieved_on"),
        integer_field(obj, "score").alias("score"),
        numeric_epoch_field(obj, "edited").alias("edited_utc"),
    ]
    return cols


def read_comment_lines(spark: SparkSession, path: str) -> DataFrame:
    """Comments stored as JSON lines, in a file or a folder, with the columns that training and scoring need.

    Every line gives a row; one that isn't a single JSON object has only nulls.
    A value of another type than its field's is null.
    """
    accept_repeated_keys(spark)
    parsed = computed_once(spark.read.text(path).select(parse_object(F.col("value")).alias("_obj")))
    obj = F.col("_obj")
    fields = [string_field(obj, source).alias(name) for name, source in (("comment_id", "id"), ("subreddit", "subreddit"), ("body", "body"))]
    return parsed.select(*fields, epoch_field(obj, "retrieved_on").alias("retrieved_on"))
