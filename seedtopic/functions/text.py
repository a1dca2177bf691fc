"""Column expressions for cleaning and tokenizing comment text.

All functions build native Spark SQL expressions (regular expressions, ``split``
and higher-order array functions), so they run inside whole-stage code
generation with no Python in the data path.  Regular expressions use Java
syntax, where ``\\s`` is exactly ``[ \\t\\n\\x0B\\f\\r]``.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop-word list (pyspark.ml.feature.StopWordsRemover,
# loadDefaultStopWords("english")), in its own order: 181 words.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)

# Cleaning patterns: runs of line breaks, lower-case http(s) URLs, and the
# characters kept by the symbol filter.  These are listed one by one, because
# Java looks up single characters in a table and tests ranges and \s one after
# the other for every character, which takes about nine times as long.
NEWLINE_RUN = r"[\r\n]+"
URL = r"https?://\S+"
KEPT_CHARACTERS = string.ascii_letters + string.digits + r" \t\n\x0B\f\r'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: What counts as whitespace: the characters of Java's \\s.
BLANKS = " \t\n\x0b\f\r"


def collapse_newlines(c: Column | str) -> Column:
    """Replace each run of ``\\r``/``\\n`` characters with one space."""
    return F.regexp_replace(_col(c), NEWLINE_RUN, " ")


def strip_urls(c: Column | str) -> Column:
    """Delete ``http://`` or ``https://`` (lower case) and the following non-blanks."""
    return F.regexp_replace(_col(c), URL, "")


def strip_symbols(c: Column | str, kept: str = KEPT_CHARACTERS) -> Column:
    """Delete every character outside the kept class (ASCII letters, digits,
    whitespace and the apostrophe by default), leaving no separator."""
    return F.regexp_replace(_col(c), f"[^{kept}]", "")


def clean_text(c: Column | str, kept: str = KEPT_CHARACTERS) -> Column:
    """Newlines, then URLs, then symbols; nothing is trimmed or merged."""
    return strip_symbols(strip_urls(collapse_newlines(c)), kept)


def tokenize(c: Column | str, drop_empty: bool = False) -> Column:
    """Lower-case and split at every whitespace character.

    Same result as ``pyspark.ml.feature.Tokenizer`` but as a native expression:
    leading or doubled whitespace gives empty tokens, trailing whitespace gives
    none, ``''`` gives ``['']`` and whitespace alone gives ``[]``.  Null stays
    null.  ``drop_empty`` removes the empty tokens.  The text is referenced by
    several branches, so pass a column rather than a costly expression.
    """
    text = _col(c)
    stripped = F.rtrim(text, F.lit(BLANKS))
    tokens = (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.lower(stripped), r"\s"))
    )
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens


def remove_stop_words(tokens: Column | str, words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words ignoring case; order, repeats and empty tokens are kept."""
    lowered = sorted({w.lower() for w in words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or only whitespace."""
    return _col(c).rlike(r"^\s*\z")


# The same cleaning and tokenizing rules in DuckDB SQL, used by the reference SQL
# that tests compare the jobs with.  Whitespace is spelled out as Java's \s.
SQL_WHITESPACE = r"[ \t\n\x0B\f\r]"


def sql_clean(expr: str) -> str:
    """DuckDB expression for ``clean_text``."""
    newlines = rf"regexp_replace({expr}, '[\r\n]+', ' ', 'g')"
    urls = rf"regexp_replace({newlines}, 'https?://[^ \t\n\x0B\f\r]+', '', 'g')"
    return rf"regexp_replace({urls}, '[^a-zA-Z0-9 \t\n\x0B\f\r'']', '', 'g')"


def sql_tokenize(expr: str) -> str:
    """DuckDB expression for ``tokenize``."""
    return (
        f"(CASE WHEN {expr} = '' THEN [''] "
        f"WHEN regexp_full_match({expr}, '{SQL_WHITESPACE}*') THEN []::VARCHAR[] "
        f"ELSE string_split_regex(lower(regexp_replace({expr}, '{SQL_WHITESPACE}+$', '')), '{SQL_WHITESPACE}') END)"
    )


SQL_STOP_WORDS = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def sql_remove_stop_words(expr: str) -> str:
    """DuckDB expression for ``remove_stop_words``."""
    return f"list_filter({expr}, lambda t: NOT list_contains({SQL_STOP_WORDS}, lower(t)))"
