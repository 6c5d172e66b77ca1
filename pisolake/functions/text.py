"""Column expressions for whitespace normalization, case conversion and integer parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    trim,
    upper,
)

# The code points with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z"
# A single ASCII space needs no replacement, and skipping it avoids a regex match per word.
_IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s++|(?<! ))"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def has_only_single_spaces(text: Column) -> Column:
    """Check cheaply that all whitespace is single spaces. Conservative, but most texts pass."""
    return ~text.contains("  ") & text.rlike(r"\A(?>[ -~\xa1-\u167f]*)\z")


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove every occurrence of the given literal substrings."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def sentence_case(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(F.substring(text, 1, 1)), lower(substr(text, lit(2))))


def extract_integer(text: Column, pattern: str) -> Column:
    """Extract the first capture group as a bigint, or null on no match or overflow."""
    return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast("bigint")


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits, ignoring surrounding whitespace; null if invalid."""
    return extract_integer(text, _INTEGER_PATTERN)
