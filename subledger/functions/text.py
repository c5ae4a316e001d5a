"""String cleaning and matching functions."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, when

from subledger.functions.columns import ColumnOrLiteral, as_column

_WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def strip_whitespace(text: ColumnOrLiteral) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(as_column(text), lit(_WHITESPACE))


def null_if_empty(text: ColumnOrLiteral) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def null_if_blank(text: ColumnOrLiteral) -> Column:
    """Replace empty or whitespace-only strings with null, leaving other values untrimmed."""
    return when(strip_whitespace(text) != "", as_column(text))


def contains_any_ignore_case(
    text: ColumnOrLiteral, substrings: Iterable[str]
) -> Column:
    """Check whether the text contains any of the substrings, ignoring case."""
    pattern = "|".join(map(re.escape, substrings))
    return as_column(text).rlike(f"(?iu){pattern}") if pattern else lit(False)


def starts_with_any(text: ColumnOrLiteral, prefixes: Iterable[str]) -> Column:
    text = as_column(text)
    return reduce(or_, (text.startswith(prefix) for prefix in prefixes), lit(False))


def is_full_match(text: ColumnOrLiteral, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Anchoring with ``$`` would allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")
