"""Spreadsheet-compatible CSV exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, substring, when

from subledger.storage.snapshots import Export

ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# RFC 4180 quoting, so that commas, quotes, line breaks and leading or trailing whitespace survive a round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **ISO_TIMESTAMP_OPTIONS,
}

# Spreadsheets evaluate a cell that starts with one of these characters as a formula.
FORMULA_PREFIXES = ("=", "+", "-", "@", "\t", "\r")


def escape_formula(text: Column) -> Column:
    """Prefix formula-like text with an apostrophe to prevent CSV formula injection."""
    return when(
        substring(text, 1, 1).isin(*FORMULA_PREFIXES), concat(lit("'"), text)
    ).otherwise(text)


def csv_export(df: DataFrame) -> Export:
    return Export(df, "csv", CSV_OPTIONS)
