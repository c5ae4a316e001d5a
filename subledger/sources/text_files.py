"""Read folders of logs, metric scrapes and lists as numbered lines."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    try_url_decode,
)

from subledger.functions.columns import alias_columns
from subledger.operators.joins import lookup
from subledger.operators.ordering import running_sums
from subledger.storage import files
from subledger.storage.scratch import materialize

FILE_KEY = ["file_kind", "file_name"]
SPLIT_KEY = ["path", "offset"]
SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(//[^/]*)?"
# File extensions that Spark recognizes as compressed.
COMPRESSION_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def relative_path(file_path: Column, folder: str) -> Column:
    """Return a file's percent-decoded path relative to an absolute ``folder``, without any compression extension."""
    depth = re.sub(SCHEME_AND_HOST_PATTERN, "", folder).rstrip("/").count("/")
    return _percent_decode(
        regexp_replace(
            file_path,
            rf"{SCHEME_AND_HOST_PATTERN}(/[^/]*){{{depth}}}/|{COMPRESSION_SUFFIX_PATTERN}",
            "",
        )
    )


def _file_key_columns(folder: str, escaped_names: bool) -> dict[str, Column]:
    path = relative_path(col("path"), folder)
    parts = (
        regexp_extract(path, r"(?s)\A(?:([^/]*)/)?(.*)", group) for group in (1, 2)
    )
    if escaped_names:
        parts = (_percent_decode(translate(part, "/+", "")) for part in parts)
    return dict(zip(FILE_KEY, parts))


def read_text_files(
    spark: SparkSession, folder: str, escaped_names: bool = False
) -> DataFrame:
    """Read one row per line from the optionally compressed UTF-8 files at ``<folder>/<file_kind>/<file_name>``.

    ``file_name`` may include subfolders and excludes compression extensions such as ``.gz``. Files directly under
    ``folder`` have an empty ``file_kind``. Spark skips names that start with a dot or an underscore. With
    ``escaped_names``, kinds and names are percent-encoded and any ``/`` or ``+`` in them is stripped as padding,
    so they can have any length and contain any character.

    Lines end at LF, CRLF or CR, and blank and duplicate lines are kept. A byte order mark is dropped, and invalid
    UTF-8 bytes become replacement characters. ``line_in_file`` is the 1-based line number within a file, and
    ``line_no`` is the global line number, ordered by kind and name.

    Input splits are read in parallel and only their line counts are sorted, so a file does not have to go through
    a single task unless its compression codec is not splittable.
    """
    root = files.qualify_path(spark, folder)
    lines_df = materialize(
        spark.read.text(root, recursiveFileLookup=True).select(
            *alias_columns(
                path="_metadata.file_path",
                offset="_metadata.file_block_start",
                position=monotonically_increasing_id(),
                line_text=make_valid_utf8("value"),
            )
        )
    )
    split_counts_df = lines_df.groupBy(SPLIT_KEY).agg(
        *alias_columns(lines=count("*"), first_position=F.min("position"))
    )
    cumulative_df = running_sums(
        split_counts_df.withColumns(_file_key_columns(root, escaped_names)),
        [],
        FILE_KEY + SPLIT_KEY,
        through="lines",
    )
    preceding_lines = col("through") - col("lines")
    line_offsets_df = materialize(
        cumulative_df.select(
            *SPLIT_KEY,
            *FILE_KEY,
            *alias_columns(
                shift=preceding_lines + 1 - col("first_position"),
                before_file=F.min(preceding_lines).over(Window.partitionBy(FILE_KEY)),
            ),
        )
    )
    return lookup(lines_df, line_offsets_df, SPLIT_KEY, spread="position").selectExpr(
        "position + shift AS line_no",
        *FILE_KEY,
        "position + shift - before_file AS line_in_file",
        "line_text",
    )
