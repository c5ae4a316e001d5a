"""Read the panel feed from saved JSON files: account listing pages and webhook payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, when
from pyspark.sql.types import StructType

from subledger.functions.columns import first_matching_label, alias_columns
from subledger.functions.json_text import unpack_json
from subledger.functions.text import null_if_blank
from subledger.operators.merging import conform_to_schema, empty_table, with_new_ids
from subledger.sources.text_files import read_text_files, relative_path
from subledger.storage import files
from subledger.storage.scratch import materialize

LISTING, WEBHOOKS = "listing", "webhooks"
# Keep accounts as JSON strings so that a type mismatch invalidates only that field, not the whole page.
PAGE_SCHEMA = "response struct<total: string, users: array<string>>, broken string"
WEBHOOK_FIELDS = {"event": "string", "timestamp": "timestamp", "data": "string"}
RECORD_SCHEMA = """
    seq bigint, source string, file_name string, place bigint, event_name string, sent_at timestamp, payload string,
    problem string"""


class IncompleteListing(ValueError):
    """Raised when the saved pages do not cover the panel's full account listing."""


def read_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file, each a response like ``{"response": {"total": 2, "users": [{...}, {...}]}}``.

    The JSON may be single-line or multiline. Returns ``file_name``, ``announced`` (the reported total account count)
    and the page's ``accounts`` as JSON strings. ``accounts`` is null if the file is truncated or is not a listing
    response, and ``broken`` holds the raw text if it is invalid JSON. A missing folder yields an empty DataFrame.
    """
    if not files.exists(spark, folder):
        schema = (
            "file_name string, announced bigint, accounts array<string>, broken string"
        )
        return empty_table(spark, StructType.fromDDL(schema))
    root = files.qualify_path(spark, folder)
    pages_df = spark.read.json(
        root,
        PAGE_SCHEMA,
        multiLine=True,
        recursiveFileLookup=True,
        allowSingleQuotes=False,
        columnNameOfCorruptRecord="broken",
    )
    return materialize(
        pages_df.select(
            *alias_columns(
                file_name=relative_path(col("_metadata.file_path"), root),
                announced=col("response.total").try_cast("bigint"),
                accounts=expr("IF(broken IS NULL, response.users, NULL)"),
                broken=make_valid_utf8("broken"),
            )
        )
    )


def validate_listing_complete(pages_df: DataFrame) -> None:
    """Raise if there are no pages, any page is unreadable, or the record count is below the highest reported total."""
    stats = pages_df.selectExpr(
        "count(*) AS pages",
        "min(IF(accounts IS NULL, file_name, NULL)) AS unreadable",
        "coalesce(sum(array_size(accounts)), 0) AS records",
        "coalesce(max(announced), 0) AS announced",
    ).first()
    if not stats.pages:
        raise IncompleteListing("There is no page of the account list")
    if stats.unreadable is not None:
        raise IncompleteListing(
            f"{stats.unreadable} is not a readable page of the account list"
        )
    if stats.records < stats.announced:
        raise IncompleteListing(
            f"The pages hold {stats.records} of {stats.announced} accounts"
        )


def _extract_listing_records(pages_df: DataFrame) -> DataFrame:
    records_df = pages_df.selectExpr(
        "file_name",
        "IF(accounts IS NULL, 'unreadable', NULL) AS problem",
        "posexplode(coalesce(accounts, array(broken))) AS (position, payload)",
    )
    return records_df.withColumns(
        {
            "source": lit(LISTING),
            "place": col("position") + 1,
            "event_name": when(col("problem").isNull(), LISTING),
        }
    )


def read_webhooks(spark: SparkSession, folder: str) -> DataFrame:
    """One record per line like ``{"event": "user.expired", "timestamp": "...", "data": {...}}``, in ``RECORD_SCHEMA``.

    Blank lines are skipped, and a time that cannot be read is null. A line that is no JSON object, names no event or
    passes itself off as part of the account list has a ``problem``, and its whole text as ``payload``.
    A missing folder has no lines.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    if not files.exists(spark, folder):
        return empty_table(spark, schema)
    lines_df = (
        read_text_files(spark, folder)
        .withColumn("body", null_if_blank("line_text"))
        .filter("body IS NOT NULL")
    )
    error_reason = first_matching_label(
        {
            "unreadable": ~col("is_readable"),
            "no_event": null_if_blank("event").isNull(),
            "reserved_event": col("event") == LISTING,
        }
    )
    parsed_df = unpack_json(
        lines_df, "body", WEBHOOK_FIELDS, readable_as="is_readable"
    ).withColumn("problem", error_reason)
    return conform_to_schema(
        parsed_df.selectExpr(
            "line_no AS seq",
            f"'{WEBHOOKS}' AS source",
            "concat_ws('/', nullif(file_kind, ''), file_name) AS file_name",
            "line_in_file AS place",
            "event AS event_name",
            "timestamp AS sent_at",
            "IF(problem IS NULL, data, line_text) AS payload",
            "problem",
        ),
        schema,
    )


def read_panel_files(
    spark: SparkSession, folder: str, allow_partial: bool = False
) -> DataFrame:
    """Read the records in ``<folder>/webhooks``, followed by those in ``<folder>/listing``, into ``RECORD_SCHEMA``.

    ``seq`` increases by file name and position in the file (``place``), regardless of compression or input splits.
    Duplicates are kept. An incomplete listing raises ``IncompleteListing`` unless ``allow_partial`` is set.
    """
    pages_df = read_listing_pages(spark, f"{folder}/{LISTING}")
    if not allow_partial:
        validate_listing_complete(pages_df)
    webhooks_df = materialize(read_webhooks(spark, f"{folder}/{WEBHOOKS}"))
    listing_df = with_new_ids(
        _extract_listing_records(pages_df),
        webhooks_df.selectExpr("seq AS id"),
        ["file_name", "place"],
    )
    return webhooks_df.unionByName(
        conform_to_schema(listing_df.withColumnRenamed("id", "seq"), webhooks_df.schema)
    )
