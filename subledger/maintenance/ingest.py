"""Ingest the shop's text files and the panel's JSON files for downstream parsing jobs."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from subledger.plans.steps import RunOptions, Step
from subledger.sources.panel_files import read_panel_files
from subledger.sources.schemas import table_schema
from subledger.sources.shop import Shop
from subledger.sources.text_files import FILE_KEY, read_text_files
from subledger.storage.snapshots import Changes


@dataclass(frozen=True)
class LineIngest(Step):
    """Loads a directory of text files as the shop's ``text_lines`` table and counts the lines per file."""

    files_dir: str
    escaped_names: bool = False
    decisions_table = "ingested_lines"

    def decide(self, shop: Shop) -> DataFrame:
        return read_text_files(shop.spark, self.files_dir, self.escaped_names)

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return {
            "text_lines": decisions,
            "lines_per_file": decisions.groupBy(FILE_KEY).agg(
                count("*").alias("lines")
            ),
        }


def log_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    escaped_names: bool = False,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Load log, receipt, metric and list files, plain or compressed, as numbered lines for the parsers.

    ``files_dir`` (default ``<data_dir>/files``) has one subdirectory per file type: bot, payments, receipts,
    metrics, blocklist and domains. Use the output directory as the data directory of the parsing jobs.
    """
    return LineIngest(files_dir or f"{data_dir}/files", escaped_names).run(
        spark, data_dir, **options
    )


@dataclass(frozen=True)
class PanelIngest(Step):
    """Loads a directory's valid records as the shop's ``panel_feed`` table and quarantines the rest."""

    files_dir: str
    allow_partial: bool = False
    decisions_table = "ingested_panel_records"

    def decide(self, shop: Shop) -> DataFrame:
        records = read_panel_files(shop.spark, self.files_dir, self.allow_partial)
        listed_at = when(col("source") == "listing", lit(shop.settings.as_of))
        return records.withColumn("sent_at", coalesce("sent_at", listed_at))

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return {
            "panel_feed": decisions.filter("problem IS NULL").select(
                table_schema("panel_feed").names
            ),
            "quarantined_panel_records": decisions.filter("problem IS NOT NULL"),
        }


def panel_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    allow_partial: bool = False,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Load the panel's saved account pages and webhook payloads, plain or compressed JSON, as the panel feed.

    ``files_dir`` (default ``<data_dir>/panel``) has one file per page of the account listing under ``listing``, and
    files with one webhook payload per line under ``webhooks``. The listing is treated as a snapshot at ``as_of``. The
    result contains every record with its source file, its position and, if it was quarantined, the ``problem``.

    Downstream jobs disable the subscriptions of unlisted accounts, so a listing with a missing or unreadable page is
    rejected and nothing is published unless ``allow_partial`` is set.
    """
    return PanelIngest(files_dir or f"{data_dir}/panel", allow_partial).run(
        spark, data_dir, **options
    )
