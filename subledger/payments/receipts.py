"""Find missing tax receipts and link issued ones to deposits. Every card payment requires exactly one receipt."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    sequence,
    struct,
)

from subledger.functions.columns import alias_columns
from subledger.functions.ledger import is_deposit
from subledger.functions.numbers import total
from subledger.functions.times import MINUTE, to_epoch_micros, utc_date
from subledger.operators.joins import select_flagged_keys
from subledger.operators.matching import min_within_distance
from subledger.operators.merging import update
from subledger.operators.ordering import first_per_key, last_per_key, with_row_number
from subledger.plans.steps import RunOptions, Step
from subledger.sources.logs import (
    logged_payments,
    parse_logged_receipts,
    parse_tax_receipts,
)
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

# The gateway whose payments are reported to the tax service.
TAXED_GATEWAY = "yookassa"


def _unlinked_deposits(ledger: DataFrame) -> DataFrame:
    is_unlinked = (
        is_deposit()
        & (col("payment_method") == TAXED_GATEWAY)
        & col("receipt_uuid").isNull()
    )
    return ledger.filter(is_unlinked).selectExpr(
        "id AS ledger_id", "amount_kopeks", "created_at"
    )


@dataclass(frozen=True)
class ReceiptLogCheck(Step):
    """Keep the last log line per payment, and flag payments that have no receipt in any log file."""

    decisions_table = "logged_payments"

    def decide(self, shop: Shop) -> DataFrame:
        lines = shop.table("text_lines")
        return (
            last_per_key(logged_payments(lines), ["payment_id"], ["line_no"])
            .join(
                select_flagged_keys(
                    parse_logged_receipts(lines), "issued", "payment_id"
                ),
                "payment_id",
                "left",
            )
            .selectExpr(
                "payment_id",
                "logged_at",
                "amount_kopeks",
                "issued IS NULL AS is_missing",
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return {
            "payments_without_receipt": decisions.filter("is_missing").drop(
                "is_missing"
            )
        }


def receipt_log_reconciliation(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Report daily counts and amounts of logged payments that have no tax receipt."""
    payments = ReceiptLogCheck().run(spark, data_dir, **options)
    return payments.groupBy(utc_date("logged_at").alias("payment_date")).agg(
        *alias_columns(
            payments=count("*"),
            missing=count_if("is_missing"),
            missing_kopeks=total("amount_kopeks", col("is_missing")),
        )
    )


def find_matching_receipts(
    ledger: DataFrame, receipts: DataFrame, kopeks_apart: int, minutes_apart: int
) -> DataFrame:
    """Match each unlinked deposit to the first listed receipt within the amount and time tolerances.

    Receipt columns are null for unmatched deposits. One receipt may match several deposits, since the result
    only determines whether it is safe to issue another.
    """
    candidate_amounts = sequence(
        floor(col("kopeks") - kopeks_apart).cast("bigint"),
        ceil(col("kopeks") + kopeks_apart).cast("bigint"),
    )
    candidate_receipts = (
        receipts.filter("receipt_at IS NOT NULL")
        .withColumn("key", explode(candidate_amounts))
        .filter(F.abs(col("key") - col("kopeks")) <= kopeks_apart)
        .select(
            "key",
            *alias_columns(
                at=to_epoch_micros("receipt_at"),
                value=struct("line_no", "receipt_uuid", "receipt_at"),
            )
        )
    )
    deposits = _unlinked_deposits(ledger).select(
        *alias_columns(
            probe_id="ledger_id", key="amount_kopeks", at=to_epoch_micros("created_at")
        )
    )
    matches = min_within_distance(deposits, candidate_receipts, minutes_apart * MINUTE)
    return matches.selectExpr(
        "probe_id AS ledger_id", "value.receipt_uuid", "value.receipt_at"
    )


def receipt_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    kopeks_apart: int = 1,
    minutes_apart: int = 10
) -> DataFrame:
    """Find the existing receipt for each unlinked deposit to avoid issuing duplicates."""
    shop = Shop.open(spark, data_dir)
    return find_matching_receipts(
        shop.ledger,
        parse_tax_receipts(shop.table("text_lines")),
        kopeks_apart,
        minutes_apart,
    )


@dataclass(frozen=True)
class ReceiptBackfill(Step):
    """For each amount, match the n-th newest unlinked deposit to the n-th unlinked receipt in line order."""

    decisions_table = "receipt_links"

    def decide(self, shop: Shop) -> DataFrame:
        unlinked_receipts = (
            first_per_key(
                parse_tax_receipts(shop.table("text_lines")),
                ["receipt_uuid"],
                ["line_no"],
                ["line_no", "kopeks"],
            )
            .join(shop.ledger.select("receipt_uuid").distinct(), "receipt_uuid", "anti")
            .filter("kopeks = floor(kopeks)")
            .selectExpr("receipt_uuid", "line_no", "bigint(kopeks) AS amount_kopeks")
        )
        newest_first = [desc_nulls_last("created_at"), desc("ledger_id")]
        return (
            with_row_number(
                _unlinked_deposits(shop.ledger), ["amount_kopeks"], newest_first, "turn"
            )
            .join(
                with_row_number(
                    unlinked_receipts, ["amount_kopeks"], ["line_no"], "turn"
                ),
                ["amount_kopeks", "turn"],
                "left",
            )
            .select("ledger_id", "amount_kopeks", "receipt_uuid")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        links = decisions.filter("receipt_uuid IS NOT NULL").selectExpr(
            "ledger_id AS id", "receipt_uuid"
        )
        return {"ledger_entries": update(shop.ledger, links)}


def receipt_backfill(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Link deposits that lack a receipt to issued receipts of the same amount, one to one."""
    return ReceiptBackfill().run(spark, data_dir, **options)
