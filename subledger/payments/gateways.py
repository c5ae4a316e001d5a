"""Build a unified view of payments across gateways and reconcile it against the ledger."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    max_by,
    struct,
)

from subledger.functions.columns import (
    matches_filters,
    is_true,
    labels,
    alias_columns,
    or_else,
    is_within_bounds,
)
from subledger.functions.numbers import percent, total
from subledger.functions.text import contains_any_ignore_case
from subledger.operators.joins import select_flagged_keys, lookup
from subledger.operators.ordering import last_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.settings import DEFAULTS, Settings
from subledger.sources.feeds import PAYMENT_KEY, payment_state, with_purchase_metadata
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

# The statuses in which a gateway may still complete a payment.
OPEN_STATUSES = {
    "yookassa": ("pending", "waiting_for_capture"),
    "cryptobot": ("active",),
    "pal24": ("new", "process"),
    "mulenpay": ("created", "processing", "hold"),
    "platega": ("pending", "inprogress", "in_progress"),
    "cloudpayments": ("pending", "authorized"),
    "freekassa": ("pending", "created", "processing"),
    "kassa_ai": ("pending", "created", "processing"),
    "severpay": ("pending", "processing"),
    "riopay": ("pending",),
}
# For these gateways, a pending payment is open unless its status is listed here.
CLOSED_STATUSES = {"heleket": (), "wata": ("closed",)}

PAYMENT_DETAIL_COLUMNS = ["user_id", "amount_kopeks", "status", "event_at", "is_paid"]
CALLBACK_ORDER = ["event_at", "callback_id"]
EXAMPLE_SEARCHES = ("@vinki", "9002654435761", "b@post.example", "ab1")


def _is_open() -> Column:
    method = col("payment_method")
    status = lower(or_else("status", ""))
    is_open = lit(False)
    for gateway, statuses in OPEN_STATUSES.items():
        is_open |= (method == gateway) & status.isin(*statuses)
    for gateway, statuses in CLOSED_STATUSES.items():
        is_open |= (method == gateway) & ~status.isin(*statuses)
    return is_open


def get_current_payments(
    callbacks: DataFrame, recheck_hours: int, settings: Settings
) -> DataFrame:
    """Return each payment's state from its latest callback. ``needs_check`` flags recent payments still open."""
    latest = max_by(struct(*PAYMENT_DETAIL_COLUMNS), struct(*CALLBACK_ORDER))
    is_recent = col("event_at") >= settings.ago(hours=recheck_hours)
    return (
        callbacks.filter("external_id != ''")
        .groupBy(*PAYMENT_KEY)
        .agg(*alias_columns(latest=latest, callbacks=count_distinct("callback_id")))
        .select(*PAYMENT_KEY, "latest.*", "callbacks")
        .withColumn("state", payment_state())
        .withColumn(
            "needs_check", is_true((col("state") == "pending") & is_recent & _is_open())
        )
        .drop("is_paid")
    )


def unified_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    recheck_hours: int = 24,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Normalize current payment states across gateways, and flag payments to recheck with the gateway."""
    return get_current_payments(
        Shop.open(spark, data_dir).callbacks, recheck_hours, settings
    )


def _latest_callbacks(callbacks: DataFrame, *extra_columns: str) -> DataFrame:
    return last_per_key(
        callbacks.filter("external_id != ''"),
        PAYMENT_KEY,
        CALLBACK_ORDER,
        [*PAYMENT_DETAIL_COLUMNS, *extra_columns],
    )


@dataclass(frozen=True)
class GatewayReconciliation(Step):
    """Flag paid top-ups that have no ledger entry. Guest purchases are not flagged because they bypass wallets."""

    decisions_table = "reconciled_payments"

    def decide(self, shop: Shop) -> DataFrame:
        return (
            with_purchase_metadata(_latest_callbacks(shop.callbacks, "metadata_json"))
            .join(
                select_flagged_keys(shop.ledger, "booked", *PAYMENT_KEY),
                PAYMENT_KEY,
                "left",
            )
            .withColumn("state", payment_state())
            .selectExpr(
                *PAYMENT_KEY,
                "user_id",
                "amount_kopeks",
                "event_at",
                "state",
                "state = 'paid' AND booked IS NULL AND NOT is_guest_purchase AS is_unbooked",
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return {
            "unbooked_payments": decisions.filter("is_unbooked").drop(
                "state", "is_unbooked"
            )
        }


def gateway_reconciliation(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Report each gateway's success rate, and list the paid top-ups missing from the ledger."""
    state = col("state")
    return (
        GatewayReconciliation()
        .run(spark, data_dir, **options)
        .groupBy("payment_method")
        .agg(
            *alias_columns(
                payments=count("*"),
                **{
                    name: count_if(state == name)
                    for name in ("paid", "cancelled", "pending")
                },
                paid_kopeks=total("amount_kopeks", state == "paid"),
                success_percent=percent(count_if(state == "paid"), count("*")),
                unbooked=count_if("is_unbooked"),
                unbooked_kopeks=total("amount_kopeks", col("is_unbooked")),
            )
        )
    )


def _build_search_predicate(text: str) -> Column:
    """Build a predicate based on the search text's format.

    ``@handle`` matches a username substring, other text containing ``@`` matches an email substring, and anything
    else matches an invoice id substring or an exact chat id.
    """
    text = text.strip()
    if text.startswith("@"):
        return contains_any_ignore_case("username", [text.lstrip("@")])
    if "@" in text:
        return contains_any_ignore_case("email", [text])
    return contains_any_ignore_case("external_id", [text]) | (
        col("telegram_id") == lit(text).try_cast("bigint")
    )


@dataclass(frozen=True)
class PaymentFilter:
    """Filter on a payment's latest callback. ``state`` is paid, cancelled or pending; time bounds are inclusive."""

    state: str | None = None
    payment_method: str | None = None
    since: datetime | None = None
    until: datetime | None = None

    def condition(self) -> Column:
        in_period = is_within_bounds("event_at", self.since, self.until)
        return (
            matches_filters(state=self.state, payment_method=self.payment_method)
            & in_period
        )


def search_payments(
    callbacks: DataFrame, users: DataFrame, texts: Sequence[str], only: PaymentFilter
) -> DataFrame:
    """Return one row per search text and matching payment, with the payment's current state."""
    payments = (
        _latest_callbacks(callbacks)
        .withColumn("state", payment_state())
        .filter(only.condition())
    )
    payers = users.selectExpr("id AS user_id", "username", "telegram_id", "email")
    return lookup(payments, payers, "user_id", spread="external_id").select(
        explode(labels({text: _build_search_predicate(text) for text in texts})).alias(
            "search_text"
        ),
        *PAYMENT_KEY,
        "user_id",
        "amount_kopeks",
        "state",
        "event_at",
    )


def payment_search(
    spark: SparkSession,
    data_dir: str,
    *,
    texts: tuple[str, ...] = EXAMPLE_SEARCHES,
    only: PaymentFilter = PaymentFilter(),
) -> DataFrame:
    """Run a batch of payment searches across all gateways by the payer's username, chat id or email, or by invoice."""
    shop = Shop.open(spark, data_dir)
    return search_payments(shop.callbacks, shop.users, texts, only)
