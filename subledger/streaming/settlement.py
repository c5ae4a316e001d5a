"""End-to-end top-up settlement: deduplication, deposits and referral rewards."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    or_else,
)
from subledger.functions.numbers import percent_of
from subledger.functions.times import HOUR, to_epoch_micros
from subledger.marketing.attribution import get_first_touch_campaigns
from subledger.operators.folds import fold_in_order
from subledger.operators.joins import select_flagged_keys, lookup
from subledger.operators.merging import union_by_name
from subledger.payments.books import append_ledger_entries, update_wallets_streaming
from subledger.referrals.commissions import (
    FIRST_TOPUP,
    LATER_TOPUP,
    get_commission_rates,
)
from subledger.sources.feeds import PAYMENT_KEY, filter_paid_topups
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Change, Changes
from subledger.streaming.callbacks import quarantine_invalid_callbacks
from subledger.streaming.runner import KeyedTable, StreamJob, StreamOptions

# Marks the placeholder earning kept for a referred user until their first top-up.
PENDING_REFERRAL_REASON = "referral_registration_pending"
ALWAYS, FOREVER = -(2**63), 2**63 - 1
CALLBACK_COLUMNS = ["callback_id", "user_id", "amount_kopeks", *PAYMENT_KEY, "event_at"]
OUTCOME_COLUMNS = ["outcome", "referrer_kopeks", "bonus_kopeks"]
SETTLED_TOPUPS = KeyedTable(
    "settled_topups",
    ["callback_id"],
    """
    callback_id bigint, user_id bigint, amount_kopeks bigint, payment_method string, external_id string,
    event_at timestamp, outcome string, referrer_kopeks bigint, bonus_kopeks bigint""",
    found_by=PAYMENT_KEY,
)


def _get_payers(shop: Shop, callbacks: DataFrame) -> DataFrame:
    """Return the callbacks' users. ``percent`` is the referrer's commission rate, or null if no referrer exists."""
    users = materialize(
        shop.matching(
            "app_users", callbacks.selectExpr("user_id AS id"), "id"
        ).selectExpr(
            "id AS user_id",
            "referred_by_id AS referrer_id",
            "has_made_first_topup",
            "true AS is_known",
        )
    )
    referrers = shop.matching("app_users", users.selectExpr("referrer_id AS id"), "id")
    return lookup(
        users,
        get_commission_rates(referrers, shop.settings),
        "referrer_id",
        spread="user_id",
    )


def _with_first_flag(
    df: DataFrame, keys: list[str], condition: Column, flag_col: str
) -> DataFrame:
    """Flag the row with the lowest ``callback_id`` per key among those that satisfy ``condition``."""
    first_callbacks = (
        df.filter(condition)
        .groupBy(keys)
        .agg(F.min("callback_id").alias("callback_id"))
    )
    return df.join(
        select_flagged_keys(first_callbacks, flag_col, "callback_id"),
        "callback_id",
        "left",
    ).fillna(False, flag_col)


def _with_rewards(classified: DataFrame, shop: Shop) -> DataFrame:
    settings = shop.settings
    earns_commission = expr("outcome = 'credited' AND percent IS NOT NULL")
    is_bonus_eligible = (
        earns_commission
        & ~col("has_made_first_topup")
        & (col("amount_kopeks") >= settings.first_topup_minimum_kopeks)
    )

    def bonus_if_earned(kopeks: int) -> Column:
        return col("earns_bonuses").cast("bigint") * kopeks

    commission = when(
        earns_commission, percent_of("amount_kopeks", "percent")
    ).otherwise(0)
    return _with_first_flag(
        classified, ["user_id"], is_bonus_eligible, "earns_bonuses"
    ).withColumns(
        {
            "referrer_kopeks": commission
            + bonus_if_earned(settings.inviter_bonus_kopeks),
            "bonus_kopeks": bonus_if_earned(settings.invitee_bonus_kopeks),
        }
    )


def _build_ledger_entries(
    credits: DataFrame, recorded_payments: DataFrame
) -> DataFrame:
    """Build each credit's deposit and reward entries. A gateway payment id gets a suffix after its first use."""
    flagged_credits = _with_first_flag(credits, PAYMENT_KEY, lit(True), "is_first_use")
    deposits = lookup(
        flagged_credits,
        select_flagged_keys(recorded_payments, "is_taken", *PAYMENT_KEY),
        PAYMENT_KEY,
        spread="callback_id",
    )
    rewards = credits.selectExpr(
        "callback_id",
        "'referral_reward' AS entry_type",
        """stack(2,
        user_id,     bonus_kopeks,    'Referral bonus for the first top-up',
        referrer_id, referrer_kopeks, 'Referral reward for a top-up by user ' || user_id
    ) AS (user_id, amount_kopeks, description)""",
    )
    return union_by_name(
        [
            deposits.selectExpr(
                "callback_id",
                "user_id",
                "amount_kopeks",
                "payment_method",
                "event_at",
                "'deposit' AS entry_type",
                "IF(is_first_use AND is_taken IS NULL, external_id, external_id || '_again_' || callback_id) external_id",
                "'Top-up through ' || payment_method AS description",
                "earns_bonuses OR referrer_id IS NULL AS is_first_topup",
            ),
            rewards.filter("amount_kopeks > 0"),
        ]
    )


def _build_earnings_change(shop: Shop, credits: DataFrame) -> Change:
    """Build the change that inserts referrer earnings and deletes the placeholders resolved by a first top-up."""
    campaigns = get_first_touch_campaigns(
        shop.matching("campaign_registrations", credits, "user_id")
    )
    earnings = lookup(
        credits.filter("referrer_kopeks > 0"),
        campaigns,
        "user_id",
        spread="callback_id",
    ).select(
        *alias_columns(
            callback_id="callback_id",
            user_id="referrer_id",
            referral_id="user_id",
            amount_kopeks="referrer_kopeks",
            reason=when(col("earns_bonuses"), FIRST_TOPUP).otherwise(LATER_TOPUP),
            campaign_id="campaign_id",
            created_at=shop.settings.as_of,
        )
    )
    insert_change = shop.inserted("referral_earnings", earnings, ["callback_id"])
    pending_keys = credits.filter("earns_bonuses").select(
        *alias_columns(
            user_id="referrer_id",
            referral_id="user_id",
            reason=lit(PENDING_REFERRAL_REASON),
        )
    )
    if shop.matching("referral_earnings", pending_keys, pending_keys.columns).isEmpty():
        return insert_change
    return shop.patched(
        "referral_earnings",
        credits.filter("referrer_kopeks > 0 OR earns_bonuses").selectExpr(
            "user_id AS referral_id"
        ),
        lambda df: insert_change.rows.unionByName(
            lookup(df, pending_keys, pending_keys.columns, spread="id", how="anti")
        ),
    )


@dataclass(frozen=True)
class SettlementStream(StreamJob):
    """Settles each batch's callbacks in id order, after those of all earlier batches.

    Both deduplication rules share one mechanism: a recorded payment blocks its deduplication key (``claim``) until
    an expiry time. For most gateways the key is the payment id and never expires. For gateways that reuse ids it
    also includes the user and amount, and does expire. The stream is stateless: each batch looks up its keys in the
    ledger and the settled callbacks, regardless of their age.
    """

    id_reusing_gateways: tuple[str, ...]
    repeat_hours: int
    source_table = "payment_callbacks"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_paid_topups(stream).select(CALLBACK_COLUMNS)

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        batch = materialize(batch.distinct())
        callbacks = batch.filter("external_id != ''")
        already_settled = materialize(SETTLED_TOPUPS.matching(shop, callbacks))
        recorded_payments = materialize(
            self._bookings(
                shop.matching("ledger_entries", callbacks, PAYMENT_KEY), already_settled
            )
        )
        new_callbacks = callbacks.join(already_settled, "callback_id", "anti")
        enriched = materialize(
            lookup(
                new_callbacks,
                _get_payers(shop, callbacks),
                "user_id",
                spread="callback_id",
            )
        )
        settled = materialize(
            _with_rewards(materialize(self._judged(enriched, recorded_payments)), shop)
        )

        credits = settled.filter("outcome = 'credited'")
        entries = materialize(_build_ledger_entries(credits, recorded_payments))
        # Deposits use the gateway's event time so that their deduplication window matches the callback's.
        created_at = when(col("entry_type") == "deposit", col("event_at")).otherwise(
            shop.settings.as_of
        )
        return {
            "ledger_entries": append_ledger_entries(
                shop, entries, ["callback_id", "entry_type", "description"], created_at
            ),
            "referral_earnings": _build_earnings_change(shop, credits),
            **update_wallets_streaming(shop, entries),
            **SETTLED_TOPUPS.upsert(
                shop, settled.select(*CALLBACK_COLUMNS, *OUTCOME_COLUMNS), batch_id
            ),
            **quarantine_invalid_callbacks(shop, batch, settled, batch_id),
        }

    def _reuses_ids(self) -> Column:
        return col("payment_method").isin(list(self.id_reusing_gateways))

    def _cover(self, timestamp_col: str) -> dict[str, Column]:
        """Build the deduplication key (``claim``) and its expiry (``until``). A null timestamp means no expiry."""
        reuses_ids = self._reuses_ids()
        return {
            "claim": struct(
                *PAYMENT_KEY,
                when(reuses_ids, struct("user_id", "amount_kopeks")).alias("details"),
            ),
            "until": or_else(
                when(
                    reuses_ids,
                    to_epoch_micros(timestamp_col) + self.repeat_hours * HOUR,
                ),
                FOREVER,
            ),
        }

    def _bookings(self, ledger: DataFrame, settled: DataFrame) -> DataFrame:
        blocks_duplicates = is_true("is_completed") | ~self._reuses_ids()
        return union_by_name(
            [
                ledger.select(
                    *PAYMENT_KEY,
                    *alias_columns(
                        **self._cover("created_at"), counts=blocks_duplicates
                    ),
                ),
                settled.filter("outcome = 'credited'").select(
                    *PAYMENT_KEY, *alias_columns(**self._cover("event_at"), counts=True)
                ),
            ]
        )

    def _judged(self, callbacks: DataFrame, recorded_payments: DataFrame) -> DataFrame:
        """Add ``outcome``. Only credits extend the deduplication window, so each key's callbacks run sequentially."""

        def is_duplicate(expires_at: Column, event_at: Column) -> Column:
            return or_else(to_epoch_micros(event_at), ALWAYS) <= expires_at

        def update_expiry(expires_at: Column, callback: Column) -> Column:
            return when(
                is_duplicate(expires_at, callback["event_at"]), expires_at
            ).otherwise(callback["until"])

        rejection_reason = first_matching_label(
            {
                "unknown_user": col("is_known").isNull(),
                "bad_amount": ~is_true(col("amount_kopeks") > 0),
            }
        )
        expiries = (
            recorded_payments.filter("counts")
            .groupBy("claim")
            .agg(F.max("until").alias("covered_until"))
        )
        valid_callbacks = callbacks.filter(rejection_reason.isNull()).withColumns(
            self._cover("event_at")
        )
        with_expiry = lookup(valid_callbacks, expiries, "claim", spread="callback_id")
        with_running_expiry = fold_in_order(
            with_expiry, ["claim"], ["callback_id"], col("covered_until"), update_expiry
        )
        outcome = when(
            is_duplicate(col("before"), col("event_at")), "repeat"
        ).otherwise("credited")
        return union_by_name(
            [
                with_running_expiry.select(
                    *callbacks.columns, outcome.alias("outcome")
                ),
                callbacks.filter(rejection_reason.isNotNull()).withColumn(
                    "outcome", rejection_reason
                ),
            ]
        )


def topup_settlement_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    id_reusing_gateways: tuple[str, ...] = ("tribute",),
    repeat_hours: int = 24,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Settle each paid callback: credit it unless it is a duplicate, and pay the commission and first-top-up bonuses.

    A callback is a duplicate if its gateway payment id is already recorded. For ``id_reusing_gateways`` the recorded
    payment must also be completed, have the same user and amount, and be at most ``repeat_hours`` older; a missing
    timestamp always counts as within the window. Each credit pays a commission to the referrer, if one exists. A
    user's first credit that reaches the minimum also pays a fixed bonus to both user and referrer. Callbacks without
    a payment id, a known user or a positive amount are quarantined.
    """
    updated_shop = SettlementStream(tuple(id_reusing_gateways), repeat_hours).drain(
        spark, data_dir, **options
    )
    return SETTLED_TOPUPS.read(updated_shop).select(
        "callback_id", "user_id", "amount_kopeks", *OUTCOME_COLUMNS
    )
