"""Apply promo codes that grant subscription days, a trial, a promo group or a discount.

Activations take effect in order, but only two events in a user's history determine which are rejected: the first
trial code, which creates a subscription, and the first positive discount, which blocks later ones. Both are min
aggregations. That leaves at most one use per user and code, few enough rows to compute running totals.
"""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    row_number,
    struct,
    when,
)

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    or_else,
)
from subledger.functions.numbers import clamp_min
from subledger.functions.subscriptions import (
    get_current_subscriptions,
    new_subscriptions,
    updated_subscriptions,
)
from subledger.functions.times import HOUR, plus_days, plus_micros
from subledger.operators.joins import (
    filter_by_keys,
    broadcast_if_small,
    select_flagged_keys,
    lookup,
)
from subledger.operators.merging import union_and_sum, conform_to_schema, update
from subledger.operators.ordering import first_per_key, last_per_key, nulls_last
from subledger.plans.steps import RunOptions, Step
from subledger.pricing.groups import MEMBERSHIP_KEY, primary_groups
from subledger.settings import Settings
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Append, Changes

DEFAULT_TRIAL_DAYS = 3
USE_KEY = ["user_id", "code_id"]
USES_SCHEMA = "activation_id bigint, user_id bigint, code_id bigint"
REJECTION_REASONS = ("unknown", "already_used", "has_discount", "no_subscription")
REPORT_COLUMNS = [
    "activation_id",
    "user_id",
    "outcome",
    "group_added",
    "end_date",
    "is_trial",
    "offer_percent",
    "offer_expires_at",
]


def _load_code_grants(shop: Shop) -> DataFrame:
    """Load what each code grants. ``kind`` is null if there is no grant; unknown tariff and group IDs become null."""

    def null_if_unknown(entity: str) -> Column:
        known_ids = shop.catalog(entity).agg(collect_set(f"{entity}_id")).scalar()
        return when(array_contains(known_ids, col(f"{entity}_id")), col(f"{entity}_id"))

    code_type = col("code_type")
    has_days = col("bonus_days") > 0
    return shop.table("promo_code_terms").select(
        *alias_columns(
            code_id="id",
            known_code=True,
            kind=first_matching_label(
                {
                    "days": (code_type == "subscription_days") & has_days,
                    "trial": code_type == "trial_subscription",
                    "discount": code_type == "discount",
                }
            ),
            days=when(has_days, col("bonus_days")).otherwise(DEFAULT_TRIAL_DAYS),
            tariff_id=null_if_unknown("tariff"),
            promo_group_id=null_if_unknown("promo_group"),
            percent=or_else("discount_percent", 0),
            expires_at=when(
                col("discount_hours") > 0,
                plus_micros(shop.settings.as_of, col("discount_hours") * HOUR),
            ),
        )
    )


def _screened(shop: Shop) -> DataFrame:
    """Return activations with their grant, the user's ``current`` subscription and rejection reason (``refusal``)."""
    activations = shop.table("promo_activations")
    kind = col("kind")
    turn = col("turn")
    with_grants = activations.select(
        *USE_KEY,
        *alias_columns(
            activation_id="id",
            turn=struct(nulls_last("activated_at").alias("at"), "id"),
        ),
    ).join(broadcast_if_small(_load_code_grants(shop)), "code_id", "left")
    first_events = with_grants.groupBy("user_id").agg(
        *alias_columns(
            first_trial=F.min(when(kind == "trial", struct(turn, "tariff_id"))),
            first_offer=F.min(when((kind == "discount") & (col("percent") > 0), turn)),
        )
    )
    unexpired = or_else(
        col("promo_offer_discount_expires_at") > shop.settings.as_of, True
    )
    users = shop.users.select(
        *alias_columns(
            user_id="id",
            known_user=True,
            has_offer=(col("promo_offer_discount_percent") > 0) & unexpired,
        )
    )
    fields = ["id", "status", "end_date", "is_trial", "tariff_id"]
    subscriptions = get_current_subscriptions(
        filter_by_keys(shop.subscriptions, activations, "user_id"), *fields
    )
    user_state = first_events.join(users, "user_id").join(
        subscriptions.select("user_id", struct(*fields).alias("current")),
        "user_id",
        "left",
    )
    rejection_reason = first_matching_label(
        {
            "unknown": expr("known_user IS NULL OR known_code IS NULL"),
            "already_used": col("used_in_earlier_run"),
            "has_discount": (kind == "discount")
            & expr("has_offer OR turn > first_offer"),
            "no_subscription": (kind == "days")
            & expr("current IS NULL AND (turn > first_trial.turn) IS NOT TRUE"),
        }
    )
    prior_uses = select_flagged_keys(
        shop.table_or_empty("promo_code_uses", USES_SCHEMA),
        "used_in_earlier_run",
        *USE_KEY,
    )
    enriched = lookup(
        lookup(with_grants, user_state, "user_id", spread="turn"),
        prior_uses,
        USE_KEY,
        spread="turn",
    )
    return enriched.withColumn("refusal", rejection_reason)


def _compute_effects(uses: DataFrame, settings: Settings) -> DataFrame:
    """Compute the effect of each use, given the user's earlier uses."""
    user_window = Window.partitionBy("user_id").orderBy("turn")
    current_tariff = expr(
        "IF(current IS NULL, first_trial.tariff_id, current.tariff_id)"
    )
    outcome = first_matching_label(
        {
            "discounted": expr("kind = 'discount'"),
            "trial_created": expr("current IS NULL AND turn = first_trial.turn"),
            "extended": expr("kind = 'days'")
            | expr("kind = 'trial'") & (col("tariff_id") == current_tariff),
        },
        otherwise="no_change",
    )
    adds_days = outcome.isin("trial_created", "extended")
    is_discount = outcome == "discounted"
    end_date = plus_days(
        clamp_min("current.end_date", settings.as_of),
        F.sum(when(adds_days, col("days"))).over(user_window),
    )
    is_trial = expr("current IS NULL OR current.is_trial") & (
        count_if(expr("kind = 'days'")).over(user_window) == 0
    )
    is_first_for_group = (
        row_number().over(Window.partitionBy(*MEMBERSHIP_KEY).orderBy("turn")) == 1
    )
    return uses.select(
        *USE_KEY,
        struct(
            *alias_columns(
                turn="turn",
                outcome=outcome,
                group_added=expr("promo_group_id IS NOT NULL AND is_member IS NULL")
                & is_first_for_group,
                end_date=when(adds_days, end_date),
                is_trial=when(adds_days, is_trial),
                offer_percent=when(is_discount, col("percent")),
                offer_expires_at=when(is_discount, col("expires_at")),
            )
        ).alias("use"),
    )


@dataclass(frozen=True)
class PromoEffects(Step):
    """Apply pending activations in chronological order and clear the queue."""

    decisions_table = "promo_effects"

    def decide(self, shop: Shop) -> DataFrame:
        prevalidated = materialize(_screened(shop))
        members = select_flagged_keys(
            shop.table("group_members"), "is_member", *MEMBERSHIP_KEY
        )
        uses = first_per_key(
            prevalidated.filter("refusal IS NULL"), USE_KEY, ["turn"]
        ).join(members, MEMBERSHIP_KEY, "left")
        effect = expr("IF(turn = use.turn, use, NULL)")
        return lookup(
            prevalidated, _compute_effects(uses, shop.settings), USE_KEY, spread="turn"
        ).select(
            "activation_id",
            "user_id",
            coalesce(
                effect["outcome"], expr("IF(turn > use.turn, 'already_used', refusal)")
            ).alias("outcome"),
            is_true(effect["group_added"]).alias("group_added"),
            *(
                effect[name].alias(name)
                for name in (
                    "end_date",
                    "is_trial",
                    "offer_percent",
                    "offer_expires_at",
                )
            ),
            "code_id",
            "kind",
            "turn",
            "promo_group_id",
            "current",
            "first_trial.tariff_id",
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        uses = decisions.filter(~col("outcome").isin(*REJECTION_REASONS)).select(
            "activation_id", *USE_KEY
        )
        all_uses = uses.unionByName(shop.table_or_empty("promo_code_uses", USES_SCHEMA))
        new_memberships = decisions.filter("group_added").selectExpr(
            *MEMBERSHIP_KEY, "'promocode' AS assigned_by"
        )
        return {
            "app_users": _update_users(shop, decisions, new_memberships),
            "subscriptions": _upsert_subscriptions(shop, decisions),
            "group_members": shop.inserted(
                "group_members", new_memberships, MEMBERSHIP_KEY
            ),
            "promo_activations": shop.table("promo_activations").limit(0),
            "promo_code_uses": Append(uses),
            "promo_code_use_counts": union_and_sum(
                all_uses.selectExpr("code_id", "1 AS uses"),
                shop.table("promo_code_terms").selectExpr("id AS code_id"),
                by=["code_id"],
            ),
        }


def _update_users(
    shop: Shop, decisions: DataFrame, new_memberships: DataFrame
) -> DataFrame:
    offers = last_per_key(
        decisions.filter("outcome = 'discounted'"), ["user_id"], ["turn"]
    ).selectExpr(
        "user_id AS id",
        "offer_percent AS promo_offer_discount_percent",
        "offer_expires_at AS promo_offer_discount_expires_at",
    )
    extensions = decisions.filter("outcome = 'extended' AND kind = 'days'")
    paid_flags = select_flagged_keys(
        extensions, "has_had_paid_subscription", col("user_id").alias("id")
    )
    memberships = filter_by_keys(
        shop.table("group_members"), new_memberships, "user_id"
    ).select(MEMBERSHIP_KEY)
    group_updates = primary_groups(
        memberships.union(new_memberships.select(MEMBERSHIP_KEY)),
        shop.catalog("promo_group"),
    )
    return update(
        update(update(shop.users, offers), paid_flags),
        group_updates.withColumnRenamed("user_id", "id"),
    )


def _upsert_subscriptions(shop: Shop, decisions: DataFrame) -> DataFrame:
    latest_decisions = last_per_key(
        decisions.filter("end_date IS NOT NULL"), ["user_id"], ["turn"]
    )
    extensions = latest_decisions.filter("current IS NOT NULL").selectExpr(
        "current.id AS subscription_id",
        "end_date",
        "is_trial",
        "IF(current.status != 'pending', 'active', current.status) AS status",
    )
    tariffs = broadcast_if_small(shop.catalog("tariff"))
    trials = (
        latest_decisions.filter("current IS NULL")
        .join(tariffs, "tariff_id", "left")
        .select(
            "user_id",
            "tariff_id",
            "end_date",
            "is_trial",
            *alias_columns(
                traffic_limit_gb=or_else("traffic_limit_gb", 0),
                device_limit=or_else("device_limit", 1),
                connected_squads=or_else("allowed_squads", array()),
            ),
        )
    )
    inserts = shop.new_rows(
        "subscriptions", new_subscriptions(trials, shop.settings), ["user_id"]
    )
    existing = updated_subscriptions(shop.subscriptions, extensions, shop.settings)
    return existing.unionByName(conform_to_schema(inserts, existing.schema))


def promo_code_effects(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Apply accepted promo codes that grant subscription days, a trial, a promo group or a discount.

    A user can redeem each code once. A discount is rejected while an offer is active, and extra days are rejected
    without a subscription; neither rejection consumes the code. A trial code creates a subscription, or extends
    one on the same tariff.
    """
    return PromoEffects().run(spark, data_dir, **options).select(REPORT_COLUMNS)
