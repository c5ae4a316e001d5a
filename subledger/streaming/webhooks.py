"""Streaming job that applies out-of-order panel webhooks to subscription state.

An account can have many events and many subscriptions, so the job avoids a many-to-many join between them. The
effect of the events on a subscription depends only on its state code (status plus daily billing flag) and on when
its original end date passes. A forward pass over an account's events computes the transitions of every state code
assuming that date has not passed, and a backward pass computes them assuming it has. Each subscription then looks
up the single event at which it switches from the forward result to the backward result.
"""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_first,
    bitwise_not,
    bround,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    get,
    greatest,
    lit,
    max_by,
    nullif,
    shiftright,
    struct,
    transform,
    when,
)

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    or_else,
)
from subledger.functions.numbers import GIB, floor_div
from subledger.functions.subscriptions import with_daily_flags
from subledger.functions.times import SECOND, elapsed_micros, to_epoch_micros
from subledger.operators.folds import fold_in_order, last_change
from subledger.operators.joins import filter_by_keys, select_flagged_keys, lookup
from subledger.operators.merging import union_by_name
from subledger.operators.ordering import running_min
from subledger.settings import Settings
from subledger.sources.feeds import parse_panel_records
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize, materialize_counting
from subledger.storage.snapshots import Append, Changes
from subledger.streaming.directories import SecondaryIndex
from subledger.streaming.runner import KeyedLog, KeyedTable, StreamJob, StreamOptions

STATE_EVENTS = (
    "user.expired",
    "user.disabled",
    "user.limited",
    "user.enabled",
    "user.traffic_reset",
    "user.modified",
)
STATE_FIELDS = ["status", "end_date", "traffic_limit_gb", "traffic_used_gb"]
# Statuses that affect webhook handling. "other" covers all the rest, which are preserved until a webhook sets a status.
STATUSES = ["other", "active", "trial", "limited", "disabled", "expired"]
STATE_CODES = list(range(2 * len(STATUSES)))

SUBSCRIPTION_STATES = KeyedTable(
    "subscription_states",
    ["subscription_id"],
    """
    subscription_id bigint, status string, end_date timestamp, traffic_limit_gb int, traffic_used_gb double,
    event_count bigint, panel_uuid string, billed_daily boolean, last_event_at timestamp""",
)
WEBHOOK_LOG = KeyedLog("webhook_log", ["panel_uuid"])


def _select_subscriptions(shop: Shop) -> DataFrame:
    columns = ["panel_uuid", *STATE_FIELDS, "tariff_id", "is_daily_paused"]
    return shop.subscriptions.selectExpr("id AS subscription_id", *columns)


ACCOUNT_SUBSCRIPTIONS = SecondaryIndex(
    "account_subscriptions", "panel_uuid", ["subscriptions"], _select_subscriptions
)


def _encode_state(status: Column, billed_daily: Column) -> Column:
    status_index = greatest(array_position(lit(STATUSES), status) - 1, lit(0))
    return (2 * status_index + billed_daily.cast("int")).cast("int")


def _decode_status(state_code: Column) -> Column:
    return get(lit(STATUSES), shiftright(state_code, 1))


def _next_state_code(
    state_code: Column, event: Column, *, unexpired: Column, follows_closely: Column
) -> Column:
    """Return the state code after applying one webhook.

    Daily billing, not the panel, controls when a daily subscription stops. The panel also echoes changes with a
    transient ``user.disabled``, so that event is ignored for an active subscription if it closely follows another.
    """
    event_name = event["event_name"]
    status = _decode_status(state_code)
    can_stop = state_code % 2 == 0
    is_echo = is_true((status == "active") & follows_closely)
    is_reactivated = event_name.isin(
        "user.enabled", "user.traffic_reset"
    ) & status.isin("disabled", "limited")
    new_status = first_matching_label(
        {
            "expired": (event_name == "user.expired") & can_stop,
            "disabled": (event_name == "user.disabled") & can_stop & ~is_echo
            | (event["new_status"] == "DISABLED"),
            "limited": (event_name == "user.limited") & status.isin("active", "trial"),
            "active": (is_reactivated | (event["new_status"] == "ACTIVE")) & unexpired,
        },
        otherwise=status,
    )
    return _encode_state(new_status, ~can_stop)


def _with_state_transitions(events: DataFrame, echo_window_micros: int) -> DataFrame:
    """Add two arrays that map each initial state code to a resulting state code.

    ``so_far`` is the result up to this event, assuming the subscription's original end date has not passed.
    ``if_ended`` is the result after all events, assuming that date passes at this event.
    """

    def apply_event(
        code: Column, state: Column, event: Column, assume_unexpired: bool
    ) -> Column:
        unexpired = or_else(
            coalesce(event["new_end"], state["end"]) > event["sent_at"],
            assume_unexpired,
        )
        follows_closely = (
            elapsed_micros(state["last_event_at"], event["sent_at"])
            < echo_window_micros
        )
        return _next_state_code(
            code, event, unexpired=unexpired, follows_closely=follows_closely
        )

    def step_forward(state: Column, event: Column) -> Column:
        return struct(
            *alias_columns(
                lanes=transform(
                    state["lanes"], lambda code: apply_event(code, state, event, True)
                ),
                end=coalesce(event["new_end"], state["end"]),
                last_event_at=event["sent_at"],
            )
        )

    def carry_state(
        initial: Column, state_in: Column, state_out: Column, preceding: WindowSpec
    ) -> Column:
        fields = ("lanes", "end", "last_event_at")
        return struct(
            *(
                last_change(
                    initial[name], state_in[name], state_out[name], preceding
                ).alias(name)
                for name in fields
            )
        )

    def step_backward(acc: Column, event: Column) -> Column:
        return transform(
            lit(STATE_CODES),
            lambda code: get(acc, apply_event(code, event["state"], event, False)),
        )

    initial = struct(
        *alias_columns(
            lanes=lit(STATE_CODES),
            end=lit(None).cast("timestamp"),
            last_event_at="resumes_after",
        )
    )
    forward_pass = fold_in_order(
        events, ["panel_uuid"], ["sent_at", "seq"], initial, step_forward, carry_state
    ).select(
        *events.columns,
        *alias_columns(
            state="before",
            so_far="after.lanes",
            countdown=array(-to_epoch_micros("sent_at"), bitwise_not("seq")),
        ),
    )
    return fold_in_order(
        forward_pass, ["panel_uuid"], ["countdown"], lit(STATE_CODES), step_backward
    ).select(
        *events.columns,
        "so_far",
        transform("state.lanes", lambda code: get("after", code)).alias("if_ended"),
    )


def replay_events(
    events: DataFrame, states: DataFrame, settings: Settings
) -> DataFrame:
    """Apply each account's events in event-time order and return the states that received at least one event.

    An event's ``resumes_after`` is the timestamp of the account's last event already applied to ``states``.
    """
    transitions = materialize(
        _with_state_transitions(events, settings.webhook_guard_seconds * SECOND)
    )
    event_order = struct("sent_at", "seq")
    latest_non_null = (
        max_by(name, when(col(name).isNotNull(), event_order)).alias(name)
        for name in ("so_far", "new_end", "new_limit_gb", "new_used_gb", "sent_at")
    )
    accounts = transitions.groupBy("panel_uuid").agg(
        count("*").alias("new_events"), *latest_non_null
    )
    expiry_points = transitions.select(
        "panel_uuid",
        *alias_columns(
            end_date="sent_at", ended_at=struct("sent_at", "seq", "if_ended")
        ),
    )
    timeline = union_by_name([expiry_points, states])
    latest_first = [desc_nulls_last("end_date"), asc_nulls_first("subscription_id")]
    states_with_expiry = running_min(
        timeline, ["panel_uuid"], latest_first, "ended_at"
    ).filter("subscription_id IS NOT NULL")
    state_code = get(
        coalesce("ended_at.if_ended", "so_far"),
        _encode_state(col("status"), col("billed_daily")),
    )
    return lookup(
        states_with_expiry,
        accounts,
        "panel_uuid",
        spread="subscription_id",
        how="inner",
    ).select(
        "subscription_id",
        *alias_columns(
            status=coalesce(
                nullif(_decode_status(state_code), lit(STATUSES[0])), "status"
            ),
            end_date=coalesce("new_end", "end_date"),
            traffic_limit_gb=coalesce("new_limit_gb", "traffic_limit_gb"),
            traffic_used_gb=coalesce("new_used_gb", "traffic_used_gb"),
            event_count=expr("event_count + new_events"),
        ),
        "panel_uuid",
        "billed_daily",
        col("sent_at").alias("last_event_at"),
    )


@dataclass(frozen=True)
class WebhookStream(StreamJob):
    """Applies events incrementally to the stored state. A late event triggers a full replay of its account."""

    source_table = "panel_feed"
    own_tables = (ACCOUNT_SUBSCRIPTIONS.name,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_name = col("event_name")
        is_modified = event_name == "user.modified"
        used_gb = bround(col("used_bytes") / GIB, 2)
        return parse_panel_records(
            stream.filter(event_name.isin(*STATE_EVENTS))
        ).select(
            "panel_uuid",
            "seq",
            "sent_at",
            event_name,
            *alias_columns(
                new_status=when(is_modified, col("status")),
                new_end=when(is_modified, col("expire_at")),
                new_limit_gb=when(
                    is_modified, floor_div("limit_bytes", GIB).try_cast("int")
                ),
                new_used_gb=when(is_modified, used_gb).when(
                    event_name == "user.traffic_reset", 0.0
                ),
            ),
        )

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        batch = materialize(batch)
        subscriptions = with_daily_flags(
            ACCOUNT_SUBSCRIPTIONS.matching(shop, batch), shop.catalog("tariff")
        )
        initial_states = materialize(
            subscriptions.selectExpr(
                "subscription_id",
                *STATE_FIELDS,
                "0L AS event_count",
                "panel_uuid",
                "billed_daily",
            )
        )
        rejection_reason = first_matching_label(
            {
                "unreadable": expr("panel_uuid IS NULL OR sent_at IS NULL"),
                "unknown_account": col("known").isNull(),
            }
        )
        flagged_events = lookup(
            batch,
            select_flagged_keys(initial_states, "known", "panel_uuid"),
            "panel_uuid",
            spread="seq",
        )
        classified_events = flagged_events.withColumn("problem", rejection_reason).drop(
            "known"
        )
        valid_events = classified_events.filter("problem IS NULL").drop("problem")
        return {
            **ACCOUNT_SUBSCRIPTIONS.filed(shop),
            **SUBSCRIPTION_STATES.upsert(
                shop, _update_states(shop, valid_events, initial_states), batch_id
            ),
            **WEBHOOK_LOG.append(shop, valid_events, batch_id),
            "rejected_webhooks": Append(
                classified_events.filter("problem IS NOT NULL").select(
                    "seq", "panel_uuid", "problem"
                )
            ),
        }


def _update_states(
    shop: Shop, events: DataFrame, initial_states: DataFrame
) -> DataFrame:
    """Return the updated states. The log is read only for accounts with a late event or a new subscription."""
    if not shop.has(WEBHOOK_LOG.name):
        return replay_events(
            events.withColumn("resumes_after", lit(None).cast("timestamp")),
            initial_states,
            shop.settings,
        )
    stored_states = SUBSCRIPTION_STATES.matching(shop, initial_states)
    stored_states = materialize(
        stored_states.join(initial_states, ["subscription_id", "panel_uuid"], "semi")
    )
    replay_indicators = union_by_name(
        [
            events.select("panel_uuid", "sent_at"),
            initial_states.selectExpr("panel_uuid", "1 AS without_state"),
            stored_states.selectExpr(
                "panel_uuid", "-1 AS without_state", "last_event_at"
            ),
        ]
    )
    accounts, full_replay_count = materialize_counting(
        replay_indicators.groupBy("panel_uuid")
        .agg(
            *alias_columns(
                resumes_after=F.max("last_event_at"),
                restarts=expr(
                    "min(sent_at) <= max(last_event_at) OR sum(without_state) > 0"
                ),
            )
        )
        .filter("resumes_after IS NOT NULL"),
        "restarts",
    )
    incremental_accounts = accounts.filter("NOT restarts").drop("restarts")
    resumed_states = filter_by_keys(
        stored_states, incremental_accounts, "panel_uuid"
    ).drop("last_event_at")
    logged_events = (
        [WEBHOOK_LOG.matching(shop, accounts.filter("restarts"))]
        if full_replay_count
        else []
    )
    return replay_events(
        union_by_name(
            [
                lookup(events, incremental_accounts, "panel_uuid", spread="seq"),
                *logged_events,
            ]
        ),
        union_by_name(
            [
                resumed_states,
                initial_states.join(resumed_states, "subscription_id", "anti"),
            ]
        ),
        shop.settings,
    )


def panel_webhook_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Update each subscription's state from the panel's out-of-order webhooks."""
    states = SUBSCRIPTION_STATES.read(WebhookStream().drain(spark, data_dir, **options))
    return states.select("subscription_id", *STATE_FIELDS, "event_count")
