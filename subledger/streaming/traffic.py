"""Alerts for accounts with excessive traffic, either between two polls or over a day."""

from dataclasses import dataclass
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    lower,
    min_by,
    struct,
    timestamp_micros,
)

from subledger.functions.columns import first_matching_label, alias_columns
from subledger.functions.numbers import GIB
from subledger.functions.times import DAY, MINUTE, to_epoch_micros, plus_micros
from subledger.operators.cooldowns import with_cooldown
from subledger.operators.joins import broadcast_if_small, select_flagged_keys, lookup
from subledger.operators.merging import union_by_name
from subledger.sources.feeds import get_usage_reports
from subledger.sources.shop import Shop
from subledger.storage.layouts import Layout
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Append, Changes
from subledger.streaming.directories import SecondaryIndex
from subledger.streaming.retention import retention_table_names, apply_retention
from subledger.streaming.runner import (
    KeyedTable,
    StreamJob,
    StreamOptions,
    read_history_window,
)
from subledger.streaming.usage import (
    ACCOUNT_DAY_KEY,
    aggregate_node_totals,
    merge_node_totals,
    filter_new_reports,
)

VIOLATION_KEY = ["panel_uuid", "check_kind", "ts"]
# A violation retracted by a late reading is kept with a null outcome, so it is not resent if it is reinstated.
VIOLATIONS = KeyedTable(
    "traffic_violations",
    VIOLATION_KEY,
    """
    panel_uuid string, check_kind string, ts timestamp, byte_count bigint, node_uuid string, outcome string,
    was_sent boolean""",
    found_by=["panel_uuid"],
)
DAILY_VIOLATIONS = KeyedTable(
    "daily_violations",
    ACCOUNT_DAY_KEY,
    "panel_uuid string, usage_date date, total_bytes bigint, node_count bigint, last_node_uuid string",
)
USAGE_TABLES = ("usage_log", "usage_totals")


def _build_account_holders(shop: Shop) -> DataFrame:
    """Map each lowercased ``account`` to the users who hold it, directly or through a subscription."""
    direct_holders = shop.users.selectExpr(
        "panel_uuid", "id AS user_id", "partner_status = 'approved' AS is_partner"
    )
    holders = union_by_name(
        [direct_holders, shop.subscriptions.select("panel_uuid", "user_id")]
    ).filter("panel_uuid IS NOT NULL")
    return holders.withColumn("account", lower("panel_uuid"))


ACCOUNT_HOLDERS = SecondaryIndex(
    "account_holders", "account", ["app_users", "subscriptions"], _build_account_holders
)


def _compute_counter_deltas(
    shop: Shop, readings: DataFrame, poll_micros: int
) -> DataFrame:
    """Compute counter deltas over exactly one poll interval, for intervals that start or end at a batch reading."""
    history = read_history_window(
        shop, "counter_log", readings, "panel_uuid", "ts", poll_micros
    )
    all_readings = union_by_name([readings.withColumn("is_new", lit(True)), history])
    endpoints = all_readings.withColumn(
        "next_ts", plus_micros("ts", poll_micros)
    ).selectExpr(
        "panel_uuid",
        "is_new",
        "stack(2, ts, byte_count, node_uuid, NULL, next_ts, NULL, NULL, byte_count) AS (ts, reading, node, previous)",
    )
    intervals = endpoints.groupBy("panel_uuid", "ts").agg(
        *alias_columns(
            is_new=bool_or("is_new"),
            byte_count=F.max("reading") - F.max("previous"),
            node_uuid=F.max(struct("reading", "node"))["node"],
        )
    )
    return intervals.filter("is_new").drop("is_new")


def _detect_daily_violations(
    shop: Shop, reports: DataFrame, threshold_gb: float
) -> tuple[DataFrame, Changes]:
    """Return the affected account-days that reach the threshold, and the changes that store the batch's reports.

    Totals are stored per account, day and node, so the report log is read only for deduplication.
    """
    new_totals = materialize(
        aggregate_node_totals(filter_new_reports(shop, "usage_log", reports))
    )
    totals = (
        [new_totals, shop.matching("usage_totals", new_totals, ACCOUNT_DAY_KEY)]
        if shop.has("usage_totals")
        else [new_totals]
    )
    daily_totals = (
        merge_node_totals(totals)
        .groupBy(ACCOUNT_DAY_KEY)
        .agg(
            *alias_columns(
                total_bytes=F.sum("total_bytes"),
                node_count=count("node_uuid"),
                last_node_uuid=expr(
                    "max_by(node_uuid, struct(node_uuid IS NOT NULL, last_report_at, node_uuid))"
                ),
            )
        )
    )
    return daily_totals.filter(col("total_bytes") >= round(threshold_gb * GIB)), {
        "usage_log": Append(reports, layout=Layout.by_day("ts")),
        "usage_totals": Append(new_totals, layout=Layout.by_day("usage_date")),
    }


@dataclass(frozen=True)
class DailyTrafficStream(StreamJob):
    """Maintains one row per account and day whose traffic reaches the threshold."""

    threshold_gb: float
    keep_days: int | None = None
    source_table = "traffic_samples"
    own_tables = (*USAGE_TABLES, *retention_table_names("usage_log"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_usage_reports(stream).filter("panel_uuid IS NOT NULL")

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        process_batch = partial(self._count, shop, batch_id=batch_id)
        return apply_retention(
            shop,
            batch,
            process_batch,
            log="usage_log",
            instant="ts",
            keep_days=self.keep_days,
        )

    def _count(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        violations, log_changes = _detect_daily_violations(
            shop, batch, self.threshold_gb
        )
        return {**log_changes, **DAILY_VIOLATIONS.upsert(shop, violations, batch_id)}


def daily_traffic_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_gb: float = 50,
    keep_days: int | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Flag accounts that transfer ``threshold_gb`` or more in a UTC day.

    If ``keep_days`` is set, older reports expire, and any arriving past retention go to ``usage_log_overdue``.
    """
    return DAILY_VIOLATIONS.read(
        DailyTrafficStream(threshold_gb, keep_days).drain(spark, data_dir, **options)
    )


@dataclass(frozen=True)
class AlertStream(StreamJob):
    """Determines which spikes, and daily violations if ``daily_gb`` is set, trigger an alert.

    A late reading can add or retract a violation, which shifts the account's later alerts. Each batch therefore
    re-evaluates every affected account from its earliest change onward, and leaves all other rows unchanged.
    ``traffic_alerts`` is an outbox: a violation is appended once, when it first qualifies for an alert.
    """

    spike_gb: float
    poll_minutes: int
    cooldown_minutes: int
    daily_gb: float | None = None
    exempt_accounts: tuple[str, ...] | None = ()
    allowed_nodes: tuple[str, ...] = ()
    denied_nodes: tuple[str, ...] | None = ()
    keep_days: int | None = None
    source_table = "traffic_samples"
    own_tables = (*USAGE_TABLES, ACCOUNT_HOLDERS.name)

    def prepare(self, stream: DataFrame) -> DataFrame:
        metrics = ["counter"] if self.daily_gb is None else ["counter", "usage"]
        return stream.filter(col("metric").isin(metrics)).dropna(
            subset=["panel_uuid", "ts", "byte_count"]
        )

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        process_batch = partial(self._judge, shop, batch_id=batch_id)
        poll_micros = self.poll_minutes * MINUTE
        return apply_retention(
            shop,
            batch,
            process_batch,
            log="counter_log",
            instant="ts",
            keep_days=self.keep_days,
            reach=poll_micros,
        )

    def _judge(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        readings = batch.filter("metric = 'counter'").drop("metric")
        reports = get_usage_reports(batch)
        log_changes = {"counter_log": Append(readings, layout=Layout.by_day("ts"))}
        check_results = _compute_counter_deltas(
            shop, readings, self.poll_minutes * MINUTE
        ).withColumns(
            {
                "check_kind": lit("spike"),
                "holds": col("byte_count") >= round(self.spike_gb * GIB),
            }
        )
        if self.daily_gb is not None:
            daily_violations, usage_changes = _detect_daily_violations(
                shop, reports, self.daily_gb
            )
            log_changes |= usage_changes
            check_results = check_results.unionByName(
                daily_violations.selectExpr(
                    "panel_uuid",
                    "'daily' AS check_kind",
                    f"timestamp_micros((unix_date(usage_date) + 1) * {DAY}) AS ts",
                    "total_bytes AS byte_count",
                    "last_node_uuid AS node_uuid",
                    "true AS holds",
                )
            )

        affected_violations = materialize(self._reopened(shop, check_results))
        holders = ACCOUNT_HOLDERS.matching(
            shop, affected_violations.select(lower("panel_uuid").alias("account"))
        )
        with_suppression = self._screened(shop, affected_violations, holders)
        is_candidate = expr("holds IS TRUE AND excuse IS NULL")
        candidates = with_suppression.filter(is_candidate).withColumn(
            "is_daily", col("check_kind") == "daily"
        )
        evaluated = union_by_name(
            [
                with_cooldown(
                    candidates,
                    "panel_uuid",
                    ["ts", "is_daily"],
                    self.cooldown_minutes * MINUTE,
                ),
                with_suppression.filter(~is_candidate),
            ]
        )
        violations = evaluated.selectExpr(
            *VIOLATION_KEY,
            "byte_count",
            "node_uuid",
            "IF(holds, coalesce(excuse, IF(alerted, 'alerted', 'cooldown')), NULL) AS outcome",
            "(was_sent OR alerted) IS TRUE AS was_sent",
        )
        unsent_alerts = evaluated.filter("alerted AND was_sent IS NOT TRUE").select(
            *VIOLATION_KEY, "byte_count", "node_uuid"
        )
        return {
            **log_changes,
            **ACCOUNT_HOLDERS.filed(shop),
            **VIOLATIONS.upsert(shop, violations, batch_id),
            "traffic_alerts": Append(_enrich_alerts(unsent_alerts, shop, holders)),
        }

    def _reopened(self, shop: Shop, check_results: DataFrame) -> DataFrame:
        """Return each account's violations from its earliest change onward, plus any alert still in cooldown then."""
        if not shop.has(VIOLATIONS.name):
            return check_results.filter("holds").withColumn("was_sent", lit(False))
        check_results = materialize(check_results)
        cooldown_micros = self.cooldown_minutes * MINUTE
        lookback_start = timestamp_micros(
            lit(
                check_results.agg(
                    F.min(to_epoch_micros("ts")) - cooldown_micros
                ).first()[0]
            ).cast("bigint")
        )
        stored = VIOLATIONS.matching(shop, check_results).filter(
            col("ts") >= lookback_start
        )
        old = stored.selectExpr(
            *VIOLATION_KEY,
            "outcome",
            "was_sent",
            "struct(byte_count, node_uuid, outcome IS NOT NULL AS holds) AS old",
        )
        new = check_results.selectExpr(
            *VIOLATION_KEY, "struct(byte_count, node_uuid, holds) AS new"
        )
        joined = materialize(
            new.join(old, VIOLATION_KEY, "full").filter("new.holds OR old.holds")
        )
        first_changes = (
            joined.filter("new != old OR old IS NULL")
            .groupBy("panel_uuid")
            .agg(F.min("ts").alias("since"))
        )
        is_in_cooldown = (col("outcome") == "alerted") & (
            plus_micros("ts", cooldown_micros) >= col("since")
        )
        return (
            lookup(joined, first_changes, "panel_uuid", spread="ts", how="inner")
            .filter((col("ts") >= col("since")) | is_in_cooldown)
            .select(*VIOLATION_KEY, "was_sent", inline(array(coalesce("new", "old"))))
        )

    def _screened(
        self, shop: Shop, violations: DataFrame, holders: DataFrame
    ) -> DataFrame:
        """Add the suppression reason (``excuse``), if any, from the exempt accounts and node allow and deny lists."""
        account = lower("panel_uuid")
        node = col("node_uuid")
        flagged = violations.withColumn("account", account)
        if self.exempt_accounts is None:
            partners = select_flagged_keys(
                holders.filter("is_partner"), "exempt", "account"
            )
            flagged = lookup(flagged, partners, "account", spread="ts")
        else:
            flagged = flagged.withColumn(
                "exempt", account.isin([uuid.lower() for uuid in self.exempt_accounts])
            )
        if self.allowed_nodes:
            is_node_ignored = ~node.isin(*self.allowed_nodes)
        elif self.denied_nodes is None:
            inactive_nodes = (
                shop.catalog("node")
                .filter("is_active IS NOT TRUE")
                .agg(collect_set("uuid"))
                .scalar()
            )
            is_node_ignored = array_contains(inactive_nodes, node)
        else:
            is_node_ignored = node.isin(list(self.denied_nodes))
        suppression_reason = first_matching_label(
            {"exempt": col("exempt"), "node_ignored": is_node_ignored}
        )
        return flagged.select(*violations.columns, suppression_reason.alias("excuse"))


def _enrich_alerts(alerts: DataFrame, shop: Shop, holders: DataFrame) -> DataFrame:
    """Add ``node_name`` and the lowest ``user_id`` that holds the account, directly or through a subscription."""
    owners = holders.groupBy("panel_uuid").agg(F.min("user_id").alias("user_id"))
    nodes = (
        shop.catalog("node")
        .groupBy(col("uuid").alias("node_uuid"))
        .agg(min_by("title", "node_id").alias("node_name"))
    )
    enriched = lookup(alerts, owners, "panel_uuid", spread="ts").join(
        broadcast_if_small(nodes), "node_uuid", "left"
    )
    return enriched.select(*alerts.columns, "user_id", "node_name")


def traffic_spike_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_gb: float = 5,
    poll_minutes: int = 10,
    cooldown_minutes: int = 60,
    keep_days: int | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Detect traffic spikes between counter polls, and alert on them with a cooldown.

    If ``keep_days`` is set, older readings expire, and any arriving past retention go to ``counter_log_overdue``.
    """
    job = AlertStream(threshold_gb, poll_minutes, cooldown_minutes, keep_days=keep_days)
    spikes = VIOLATIONS.read(job.drain(spark, data_dir, **options)).filter(
        "outcome IS NOT NULL"
    )
    return spikes.selectExpr(
        "panel_uuid",
        "ts",
        "byte_count AS delta_bytes",
        "outcome = 'alerted' AS alerted",
    )


def traffic_alert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    spike_gb: float = 5,
    daily_gb: float = 50,
    poll_minutes: int = 10,
    cooldown_minutes: int = 60,
    exempt_accounts: tuple[str, ...] | None = None,
    allowed_nodes: tuple[str, ...] = (),
    denied_nodes: tuple[str, ...] | None = None,
    keep_days: int | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Determine which spikes and daily violations are sent to administrators, with a shared cooldown.

    A daily violation is timestamped at the midnight that ends its day. By default, approved partners' accounts are
    exempt and the catalog's inactive nodes are denied. A non-empty ``allowed_nodes`` overrides the deny list.
    Violations without a node pass both node filters. If ``keep_days`` is set, older rows expire, and any arriving
    past retention go to ``counter_log_overdue``.
    """
    job = AlertStream(
        spike_gb,
        poll_minutes,
        cooldown_minutes,
        daily_gb,
        exempt_accounts,
        allowed_nodes,
        denied_nodes,
        keep_days,
    )
    return (
        VIOLATIONS.read(job.drain(spark, data_dir, **options))
        .filter("outcome IS NOT NULL")
        .drop("was_sent")
    )
