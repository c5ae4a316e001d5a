"""Tests that the tables written by jobs are consistent with their reports."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from subledger.audience.segments import broadcast_audiences
from subledger.lifecycle.channels import channel_compliance
from subledger.lifecycle.expiry import (
    expiry_sweep,
    retention_sweep,
    traffic_pack_expiry,
)
from subledger.lifecycle.notices import expiry_reminders, winback_waves
from subledger.maintenance.integrity import inactive_user_erasure, orphan_repair
from subledger.maintenance.repairs import (
    ledger_cleanup,
    single_subscription_cleanup,
    subscription_repair,
)
from subledger.marketing.ad_feed import ad_conversion_feed
from subledger.marketing.attribution import campaign_attribution
from subledger.panel.accounts import panel_snapshot_load
from subledger.panel.drift import panel_orphans
from subledger.panel.squads import server_catalog_sync, server_move, server_occupancy
from subledger.panel.sync import SYNCED_COLUMNS, panel_sync, panel_sync_by_chat
from subledger.payments.gateways import gateway_reconciliation
from subledger.payments.guests import guest_purchase_recovery
from subledger.payments.receipts import receipt_backfill, receipt_log_reconciliation
from subledger.pricing.groups import promo_group_assignment
from subledger.referrals.commissions import referral_commissions
from subledger.referrals.contests import contest_leaderboard, contest_scoring
from subledger.referrals.lost_links import referral_log_diagnostics
from subledger.referrals.network import referral_network_graph
from subledger.sources.shop import Shop
from subledger.support.extension import bulk_extension
from subledger.support.staff import AuditFilter, audit_log_export, support_backlog
from subledger.traffic.export import traffic_export
from tests.tables import (
    NOW,
    ago,
    as_json,
    row_multiset,
    collect_by_key,
    catalog_entry,
    collect_scalar,
    record,
    subscription,
    user,
)

USER_FOREIGN_KEYS = (
    ("app_users", "referred_by_id", "set_null"),
    ("subscriptions", "user_id", "drop_row"),
    ("ledger_entries", "user_id", "drop_row"),
    ("referral_earnings", "user_id", "drop_row"),
    ("referral_earnings", "referral_id", "drop_row"),
    ("campaign_registrations", "user_id", "drop_row"),
    ("payment_callbacks", "user_id", "drop_row"),
)


@pytest.fixture
def before(spark, sample_dir):
    return Shop.open(spark, sample_dir)


@pytest.fixture
def ran(spark, sample_dir, out):
    """Provide a function that runs a job on the sample tables and returns its report and output Shop."""
    return lambda job: (job(spark, sample_dir, output_dir=out), Shop.open(spark, out))


def read_csv_rows(shop, table_name):
    table_dir = Path(shop.snapshot.tables[table_name].paths[0].removeprefix("file:"))
    for part_path in sorted(table_dir.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            yield from csv.DictReader(csv_file)


@pytest.mark.parametrize(
    ("job", "acts", "table"),
    [
        (ledger_cleanup, "changed", "ledger_entries"),
        (subscription_repair, "size(issues) > 0", "subscriptions"),
        (orphan_repair, "true", "app_users"),
        (single_subscription_cleanup, "true", "app_users"),
        (expiry_sweep, "outcome = 'expired'", "subscriptions"),
        (expiry_reminders, "true", "subscriptions"),
        (traffic_pack_expiry, "true", "subscriptions"),
        (retention_sweep, "true", "discount_offers"),
        (channel_compliance, "true", "subscriptions"),
        (panel_sync, "startswith(target, 'new:')", "app_users"),
        (panel_orphans, "true", "subscriptions"),
        (server_move, "true", "subscriptions"),
        (receipt_backfill, "receipt_uuid IS NOT NULL", "ledger_entries"),
        (referral_log_diagnostics, "repairable", "app_users"),
        (campaign_attribution, "backfilled_earnings > 0", "referral_earnings"),
        (promo_group_assignment, "memberships_removed > 0", "app_users"),
        (support_backlog, "queue = 'ticket'", "tickets"),
        (ad_conversion_feed, "true", "ledger_entries"),
    ],
)
def test_job_is_idempotent(spark, before, ran, out, job, acts, table):
    report_df, after = ran(job)
    assert not report_df.filter(acts).isEmpty()
    assert job(spark, out, preview=True).filter(acts).isEmpty()
    assert row_multiset(after.table(table), "id") == row_multiset(
        before.table(table), "id"
    )


def test_erasure_removes_all_user_references_and_deletes_only_reported_rows(
    before, ran
):
    report_df, after = ran(inactive_user_erasure)
    erased_user_ids = list(collect_by_key(report_df, "user_id", "ledger_removed"))
    for table_name, column, _ in [("app_users", "id", None), *USER_FOREIGN_KEYS]:
        assert (
            after.table(table_name).filter(col(column).isin(erased_user_ids)).isEmpty()
        )
    assert row_multiset(after.ledger) == row_multiset(
        before.ledger.filter(~col("user_id").isin(erased_user_ids))
    )
    assert before.callbacks.count() - after.callbacks.count() == collect_scalar(
        report_df, "sum(callbacks_removed)"
    )


def test_winback_upserts_offers_and_is_idempotent(spark, before, ran, out):
    report_df, after = ran(winback_waves)
    offers_df = after.table("discount_offers")
    upserted_offers = row_multiset(
        report_df.filter("offer_action IS NOT NULL"),
        "subscription_id",
        "notification_type",
        "offer_expires_at",
    )
    assert upserted_offers <= row_multiset(
        offers_df.filter("is_active"),
        "subscription_id",
        "notification_type",
        "expires_at",
    )
    assert (
        offers_df.count() - before.table("discount_offers").count()
        == report_df.filter("offer_action = 'created'").count()
    )
    assert winback_waves(spark, out, preview=True).isEmpty()


def test_catalog_sync_drops_removed_squads_and_preserves_order(spark, before, ran, out):
    report_df, after = ran(server_catalog_sync)
    actions = collect_by_key(report_df, "squad_uuid", "action")

    def drop_removed_squads(squads_by_id):
        return {
            key: uuids and tuple(u for u in uuids if actions.get(u) != "removed")
            for key, uuids in squads_by_id.items()
        }

    assert {"added", "removed", "renamed", "kept"} <= set(actions.values())
    for collect_squads in (
        lambda shop: collect_by_key(shop.subscriptions, "id", "connected_squads"),
        lambda shop: collect_by_key(
            shop.catalog("tariff"), "tariff_id", "allowed_squads"
        ),
    ):
        assert collect_squads(after) == drop_removed_squads(collect_squads(before))
    is_active_by_uuid = collect_by_key(after.catalog("squad"), "uuid", "is_active")
    assert all(
        is_active_by_uuid[uuid] is False
        for uuid, action in actions.items()
        if action == "added"
    )
    assert set(
        row_multiset(server_catalog_sync(spark, out, preview=True), "action")
    ) == {("unchanged",), ("kept",)}


def test_sync_by_chat_ensures_user_and_subscription_for_each_listed_chat(
    spark, before, ran, out
):
    report_df, after = ran(panel_sync_by_chat)
    assert (
        after.users.count() - before.users.count()
        == report_df.filter("is_new_user").count()
        > 0
    )
    assert row_multiset(report_df, "user_id", *SYNCED_COLUMNS) <= row_multiset(
        after.subscriptions, "user_id", *SYNCED_COLUMNS
    )
    assert (
        panel_sync_by_chat(spark, out, preview=True)
        .filter("subscription_id IS NULL")
        .isEmpty()
    )


def test_sync_applies_panel_squads_and_assigns_compatible_tariff(spark, shop_dir, out):
    def make_listing_event(seq, uuid, squad_uuids):
        payload = as_json(
            {
                "uuid": uuid,
                "telegramId": 11,
                "activeInternalSquads": [
                    {"uuid": squad_uuid} for squad_uuid in squad_uuids
                ],
            }
        )
        return {"seq": seq, "event_name": "listing", "payload": payload}

    data_dir = shop_dir(
        app_users=[user(1, telegram_id=11)],
        subscriptions=[
            subscription(n, 1, panel_uuid=f"p{n}", connected_squads=["old"])
            for n in (1, 2)
        ],
        panel_feed=[
            make_listing_event(1, "p1", "a"),
            make_listing_event(2, "p2", ""),
            make_listing_event(3, "p3", "ab"),
            make_listing_event(4, "p4", "z"),
        ],
        shop_catalog=[
            catalog_entry("tariff", 1, allowed_squads=["a"]),
            catalog_entry("tariff", 2, is_active=False, allowed_squads=["a", "b"]),
            catalog_entry("tariff", 3, allowed_squads=["c", "b", "a"]),
        ],
    )
    panel_sync(spark, data_dir, output_dir=out)
    assert collect_by_key(
        Shop.open(spark, out).subscriptions, "id", "connected_squads", "tariff_id"
    ) == {
        1: (("a",), None),
        2: (("old",), None),
        3: (("a", "b"), 3),
        4: (("z",), None),
    }


def test_memberships_are_unique_and_include_every_earned_tier(ran):
    report_df, after = ran(promo_group_assignment)
    memberships = row_multiset(
        after.table("group_members"), "user_id", "promo_group_id"
    )
    assert max(memberships.values()) == 1
    assert (
        row_multiset(
            report_df.filter("tier_group_id IS NOT NULL"), "user_id", "tier_group_id"
        )
        <= memberships
    )
    assert collect_by_key(after.users, "id", "promo_group_id") == collect_by_key(
        report_df, "user_id", "primary_group_id"
    )


def test_occupancy_is_stored_in_the_catalog(before, ran):
    report_df, after = ran(server_occupancy)
    assert collect_by_key(
        after.catalog("squad"), "squad_id", "current_users"
    ) == collect_by_key(report_df, "squad_id", "running")
    non_squad_filter = "kind != 'squad'"
    assert row_multiset(
        after.table("shop_catalog").filter(non_squad_filter)
    ) == row_multiset(before.table("shop_catalog").filter(non_squad_filter))


def test_extension_changes_only_the_reported_subscriptions(before, ran):
    report_df, after = ran(bulk_extension)
    state_columns = ("status", "end_date")
    expected = collect_by_key(
        before.subscriptions, "id", *state_columns
    ) | collect_by_key(report_df, "subscription_id", *state_columns)
    assert collect_by_key(after.subscriptions, "id", *state_columns) == expected


def test_guest_recovery_writes_statuses_and_retry_counts(before, ran):
    report_df, after = ran(guest_purchase_recovery)
    expected = collect_by_key(
        before.table("guest_purchases"), "id", "status", "retry_count"
    )
    for purchase_id, action in collect_by_key(
        report_df, "purchase_id", "action"
    ).items():
        status, retries = expected[purchase_id]
        expected[purchase_id] = {
            "retry": (status, retries + 1),
            "mark_paid": ("paid", retries),
        }.get(action, ("failed", retries))
    assert (
        collect_by_key(after.table("guest_purchases"), "id", "status", "retry_count")
        == expected
    )


@pytest.mark.parametrize(
    ("job", "reported", "table", "written"),
    [
        (
            broadcast_audiences,
            "count(*)",
            "broadcast_recipients_sizes",
            "sum(recipients)",
        ),
        (gateway_reconciliation, "sum(unbooked)", "unbooked_payments", "count(*)"),
        (
            receipt_log_reconciliation,
            "sum(missing_kopeks)",
            "payments_without_receipt",
            "sum(amount_kopeks)",
        ),
        (
            referral_commissions,
            "sum(referrer_kopeks + bonus_kopeks)",
            "commission_wallet_credits",
            "sum(amount_kopeks)",
        ),
        (
            referral_network_graph,
            "count(referrer_id)",
            "network_edges",
            "count_if(edge_kind = 'referral')",
        ),
        (contest_leaderboard, "count(*)", "contest_totals", "sum(participants)"),
        (
            panel_snapshot_load,
            "sum(records)",
            "panel_listing_counts",
            "sum(records - unreadable - without_chat_id)",
        ),
        (expiry_sweep, "count_if(outcome = 'expired')", "expiry_notices", "count(*)"),
    ],
)
def test_auxiliary_table_totals_match_report(ran, job, reported, table, written):
    report_df, after = ran(job)
    assert (
        collect_scalar(report_df, reported)
        == collect_scalar(after.table(table), written)
        > 0
    )


def test_rescoring_contests_replaces_their_events(spark, ran, out, tmp_path):
    events_df, _ = ran(contest_scoring)
    rerun_dir = str(tmp_path / "again")
    assert row_multiset(
        contest_scoring(spark, out, output_dir=rerun_dir)
    ) == row_multiset(events_df)
    assert set(
        row_multiset(
            Shop.open(spark, rerun_dir).table("contest_event_changes"), "change"
        )
    ) == {("unchanged",)}


def test_traffic_csv_node_columns_sum_to_total_bytes(ran):
    report_df, after = ran(traffic_export)
    totals = {
        int(row["user_id"]): sum(
            int(row[column])
            for column in row
            if column.startswith(("node ", "other_nodes"))
        )
        for row in read_csv_rows(after, "traffic_report")
    }
    assert totals == collect_by_key(report_df, "user_id", "total_bytes")


def test_audit_csv_sorts_newest_first_escapes_formulas_and_preserves_special_characters(
    spark, shop_dir, out
):
    # Synthetic request paths for this test.
    request_paths = ['a,"b"\\', " two\r\nlines ", "=1+2", "\tÜber 🦊", ""]
    data_dir = shop_dir(
        backup_rows=[
            *(
                record(
                    n,
                    "audit_log",
                    1,
                    action="read",
                    request_path=path,
                    created_at=ago(hours=n),
                )
                for n, path in enumerate(request_paths)
            ),
            record(9, "audit_log", 1, action="write", created_at=NOW),
        ]
    )
    exported_df = audit_log_export(
        spark, data_dir, only=AuditFilter(action="read"), output_dir=out
    )
    expected = ['a,"b"\\', " two\r\nlines ", "'=1+2", "'\tÜber 🦊", ""]
    assert collect_by_key(exported_df, "id", "request_path") == dict(
        enumerate(expected)
    )
    assert [
        row["request_path"]
        for row in read_csv_rows(Shop.open(spark, out), "audit_export")
    ] == expected
