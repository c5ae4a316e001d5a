"""Tests for restoring a full dump. All dump corruption is synthetic."""

import json
import shutil
from pathlib import Path

import pytest

from subledger.maintenance import recovery
from subledger.maintenance.dump import DUMPED_TABLES, backup_export
from subledger.maintenance.integrity import orphan_repair
from subledger.maintenance.recovery import dump_recovery_run
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Snapshot
from tests.tables import (
    ago,
    row_multiset,
    collect_by_key,
    catalog_entry,
    earning,
    ledger_row,
    registration,
    subscription,
    user,
)


def test_restored_rows_match_dump_with_no_orphans(spark, sample_dir, out):
    backup_export(spark, sample_dir, output_dir=f"{out}/dump")
    outcomes_df = dump_recovery_run(spark, f"{out}/dump", output_dir=f"{out}/restored")
    source = Shop.open(spark, sample_dir)
    restored = Shop.open(spark, f"{out}/restored")
    counts = row_multiset(outcomes_df, "table_name", "outcome")
    for name in DUMPED_TABLES:
        source_rows = row_multiset(source.table(name))
        restored_rows = row_multiset(restored.table(name))
        assert (
            (restored_rows & source_rows).total(),
            (restored_rows - source_rows).total(),
        ) == (counts[name, "restored"], counts[name, "cleared"])
    assert row_multiset(
        restored.table("recovery_report"), "unreadable", "unaccounted"
    ) == {(0, 0): 6}
    assert orphan_repair(spark, f"{out}/restored", preview=True).isEmpty()


def test_recovery_of_moved_corrupt_dump_drops_only_invalid_records(
    spark, shop_dir, tmp_path, out, monkeypatch
):
    backup_export(
        spark,
        output_dir=str(tmp_path / "dump"),
        data_dir=shop_dir(
            app_users=[
                user(
                    1,
                    telegram_id=7,
                    first_name='Я "😀"\n',
                    created_at=ago(microseconds=1),
                ),
                user(2, telegram_id=7),
                user(3, referred_by_id=2, balance_kopeks=-5),
                user(4, referred_by_id=1),
            ],
            shop_catalog=[
                catalog_entry("tariff", 1),
                {**catalog_entry("campaign", 2), "partner_user_id": 2},
            ],
            subscriptions=[
                subscription(1, 1, tariff_id=1, status="expired"),
                subscription(2, 1, tariff_id=1),
                subscription(3, 1, tariff_id=1, status="limited"),
                subscription(4, 2),
                subscription(5, 1, tariff_id=2, traffic_used_gb=float("nan")),
                subscription(6, 1, tariff_id=2),
            ],
            ledger_entries=[
                ledger_row(n, user_id, "deposit", n, external_id="x")
                for n, user_id in enumerate([2, 1, 3], 1)
            ],
            referral_earnings=[
                earning(1, 1, 2, 5),
                earning(2, 1, 3, 5),
                earning(3, 1, 3, 5, campaign_id=1),
            ],
            campaign_registrations=[registration(n, 2, 1) for n in range(1, 5)],
        ),
    )
    moved_dir = Path(
        shutil.copytree(
            tmp_path / "dump",
            tmp_path / "moved",
            ignore=shutil.ignore_patterns("*.crc"),
        )
    )
    (registrations_path,) = moved_dir.glob("*/campaign_registrations_json/*.json")
    first, second, third, _ = registrations_path.read_text().splitlines()
    registrations_path.write_text(
        "\n".join(
            [first, second[:20], json.dumps(json.loads(third) | {"user_id": "many"})]
        )
    )
    with next(moved_dir.glob("*/subscriptions_json/*.json")).open(
        "a"
    ) as subscriptions_file:
        subscriptions_file.write(
            '{}\n{"id": 8, "connected_squads": "[cut"}\n'
            + '{"id": 9, "user_id": 3}\n' * 2
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(recovery, "_report", None)
        dump_recovery_run(spark, str(moved_dir), output_dir=out)
    assert Snapshot.published_in(spark, out) is None
    outcomes_df = dump_recovery_run(spark, str(moved_dir), output_dir=out)
    assert row_multiset(
        dump_recovery_run(spark, str(moved_dir), output_dir=out)
    ) == row_multiset(outcomes_df)
    assert set(
        row_multiset(
            outcomes_df.filter("outcome != 'restored'"),
            "table_name",
            "record_id",
            "outcome",
            "amount_kopeks",
        )
    ) == {
        ("app_users", 2, "conflict", None),
        ("app_users", 3, "cleared", -5),
        ("subscriptions", 3, "conflict", None),
        ("subscriptions", 4, "orphan", None),
        ("subscriptions", 5, "cleared", None),
        ("subscriptions", 6, "conflict", None),
        ("subscriptions", 9, "conflict", None),
        ("ledger_entries", 1, "orphan", None),
        ("ledger_entries", 3, "conflict", None),
        ("referral_earnings", 1, "orphan", None),
        ("referral_earnings", 3, "orphan", None),
    }
    after = Shop.open(spark, out)
    assert collect_by_key(
        after.users, "id", "first_name", "created_at", "referred_by_id"
    ) == {
        1: ('Я "😀"\n', ago(microseconds=1), None),
        3: (None, None, None),
        4: (None, None, 1),
    }
    assert collect_by_key(after.subscriptions, "id", "tariff_id", "traffic_used_gb")[
        5
    ] == (None, 0)
    assert set(
        row_multiset(
            after.table("recovery_quarantine").filter("outcome = 'unreadable'"),
            "reason",
        )
    ) == {
        ("bad record",),
        ("no id",),
        ("bad connected_squads",),
    }
    assert (second[:20],) in row_multiset(after.table("recovery_quarantine"), "record")
    report = collect_by_key(
        after.table("recovery_report"),
        "table_name",
        "dumped",
        "kept",
        "quarantined",
        "unaccounted",
    )
    assert (report["campaign_registrations"], report["app_users"]) == (
        (4, 1, 2, 1),
        (4, 3, 1, 0),
    )


def test_rejects_directory_without_completed_dump(spark, sample_dir):
    with pytest.raises(FileNotFoundError, match="no finished dump"):
        dump_recovery_run(spark, sample_dir)
