"""Tests for importing data from the legacy shop."""

import json
import random
import re

import pyarrow.parquet as pq
import pytest

from subledger.functions.numbers import GIB
from subledger.legacy.rows import TARGET_TABLES, read_id_map
from subledger.legacy.subscriptions import legacy_subscription_import
from subledger.legacy.users import legacy_user_import
from subledger.plans.migration import legacy_migration_run
from subledger.sources.shop import Shop
from subledger.support.bulk import admin_bulk_actions
from tests.tables import (
    ago,
    ahead,
    row_multiset,
    collect_by_key,
    collect_scalar,
    legacy_row,
    subscription,
    user,
)


def resolve_clients_sequentially(data_dir: str) -> dict[str, tuple]:
    """Match legacy clients to accounts one at a time, as a reference implementation of the import."""
    accounts = [
        {
            "target": str(row["id"]),
            "chat": row["telegram_id"],
            "email": row["email"],
            "blocked": row["status"] == "blocked",
        }
        for row in pq.read_table(f"{data_dir}/app_users.parquet")
        .sort_by("id")
        .to_pylist()
    ]
    source_rows = pq.read_table(f"{data_dir}/legacy_rows.parquet").to_pylist()
    clients = {
        row["source_pk"]: json.loads(row["row_data"])
        for row in source_rows
        if row["source_table"] == "clients"
    }
    matches = {}
    for key in sorted(
        clients,
        key=lambda key: (
            clients[key].get("created_at") or clients[key].get("updated_at") or "~",
            key,
        ),
    ):
        client = clients[key]
        chat_id = (
            int(client["telegram_id"])
            if re.fullmatch("-?[0-9]+", client["telegram_id"] or "")
            else None
        )
        email = client["email"].lower() if (client["email"] or "").strip() else None
        chat_match = next(
            (a for a in accounts if chat_id is not None and a["chat"] == chat_id), None
        )
        email_match = next(
            (a for a in accounts if email and (a["email"] or "").lower() == email), None
        )
        account = chat_match or email_match
        if account is None:
            accounts.append(
                account := {
                    "target": f"new:{key}",
                    "chat": chat_id,
                    "email": None,
                    "blocked": False,
                }
            )
        if account["email"] is None and not email_match:
            account["email"] = email
        account["blocked"] |= bool(client["is_blocked"])
        account["kopeks"] = max(
            account.get("kopeks", 0), round((client["balance"] or 0) * 100)
        )
        matches[key] = (
            account,
            "telegram_id" if chat_match else "email" if email_match else "new",
        )
    return {
        key: (a["target"], matched_by, a["kopeks"], a["blocked"])
        for key, (a, matched_by) in matches.items()
    }


def get_import_results(report_df):
    return collect_by_key(
        report_df, "source_pk", "target", "matched_by", "balance_kopeks", "is_blocked"
    )


def test_user_import_matches_sequential_reference_on_sample_data(spark, sample_dir):
    assert get_import_results(
        legacy_user_import(spark, sample_dir, preview=True)
    ) == resolve_clients_sequentially(sample_dir)


@pytest.mark.parametrize("seed", [1, 2])
def test_user_import_matches_sequential_reference_on_overlapping_identities(
    as_if_large, shop_dir, out, seed
):
    # All users and email addresses are synthetic.
    rng = random.Random(seed)
    emails = [
        None,
        "",
        " ",
        *["hot@x.test"] * 12,
        *(f"{name}{n}@x.test" for n in range(20) for name in ("ann", "ANN")),
    ]
    chat_ids = [None, None, "", "tg:5", "-3", *["1"] * 10, *map(str, range(25))]
    data_dir = shop_dir(
        app_users=[
            user(
                n,
                telegram_id=n // 2,
                email=rng.choice([None, None, "", f"Ann{n}@x.test"]),
            )
            for n in range(1, 11)
        ],
        legacy_rows=[
            legacy_row(
                "clients",
                f"c{n}",
                telegram_id=rng.choice(chat_ids),
                email=rng.choice(emails),
                balance=rng.choice([None, -1.5, 0.125, 4.35]),
                is_blocked=rng.random() < 0.05,
                referrer_id=f"c{rng.randrange(130)}",
                created_at=rng.choice([None, ago(days=rng.randrange(30))]),
            )
            for n in range(120)
        ],
    )
    expected = resolve_clients_sequentially(data_dir)
    assert (
        get_import_results(legacy_user_import(as_if_large, data_dir, output_dir=out))
        == expected
    )
    users_df = Shop.open(as_if_large, out).users
    assert users_df.count() == 10 + sum(
        matched_by == "new" for _, matched_by, _, _ in expected.values()
    )
    assert collect_scalar(
        users_df.filter("email != ''"), "count(*) = count(DISTINCT lower(email))"
    )
    assert collect_scalar(
        users_df, "count(referred_by_id) > 0 AND count_if(referred_by_id = id) = 0"
    )


def test_user_import_rerun_preserves_later_balance_changes(spark, shop_dir, tmp_path):
    first_dir, credited_dir, second_dir = (
        str(tmp_path / name) for name in ("first", "credited", "second")
    )
    data_dir = shop_dir(
        legacy_rows=[legacy_row("clients", "c", telegram_id="5", balance=10.0)]
    )
    legacy_user_import(spark, data_dir, output_dir=first_dir)
    credit = {"amount_kopeks": 7}
    admin_bulk_actions(
        spark,
        first_dir,
        action="add_balance",
        arguments=credit,
        segment="all",
        output_dir=credited_dir,
    )
    legacy_user_import(spark, credited_dir, output_dir=second_dir)
    assert collect_by_key(
        Shop.open(spark, second_dir).users, "id", "telegram_id", "balance_kopeks"
    ) == {1: (5, 1_007)}


def test_subscription_import_links_known_accounts_and_expires_conflicts(
    spark, shop_dir, out
):
    def make_legacy_subscription(key, uuid, days_ago, tariff="quarter", owner="c"):
        start = ago(days=days_ago)
        return legacy_row(
            "subscriptions",
            key,
            owner_id=owner,
            panel_uuid=uuid,
            tariff_id=tariff,
            created_at=start,
        )

    data_dir = shop_dir(
        app_users=[user(1, telegram_id=5)],
        subscriptions=[subscription(7, 1, panel_uuid="known")],
        legacy_rows=[
            legacy_row("clients", "c", telegram_id="5"),
            legacy_row(
                "tariffs",
                "quarter",
                duration_days=90,
                traffic_limit_bytes=10 * GIB + 1,
                device_limit=3,
            ),
            make_legacy_subscription("ownerless", "a", 60, owner="nobody"),
            make_legacy_subscription("in_the_shop", "known", 50),
            make_legacy_subscription("no_account", "", 40),
            make_legacy_subscription("first", "a", 30),
            make_legacy_subscription("same_account", "a", 20),
            make_legacy_subscription("clash", "b", 10),
            make_legacy_subscription("unknown_tariff", "d", 5, tariff="gone"),
        ],
    )
    report_df = legacy_subscription_import(spark, data_dir, output_dir=out)
    null_terms = (None,) * 4
    assert collect_by_key(report_df, *report_df.columns) == {
        "ownerless": ("skipped", *null_terms),
        "in_the_shop": ("linked", *null_terms),
        "no_account": ("inserted", "pending", ahead(days=50), 11, 3),
        "first": ("inserted", "active", ahead(days=60), 11, 3),
        "same_account": ("linked", *null_terms),
        "clash": ("inserted", "expired", ago(seconds=1), 11, 3),
        "unknown_tariff": ("inserted", "active", ahead(days=25), 0, 1),
    }
    output_shop = Shop.open(spark, out)
    assert collect_by_key(
        read_id_map(output_shop, "subscriptions"), "source_pk", "target_id"
    ) == {
        "in_the_shop": 7,
        "no_account": 8,
        "first": 9,
        "same_account": 9,
        "clash": 10,
        "unknown_tariff": 11,
    }
    assert collect_by_key(output_shop.subscriptions, "id", "user_id") == dict.fromkeys(
        range(7, 12), 1
    )


def test_migration_preserves_existing_rows_and_is_idempotent(
    spark, sample_dir, out, tmp_path
):
    rerun_dir = str(tmp_path / "again")
    audit_df = legacy_migration_run(spark, sample_dir, output_dir=out)
    assert row_multiset(
        legacy_migration_run(spark, out, output_dir=rerun_dir)
    ) == row_multiset(audit_df)
    input_shop, output_shop, rerun_shop = (
        Shop.open(spark, path) for path in (sample_dir, out, rerun_dir)
    )
    for source_table, target_table in TARGET_TABLES.items():
        key_cols = ("kind", "id") if target_table == "shop_catalog" else ("id",)
        key_counts = row_multiset(output_shop.table(target_table), *key_cols)
        assert (
            row_multiset(input_shop.table(target_table), *key_cols) < key_counts
            and max(key_counts.values()) == 1
        )
        assert row_multiset(rerun_shop.table(target_table)) == row_multiset(
            output_shop.table(target_table)
        )
        assert row_multiset(read_id_map(rerun_shop, source_table)) == row_multiset(
            read_id_map(output_shop, source_table)
        )
    imported_df = output_shop.subscriptions.join(input_shop.subscriptions, "id", "anti")
    assert imported_df.join(
        output_shop.users.selectExpr("id AS user_id"), "user_id", "anti"
    ).isEmpty()
