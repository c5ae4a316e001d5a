"""Account merges and erasures cascade to every table through the declared foreign keys."""

import pytest

from subledger.audience.segments import broadcast_audiences
from subledger.maintenance import cleanup
from subledger.maintenance.cleanup import account_cleanup_run
from subledger.maintenance.integrity import inactive_user_erasure
from subledger.maintenance.merge import merge_cascade
from subledger.maintenance.references import (
    load_linked_tables,
    get_referenced_user_ids,
    sort_tables_topologically,
)
from subledger.marketing.promo_effects import promo_code_effects
from subledger.referrals.commissions import referral_commissions
from subledger.referrals.network import referral_network_graph
from subledger.sources.schemas import RECORD_TABLES, TABLES, table_schema
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Snapshot
from subledger.support.staff import audit_log_export
from tests.id_columns import find_undeclared_ids
from tests.tables import (
    ago,
    row_multiset,
    collect_by_key,
    catalog_entry,
    earning,
    record,
    subscription,
    user,
)


def make_activation(activation_id, user_id, code_id):
    return {
        "id": activation_id,
        "user_id": user_id,
        "code_id": code_id,
        "activated_at": ago(hours=1),
    }


def test_input_id_columns_are_declared_and_undeclared_ids_are_detected(spark):
    columns_by_table = {
        name: table_schema(name).names for name in TABLES
    } | RECORD_TABLES
    assert [
        column
        for name, columns in columns_by_table.items()
        for column in find_undeclared_ids(name, columns)
    ] == []
    assert find_undeclared_ids("gifts", ["user_id", "giver_id", "tariff_id"]) == [
        "gifts.giver_id"
    ]


def test_topological_sort_puts_referenced_tables_first(spark, sample_dir):
    order = sort_tables_topologically(load_linked_tables(Shop.open(spark, sample_dir)))
    expected_order = ["app_users", "shop_catalog", "subscriptions", "backup_rows"]
    assert (
        len(order) == 9
        and [name for name in order if name in expected_order] == expected_order
    )


def test_erasure_cascades_to_promo_uses_and_derived_tables(spark, data_root, out):
    data_dir = str(data_root / "sf0.001")
    jobs = [
        promo_code_effects,
        referral_network_graph,
        referral_commissions,
        broadcast_audiences,
        audit_log_export,
    ]
    for step, job in enumerate([*jobs, inactive_user_erasure]):
        result_df = job(spark, data_dir, output_dir=f"{out}/{step}")
        data_dir = f"{out}/{step}"
    after = Shop.open(spark, data_dir)
    erased_ids = set(row_multiset(result_df, "user_id"))
    before = after.before()
    assert (
        erased_ids
        & set(row_multiset(get_referenced_user_ids(load_linked_tables(after))))
        == set()
    )
    for name in ("network_nodes", "commissions", "broadcast_recipients"):
        counts_by_user = row_multiset(before.table(name), "user_id")
        assert erased_ids & set(counts_by_user)
        assert row_multiset(after.table(name), "user_id") == {
            row: count for row, count in counts_by_user.items() if row not in erased_ids
        }
    stored_tables = after.snapshot.tables
    assert (
        stored_tables["audit_export"].format,
        stored_tables["broadcast_recipients"].partition_by,
    ) == ("csv", ["segment"])


def test_merge_deduplicates_promo_uses_and_moves_them_to_surviving_account(
    spark, shop_dir, out
):
    data_dir = shop_dir(
        app_users=[
            user(5, username="Ann", telegram_id=5),
            user(1, username="ann"),
            user(2, username="ANN"),
            user(9),
        ],
        promo_code_terms=[
            {"id": n, "code": f"C{n}", "code_type": "promo_group"} for n in (1, 2, 3)
        ],
        promo_activations=[
            make_activation(n, *user_code_pair)
            for n, user_code_pair in enumerate(
                [
                    (1, 1),
                    (5, 1),
                    (2, 2),
                    (1, 2),
                    (1, 2),
                    (2, 3),
                    (2, None),
                    (5, None),
                    (9, 1),
                ]
            )
        ],
    )
    merge_cascade(spark, data_dir, output_dir=f"{out}/merged")
    assert collect_by_key(
        Shop.open(spark, f"{out}/merged").table("promo_activations"), "id", "user_id"
    ) == {
        1: 5,
        3: 5,
        4: 5,
        5: 5,
        6: 5,
        7: 5,
        8: 9,
    }
    promo_code_effects(spark, data_dir, output_dir=f"{out}/used")
    merge_cascade(spark, f"{out}/used", output_dir=f"{out}/merged later")
    uses_df = Shop.open(spark, f"{out}/merged later").table("promo_code_uses")
    assert collect_by_key(uses_df, "activation_id", "user_id", "code_id") == {
        1: (5, 1),
        3: (5, 2),
        5: (5, 3),
        8: (9, 1),
    }


@pytest.fixture
def untidy_dir(shop_dir):
    inactive_fields = {"last_activity": ago(days=200)}
    return shop_dir(
        app_users=[
            user(
                1, username="Ann", telegram_id=1, referred_by_id=404, **inactive_fields
            ),
            user(2, username="ann"),
            user(3, username="Bob", telegram_id=3, **inactive_fields),
            user(4, username="bob"),
            user(5, referred_by_id=4),
        ],
        subscriptions=[
            subscription(20, 2),
            subscription(40, 4, end_date=ago(days=100)),
            subscription(44, 404),
        ],
        referral_earnings=[
            earning(1, 1, 2, 10),
            earning(2, 5, 404, 10),
            earning(3, 2, 5, 10),
        ],
        promo_activations=[
            make_activation(1, 2, 7),
            make_activation(2, 4, 7),
            make_activation(3, None, 7),
            make_activation(4, 404, 7),
        ],
        backup_rows=[
            record(1, "users", 404, 44),
            record(2, "tickets", 404),
            record(3, "users", 3),
            record(4, "users", 2),
            record(5, "traffic_packs", 5, 44),
            record(6, "guest_purchases", 4),
        ],
        shop_catalog=[
            {**catalog_entry("campaign", n), "partner_user_id": n} for n in (2, 4, 404)
        ],
    )


def test_cleanup_recovers_from_failure_and_is_idempotent(
    spark, untidy_dir, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(cleanup.UserRemoval, "apply", None)
        account_cleanup_run(spark, untidy_dir, output_dir=out)
    assert set(
        row_multiset(account_cleanup_run(spark, untidy_dir, output_dir=out))
    ) == {
        ("subscriptions", 1, "kept", 0, 1),
        ("subscriptions", 2, "merged", 1, 0),
        ("subscriptions", 4, "merged", 1, 0),
        ("subscriptions", 404, "missing", 1, 0),
        ("referral_earnings", 1, "kept", 1, 1),
        ("referral_earnings", 2, "merged", 1, 0),
        ("referral_earnings", 5, "kept", 1, 0),
        ("promo_activations", 1, "kept", 0, 1),
        ("promo_activations", 2, "merged", 1, 0),
        ("promo_activations", 4, "merged", 1, 0),
        ("promo_activations", 404, "missing", 1, 0),
        ("backup_rows", 2, "merged", 1, 1),
        ("backup_rows", 3, "erased", 1, 0),
        ("backup_rows", 4, "merged", 1, 0),
        ("backup_rows", 5, "kept", 1, 0),
        ("backup_rows", 404, "missing", 2, 1),
    }
    after = Shop.open(spark, out)
    assert collect_by_key(after.users, "id", "referred_by_id") == {
        1: None,
        2: None,
        4: None,
        5: None,
    }
    assert collect_by_key(
        after.catalog("campaign"), "campaign_id", "partner_user_id"
    ) == {2: 1, 4: None, 404: None}
    account_cleanup_run(spark, out, output_dir=f"{out}-again")
    after_rerun = Shop.open(spark, f"{out}-again")
    assert [
        name
        for name, df in load_linked_tables(after, TABLES).items()
        if row_multiset(after_rerun.table(name)) != row_multiset(df)
    ] == []


def test_cleanup_is_not_published_when_orphans_remain(
    spark, untidy_dir, out, monkeypatch
):
    monkeypatch.setattr(cleanup, "without_users", lambda tables, removed_users: tables)
    with pytest.raises(RuntimeError, match="404"):
        account_cleanup_run(spark, untidy_dir, output_dir=out)
    assert Snapshot.published_in(spark, out) is None
