"""Test that runs are atomic and idempotent and do not modify their inputs."""

from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from subledger.cli import build_parser, run_command
from subledger.payments.books import post_movements
from subledger.plans.steps import Step
from subledger.sales.revenue import daily_revenue
from subledger.settings import Settings
from subledger.sources.shop import Shop
from subledger.storage import snapshots
from subledger.storage.scratch import materialize, scratch_scope, get_shared_folder
from subledger.storage.snapshots import Snapshot
from subledger.support.search import UserFilter
from subledger.support.statements import account_statements
from tests.tables import (
    NOW,
    ago,
    ahead,
    as_json,
    collect_by_key,
    ledger_row,
    get_query_plan,
    user,
)


@dataclass(frozen=True)
class GiftJob(Step):
    kopeks: int = 100
    decisions_table = "gifts"

    def decide(self, shop):
        return shop.users.selectExpr(
            "id AS user_id",
            "'deposit' AS entry_type",
            f"{self.kopeks}L AS amount_kopeks",
        )

    def apply(self, shop, decisions):
        return post_movements(shop, decisions, ["user_id"])


@pytest.fixture
def two_users(shop_dir):
    return shop_dir(
        app_users=[user(1, balance_kopeks=5), user(2)],
        ledger_entries=[ledger_row(40, 1, "deposit", 5)],
    )


def test_failed_run_publishes_nothing_and_retry_is_idempotent(
    spark, two_users, out, monkeypatch
):
    def apply_with_write_failure(self, shop, decisions):
        return {
            **post_movements(shop, decisions, ["user_id"]),
            "app_users": shop.users.filter(raise_error("disk full").isNull()),
        }

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk full"
    ):
        patch.setattr(GiftJob, "apply", apply_with_write_failure)
        GiftJob().run(spark, two_users, output_dir=out)
    assert Snapshot.published_in(spark, out) is None

    for _ in range(2):
        GiftJob().run(spark, two_users, output_dir=out)
    after = Shop.open(spark, out)
    assert collect_by_key(after.users, "id", "balance_kopeks") == {1: 105, 2: 100}
    assert collect_by_key(after.ledger, "id", "user_id", "amount_kopeks") == {
        40: (1, 5),
        41: (1, 100),
        42: (2, 100),
    }
    assert collect_by_key(
        Shop.open(spark, two_users).users, "id", "balance_kopeks"
    ) == {1: 5, 2: None}


def test_rejects_output_dir_used_by_another_run_or_as_input(spark, two_users, out):
    GiftJob().run(spark, two_users, output_dir=out)
    with pytest.raises(FileExistsError, match="another run"):
        GiftJob(kopeks=7).run(spark, two_users, output_dir=out)
    with pytest.raises(FileExistsError, match="another run"):
        GiftJob().run(
            spark, two_users, output_dir=out, settings=Settings(as_of=ahead(hours=1))
        )
    with pytest.raises(ValueError, match="is the input"):
        GiftJob().run(spark, two_users, output_dir=two_users)


def test_preview_writes_no_output(spark, two_users, out):
    assert GiftJob().run(spark, two_users, output_dir=out, preview=True).count() == 2
    assert not Path(out).exists()


def test_appended_parts_are_compacted_without_losing_rows(
    spark, two_users, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_APPENDED_PARTS", 2)
    shop = Shop.open(spark, two_users)
    for run_index in range(3):
        shop = GiftJob().commit(shop, str(tmp_path / f"run{run_index}"))
    assert len(shop.snapshot.tables["ledger_entries"].paths) == 2
    assert sorted(collect_by_key(shop.ledger, "id", "user_id")) == list(range(40, 47))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_cluster_requires_checkpoint_dir_unless_warehouse_is_shared():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs://main/warehouse"}, sparkContext=context
    )
    assert get_shared_folder(cluster_session) == "hdfs://main/warehouse"
    cluster_session.conf["spark.sql.warehouse.dir"] = (
        "file:/home/analyst/spark-warehouse"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_cli_passes_options_and_saves_result(spark, shop_dir, out):
    data_dir = shop_dir(
        ledger_entries=[
            ledger_row(1, 1, "deposit", 700, created_at=ago(days=40)),
            ledger_row(
                2, 1, "deposit", 50, created_at=ago(days=40), payment_method="overpay"
            ),
            ledger_row(
                3, 1, "deposit", 9, created_at=ago(days=50), payment_method="overpay"
            ),
        ]
    )
    run_command(
        spark,
        build_parser().parse_args(
            [
                "daily_revenue",
                data_dir,
                "--days",
                "5",
                "--as-of",
                ago(days=38).isoformat(),
                "--settings",
                '{"income_gateways": ["overpay"]}',
                "--save",
                out,
            ]
        ),
    )
    assert collect_by_key(spark.read.parquet(out), "revenue_date", "income_kopeks") == {
        ago(days=40).date(): 50
    }


def test_cli_parses_filters_and_lists():
    args = build_parser().parse_args(
        [
            "user_search",
            "in",
            "--texts",
            "a",
            "b",
            "--only",
            as_json({"created_from": NOW}),
        ]
    )
    assert (args.texts, args.only) == (["a", "b"], UserFilter(created_from=NOW))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(daily_revenue(spark, sample_dir))
    assert "GreaterThanOrEqual(created_at" in plan and "In(payment_method" in plan
    assert "description" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 50, Partial" in get_query_plan(
        account_statements(spark, sample_dir)
    )
