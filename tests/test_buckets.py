"""Tests that small changes to a bucketed table read and rewrite only the affected buckets."""

from subledger.billing.autopay import autopay_run
from subledger.maintenance.buckets import LOOKUP_KEYS, table_bucketing_run
from subledger.plans.steps import publish_once
from subledger.sources.shop import Shop
from subledger.storage import layouts, snapshots
from subledger.streaming.callbacks import payment_callback_stream
from subledger.streaming.ledger import ledger_event_stream
from subledger.streaming.runner import load_latest_state
from subledger.streaming.traffic import daily_traffic_stream
from tests.feeds import IncrementalSource, paid
from tests.tables import (
    ago,
    row_multiset,
    collect_by_key,
    collect_scalar,
    ledger_row,
    user,
)


def changed(shop, output_dir, **changes):
    return publish_once(
        shop, output_dir, "test", lambda writer: writer.write_all(changes)
    )


def make_wallets_df(spark, *rows):
    return spark.sql(
        f"VALUES {', '.join(map(str, rows))} AS wallets (id, balance_kopeks)"
    )


def test_upsert_reads_and_rewrites_only_affected_buckets(spark, shop_dir, out, opened):
    balances = {n: n for n in range(2000)}
    data_dir = shop_dir(app_users=[user(n, balance_kopeks=n) for n in balances])
    table_bucketing_run(spark, data_dir, buckets=20, output_dir=out)
    before = Shop.open(spark, out)
    opened.clear()
    after = changed(
        before,
        f"{out}-2",
        app_users=before.upserted(
            "app_users", make_wallets_df(spark, (7, -1), (5000, -2))
        ),
    )
    files_read = [file for file in opened if file.is_relative_to(out)]
    old_files, new_files = (set(shop.users.inputFiles()) for shop in (before, after))
    assert (
        len(old_files),
        len(files_read),
        len(new_files - old_files),
        len(new_files),
    ) == (20, 2, 2, 20)
    assert collect_by_key(after.users, "id", "balance_kopeks") == balances | {
        7: -1,
        5000: -2,
    }
    assert collect_by_key(before.users, "id", "balance_kopeks") == balances
    assert Shop.open(spark, f"{out}-2").snapshot.tables["app_users"].last_id == 5000


def test_table_is_bucketed_and_rebucketed_at_size_thresholds(
    spark, shop_dir, out, monkeypatch
):
    shop = Shop.open(
        spark, shop_dir(app_users=[user(n, username=f"{n**9:x}") for n in range(9000)])
    )
    bucket_counts = []
    for step, bucket_bytes in enumerate([2**20, 2**16, 2**16, 2**13]):
        monkeypatch.setattr(layouts, "BUCKET_BYTES", bucket_bytes)
        shop = changed(
            shop,
            f"{out}/{step}",
            app_users=shop.updated(
                "app_users", make_wallets_df(spark, (step, 10**step))
            ),
        )
        bucket_counts.append(
            shop.layout("app_users") and shop.layout("app_users").buckets
        )
    assert (
        bucket_counts[0] is None
        and 4 <= bucket_counts[1] == bucket_counts[2] <= bucket_counts[3] / 4
    )
    assert row_multiset(shop.users, "count(*)", "sum(balance_kopeks)") == {
        (9000, 1111): 1
    }


def test_jobs_on_bucketed_input_produce_same_output_and_preserve_layout(
    narrow, sample_dir, out
):
    sizes = table_bucketing_run(
        narrow, sample_dir, buckets=4, output_dir=f"{out}/buckets"
    )
    ledger_sizes = collect_by_key(
        sizes.filter("table_name = 'ledger_entries'"), "bucket", "row_count"
    ).values()
    assert (
        sum(ledger_sizes)
        == Shop.open(narrow, sample_dir).ledger.count()
        < 4.5 * min(ledger_sizes)
    )
    for name, data_dir in {"plain": sample_dir, "bucketed": f"{out}/buckets"}.items():
        autopay_run(narrow, data_dir, output_dir=f"{out}/{name}")
    unbucketed, bucketed = (
        Shop.open(narrow, f"{out}/{name}") for name in ("plain", "bucketed")
    )
    for name in LOOKUP_KEYS:
        assert (
            row_multiset(bucketed.table(name)) == row_multiset(unbucketed.table(name))
            and bucketed.layout(name).buckets == 4
        )
    assert row_multiset(ledger_event_stream(narrow, f"{out}/bucketed")) == row_multiset(
        ledger_event_stream(narrow, f"{out}/plain")
    )


def test_callback_batch_read_volume_does_not_scale_with_history(
    narrow, tmp_path, opened
):
    def measure_bytes_read(scale):
        source = IncrementalSource(tmp_path / f"in{scale}")
        ids = range(2000 * scale)
        source.add(
            app_users=[user(n) for n in ids],
            ledger_entries=[
                ledger_row(
                    n, n, "deposit", n, payment_method="wata", external_id=str(n)
                )
                for n in ids
            ],
            payment_callbacks=[paid(1, "5", 5, 5), paid(2, "new", 6, 100)],
        )
        table_bucketing_run(
            narrow,
            source.data_dir,
            buckets=3 * scale,
            output_dir=f"{tmp_path}/buckets{scale}",
        )
        opened.clear()
        settlements = payment_callback_stream(narrow, f"{tmp_path}/buckets{scale}")
        assert collect_by_key(settlements, "callback_id", "outcome") == {
            1: "already_booked",
            2: "credited",
        }
        return sum(file.stat().st_size for file in opened)

    assert measure_bytes_read(10) < 2 * measure_bytes_read(1)


def test_bucketed_ledger_applies_correction_and_compacts_appends(
    narrow, arrivals, out, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_APPENDED_PARTS", 1)
    table_bucketing_run(
        narrow,
        arrivals.add(app_users=[user(1)]),
        buckets=1,
        output_dir=f"{out}-buckets",
    )
    for callback in [
        paid(5, "a", 1, 100),
        paid(4, "a", 1, 1),
        paid(6, "b", 1, 2),
        paid(7, "c", 1, 4),
    ]:
        arrivals.add(payment_callbacks=[callback])
        payment_callback_stream(narrow, f"{out}-buckets", output_dir=out)
    after = load_latest_state(Shop.open(narrow, arrivals.data_dir), out)
    assert collect_by_key(after.ledger, "id", "amount_kopeks") == {2: 1, 3: 2, 4: 4}
    assert (
        collect_scalar(after.users, "balance_kopeks"),
        len(after.snapshot.tables["ledger_entries"].paths),
    ) == (7, 2)


def test_late_report_reads_only_matching_date_partitions(narrow, arrivals, out, opened):
    def run_stream(days_ago, byte_count):
        rows = [
            {
                "panel_uuid": "a",
                "metric": "usage",
                "ts": ago(days=n),
                "byte_count": byte_count,
            }
            for n in days_ago
        ]
        return daily_traffic_stream(
            narrow, arrivals.add(traffic_samples=rows), output_dir=out, threshold_gb=1
        )

    run_stream(range(20), 2**30 - 1)
    opened.clear()
    assert collect_by_key(run_stream([0, 15], 1), "usage_date", "total_bytes") == {
        ago(days=n).date(): 2**30 for n in (0, 15)
    }
    history_files = [
        file for file in opened if file.parents[1].name in ("usage_log", "usage_totals")
    ]
    assert len({file.parent for file in history_files}) == 4
