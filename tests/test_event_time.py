"""Tests for watermarked streams: exactly-once output, recovery, late data and state eviction."""

from datetime import UTC, datetime, timedelta

from subledger.functions.numbers import GIB
from subledger.functions.times import SECOND
from subledger.operators.series import find_event_bursts
from subledger.sources.shop import Shop
from subledger.streaming.counters import live_spike_stream
from subledger.streaming.promos import promo_stacking_stream
from subledger.streaming.runner import load_latest_state
from subledger.streaming.traffic import daily_traffic_stream
from subledger.streaming.usage import usage_day_close_stream
from tests.feeds import Feed, counter_rows, drain_with_restart, whole
from tests.tables import ahead, row_multiset, collect_by_key


def january(day, hour=0, **offset):
    return datetime(2024, 1, day, hour, tzinfo=UTC) + timedelta(**offset)


def read_state_store(spark, output_dir, **options):
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(f"{output_dir}/progress/batches")
    )


def usage_report(timestamp, byte_count, node_uuid="n"):
    return {
        "panel_uuid": "a",
        "metric": "usage",
        "ts": timestamp,
        "node_uuid": node_uuid,
        "byte_count": byte_count,
    }


def test_usage_from_out_of_order_batches_matches_full_run_and_high_traffic_days(
    narrow, sample_dir, tmp_path, out, monkeypatch
):
    feed = Feed(sample_dir, "traffic_samples", tmp_path / "feed", shuffled=True)
    daily_usage = drain_with_restart(
        narrow, usage_day_close_stream, feed, out, monkeypatch
    )
    assert row_multiset(daily_usage) == whole(usage_day_close_stream, sample_dir)
    daily_totals = row_multiset(
        daily_usage.groupBy("panel_uuid", "usage_date").sum("total_bytes")
    )
    assert {row for row in daily_totals if row[2] >= 50 * GIB} == {
        row[:3] for row in whole(daily_traffic_stream, sample_dir)
    }
    published = load_latest_state(Shop.open(narrow, sample_dir), out).table(
        "usage_book"
    )
    assert set(
        row_multiset(published, "panel_uuid", "usage_date", "node_uuid").values()
    ) == {1}


def test_daily_window_closes_once_and_late_reports_become_corrections(
    narrow, arrivals, out
):
    def run_stream(*reports):
        daily_usage = usage_day_close_stream(
            narrow, arrivals.add(traffic_samples=list(reports)), output_dir=out
        )
        return collect_by_key(
            daily_usage, "(day(usage_date), node_uuid)", "total_bytes", "reports"
        )

    def read_published_rows(table_name):
        table = load_latest_state(Shop.open(narrow, arrivals.data_dir), out).table(
            table_name
        )
        return sorted(row_multiset(table, "day(usage_date)", "total_bytes").elements())

    first_report = usage_report(january(2, microseconds=-1), 1)
    run_stream(
        first_report,
        first_report,
        usage_report(january(1), 2, None),
        usage_report(january(1), 2, ""),
        usage_report(january(3, 20), 4),
    )
    assert read_published_rows("usage_book") == [(1, 1), (1, 4)]
    # The Jan 2 window closed empty. Jan 3 is still open, so its report is on time despite being behind the watermark.
    delayed_reports = [
        usage_report(january(1, 5), 8),
        usage_report(january(2, 5), 16),
        usage_report(january(3, 1), 32),
    ]
    assert run_stream(
        first_report,
        *delayed_reports,
        *delayed_reports,
        usage_report(january(4, 6), 64),
    ) == {
        (1, "n"): (9, 2),
        (1, ""): (4, 2),
        (2, "n"): (16, 1),
        (3, "n"): (36, 2),
        (4, "n"): (64, 1),
    }
    assert (
        read_published_rows("usage_book"),
        read_published_rows("usage_corrections"),
    ) == ([(1, 1), (1, 4), (3, 36)], [(1, 8), (2, 16)])
    for operator_id in (0, 1):
        assert row_multiset(
            read_state_store(narrow, out, operatorId=operator_id), "key.day.start"
        ) == {(january(4),): 1}


def test_promo_flags_from_out_of_order_batches_match_full_run(
    narrow, sample_dir, tmp_path, out, monkeypatch
):
    feed = Feed(sample_dir, "promo_activations", tmp_path / "feed", shuffled=True)
    flags = drain_with_restart(narrow, promo_stacking_stream, feed, out, monkeypatch)
    assert row_multiset(flags) == whole(promo_stacking_stream, sample_dir)


def test_promo_flags_at_window_boundaries_and_after_state_eviction(
    narrow, arrivals, out
):
    def run_stream(activations):
        rows = [
            {"id": n, "user_id": n // 10, "activated_at": activated_at}
            for n, activated_at in activations.items()
        ]
        flags = promo_stacking_stream(
            narrow, arrivals.add(promo_activations=rows), output_dir=out
        )
        return collect_by_key(flags, "activation_id", "in_window", "lapses_at")

    just_inside_window = january(1, 12, microseconds=1)
    noon_activations = dict.fromkeys([11, 12, 13, 14, 21, 22, 23, 24], january(2, 12))
    second_user_flags = dict.fromkeys(
        [21, 22, 23, 24], (5, just_inside_window + timedelta(days=1))
    )
    assert (
        run_stream(
            {
                10: january(1, 12),
                20: just_inside_window,
                **noon_activations,
                30: january(20),
                31: None,
            }
        )
        == second_user_flags
    )
    assert set(row_multiset(read_state_store(narrow, out), "key.user_id")) == {(3,)}
    assert run_stream({15: january(1, 23)}) == second_user_flags | dict.fromkeys(
        [11, 12, 13, 14], (5, january(2, 23))
    )


def test_skewed_key_is_counted_across_partitions(as_if_large):
    seconds = sorted(n * n % 1009 for n in range(3000))
    events = as_if_large.range(3000).selectExpr(
        "int(id < 0) AS key", "timestamp_seconds(id * id % 1009) AS at"
    )
    windows = {
        window_end: [ts for ts in seconds if window_end - 60 < ts <= window_end]
        for window_end in set(seconds)
    }
    bursts = find_event_bursts(events, "key", "at", 60 * SECOND, 170)
    assert collect_by_key(
        bursts, "unix_seconds(at)", "in_window", "unix_seconds(lapses_at)"
    ) == {
        window_end: (len(event_times), event_times[-170] + 60)
        for window_end, event_times in windows.items()
        if len(event_times) >= 170
    }


def test_cooldown_survives_restarts_and_idle_account_state_is_evicted(
    narrow, arrivals, out
):
    def run_stream(samples):
        spikes = live_spike_stream(
            narrow,
            arrivals.add(traffic_samples=samples),
            output_dir=out,
            wait_minutes=0,
        )
        return [
            alerted
            for _, alerted in sorted(
                row_multiset(spikes, "polled_at", "alerted").elements()
            )
        ]

    def read_state_keys():
        return set(
            row_multiset(
                read_state_store(narrow, out, operatorId=0, stateVarName="account"),
                "key.panel_uuid",
            )
        )

    tunnel_samples = [
        {**row, "ts": ahead(seconds=-n)}
        for n in range(500)
        for row in counter_rows("tunnel", (0, n))
    ]
    assert run_stream(
        counter_rows("a", (0, 0), (10, 1), (10, 5), (20, 9), (60, 0), (70, 5))
        + tunnel_samples
    ) == [True]
    assert read_state_keys() == {("a",), ("tunnel",)}
    late_samples = counter_rows("a", (20, 99))
    assert run_stream(
        counter_rows("a", (80, 10), (100, 99))
        + late_samples
        + counter_rows("b", (24 * 60, 0))
    ) == [True, False, True]
    assert read_state_keys() == {("a",)}


def test_future_dated_sample_does_not_suppress_spike_detection(narrow, arrivals, out):
    def run_stream(samples):
        spikes = live_spike_stream(
            narrow,
            arrivals.add(traffic_samples=samples),
            output_dir=out,
            wait_minutes=0,
        )
        return collect_by_key(spikes, "panel_uuid", "delta_bytes")

    future_samples = [
        {**row, "ts": datetime.now(UTC) + timedelta(days=400)}
        for row in counter_rows("b", (0, 0))
    ]
    assert run_stream(counter_rows("a", (0, 0)) + future_samples) == {}
    assert run_stream(counter_rows("a", (10, 7), (30, 7))) == {"a": 7 * GIB}
