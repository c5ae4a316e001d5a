"""Test streaming state retention: eviction, correctness after eviction, and late data handling."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from subledger.functions.numbers import GIB
from subledger.settings import DEFAULTS
from subledger.sources.shop import Shop
from subledger.streaming.bursts import start_burst_stream
from subledger.streaming.runner import load_latest_state
from subledger.streaming.traffic import daily_traffic_stream, traffic_spike_stream
from tests.tables import row_multiset, collect_by_key, text_file
from tests.test_event_time import january, usage_report


@pytest.fixture
def drain(narrow, arrivals, out):
    def run_on_day(job, day, keep_days, **tables):
        settings = replace(DEFAULTS, as_of=january(day, 12))
        return job(
            narrow,
            arrivals.add(**tables),
            keep_days=keep_days,
            settings=settings,
            output_dir=out,
        )

    return run_on_day


@pytest.fixture
def days_in(narrow, arrivals, out):
    def collect_days(table_name, timestamp_col):
        table = load_latest_state(Shop.open(narrow, arrivals.data_dir), out).table(
            table_name
        )
        return sorted(
            day
            for (day,) in row_multiset(
                table,
                f"unix_seconds({timestamp_col}) div 86400 - unix_date(date'2023-12-31')",
            )
        )

    return collect_days


def test_evicted_day_keeps_its_result_and_ignores_late_data(drain, days_in):
    def collect_high_usage_days(day, keep_days, *reports):
        result = drain(
            daily_traffic_stream, day, keep_days, traffic_samples=list(reports)
        )
        return collect_by_key(result, "day(usage_date)", f"total_bytes div {GIB}")

    old = usage_report(january(3, microseconds=-1), 60 * GIB)
    recent = usage_report(january(3), 30 * GIB)
    assert collect_high_usage_days(3, 2, old, recent, usage_report(january(31), 1)) == {
        2: 60
    }
    assert days_in("usage_log", "ts") == [2, 3, 31]
    assert collect_high_usage_days(
        5, 2, recent, usage_report(january(3, 5), 25 * GIB)
    ) == {2: 60, 3: 55}
    assert (
        days_in("usage_log", "ts")
        == days_in("usage_totals", "last_report_at")
        == [3, 31]
    )
    assert collect_high_usage_days(5, None, usage_report(january(2), 51 * GIB)) == {
        2: 60,
        3: 55,
    }
    assert days_in("usage_log_overdue", "ts") == [2]


def test_detects_spike_across_retention_cutoff(drain, days_in):
    def make_counter_sample(ts, gb):
        return {**usage_report(ts, gb * GIB), "metric": "counter"}

    drain(
        traffic_spike_stream,
        2,
        1,
        traffic_samples=[
            make_counter_sample(january(1), 0),
            make_counter_sample(january(3, minutes=-10), 1),
        ],
    )
    spikes = drain(
        traffic_spike_stream,
        4,
        1,
        traffic_samples=[
            make_counter_sample(january(3), 9),
            make_counter_sample(january(1, minutes=10), 7),
        ],
    )
    assert row_multiset(spikes, "ts", "delta_bytes") == {(january(3), 8 * GIB): 1}
    assert (days_in("counter_log", "ts"), days_in("counter_log_overdue", "ts")) == (
        [2, 3],
        [1],
    )


def test_chat_aggregates_persist_after_log_eviction(drain, days_in):
    def make_start_log(day, count):
        return text_file(
            "bot",
            [f"2024-01-0{day} 10:00:00,000 - bot - INFO - 📩 Сообщение от ID:5: /start"]
            * count,
        )

    drain(start_burst_stream, 1, 0, text_lines=make_start_log(1, 4))
    assert row_multiset(
        drain(start_burst_stream, 9, 0, text_lines=make_start_log(9, 1)),
        "peak_burst",
        "starts",
    ) == {(4, 5): 1}
    assert days_in("start_log", "started_at") == [9]


def test_rejects_negative_keep_days(drain):
    with pytest.raises(StreamingQueryException, match="cannot be negative"):
        drain(
            daily_traffic_stream, 3, -1, traffic_samples=[usage_report(january(3), 1)]
        )
