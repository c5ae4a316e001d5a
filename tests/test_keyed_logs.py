"""Tests that keyed stream logs are bucketed as they grow and each batch reads only the matching buckets."""

from subledger.plans.steps import publish_once
from subledger.sources.shop import Shop
from subledger.storage import layouts
from subledger.streaming import runner
from subledger.streaming.clicks import BUTTON_USERS, click_stats_stream
from subledger.streaming.runner import KeyedLog, load_latest_state
from subledger.streaming.webhooks import (
    SUBSCRIPTION_STATES,
    WEBHOOK_LOG,
    panel_webhook_stream,
)
from tests.feeds import Feed, whole
from tests.tables import row_multiset


def force_early_bucketing(monkeypatch, bucket_bytes):
    monkeypatch.setattr(layouts, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(layouts, "MOST_BUCKETS", 8)
    monkeypatch.setattr(runner, "COMPACT_EVERY_BATCHES", 1)


def test_bucketed_log_preserves_duplicates_and_prunes_buckets_on_lookup(
    spark, shop_dir, out, monkeypatch
):
    force_early_bucketing(monkeypatch, 100)
    log = KeyedLog("visits", ["visitor"])
    shop = Shop.open(spark, shop_dir())
    visits = spark.range(200).selectExpr(
        "nullif(id % 100, 0) AS visitor", "id AS visit"
    )
    for batch_id in range(2):
        changes = log.append(shop, visits, batch_id)
        shop = publish_once(
            shop, f"{out}/{batch_id}", "visit", lambda writer: writer.write_all(changes)
        )
    matched_visits = log.matching(shop, spark.range(7, 8).toDF("visitor"))
    assert row_multiset(matched_visits, "visitor", "visit") == {(7, 7): 2, (7, 107): 2}
    assert (
        len(matched_visits.inputFiles()),
        len(shop.table("visits").inputFiles()),
    ) == (1, 8)
    assert row_multiset(shop.table("visits")) == row_multiset(visits.union(visits))


def run_bucketed_stream(spark, job, feed, output_dir, monkeypatch):
    force_early_bucketing(monkeypatch, 100)
    feed.deliver(0, 1, 2)
    result = row_multiset(
        job(spark, feed.data_dir, output_dir=output_dir, files_per_batch=1)
    )
    return (
        result,
        load_latest_state(Shop.open(spark, feed.data_dir), output_dir).before(),
    )


def test_late_webhooks_are_replayed_from_buckets(
    narrow, sample_dir, tmp_path, out, monkeypatch
):
    feed = Feed(sample_dir, "panel_feed", tmp_path / "feed", shuffled=True)
    states, before_last_batch = run_bucketed_stream(
        narrow, panel_webhook_stream, feed, out, monkeypatch
    )
    assert before_last_batch.layout(WEBHOOK_LOG.name) and before_last_batch.layout(
        SUBSCRIPTION_STATES.name
    )
    assert states == row_multiset(panel_webhook_stream(narrow, sample_dir))


def test_click_stream_looks_up_returning_users_in_buckets(
    narrow, sample_dir, tmp_path, out, monkeypatch
):
    feed = Feed(sample_dir, "events", tmp_path / "feed", shuffled=True)
    stats, before_last_batch = run_bucketed_stream(
        narrow, click_stats_stream, feed, out, monkeypatch
    )
    assert before_last_batch.layout(BUTTON_USERS.name)
    assert stats == whole(click_stats_stream, sample_dir)
