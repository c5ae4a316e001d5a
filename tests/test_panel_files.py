"""The panel's saved JSON files give the same feed however they are compressed or split."""

import json

import pyarrow.parquet as pq
import pytest

from subledger.maintenance.ingest import panel_file_ingest
from subledger.panel.accounts import panel_snapshot_load
from subledger.panel.drift import panel_drift
from subledger.sources.panel_files import IncompleteListing, read_panel_files
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Snapshot
from subledger.streaming.webhooks import panel_webhook_stream
from tests.tables import NOW, ago, as_json, row_multiset, collect_by_key
from tests.test_text_files import create_session_with_split_size, write_files

ACCOUNT_UUID_EXPR = "get_json_object(payload, '$.uuid')"


def make_page_json(total, *accounts):
    return json.dumps(
        {"response": {"users": [{"uuid": name} for name in accounts], "total": total}},
        indent=2,
    )


def webhook(account, event="user.enabled", timestamp=ago(hours=1)):
    return as_json({"event": event, "timestamp": timestamp, "data": {"uuid": account}})


@pytest.mark.parametrize("split_bytes", [500, 2**27])
def test_records_keep_their_order_at_any_split_size(spark, tmp_path, split_bytes):
    accounts = [f"счёт {n % 70}" for n in range(120)]
    texts = {
        ("webhooks", f"day {n}/all"): "\r\n".join(map(webhook, accounts[20 * n :][:20]))
        for n in range(3)
    }
    texts |= {
        ("listing", f"{n}.json"): make_page_json(60, *accounts[20 * n :][:20])
        for n in range(3, 6)
    }
    records = read_panel_files(
        create_session_with_split_size(spark, split_bytes),
        write_files(tmp_path / "my files", texts),
    )
    assert collect_by_key(
        records, "seq", "source", "file_name", "place", ACCOUNT_UUID_EXPR
    ) == {
        n + 1: (*list(texts)[n // 20], n % 20 + 1, account)
        for n, account in enumerate(accounts)
    }


def test_broken_records_are_quarantined_with_their_text(spark, shop_dir, tmp_path, out):
    # The damage is made up for the test.
    lines = [
        webhook("a"),
        " ",
        webhook("b")[:-3],
        webhook("c", None),
        webhook("d", "listing"),
        webhook("e", "x", "?"),
    ]
    cut_off = make_page_json(3, "g", "h")[:-9]
    texts = {
        ("listing", "1"): cut_off,
        ("listing", "2"): make_page_json(3, "f"),
        ("webhooks", "all"): "\n".join(lines),
    }
    files_dir = write_files(tmp_path / "panel", texts)
    panel_file_ingest(
        spark, shop_dir(), files_dir=files_dir, allow_partial=True, output_dir=out
    )
    after = Shop.open(spark, out)
    assert collect_by_key(
        after.table("panel_feed"), ACCOUNT_UUID_EXPR, "event_name", "sent_at"
    ) == {
        "a": ("user.enabled", ago(hours=1)),
        "e": ("x", None),
        "f": ("listing", NOW),
    }
    assert collect_by_key(
        after.table("quarantined_panel_records"),
        "(file_name, place)",
        "problem",
        "payload",
    ) == {
        ("all", 3): ("unreadable", lines[2]),
        ("all", 4): ("no_event", lines[3]),
        ("all", 5): ("reserved_event", lines[4]),
        ("1", 1): ("unreadable", cut_off),
    }


@pytest.mark.parametrize(
    "pages, complaint",
    [
        ([], "no page"),
        ([make_page_json(3, "a", "b")], "2 of 3"),
        (
            [make_page_json(1, "a"), '{"message": "Unauthorized"}'],
            "1.json is not a readable page",
        ),
    ],
    ids=["none", "short", "error"],
)
def test_a_list_that_is_not_whole_is_refused(
    spark, shop_dir, tmp_path, out, pages, complaint
):
    files_dir = write_files(
        tmp_path / "panel",
        {("listing", f"{n}.json"): text for n, text in enumerate(pages)},
    )
    with pytest.raises(IncompleteListing, match=complaint):
        panel_file_ingest(spark, shop_dir(), files_dir=files_dir, output_dir=out)
    assert Snapshot.published_in(spark, out) is None


def test_a_panel_without_accounts_or_webhooks_has_an_empty_feed(spark, tmp_path):
    assert read_panel_files(
        spark, write_files(tmp_path, {("listing", "1.json"): make_page_json(0)})
    ).isEmpty()


def test_the_panel_jobs_give_the_same_results_from_files(
    spark, sample_dir, tmp_path, out
):
    def parsed(row):
        try:
            return json.loads(row["payload"] or "null")
        except ValueError:
            return row["payload"]

    feed = pq.read_table(f"{sample_dir}/panel_feed.parquet").sort_by("seq").to_pylist()
    accounts = [parsed(row) for row in feed if row["event_name"] == "listing"]
    texts = {
        ("webhooks", "all.jsonl"): "\n".join(
            as_json(
                {
                    "event": row["event_name"],
                    "timestamp": row["sent_at"],
                    "data": parsed(row),
                }
            )
            for row in feed
            if row["event_name"] != "listing"
        )
    }
    for start in range(0, len(accounts), 300):
        answer = {
            "response": {"total": len(accounts), "users": accounts[start : start + 300]}
        }
        texts["listing", f"{start:06}.json"] = json.dumps(
            answer, indent=1, ensure_ascii=False
        )
    files_dir = write_files(tmp_path / "panel", texts)
    panel_file_ingest(
        create_session_with_split_size(spark, 2**16),
        sample_dir,
        files_dir=files_dir,
        output_dir=out,
    )
    for job in (panel_snapshot_load, panel_drift, panel_webhook_stream):
        assert row_multiset(job(spark, out)) == row_multiset(
            job(spark, sample_dir)
        ), job.__name__
