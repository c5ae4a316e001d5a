"""Generate fuzzed copies of the sample tables. All corruption is synthetic.

Values are copied between rows, set to null in nullable columns, or replaced with boundary values of the business
rules. JSON is truncated, and a third of the rows share one hot key to simulate skew.
"""

import json
import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tests.tables import NOW

NON_NULLABLE_COLUMNS = {
    "app_users": {
        "id",
        "auth_type",
        "email_verified",
        "partner_status",
        "has_made_first_topup",
        "has_had_paid_subscription",
        "promo_offer_discount_percent",
    },
    "subscriptions": {"id", "user_id", "end_date", "is_daily_paused"},
    "ledger_entries": {"id", "user_id", "entry_type", "amount_kopeks"},
    "referral_earnings": {"id", "user_id", "referral_id", "amount_kopeks", "reason"},
    "campaign_registrations": {"id", "campaign_id", "user_id", "bonus_type"},
    "payment_callbacks": {"callback_id", "payment_method"},
    "panel_feed": {"seq"},
    "traffic_samples": {"metric", "ts"},
    "text_lines": {"line_no", "file_kind", "file_name", "line_text"},
    "legacy_rows": {"source_pk", "source_table", "row_data"},
    "backup_rows": {"row_id", "table_name", "row_json"},
    "events": {"event_id"},
    "shop_catalog": {"id", "kind"},
    "promo_code_terms": {"id", "code"},
    "promo_activations": {"id"},
}
SKEWED_VALUES = {
    "user_id": 2,
    "referred_by_id": 2,
    "campaign_id": 1,
    "external_id": "hot",
    "username": "Same_Handle",
}
JSON_COLUMNS = {
    "row_json",
    "row_data",
    "payload",
    "metadata_json",
    "notification_settings",
    "props",
}
# Discriminator columns that identify the record type in tables that store several types.
KIND_COLUMNS = {"table_name", "source_table", "kind", "file_kind", "metric"}

EDGE_TIME_OFFSETS = [
    *(timedelta(minutes=minutes) for minutes in (0, 1, 5, 10, 15, 120)),
    *(timedelta(days=days) for days in (1, 2, 3, 4, 5, 6, 7, 14, 30, 31, 60, 90, 365)),
]
EDGE_NUMBERS = [-1, 0, 0, 1, 20, 101, 10_000]


def _random_edge_timestamp(rng: random.Random) -> datetime:
    return (
        NOW
        + rng.choice([-1, -1, 1]) * rng.choice(EDGE_TIME_OFFSETS)
        + timedelta(seconds=rng.choice([0, 0, 1, -1]))
    )


def _to_edge_case(value: Any, rng: random.Random) -> Any:
    """Return an edge-case value of the same type. For a dict, only a random subset of fields is changed."""
    match value:
        case bool():
            return not value
        case int() | float():
            return type(value)(rng.choice([*EDGE_NUMBERS, -value]))
        case datetime():
            return _random_edge_timestamp(rng).replace(tzinfo=value.tzinfo)
        case str() if re.fullmatch(r"\d{4}-\d\d-\d\dT\S+", value):
            return _random_edge_timestamp(rng).isoformat()
        case str():
            return rng.choice(["", value.upper()])
        case list():
            return rng.choice([[], value * 2])
        case dict():
            return {
                name: rng.choices([field, None, _to_edge_case(field, rng)], [7, 1, 2])[
                    0
                ]
                for name, field in value.items()
            }
    return value


def _fuzz_json(text: str, rng: random.Random) -> str:
    if rng.random() < 0.2:
        return text[: rng.randrange(len(text))]
    try:
        return json.dumps(_to_edge_case(json.loads(text), rng))
    except ValueError:
        return text


def _fuzz_row(
    row: dict, same_kind_rows: list[dict], non_nullable: set[str], seed: int
) -> dict:
    # Seed with the row's contents so that duplicate rows remain duplicates after fuzzing.
    rng = random.Random(f"{seed}{row}")
    key, *columns = row
    fuzzed_row = dict(row)
    for column in sorted({*columns, *({key} - non_nullable)} - KIND_COLUMNS):
        draw, value = rng.random(), row[column]
        if column in SKEWED_VALUES and rng.random() < 1 / 3:
            fuzzed_row[column] = SKEWED_VALUES[column]
        elif draw < 0.06 and column not in non_nullable:
            fuzzed_row[column] = None
        elif draw < 0.2:
            fuzzed_row[column] = rng.choice(same_kind_rows)[column]
        elif column in JSON_COLUMNS and value and draw < 0.6:
            fuzzed_row[column] = _fuzz_json(value, rng)
        elif draw < (0.6 if isinstance(value, (dict, datetime)) else 0.26):
            fuzzed_row[column] = _to_edge_case(value, rng)
    return fuzzed_row


def write_fuzzed_copy(data_dir: str, output_dir: Path, seed: int) -> str:
    for name, non_nullable in NON_NULLABLE_COLUMNS.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows_by_kind = defaultdict(list)
        for row in table.to_pylist():
            rows_by_kind[
                tuple(row[column] for column in KIND_COLUMNS & row.keys())
            ].append(row)
        fuzzed_rows = [
            _fuzz_row(row, rows, non_nullable, seed)
            for rows in rows_by_kind.values()
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(fuzzed_rows, table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
