"""Test helpers for building small input tables and collecting results for comparison."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from subledger.settings import DEFAULTS
from subledger.sources.schemas import NEW_USER_DEFAULTS, TABLES, table_schema

NOW = DEFAULTS.as_of


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def ahead(**duration: float) -> datetime:
    return NOW + timedelta(**duration)


def as_json(fields: Mapping[str, Any]) -> str:
    return json.dumps(fields, default=datetime.isoformat)


def user(user_id: int, **columns: Any) -> dict:
    return {**NEW_USER_DEFAULTS, "id": user_id, "auth_type": "telegram", **columns}


def subscription(subscription_id: int, user_id: int, **columns: Any) -> dict:
    defaults = {
        "status": "active",
        "is_trial": False,
        "is_daily_paused": False,
        "end_date": ahead(days=20),
    }
    return {**defaults, "id": subscription_id, "user_id": user_id, **columns}


def ledger_row(
    row_id: int, user_id: int, entry_type: str, amount_kopeks: int, **columns: Any
) -> dict:
    defaults = {
        "payment_method": "yookassa",
        "is_completed": True,
        "created_at": ago(days=1),
    }
    return {
        **defaults,
        "id": row_id,
        "user_id": user_id,
        "entry_type": entry_type,
        "amount_kopeks": amount_kopeks,
        **columns,
    }


def earning(
    row_id: int, user_id: int, referral_id: int, amount_kopeks: int, **columns: Any
) -> dict:
    base_row = {
        "id": row_id,
        "user_id": user_id,
        "referral_id": referral_id,
        "amount_kopeks": amount_kopeks,
    }
    return {
        **base_row,
        "reason": "referral_commission_topup",
        "created_at": ago(days=1),
        **columns,
    }


def registration(row_id: int, campaign_id: int, user_id: int, **columns: Any) -> dict:
    return {
        "id": row_id,
        "campaign_id": campaign_id,
        "user_id": user_id,
        "bonus_type": "none",
        **columns,
    }


def catalog_entry(
    kind: str, entry_id: int, *, is_active: bool | None = True, **fields: Any
) -> dict:
    details = {
        name: json.dumps(value) if isinstance(value, dict) else value
        for name, value in fields.items()
    }
    return {
        "id": entry_id,
        "kind": kind,
        "title": f"{kind} {entry_id}",
        "is_active": is_active,
        kind: details,
    }


def record(
    row_id: int,
    table_name: str,
    user_id: int | None,
    subscription_id: int | None = None,
    **fields: Any,
) -> dict:
    foreign_keys = {"user_id": user_id, "subscription_id": subscription_id}
    return {
        "row_id": row_id,
        "table_name": table_name,
        **foreign_keys,
        "row_json": as_json(fields),
    }


def legacy_row(source_table: str, source_pk: str, **fields: Any) -> dict:
    return {
        "source_table": source_table,
        "source_pk": source_pk,
        "row_data": as_json(fields),
    }


def text_file(file_kind: str, lines: Iterable[str], first_line: int = 1) -> list[dict]:
    return [
        {
            "line_no": line_no,
            "file_kind": file_kind,
            "file_name": file_kind,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, first_line)
    ]


def arrow_table(name: str, table_rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(table_rows), to_arrow_schema(table_schema(name)))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name in {*TABLES, *tables}:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _normalise_value(value: Any) -> Any:
    if isinstance(value, (float, Decimal)):
        return float(f"{value:.11g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, (list, tuple, dict)):
        return tuple(
            map(_normalise_value, value.values() if isinstance(value, dict) else value)
        )
    return value


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(
        map(
            _normalise_value,
            (df.selectExpr(*columns) if columns else df).toArrow().to_pylist(),
        )
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each ``key`` value to its row's column value, or a tuple for multiple columns. Keys must be unique."""
    rows = list(row_multiset(df, key, *columns).elements())
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def collect_scalar(df: DataFrame, agg_expr: str) -> Any:
    return df.selectExpr(agg_expr).first()[0]


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = TABLES
) -> tuple[list[str], Counter]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, Counter(map(_normalise_value, result.fetchall()))


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` plan. Capturing stdout instead would mix up plans from concurrent threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
