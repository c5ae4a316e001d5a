"""Rebuild the core tables from a possibly corrupt JSON dump."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from subledger.functions.columns import alias_columns, indicator, or_else
from subledger.maintenance.dump import (
    DUMPED_TABLES,
    JSON_OPTIONS,
    nested_column_parsers,
)
from subledger.maintenance.references import (
    CATALOG,
    DROP_ROW,
    USERS,
    ForeignKey,
    get_foreign_keys,
    sort_tables_topologically,
    join_parent,
)
from subledger.operators.joins import select_flagged_keys, lookup
from subledger.operators.merging import union_and_sum, union_by_name
from subledger.plans.steps import publish_once
from subledger.settings import DEFAULTS
from subledger.sources.feeds import PAYMENT_KEY
from subledger.sources.schemas import TABLES, table_schema
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize, new_run_folder
from subledger.storage.snapshots import Snapshot, SnapshotWriter, StoredTable


class UniqueKey(NamedTuple):
    """A unique constraint on ``columns`` for rows matching ``where``. Keys containing a null never conflict."""

    columns: list[str]
    where: str = "true"


# Unique constraints in addition to each table's primary key.
UNIQUE_KEYS = {
    "app_users": [UniqueKey(["telegram_id"])],
    "ledger_entries": [UniqueKey(PAYMENT_KEY)],
    "subscriptions": [
        UniqueKey(["user_id", "tariff_id"], "status IN ('active', 'trial', 'limited')")
    ],
}
IS_KEPT = "(_verdict IS NULL OR _verdict.outcome = 'cleared')"


def _primary_key(name: str) -> list[str]:
    return ["kind", "id"] if name == CATALOG else ["id"]


def _resolve_dump_table(dump: Snapshot, name: str) -> StoredTable:
    """Resolve a table's paths against the dump's current folder, as the dump may have moved since it was written."""
    stored_table = dump.tables[name]
    return replace(
        stored_table,
        paths=[
            "/".join([dump.folder, *path.split("/")[-2:]])
            for path in stored_table.paths
        ],
    )


def _apply_verdict(
    df: DataFrame, condition: Column, outcome: str, reason: str
) -> DataFrame:
    """Set ``_verdict`` on rows matching ``condition``, preserving any existing verdict."""
    verdict = when(
        condition, struct(*alias_columns(outcome=lit(outcome), reason=lit(reason)))
    )
    return df.withColumn("_verdict", coalesce("_verdict", verdict))


def _read_dump_records(spark: SparkSession, dump: Snapshot, name: str) -> DataFrame:
    """Parse a table's JSON lines into typed rows, adding a unique ``_line`` and the ``_text`` of unreadable records."""
    schema = table_schema(name)
    nested_parsers = nested_column_parsers(name)
    flat_fields = [
        f"{field.name} {'string' if field.name in nested_parsers else field.dataType.simpleString()}"
        for field in schema
    ]
    raw_records = spark.read.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord="_text", **JSON_OPTIONS
    ).json(
        _resolve_dump_table(dump, f"{name}_json").paths,
        ", ".join([*flat_fields, "_text string"]),
    )
    validated = _apply_verdict(
        raw_records.withColumn("_verdict", lit(None)),
        col("_text").isNotNull(),
        "unreadable",
        "bad record",
    )
    for column in _primary_key(name):
        validated = _apply_verdict(
            validated, col(column).isNull(), "unreadable", f"no {column}"
        )
    for column in nested_parsers:
        is_malformed = col(column).isNotNull() & try_parse_json(column).isNull()
        validated = _apply_verdict(
            validated, is_malformed, "unreadable", f"bad {column}"
        )
    return materialize(
        validated.withColumns(
            {
                **nested_parsers,
                "_text": when(
                    col("_verdict").isNotNull(),
                    coalesce("_text", _record_to_json(name)),
                ),
                "_line": struct(
                    "id",
                    *alias_columns(
                        content=xxhash64(*schema.names),
                        place=monotonically_increasing_id(),
                    ),
                ),
            }
        )
    )


def _record_to_json(name: str) -> Column:
    return to_json(struct(*table_schema(name).names), JSON_OPTIONS)


def _with_dangling_flag(df: DataFrame, fk: ForeignKey, parents: DataFrame) -> DataFrame:
    valid_parents = parents.filter(IS_KEPT).filter(
        col("kind") == fk.kind if fk.kind else lit(True)
    )
    joined = join_parent(df, fk, select_flagged_keys(valid_parents, "_found", "id"))
    return joined.withColumn(
        "_dangles", fk.named_id.isNotNull() & col("_found").isNull()
    ).drop("_found")


def _flag_conflicts(df: DataFrame, key: UniqueKey) -> DataFrame:
    candidates = df.filter(IS_KEPT).filter(key.where).dropna(subset=key.columns)
    key_counts = candidates.groupBy(key.columns).agg(
        *alias_columns(_first=F.min("_line"), _rivals=count("*"))
    )
    joined = lookup(
        df, materialize(key_counts.filter("_rivals > 1")), key.columns, spread="_line"
    )
    is_duplicate = expr(f"{key.where} AND _line != _first")
    return _apply_verdict(
        joined, is_duplicate, "conflict", f"repeats {' and '.join(key.columns)}"
    ).select(df.columns)


def _judged(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Validate a table's foreign keys and unique constraints, recording violations in ``_verdict``.

    Orphans are rejected first so they cannot displace valid rows during deduplication. The catalog skips foreign
    key checks to preserve the administrators' configuration.
    """
    foreign_keys = [] if name == CATALOG else get_foreign_keys(name, df.columns)
    for fk in (fk for fk in foreign_keys if fk.on_delete == DROP_ROW):
        flagged = _with_dangling_flag(df, fk, parents[fk.parent])
        df = _apply_verdict(flagged, col("_dangles"), "orphan", f"unknown {fk.column}")
    for key in [UniqueKey(_primary_key(name)), *UNIQUE_KEYS.get(name, [])]:
        df = _flag_conflicts(df, key)
    for fk in (fk for fk in foreign_keys if fk.on_delete != DROP_ROW):
        flagged = _with_dangling_flag(
            df, fk, df if name == USERS else parents[fk.parent]
        )
        cleared = flagged.withColumn(fk.column, when(~col("_dangles"), col(fk.column)))
        df = _apply_verdict(cleared, col("_dangles"), "cleared", f"unknown {fk.column}")
    return materialize(df)


def _record_id_columns(name: str) -> list[Column]:
    return alias_columns(
        table_name=lit(name),
        kind="kind" if name == CATALOG else lit(""),
        record_id="id",
    )


def _select_outcomes(name: str, validated: DataFrame) -> DataFrame:
    def value_if_kept(column: str | None, data_type: str) -> Column:
        return when(
            expr(IS_KEPT), col(column) if column in validated.columns else None
        ).cast(data_type)

    return validated.filter("_text IS NULL").select(
        *_record_id_columns(name),
        *alias_columns(
            outcome=or_else("_verdict.outcome", "restored"),
            created_at=value_if_kept("created_at", "timestamp"),
            amount_kopeks=value_if_kept(DUMPED_TABLES[name], "bigint"),
        ),
    )


def _select_quarantined(name: str, validated: DataFrame) -> DataFrame:
    record = coalesce("_text", _record_to_json(name)).alias("record")
    return validated.filter(f"NOT {IS_KEPT}").select(
        *_record_id_columns(name), "_verdict.*", record
    )


def _report(manifest: DataFrame, writer: SnapshotWriter) -> DataFrame:
    """Reconcile written and quarantined row counts against the manifest. ``unaccounted`` counts lost records."""
    counts = union_and_sum(
        manifest.selectExpr("table_name", "row_count AS dumped"),
        *(
            writer.read(name).select(*alias_columns(table_name=lit(name), kept=1))
            for name in DUMPED_TABLES
        ),
        writer.read("recovery_quarantine").select(
            "table_name",
            *alias_columns(
                quarantined=1, unreadable=indicator(col("outcome") == "unreadable")
            ),
        ),
        by=["table_name"],
    )
    return counts.withColumn("unaccounted", expr("dumped - kept - quarantined"))


def dump_recovery_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the core tables from the dump in ``data_dir`` in dependency order and return each record's outcome.

    The dump must come from ``backup_export``; nothing outside its folder is read. A record is an ``orphan`` if its
    user or campaign was not recovered, and a ``conflict`` if a recovered record with a lower id has the same unique
    key. These records and any unreadable lines are written to ``recovery_quarantine`` with a reason. If a record's
    referrer or tariff was not recovered, that foreign key is set to null and the record is marked ``cleared``. All
    others are ``restored`` unchanged. ``recovery_report`` reconciles row counts against the dump's manifest. Tables
    not included in the dump are empty in the output.
    """
    dump = Snapshot.published_in(spark, str(data_dir))
    if dump is None or "dump_manifest" not in dump.tables:
        raise FileNotFoundError(f"{data_dir} holds no finished dump")

    def write(writer: SnapshotWriter) -> None:
        records = {
            name: _read_dump_records(spark, dump, name) for name in DUMPED_TABLES
        }
        validated_tables = {}
        for name in sort_tables_topologically(records):
            validated_tables[name] = _judged(name, records[name], validated_tables)
        writer.write_all(
            {
                **{
                    name: df.filter(IS_KEPT).select(table_schema(name).names)
                    for name, df in validated_tables.items()
                },
                "recovered_records": union_by_name(
                    _select_outcomes(name, df) for name, df in validated_tables.items()
                ),
                "recovery_quarantine": union_by_name(
                    _select_quarantined(name, df)
                    for name, df in validated_tables.items()
                ),
            }
        )
        writer.write(
            "recovery_report",
            _report(_resolve_dump_table(dump, "dump_manifest").read(spark), writer),
        )

    empty_snapshot = Snapshot(
        dump.folder,
        {name: StoredTable([], table_schema(name).jsonValue()) for name in TABLES},
    )
    output_dir = output_dir or new_run_folder(spark, "recovery")
    return publish_once(
        Shop(spark, empty_snapshot, DEFAULTS), output_dir, "Dump recovery", write
    ).table("recovered_records")
