"""Export the core tables as a portable JSON dump."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    isnan,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from subledger.functions.columns import alias_columns
from subledger.functions.numbers import total
from subledger.operators.merging import union_by_name
from subledger.plans.steps import publish_once
from subledger.sources.schemas import table_schema
from subledger.sources.shop import Shop
from subledger.storage.scratch import new_run_folder
from subledger.storage.snapshots import Export, SnapshotWriter
from subledger.storage.spreadsheets import ISO_TIMESTAMP_OPTIONS

# Maps each dumped table to the column summed as its control total in the manifest, if any.
DUMPED_TABLES = {
    "app_users": "balance_kopeks",
    "subscriptions": None,
    "ledger_entries": "amount_kopeks",
    "referral_earnings": "amount_kopeks",
    "campaign_registrations": "balance_bonus_kopeks",
    "shop_catalog": None,
}
JSON_OPTIONS = {**ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}

_NESTED_TYPES = (ArrayType, MapType, StructType)


def _replace_non_finite(value: Column, data_type: DataType) -> Column:
    """Replace NaN and infinity with 0, since JSON cannot represent them."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return when(isnan(value) | (F.abs(value) == float("inf")), 0.0).otherwise(value)
    if isinstance(data_type, StructType):
        fields = (
            _replace_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return value


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings so that any database can load them."""

    def serialize_column(name: str, data_type: DataType) -> Column:
        value = _replace_non_finite(col(name), data_type)
        return (
            to_json(value, JSON_OPTIONS)
            if isinstance(data_type, _NESTED_TYPES)
            else value
        ).alias(name)

    return df.select(
        *(serialize_column(field.name, field.dataType) for field in df.schema)
    )


def _build_manifest_entry(table_name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        *alias_columns(
            table_name=lit(table_name),
            row_count=count("*"),
            min_id=F.min("id"),
            max_id=F.max("id"),
            amount_total=total(DUMPED_TABLES[table_name] or 0),
        )
    )


def nested_column_parsers(table_name: str) -> dict[str, Column]:
    """Return a parsing expression for each column that the table's dump stores as a JSON string."""
    return {
        field.name: from_json(field.name, field.dataType, JSON_OPTIONS)
        for field in table_schema(table_name)
        if isinstance(field.dataType, _NESTED_TYPES)
    }


def read_dump(spark: SparkSession, dump_dir: str, table_name: str) -> DataFrame:
    """Read a table from a completed dump, restoring its declared schema."""
    return (
        Shop.open(spark, dump_dir)
        .table(f"{table_name}_json")
        .withColumns(nested_column_parsers(table_name))
    )


def backup_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Dump the core tables as JSON, one directory each, and return a manifest computed from the written files.

    The dump is published only if its row counts match the source tables.
    """
    shop = Shop.open(spark, data_dir)

    def write_dump(writer: SnapshotWriter) -> None:
        writer.write_all(
            {
                f"{name}_json": Export(
                    _serialize_nested_columns(shop.table(name)), "json", JSON_OPTIONS
                )
                for name in DUMPED_TABLES
            }
        )
        writer.write(
            "dump_manifest",
            union_by_name(
                _build_manifest_entry(name, writer.read(f"{name}_json"))
                for name in DUMPED_TABLES
            ),
        )
        expected = union_by_name(
            shop.table(name).agg(
                *alias_columns(table_name=lit(name), row_count=count("*"))
            )
            for name in DUMPED_TABLES
        )
        if mismatches := expected.join(
            writer.read("dump_manifest"), expected.columns, "anti"
        ).collect():
            raise OSError(f"The dump is incomplete; expected {mismatches}")

    published = publish_once(
        shop, output_dir or new_run_folder(spark, "dump"), "JSON dump", write_dump
    )
    return published.table("dump_manifest")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the core, backup and legacy tables, to compare data volumes."""
    shop = Shop.open(spark, data_dir)
    tables = [
        *(
            shop.table(name).select(
                *alias_columns(origin=lit("shop"), table_name=lit(name))
            )
            for name in DUMPED_TABLES
        ),
        shop.records().selectExpr("'backup' AS origin", "table_name"),
        shop.table("legacy_rows").selectExpr(
            "'legacy' AS origin", "source_table AS table_name"
        ),
    ]
    return (
        union_by_name(tables)
        .groupBy("origin", "table_name")
        .agg(count("*").alias("row_count"))
    )
