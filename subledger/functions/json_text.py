"""Permissive JSON parsing: a missing or mistyped field is null, and truncated JSON yields null for every field."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    create_map,
    expr,
    from_json,
    map_from_arrays,
    map_keys,
    transform,
)

from subledger.functions.columns import (
    ColumnOrLiteral,
    as_column,
    with_columns_evaluated_once,
)
from subledger.functions.times import parse_iso_timestamp

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _cast_json_value(raw_value: Column, data_type: str) -> Column:
    if data_type == "string":
        return raw_value
    if data_type == "timestamp":
        return parse_iso_timestamp(raw_value)
    if data_type.startswith("array"):
        return from_json(raw_value, data_type)
    return raw_value.try_cast(data_type)


def unpack_json(
    df: DataFrame,
    json_col: str,
    fields: Mapping[str, str],
    readable_as: str | None = None,
) -> DataFrame:
    """Replace a JSON string column with one column per entry in ``fields``, a mapping from name to Spark type.

    If set, ``readable_as`` names an extra boolean column indicating whether the input was a valid JSON object.
    """
    string_schema = ", ".join(f"`{name}` string" for name in [*fields, "_broken"])
    record = from_json(
        json_col,
        string_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_broken"},
    )
    parsed_df = with_columns_evaluated_once(df, _record=record)
    # For JSON truncated mid-value, Spark keeps the preceding fields, so null out corrupt records explicitly.
    valid_record = expr("IF(_record._broken IS NULL, _record, NULL)")
    columns = {
        name: _cast_json_value(valid_record[name], data_type)
        for name, data_type in fields.items()
    }
    if readable_as:
        columns[readable_as] = valid_record.isNotNull()
    return parsed_df.withColumns(columns).drop("_record", json_col)


def parse_string_map(json_col: ColumnOrLiteral) -> Column:
    """Parse a JSON object as a string map, which distinguishes missing fields from null ones; null if malformed."""
    return from_json(as_column(json_col), "map<string,string>", _STRICT_JSON_OPTIONS)


def parse_number_map(json_col: ColumnOrLiteral) -> Column:
    """Parse JSON such as ``{"30": 14900}`` as ``map<int,bigint>``; null or malformed input yields an empty map."""
    raw_map = parse_string_map(json_col)
    keys = array_distinct(
        F.filter(
            map_keys(raw_map), lambda key: key == key.try_cast("int").cast("string")
        )
    )
    int_map = map_from_arrays(
        keys.cast("array<int>"),
        transform(keys, lambda key: raw_map[key].try_cast("bigint")),
    )
    return coalesce(int_map, create_map().cast("map<int,bigint>"))
