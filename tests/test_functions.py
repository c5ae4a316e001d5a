"""Edge case tests for column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from subledger.functions.json_text import (
    parse_number_map,
    parse_string_map,
    unpack_json,
)
from subledger.functions.numbers import discounted, floor_div, percent
from subledger.functions.text import contains_any_ignore_case
from subledger.functions.times import (
    parse_iso_timestamp,
    local_date,
    plus_days,
    utc_date,
    full_days_between,
)
from subledger.pricing.terms import billed_months
from subledger.settings import Settings
from tests.tables import NOW, ago, row_multiset, collect_by_key


def evaluate(spark, column):
    ((value,),) = row_multiset(spark.range(1).select(column.alias("value")))
    return value


@pytest.mark.parametrize(
    ("amount", "percentage", "left"),
    [
        (10_000, 20, 8_000),
        (10_000, -5, 10_000),
        (10_000, 150, 0),
        (99_900, 30, 69_930),
        (99, 50, 50),
        (100, None, 100),
        (2**53 + 1, 0, 2**53 + 1),
    ],
)
def test_discount_is_clamped_and_rounded_down(spark, amount, percentage, left):
    assert evaluate(spark, discounted(amount, lit(percentage).cast("int"))) == left


@pytest.mark.parametrize("dividend", [-7, -6, 0, 7, 2**62 + 1])
def test_floor_div_rounds_down(spark, dividend):
    assert evaluate(spark, floor_div(dividend, 2)) == dividend // 2


@pytest.mark.parametrize(
    ("part", "whole", "shown"),
    [(1, 16, 6.2), (3, 16, 18.8), (247, 2000, 12.4), (5, 0, 0)],
)
def test_percent_rounds_ties_to_even(spark, part, whole, shown):
    assert evaluate(spark, percent(part, whole, 1)) == shown


@pytest.mark.parametrize(
    ("days", "months"), [(1, 1), (14, 1), (45, 2), (75, 2), (105, 4), (360, 12)]
)
def test_billed_months(spark, days, months):
    assert evaluate(spark, billed_months(days)) == months


@pytest.mark.parametrize(
    "text",
    [
        "2024-01-05T10:00:00",
        "2024-01-05 10:00:00",
        "2024-01-05T10:00:00.000Z",
        " 2024-01-05T10:00:00Z ",
        "2024-01-05T13:00:00+03:00",
        "2024-01-05T13:00:00+03:00Z",
        "2024-01-05T13:00:00+03:00+00:00",
        "2024-01-05T10:00Z",
        "2024-01-05T05:00:00-0500",
    ],
)
def test_parse_iso_timestamp_accepts_supported_formats(spark, text):
    assert evaluate(spark, parse_iso_timestamp(lit(text))) == datetime(
        2024, 1, 5, 10, tzinfo=UTC
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "never",
        "now",
        "2024",
        "2024-13-01T00:00:00",
        "2024-02-30T00:00:00Z",
        "10:00:00",
    ],
)
def test_parse_iso_timestamp_returns_null_for_invalid_input(spark, text):
    assert evaluate(spark, parse_iso_timestamp(lit(text))) is None


def test_date_functions_ignore_session_time_zone_and_dst(spark):
    before_dst_change = datetime(2023, 11, 5, 1, 30, tzinfo=UTC)
    assert evaluate(spark, plus_days(before_dst_change, 1)) == datetime(
        2023, 11, 6, 1, 30, tzinfo=UTC
    )
    assert evaluate(spark, utc_date(before_dst_change)) == date(2023, 11, 5)
    assert evaluate(
        spark, local_date(datetime(2023, 11, 4, 21, tzinfo=UTC), "Europe/Moscow")
    ) == date(2023, 11, 5)
    assert evaluate(spark, full_days_between(NOW, ago(seconds=1))) == -1


def test_unpack_json_nulls_invalid_fields_individually_and_malformed_records_entirely(
    spark,
):
    # The malformed JSON strings are synthetic test data.
    json_strings = [
        '{"n": "lots", "ok": true}',
        '{"n": "7"}',
        '{"n": 7, "ok": tr',
        "[1]",
        None,
    ]
    source = spark.createDataFrame(enumerate(json_strings), "id int, text string")
    unpacked = unpack_json(
        source, "text", {"n": "int", "ok": "boolean"}, readable_as="readable"
    )
    assert collect_by_key(unpacked, "id", "n", "ok", "readable") == {
        0: (None, True, True),
        1: (7, None, True),
        **dict.fromkeys((2, 3, 4), (None, None, False)),
    }


@pytest.mark.parametrize(
    ("text", "entries"),
    [('{"30": 149, "x": 1, "90": null}', ((30, 149), (90, None))), ('{"3', ())],
)
def test_parse_number_map_keeps_only_integer_keys(spark, text, entries):
    assert evaluate(spark, parse_number_map(lit(text))) == entries


def test_json_truncated_at_any_position_yields_only_nulls(spark):
    valid_json = '{"n": 7, "name": "a b", "list": [{"id": "x"}, {"id": "y"}], "inner": {"k": 1.5}, "ok": true, "last": "z"}'
    prefixes = spark.createDataFrame(
        [(valid_json[:length],) for length in range(len(valid_json))], "text string"
    )
    fields = {
        "n": "int",
        "name": "string",
        "list": "array<struct<id string>>",
        "inner": "string",
        "last": "string",
    }
    assert set(row_multiset(unpack_json(prefixes, "text", fields))) == {
        (None,) * len(fields)
    }
    assert set(row_multiset(prefixes.select(parse_string_map("text")))) == {(None,)}


def test_keyword_matching_is_literal_and_case_insensitive(spark):
    assert evaluate(spark, contains_any_ignore_case(lit("Пакет ТРАФИКА"), ["трафик"]))
    assert not evaluate(spark, contains_any_ignore_case(lit("time"), ["t.me"]))


def test_settings_reject_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        Settings(as_of=datetime(2024, 1, 1))
