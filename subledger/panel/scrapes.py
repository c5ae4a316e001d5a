"""Derive server health from archived scrapes of the prober's metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    max_by,
    regexp_extract,
    rint,
    when,
)

from subledger.functions.columns import is_true, alias_columns
from subledger.functions.text import null_if_empty, strip_whitespace
from subledger.sources.logs import parse_metric_samples
from subledger.sources.shop import Shop

SERVER_KEY = ["file_name", "address", "instance", "protocol", "server_name"]

# A flag emoji is two regional indicator symbols.
FLAG_EMOJI_PREFIX_PATTERN = r"^[\x{1F1E6}-\x{1F1FF}]{2}"


def get_server_states(samples: DataFrame) -> DataFrame:
    """Return one row per scrape and server from each metric's last sample. A missing status counts as offline."""

    def last_metric_value(metric: str) -> Column:
        return max_by("value", when(col("metric") == metric, col("line_no")))

    flag = regexp_extract("server_name", FLAG_EMOJI_PREFIX_PATTERN, 0)
    name_without_flag = when(
        flag != "", null_if_empty(strip_whitespace(expr("substring(server_name, 3)")))
    )
    return (
        samples.groupBy(SERVER_KEY)
        .agg(
            *alias_columns(
                latency=last_metric_value("latency_ms"),
                status=last_metric_value("status"),
            )
        )
        .select(
            *SERVER_KEY,
            *alias_columns(
                flag=flag,
                display_name=coalesce(name_without_flag, "server_name"),
                latency_ms=rint("latency").try_cast("int"),
                is_online=is_true(col("status") >= 1),
            ),
        )
    )


def server_status_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived metric scrapes into each server's status and latency."""
    return get_server_states(
        parse_metric_samples(Shop.open(spark, data_dir).table("text_lines"))
    )
