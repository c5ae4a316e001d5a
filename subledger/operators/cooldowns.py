"""Alert suppression with a cooldown period after each alert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    asc_nulls_first,
    collect_list,
    desc,
    element_at,
    inline,
    sort_array,
    struct,
    transform,
    when,
)

from subledger.functions.columns import with_columns_evaluated_once, alias_columns
from subledger.functions.times import elapsed_micros, to_epoch_micros
from subledger.operators.chains import find_chain_members
from subledger.operators.folds import split_by_key_size
from subledger.operators.merging import union_by_name
from subledger.operators.ordering import with_row_number, running_min
from subledger.storage.scratch import materialize


def with_cooldown(
    df: DataFrame, key: str, order: Sequence[str], cooldown_micros: int
) -> DataFrame:
    """Add ``alerted``: true for a key's first row and each row more than ``cooldown_micros`` after the last alert.

    ``order`` must start with the timestamp column and be unique within a key. ``df`` is read several times.

    Suppressed rows do not extend the cooldown, so neither ``lag`` nor a session window can express this. Small keys
    are scanned sequentially. For large keys, each row is linked to the first row after its cooldown, and the chain
    is traversed from the key's first row in a logarithmic number of passes.
    """
    small_df, *large_dfs = split_by_key_size(df, [key], order)
    flagged_dfs = [
        _cooldown_by_scan(small_df, key, order, cooldown_micros),
        *(
            _cooldown_by_chain_traversal(large_df, key, order, cooldown_micros)
            for large_df in large_dfs
        ),
    ]
    return union_by_name(flagged_dfs).select(*df.columns, "alerted")


def _cooldown_by_scan(
    df: DataFrame, key: str, order: Sequence[str], cooldown_micros: int
) -> DataFrame:
    def get_sort_key(row: Column) -> Column:
        return struct(*(row[name].alias(name) for name in order))

    def accumulate_alerts(alerts: Column, candidate: Column) -> Column:
        in_cooldown = (
            elapsed_micros(element_at(alerts, -1)[order[0]], candidate[order[0]])
            <= cooldown_micros
        )
        return when(in_cooldown, alerts).otherwise(array_append(alerts, candidate))

    row_struct = struct(*order, *(name for name in df.columns if name not in order))
    grouped = df.groupBy(key).agg(sort_array(collect_list(row_struct)).alias("_rows"))
    sort_keys = transform("_rows", get_sort_key)
    with_alerts = with_columns_evaluated_once(
        grouped,
        _alerts=aggregate(sort_keys, F.slice(sort_keys, 1, 1), accumulate_alerts),
    )
    flagged = transform(
        "_rows",
        lambda row: row.withField(
            "alerted", array_contains("_alerts", get_sort_key(row))
        ),
    )
    return with_alerts.select(inline(flagged))


def _cooldown_by_chain_traversal(
    df: DataFrame, key: str, order: Sequence[str], cooldown_micros: int
) -> DataFrame:
    numbered = materialize(with_row_number(df, [], [key, *order], "_turn"))
    timeline = union_by_name(
        [
            numbered.select(
                key, *alias_columns(at=to_epoch_micros(order[0]), next_id="_turn")
            ),
            numbered.select(
                key,
                *alias_columns(
                    at=to_epoch_micros(order[0]) + cooldown_micros + 1, id="_turn"
                )
            ),
        ]
    )
    edges = running_min(
        timeline, [key], [desc("at"), asc_nulls_first("id")], "next_id"
    ).filter("id IS NOT NULL")
    chain_heads = numbered.groupBy(key).agg(F.min("_turn").alias("id"))
    alerts = find_chain_members(chain_heads.select("id"), edges.select("id", "next_id"))
    return numbered.join(
        alerts.selectExpr("id AS _turn", "true AS alerted"), "_turn", "left"
    ).fillna(False, "alerted")
