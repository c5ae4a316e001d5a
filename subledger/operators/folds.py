"""Ordered, stateful folds, such as wallet spending, applied to each key's rows in parallel."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    first,
    inline,
    last,
    sort_array,
    struct,
    when,
)

from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.operators.ordering import with_row_number
from subledger.storage.scratch import materialize

BLOCK_ROWS = 1024

# (state, row) -> the state after that row
Transition = Callable[[Column, Column], Column]
# (initial state, block entry state, block exit state, window of preceding blocks) -> the block's new entry state
Carry = Callable[[Column, Column, Column, WindowSpec], Column]


def last_change(
    start: Column, entered: Column, left: Column, earlier: WindowSpec
) -> Column:
    """Return the exit state of the last preceding block that changed the state, or ``start`` if none did.

    This is the ``Carry`` for last-write-wins state.
    """
    changed = when(~left.eqNullSafe(entered), struct(left.alias("value")))
    latest = last(changed, ignorenulls=True).over(earlier)
    return coalesce(latest, struct(start.alias("value")))["value"]


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start: Column,
    transition: Transition,
    carry: Carry = last_change,
) -> DataFrame:
    """Fold each key's rows in ascending ``order``, adding the state ``before`` and ``after`` each row.

    ``start`` is the initial state and must be constant within a key; keys must not be null.

    No task holds more than ``BLOCK_ROWS`` rows of a key. Larger keys are split into blocks that are folded in
    parallel from an estimated entry state. ``carry`` then refines each estimate from the results of the preceding
    blocks, and must be correct whenever those are. This repeats until the estimates converge, at which point
    the result is identical to a sequential fold.
    """

    def append_next_state(states: Column, row: Column) -> Column:
        return concat(states, array(transition(element_at(states, -1), row)))

    blocks = union_by_name(_build_blocks(df, keys, order, start, transition, carry))
    with_states = blocks.select(
        "_rows",
        aggregate("_rows", array("_entered"), append_next_state).alias("_states"),
    )
    aligned = with_states.selectExpr(
        "_rows AS row",
        "slice(_states, 1, size(_rows)) AS before",
        "slice(_states, 2, size(_rows)) AS after",
    )
    return aligned.select(inline(arrays_zip("row", "before", "after"))).select(
        "row.*", "before", "after"
    )


def _state_after_block(transition: Transition) -> Column:
    return aggregate("_rows", "_entered", lambda state, row: transition(state, row))


def _build_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start: Column,
    transition: Transition,
    carry: Carry,
) -> list[DataFrame]:
    """Collect sorted ``_rows`` and the entry state ``_entered`` per key and ``_block``.

    Returns one DataFrame for the small keys, followed by one for the large keys if there are any.
    """
    row_struct = struct(*order, *(name for name in df.columns if name not in order))

    def collect_blocks(subset_df: DataFrame, block_expr: str) -> DataFrame:
        return (
            subset_df.withColumn("_block", expr(block_expr))
            .groupBy(*keys, "_block")
            .agg(
                sort_array(collect_list(row_struct)).alias("_rows"),
                first("_start").alias("_entered"),
            )
        )

    small_df, *large_dfs = split_by_key_size(
        materialize(df.withColumn("_start", start)), keys, order
    )
    large_key_blocks = (
        collect_blocks(
            with_row_number(large_df, keys, order, "_number"),
            f"(_number - 1) div {BLOCK_ROWS}",
        )
        for large_df in large_dfs
    )
    return [
        collect_blocks(small_df, "0L"),
        *(
            _propagate_block_states(materialize(blocks), keys, transition, carry)
            for blocks in large_key_blocks
        ),
    ]


def split_by_key_size(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[DataFrame]:
    """Return the rows of keys that fit in one block, followed by the rows of larger keys if there are any."""
    large_keys = (
        df.groupBy(*keys).count().filter(col("count") > BLOCK_ROWS).select(*keys)
    )
    if large_keys.isEmpty():
        return [df]
    large_keys = materialize(large_keys)
    return [
        lookup(df, large_keys, keys, spread=struct(*order), how=how)
        for how in ("anti", "semi")
    ]


def _propagate_block_states(
    blocks: DataFrame, keys: Sequence[str], transition: Transition, carry: Carry
) -> DataFrame:
    """Iterate ``_entered`` from the key's initial state until it converges to each block's actual entry state."""
    block_key = [*keys, "_block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_estimate = carry(
        col("_start"), col("_entered"), col("_left"), preceding_blocks
    )
    base_blocks = blocks.withColumnRenamed("_entered", "_start")
    current_blocks = base_blocks.withColumn("_entered", col("_start"))
    while True:
        folded = current_blocks.withColumn(
            "_left", _state_after_block(transition)
        ).drop("_rows")
        estimates = materialize(
            folded.select(
                *block_key,
                col("_entered").alias("_guess"),
                next_estimate.alias("_better"),
            )
        )
        current_blocks = base_blocks.join(
            estimates.select(*block_key, col("_better").alias("_entered")), block_key
        )
        if estimates.filter("NOT _guess <=> _better").isEmpty():
            return current_blocks.drop("_start")
