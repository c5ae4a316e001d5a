"""Group conversation turns into sorted arrays, split into parts of bounded length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    sequence,
    sort_array,
    struct,
    when,
)

from subledger.functions.columns import alias_columns, or_else
from subledger.operators.joins import lookup
from subledger.operators.ordering import with_row_number
from subledger.storage.scratch import materialize_counting

MAX_TURNS_PER_PART = 1024
TURN_ORDER = ["turn", "role", "text"]


def split_conversations(turns_df: DataFrame, max_turns: int) -> list[DataFrame]:
    """Return a DataFrame of single-part conversations, followed by one with the parts of longer ones, if any.

    Each row has ``conversation`` (``conv_id`` wrapped in a struct as a null-safe join key), a zero-based ``part``
    number, ``is_cut``, ``is_last``, and up to ``max_turns`` ``turns`` sorted by ``TURN_ORDER``. ``previous`` is the
    ``(turn, role)`` immediately before the part, if any. Null roles and texts become empty strings.

    Only long conversations need row numbers, which are assigned without moving all their turns into one task.
    """
    keyed_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        "turn",
        *alias_columns(role=or_else("role", ""), text=or_else("text", "")),
    )
    long_counts_df, num_long = materialize_counting(
        keyed_df.groupBy("conversation").count().filter(col("count") > max_turns)
    )
    if not num_long:
        return [_collect_short_conversations(keyed_df)]
    short_df, long_df = (
        lookup(keyed_df, long_counts_df, "conversation", spread="turn", how=how)
        for how in ("anti", "inner")
    )
    return [
        _collect_short_conversations(short_df),
        _split_long_conversations(
            with_row_number(long_df, ["conversation"], TURN_ORDER, "place"), max_turns
        ),
    ]


def _collect_short_conversations(turns_df: DataFrame) -> DataFrame:
    grouped_df = turns_df.groupBy("conversation").agg(
        sort_array(collect_list(struct(*TURN_ORDER))).alias("turns")
    )
    return grouped_df.selectExpr(
        "conversation",
        "0L AS part",
        "false AS is_cut",
        "true AS is_last",
        "turns",
        "IF(false, struct(turns[0].turn AS turn, turns[0].role AS role), NULL) AS previous",
    )


def _split_long_conversations(numbered_df: DataFrame, max_turns: int) -> DataFrame:
    """Group numbered turns into parts, copying each part's last turn to the next part to populate ``previous``."""
    current_part, next_part = (
        expr(f"{index_expr} div {max_turns}")
        for index_expr in ("(place - 1)", "least(place, count - 1)")
    )
    is_current_part = col("part") == current_part
    return (
        numbered_df.withColumn("part", explode(sequence(current_part, next_part)))
        .groupBy("conversation", "part")
        .agg(
            *alias_columns(
                is_cut=True,
                is_last=bool_or(col("place") == col("count")),
                turns=sort_array(
                    collect_list(when(is_current_part, struct(*TURN_ORDER)))
                ),
                previous=F.max(when(~is_current_part, struct("turn", "role"))),
            )
        )
    )
