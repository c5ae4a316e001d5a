"""Repair the structure of conversations with minimum-cost edits.

Spark detects each row's fault and applies the edits. The search in ``auction`` receives only shapes (one symbol per
turn), never text. Long conversations are split into parts and repaired in parallel: a backward pass propagates costs
across the parts, then a forward pass propagates state, giving exactly the same edits as a single unsplit search.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    left,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_subtract,
    try_sum,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from subledger.functions.columns import (
    with_columns_evaluated_once,
    first_matching_label,
    alias_columns,
    or_else,
)
from subledger.llm.auction import (
    DELETE,
    EMPTY,
    END,
    INSERT,
    OTHER_ROLE,
    STATES,
    UNUSABLE,
    Lattice,
    crossing_costs,
)
from subledger.llm.columns import let
from subledger.llm.conversations import MAX_TURNS_PER_PART, split_conversations
from subledger.llm.tasks import prepare_workers
from subledger.operators.folds import fold_in_order
from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.storage.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")
REPORT_METRICS = ("gaps", *FAULTS, "illegal", "cost")
# Allowed pairs of consecutive roles, by initial.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
PART_KEY = ["conversation", "part"]
PLAN_SCHEMA = "struct<cost: bigint, audit: string, sources: array<struct<row: int, role: string>>, last_state: int>"
SHAPE_CACHE_SIZE = 1024


def repair_conversations(
    turns_df: DataFrame, max_turns_per_part: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows into conversations whose roles match ``(system? (user assistant)+)?``.

    Roles are identified by their initial. A row is ``blank`` if it has only whitespace, else a ``duplicate`` if its
    role and text appeared earlier, else ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Keeping a row costs
    0, changing its role 2 and deleting it 3; inserting an empty turn costs 2. Blank and duplicate rows must be deleted,
    and retaining a truncated row costs an extra 1.

    The result has ``conv_id``, the repaired ``turns`` as ``(role, text)``, their ``cost``, and the ``audit``, which
    encodes the edits as K, R, D and I. Cost ties resolve to the alphabetically first audit. It also counts the three
    faults, the missing turn numbers (``gaps``) and the ``illegal`` role transitions. A conversation with more than
    ``max_turns_per_part`` rows is split and flagged ``is_cut``: concatenating and summing its output rows in ``part``
    order gives the unsplit result.

    Rows are ordered by ``turn``, nulls first, then by role and text, so a repeated row is a duplicate. A null text or
    role is treated as empty, and rows with a null ``conv_id`` form one conversation. Texts are never split or
    shortened. Other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(turns_df.sparkSession)
    unsplit_df, *split_dfs = split_conversations(turns_df, max_turns_per_part)
    planned_dfs = [
        _detect_faults(
            unsplit_df.withColumn("seen_before", lit(None).cast("array<int>"))
        ).withColumn("plan", _make_cached_udf(_plan_repair, PLAN_SCHEMA)("shape")),
        *(
            _plan_across_parts(
                _detect_faults(_with_cross_part_duplicates(materialize(parts_df)))
            )
            for parts_df in split_dfs
        ),
    ]
    return union_by_name(map(_apply_repair_plans, planned_dfs))


def _with_cross_part_duplicates(parts_df: DataFrame) -> DataFrame:
    """Add ``seen_before``, the indices of the turns whose role and text also appear in an earlier part."""
    turns_df = parts_df.select(*PART_KEY, posexplode("turns")).select(
        *PART_KEY, "pos", "col.role", "col.text"
    )
    dedup_key = ["conversation", "role", "text"]
    cross_part_df = (
        turns_df.groupBy(dedup_key)
        .agg(*alias_columns(first=F.min("part"), last=F.max("part")))
        .where("first < last")
    )
    duplicates_df = lookup(
        turns_df, cross_part_df, dedup_key, spread="part", how="inner"
    ).where("part > first")
    return parts_df.join(
        materialize(
            duplicates_df.groupBy(PART_KEY).agg(
                collect_list("pos").alias("seen_before")
            )
        ),
        PART_KEY,
        "left",
    )


def _detect_faults(parts_df: DataFrame) -> DataFrame:
    """Add ``faults`` (one per turn, null if valid) and ``shape``, which encodes each turn's role and fault."""

    def classify_faults(messages: Column) -> Column:
        return transform(
            messages,
            lambda message, index: first_matching_label(
                {
                    "blank": ~message["text"].rlike(r"\S"),
                    "duplicate": (array_position(messages, message) <= index)
                    | array_contains("seen_before", index),
                    "truncated": ~right(
                        rtrim(message["text"], lit(" \t\n\v\f\r")), lit(1)
                    ).isin(*".!?"),
                }
            ),
        )

    def encode_turn(turn: Column, fault: Column) -> Column:
        role = when(_role_initial(turn).isin(*"sua"), _role_initial(turn)).otherwise(
            OTHER_ROLE
        )
        return (
            when(fault.isNull(), role)
            .when(fault == "truncated", upper(role))
            .otherwise(UNUSABLE)
        )

    classified_df = with_columns_evaluated_once(
        parts_df,
        faults=let(
            transform("turns", lambda turn: turn.dropFields("turn")), classify_faults
        ),
    )
    symbols = zip_with("turns", "faults", encode_turn)
    return classified_df.withColumn(
        "shape", concat_ws("", symbols, when(col("is_last"), END))
    )


def _role_initial(turn: Column) -> Column:
    return left(turn["role"], lit(1))


def _plan_repair(shape: str, first_state: int = EMPTY, *exit_prices: int) -> dict:
    """Return a plan matching ``PLAN_SCHEMA``. ``sources`` holds each repaired turn's source row and new role, if any."""
    path, last_state = (
        Lattice(shape, exit_prices) if exit_prices else Lattice(shape)
    ).trace(first_state)
    sources, row_index = [], 0
    for arc in path:
        if arc.edit not in ("", DELETE):
            sources.append((None if arc.edit == INSERT else row_index, arc.role))
        row_index += arc.edit != INSERT
    audit = "".join(arc.edit for arc in path)
    return {
        "cost": sum(arc.cost for arc in path),
        "audit": audit,
        "sources": sources,
        "last_state": last_state,
    }


def _make_cached_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF. Results are cached because most conversations share a few shapes."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        results = map(
            lru_cache(SHAPE_CACHE_SIZE)(func),
            *(column.to_pylist() for column in columns),
        )
        return pa.array(results, arrow_type, size=len(columns[0]))

    return arrow_udf(evaluate_batch, return_type)


def _plan_across_parts(parts_df: DataFrame) -> DataFrame:
    """Add each part's ``plan``, using the exit costs from later parts and the initial state from earlier parts."""

    def propagate_costs(exit_costs: Column, part: Column) -> Column:
        min_costs = transform(
            part["crossing"],
            lambda costs: least(
                *(costs[to_state] + exit_costs[to_state] for to_state in STATES)
            ),
        )
        # Only relative costs matter. With the minimum subtracted, distant parts have no effect and the fold converges fast.
        return let(
            min_costs,
            lambda entry_costs: transform(
                entry_costs, lambda cost: cost - array_min(entry_costs)
            ),
        )

    def build_plan(first_state: Column) -> Column:
        return _make_cached_udf(_plan_repair, PLAN_SCHEMA)(
            "shape", first_state, *(col("exit_prices")[state] for state in STATES)
        )

    transitions_df = parts_df.select(
        *PART_KEY,
        "shape",
        *alias_columns(
            backwards=-col("part"),
            crossing=_make_cached_udf(crossing_costs, "array<array<int>>")("shape"),
        ),
    )
    zero_costs = lit([0] * len(STATES)).cast("array<int>")
    exit_costs_df = fold_in_order(
        transitions_df, ["conversation"], ["backwards"], zero_costs, propagate_costs
    )
    exit_states_df = exit_costs_df.selectExpr(
        *PART_KEY, "shape", "before AS exit_prices"
    ).withColumn(
        "last_states",
        array(*(build_plan(lit(state))["last_state"] for state in STATES)),
    )
    entry_states_df = fold_in_order(
        exit_states_df,
        ["conversation"],
        ["part"],
        lit(EMPTY),
        lambda state, part: get(part["last_states"], state),
    )
    return parts_df.join(
        materialize(
            entry_states_df.select(*PART_KEY, build_plan(col("before")).alias("plan"))
        ),
        PART_KEY,
    )


def _apply_repair_plans(planned: DataFrame) -> DataFrame:
    def get_previous_turn(index: Column) -> Column:
        return coalesce(get("turns", index - 1).dropFields("text"), "previous")

    def sum_pairwise(metric: Callable[[Column, Column], Column]) -> Column:
        """Sum ``metric(previous, current)`` over all pairs of consecutive turns."""
        values = transform(
            "turns",
            lambda turn, index: metric(get_previous_turn(index), turn).cast("bigint"),
        )
        return aggregate(
            values,
            lit(0).cast("bigint"),
            lambda total, value: try_add(total, or_else(value, 0)),
        )

    def build_repaired_turn(source: Column) -> Column:
        source_turn = get("turns", source["row"])
        return struct(
            *alias_columns(
                role=coalesce(source["role"], source_turn["role"]),
                text=or_else(source_turn["text"], ""),
            )
        )

    def count_faults(fault: str) -> Column:
        return size(F.filter("faults", lambda turn_fault: turn_fault == fault)).cast(
            "bigint"
        )

    return planned.select(
        "conversation.conv_id",
        "part",
        "is_cut",
        *alias_columns(
            gaps=sum_pairwise(
                lambda previous, current: greatest(
                    try_subtract(current["turn"], previous["turn"]) - 1, lit(0)
                )
            ),
            **{fault: count_faults(fault) for fault in FAULTS},
            illegal=sum_pairwise(
                lambda previous, current: ~concat(
                    _role_initial(previous), _role_initial(current)
                ).isin(*VALID_ROLE_TRANSITIONS)
            ),
            cost="plan.cost",
            audit="plan.audit",
            turns=transform("plan.sources", build_repaired_turn),
        ),
    )


def build_repair_report(repairs_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` in ``expected_df``, with its ``REPORT_METRICS``, ``audit`` and ``repaired_sha256``.

    The digest covers ``role:text`` of the repaired turns, joined by newlines. A conversation missing from
    ``repairs_df`` gets zeros, an empty audit and the digest of the empty string. Hashing is sequential, so the parts of
    a split conversation stream through one task, which holds only a few of them in memory at a time.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    parts_df = repairs_df.withColumns(
        {"conversation": struct("conv_id"), "text": array_join(lines, "\n")}
    )
    unsplit_df = parts_df.where("NOT is_cut")
    split_df = parts_df.where("is_cut")
    audit = array_join(sort_array(collect_list(struct("part", "audit")))["audit"], "")
    totals_df = split_df.groupBy("conversation").agg(
        *alias_columns(**{name: try_sum(name) for name in REPORT_METRICS}, audit=audit)
    )
    reports_df = union_by_name(
        [
            unsplit_df.select(
                "conversation",
                *REPORT_METRICS,
                "audit",
                sha2("text", 256).alias("repaired_sha256"),
            ),
            totals_df.join(
                _compute_incremental_digests(split_df.where("text != ''")),
                "conversation",
                "left",
            ),
        ]
    )
    return (
        expected_df.select(struct("conv_id").alias("conversation"))
        .distinct()
        .join(reports_df, "conversation", "left")
        .select("conversation.conv_id", *REPORT_METRICS, "audit", "repaired_sha256")
        .fillna(
            {
                **dict.fromkeys(REPORT_METRICS, 0),
                "audit": "",
                "repaired_sha256": hashlib.sha256().hexdigest(),
            }
        )
    )


def _compute_incremental_digests(parts_df: DataFrame) -> DataFrame:
    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, parts in groupby(rows, itemgetter("conversation")):
            digest = hashlib.sha256(next(parts)["text"])
            for part in parts:
                digest.update(b"\n" + part["text"])
            yield pa.RecordBatch.from_struct_array(
                pa.array([(conversation, digest.hexdigest())], arrow_type)
            )

    schema = parts_df.selectExpr("conversation", "text AS repaired_sha256").schema
    arrow_type = to_arrow_type(schema)
    sorted_df = (
        parts_df.select(*PART_KEY, col("text").cast("binary"))
        .repartition("conversation")
        .sortWithinPartitions(PART_KEY)
    )
    return sorted_df.mapInArrow(hash_conversations, schema)
