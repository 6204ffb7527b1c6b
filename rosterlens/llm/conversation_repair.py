"""Detect structural faults in conversations and repair them at minimum edit cost.

Faults are detected with joins and aggregations, so the search needs only a one-character code per row. Conversations
are split into segments that are searched independently, and a second search chains each conversation's segments. This
handles skew: even a conversation with a third of all rows is distributed evenly. See ``derivations`` for the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.arrays import tuples_to_batches, batches_to_tuples
from rosterlens.llm.derivations import (
    UNUSABLE,
    EditCosts,
    DerivationItem,
    chain_segments,
    segment_items,
)
from rosterlens.llm.staging import MaterializeFn, cluster_by_keys, keep, scratch_tables
from rosterlens.llm.turns import add_global_turn_index

FAULTS = ("blank", "duplicate", "truncated")

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# Short conversations share a few common patterns, so each task caches up to this many search results.
_SEGMENT_CACHE_SIZE = 4096


class RepairResult(NamedTuple):
    """Repair output: ``report`` has one row per conversation, and ``turns`` one row per turn after repair."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 1024
) -> RepairResult:
    """Edit each conversation so it is either empty or an optional system turn followed by user/assistant pairs.

    See ``turns.clean_turns`` for the handling of nulls, ties, duplicate rows and extra columns. Roles are identified
    by their first character. A row's fault is the first that applies: ``blank`` (only ASCII whitespace),
    ``duplicate`` (same role and text as an earlier row), ``truncated`` (doesn't end with ``.``, ``!`` or ``?``). The
    full text is checked, regardless of length. Each row is kept, reassigned to the user or assistant role, or deleted.
    Blank and duplicate rows are always deleted, and empty turns can be inserted anywhere. Empty input produces two
    empty DataFrames.

    ``report`` has ``conv_id``, ``gaps`` (missing turn numbers), a count of each fault, ``illegal`` (invalid role
    transitions between adjacent rows), the minimum ``cost`` and its ``audit``: one letter per edit, in order, with
    cost ties broken lexicographically. ``turns`` has ``conv_id``, a zero-based ``turn``, ``role``, ``text``, the
    ``edit`` that produced the turn and its ``source_turn`` (null for inserted turns).
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError("no cost may be negative, and inserting must cost something")
    indexed_turns = add_global_turn_index(turns)
    with scratch_tables(turns.sparkSession, "conversation-repair") as store:
        classified = store(_classify_rows(indexed_turns, store))
        fault_counts = store(_count_faults(classified))
        edits = keep(
            _find_min_cost_edits(
                _split_into_segments(classified, segment_rows), costs, store
            ),
            "conversation-edits",
        )
        audit = F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "audit")))["audit"], ""
        ).alias("audit")
        totals = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), audit)
        return RepairResult(
            keep(fault_counts.join(totals, "conv_id"), "conversation-report"),
            _apply_edits(edits, indexed_turns),
        )


def _classify_rows(indexed_turns: DataFrame, store: MaterializeFn) -> DataFrame:
    """Label each row with its ``fault``, its role's ``initial`` and the ``next`` row's initial, dropping the text."""
    text = F.col("text")
    initial = F.substring("role", 1, 1)
    hashed = store(
        indexed_turns.select(
            "conv_id",
            "place",
            "turn",
            F.when(initial.isin(*"sua"), initial).otherwise("x").alias("initial"),
            F.unhex(F.sha2(F.concat(F.sha2("role", 256), text), 256)).alias("digest"),
            F.when(~text.rlike(_NON_WHITESPACE_PATTERN), "blank")
            .when(~text.rlike(_SENTENCE_END_PATTERN), "truncated")
            .alias("fault"),
        )
    )
    # Both joins are keyed on `place`, so a text repeated many times in a conversation doesn't become a hot key.
    first_seen = hashed.groupBy("conv_id", "digest").agg(F.min("place").alias("place"))
    next_roles = hashed.select(
        "conv_id", (F.col("place") - 1).alias("place"), F.col("initial").alias("next")
    )
    is_duplicate = F.col("is_novel").isNull() & ~F.col("fault").eqNullSafe("blank")
    return (
        hashed.drop("digest")
        .join(
            first_seen.select("conv_id", "place", F.lit(True).alias("is_novel")),
            ["conv_id", "place"],
            "left",
        )
        .join(next_roles, ["conv_id", "place"], "left")
        .withColumn(
            "fault", F.when(is_duplicate, "duplicate").otherwise(F.col("fault"))
        )
        .drop("is_novel")
    )


def _count_faults(classified: DataFrame) -> DataFrame:
    gaps = (
        F.max("turn").cast("decimal(20)") - F.min("turn") + 1 - F.count_distinct("turn")
    )
    return classified.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).try_cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS],
        F.count_if(~F.concat("initial", "next").isin(*_VALID_ROLE_TRANSITIONS)).alias(
            "illegal"
        ),
    )


def _split_into_segments(classified: DataFrame, max_rows: int) -> DataFrame:
    """Split conversations into segments of at most ``max_rows`` consecutive rows.

    Each segment has its starting ``place``, its rows encoded as ``letters``, and ``is_first`` and ``is_last`` flags.
    """
    fault, initial = F.col("fault"), F.col("initial")
    letter = (
        F.when(fault.isNull(), initial)
        .when(fault == "truncated", F.upper(initial))
        .otherwise(UNUSABLE)
    )
    letters = F.sort_array(F.collect_list(F.struct("place", letter.alias("letter"))))[
        "letter"
    ]
    segments = classified.groupBy("conv_id", F.expr(f"place DIV {max_rows}")).agg(
        F.min("place").alias("place"),
        F.array_join(letters, "").alias("letters"),
        F.bool_or(F.col("next").isNull()).alias("is_last"),
    )
    starts = classified.groupBy("conv_id").agg(
        F.min("place").alias("place"), F.lit(True).alias("is_first")
    )
    flagged = segments.join(starts, ["conv_id", "place"], "left").fillna(False)
    return flagged.select("conv_id", "place", "letters", "is_first", "is_last")


def _find_min_cost_edits(
    segments: DataFrame, costs: EditCosts, store: MaterializeFn
) -> DataFrame:
    """Return the ``cost`` and ``audit`` of each segment in its conversation's minimum-cost repair."""

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        cached_segment_items = lru_cache(_SEGMENT_CACHE_SIZE)(segment_items)
        for conv_id, position, letters, is_first, is_last in batches_to_tuples(batches):
            for item in cached_segment_items(letters, is_first, is_last, costs):
                yield is_first and is_last, conv_id, position, *item

    def chain_items(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(batches_to_tuples(batches), itemgetter(0)):
            by_position = {
                position: [DerivationItem(*row[2:]) for row in group]
                for position, group in groupby(rows, itemgetter(1))
            }
            for position, item in zip(
                by_position, chain_segments(list(by_position.values()))
            ):
                yield conv_id, position, item.cost, item.audit

    edit_schema = "conv_id long, place long, cost long, audit string"
    item_schema = f"is_whole boolean, {edit_schema}, start long, before long, end long, after long"
    items = store(
        cluster_by_keys(segments, "place").mapInArrow(
            lambda batches: tuples_to_batches(search_segments(batches)), item_schema
        )
    )
    partial_items = (
        items.filter("NOT is_whole")
        .drop("is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
    )
    chained = partial_items.mapInArrow(
        lambda batches: tuples_to_batches(chain_items(batches)), edit_schema
    )
    return items.filter("is_whole").select(*chained.columns).unionByName(chained)


def _apply_edits(edits: DataFrame, indexed_turns: DataFrame) -> DataFrame:
    def count_edits_except(edit_code: str, audit: Column | str) -> Column:
        return F.length(F.replace(audit, F.lit(edit_code)))

    conv_window = Window.partitionBy("conv_id")
    prior_edits = F.left("audit", "step")
    n_output = count_edits_except("D", "audit")
    with_offsets = edits.withColumns(
        {
            "turn": F.sum(n_output).over(conv_window.orderBy("place")) - n_output,
            "n_turns": F.sum(n_output).over(conv_window),
        }
    )
    # The window puts all of a conversation's segments in one partition, so repartition before exploding them.
    steps = with_offsets.repartition("place").select(
        "*", F.posexplode(F.split("audit", "")).alias("step", "edit")
    )
    steps = steps.filter(F.col("edit") != "D").select(
        "conv_id",
        (F.col("place") + count_edits_except("I", prior_edits)).alias("place"),
        (F.col("turn") + count_edits_except("D", prior_edits)).alias("turn"),
        "n_turns",
        "edit",
    )
    # Repaired roles alternate and end with the assistant, so the parity of the remaining turns determines the role.
    new_role = F.when(
        (F.col("n_turns") - F.col("turn")) % 2 == 1, "assistant"
    ).otherwise("user")
    edit = F.col("edit")
    return steps.join(
        indexed_turns.withColumnRenamed("turn", "source_turn"),
        ["conv_id", "place"],
        "left",
    ).select(
        "conv_id",
        "turn",
        F.when(edit == "K", F.col("role")).otherwise(new_role).alias("role"),
        F.when(edit != "I", F.col("text")).otherwise("").alias("text"),
        "edit",
        F.when(edit != "I", F.col("source_turn")).alias("source_turn"),
    )
