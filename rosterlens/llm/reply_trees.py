"""Select the best root-to-leaf paths in reply trees using iterative self-joins and only built-in functions.

This uses pointer jumping. Each message starts with a link to its parent, and each self-join doubles the distance a
link spans, so every leaf's path length and score are known after a logarithmic number of joins. The links from each
iteration then serve as jump tables to reconstruct the selected paths. Only ids and scores are joined, and a tree or
path is never collected into a single row or placed under a single join key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.corpus import deduplicate_by_key, text_or_empty
from rosterlens.llm.staging import AppendOnlyTable, scratch_tables
from rosterlens.llm.turns import clean_turns
from rosterlens.operators.numbering import add_row_numbers
from rosterlens.storage import scratch_folder, create_session_folder

MESSAGE_KEYS = ["conv_id", "message_id"]
CONTENT_KEYS = ["conv_id", "content_id"]
PATH_COLUMNS = ["conv_id", "branch", "leaf_id", "score", "n_turns"]

# Columns summed along a link, from its own message up to, but not including, its ancestor.
_PATH_SUM_COLUMNS = ("n_turns", "n_scores", "total_score")


class ReplyTrees(NamedTuple):
    """Reply tree structure, held separately from the message text so that path selection does not shuffle text.

    ``replies`` has ``MESSAGE_KEYS``, ``parent_id``, ``score`` and ``content_id``. ``contents`` has ``CONTENT_KEYS``,
    ``role`` and ``text``, and may contain duplicate rows.
    """

    replies: DataFrame
    contents: DataFrame

    @classmethod
    def from_messages(cls, messages: DataFrame) -> ReplyTrees:
        """Build trees from ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``.

        Other columns are ignored. A null role or text becomes an empty string, and a non-finite score becomes null.
        Rows with a null ``conv_id`` or ``message_id`` are dropped. The rest are deduplicated on those two keys,
        keeping the row with the greatest text.
        """
        id_cols = [F.col(name).cast("long") for name in (*MESSAGE_KEYS, "parent_id")]
        score = F.col("score").cast("double")
        finite_score = F.when(F.abs(score) < float("inf"), score).alias("score")
        cleaned = messages.select(
            *id_cols, finite_score, text_or_empty("role"), text_or_empty("text")
        ).dropna(subset=MESSAGE_KEYS)
        cleaned = deduplicate_by_key(
            cleaned.withColumns(
                {"key": F.struct(*MESSAGE_KEYS), "content_id": F.col("message_id")}
            ),
            "key",
        )
        return cls(
            cleaned.drop("key", "role", "text"),
            cleaned.select(*CONTENT_KEYS, "role", "text"),
        )

    @classmethod
    def from_turns(cls, turns: DataFrame) -> ReplyTrees:
        """Build trees from linear conversations, in which each turn replies to the previous one.

        The input is cleaned with ``turns.clean_turns``. Ties on turn and role are broken by the first 32 characters
        of the text, then by a hash of the full text.
        """
        cleaned = clean_turns(turns).withColumn(
            "content_id", F.xxhash64("turn", "role", "text")
        )
        sort_keys = cleaned.select(
            "conv_id",
            "turn",
            "role",
            F.substring("text", 1, 32).alias("opening"),
            "content_id",
        )
        link_cols = {
            "parent_id": F.col("message_id") - 1,
            "score": F.lit(None).cast("double"),
        }
        replies = (
            add_row_numbers(sort_keys, sort_keys.columns, "message_id")
            .select(*MESSAGE_KEYS, "content_id")
            .withColumns(link_cols)
        )
        return cls(replies, cleaned.drop("turn"))


def select_best_paths(replies: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` paths, or on all paths if ``branches`` is None.

    The result has ``PATH_COLUMNS``, ``message_id``, ``content_id`` and a 0-based ``depth``. A message is a root if
    its parent is null or missing from its ``conv_id``. Messages that cannot reach a root because of a cycle are
    excluded. A path's ``score`` is the mean of its message scores. ``branch`` is the 1-based rank by score
    (descending, nulls last), then path length (descending), then leaf id (ascending).
    """
    spark = replies.sparkSession
    with scratch_tables(spark, "replies") as store, scratch_folder(
        spark, "reply-links"
    ) as folder:
        replies = store(replies)
        path_totals, jump_tables = _aggregate_to_root(replies, AppendOnlyTable(folder))

        parent_keys = replies.select(
            "conv_id", F.col("parent_id").alias("message_id")
        ).distinct()
        score = F.try_divide("total_score", "n_scores").alias("score")
        leaves = path_totals.join(parent_keys, MESSAGE_KEYS, "anti").select(
            *MESSAGE_KEYS, "content_id", score, "n_turns"
        )
        path_messages = AppendOnlyTable(create_session_folder(spark, "reply-paths"))
        path_messages.add(
            _rank_leaves(leaves, branches).withColumns(
                {"leaf_id": F.col("message_id"), "depth": F.col("n_turns") - 1}
            )
        )
        # Apply the jump tables from longest to shortest; each halves the gaps between the messages found so far.
        for level, jump_table in reversed(list(enumerate(jump_tables))):
            jump_sources = path_messages.rows.filter(
                F.col("depth") >= 2**level
            ).withColumn("depth", F.col("depth") - 2**level)
            path_messages.add(
                jump_sources.join(jump_table, MESSAGE_KEYS).select(
                    *PATH_COLUMNS, "ancestor.*", "depth"
                )
            )
        return path_messages.rows.select(
            *PATH_COLUMNS, "message_id", "content_id", "depth"
        )


def _aggregate_to_root(
    replies: DataFrame, all_links: AppendOnlyTable
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's sums up to its root, and jump tables where table k holds the ``ancestor`` 2**k levels up."""
    ancestor = F.struct("message_id", "content_id").alias("ancestor")
    parents = replies.select(
        "conv_id", F.col("message_id").alias("parent_id"), ancestor
    )
    initial_sums = [
        F.lit(1).cast("long"),
        F.col("score").isNotNull().cast("long"),
        F.coalesce("score", F.lit(0.0)),
    ]
    links = replies.join(parents, ["conv_id", "parent_id"], "left").withColumns(
        dict(zip(_PATH_SUM_COLUMNS, initial_sums))
    )

    jump_tables = []
    n_unresolved = None
    is_resolved = F.col("ancestor.message_id").isNull()
    while True:
        unresolved = all_links.add(
            links.select(*MESSAGE_KEYS, "content_id", "ancestor", *_PATH_SUM_COLUMNS)
        ).filter(~is_resolved)
        resolved = all_links.rows.filter(is_resolved)
        n_previous = n_unresolved
        n_unresolved = unresolved.count()
        # If no link reached a root in this iteration, all remaining links lead into cycles.
        if n_unresolved in (0, n_previous):
            return resolved, jump_tables
        jump_tables.append(unresolved.select(*MESSAGE_KEYS, "ancestor"))
        ancestor_links = unresolved.union(resolved).select(
            "conv_id",
            F.col("message_id").alias("reached"),
            F.struct("ancestor", *_PATH_SUM_COLUMNS).alias("above"),
        )
        joined = unresolved.withColumn("reached", F.col("ancestor.message_id")).join(
            ancestor_links, ["conv_id", "reached"]
        )
        sums = {name: F.col(name) + F.col("above")[name] for name in _PATH_SUM_COLUMNS}
        links = joined.withColumns({"ancestor": F.col("above.ancestor"), **sums})


def _rank_leaves(leaves: DataFrame, branches: int | None) -> DataFrame:
    """Rank each tree's leaves and keep the top ``branches``.

    With a limit, Spark prunes each tree's leaves before the shuffle. Without one, a range-partitioned sort is used.
    """
    order_by = [F.desc("score"), F.desc("n_turns"), "message_id"]
    if branches is None:
        return add_row_numbers(leaves, order_by, "branch", ["conv_id"])
    ranked = leaves.withColumn(
        "branch", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
    )
    return ranked.filter(F.col("branch") <= branches).withColumn(
        "branch", F.col("branch").cast("long")
    )
