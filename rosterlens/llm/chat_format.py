"""Reply trees as training text for chat models, with a loss mask, in built-in functions only."""

from __future__ import annotations

import operator
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.reply_trees import (
    CONTENT_KEYS,
    PATH_COLUMNS,
    ReplyTrees,
    select_best_paths,
)
from rosterlens.llm.staging import broadcast_if_small, keep
from rosterlens.operators.joins import join_lookup


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, role, ``separator``, text and ``closing``.

    These marks and the ``reserved`` strings are control strings. Inside a role or text each gets a backslash after
    its first character, and one more if it already has some there. That can be undone exactly, keeps a message
    from posing as other turns, and leaves all other text alone, backslashes included.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for (first, control), (second, other) in product(
            enumerate(self.controls), repeat=2
        ):
            for tail in (
                control[start:] for start in range(first == second, len(control))
            ):
                if tail.startswith(other) or other.startswith(tail):
                    raise ValueError(
                        f"the control strings {control!r} and {other!r} can overlap"
                    )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column | str) -> Column:
        """The text without any control string."""
        return self._rewrite(text, "", r"$1\\")

    def unescape(self, text: Column | str) -> Column:
        """The text that ``escape`` was given."""
        return self._rewrite(text, "\\", "$1")

    def read_turns(self, text: Column | str = "text") -> Column:
        """The ``role`` and ``text`` of each turn of a formatted text, as they were before escaping."""

        def read(turn: Column) -> Column:
            head, body = (
                F.substring_index(turn, self.separator, side) for side in (1, -1)
            )
            role = F.substr(head, F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(text, _escape_regex(self.closing)), ""), read
        )

    def read_learned(
        self, text: Column | str = "text", spans: Column | str = "loss_spans"
    ) -> Column:
        """What lies under each span of the loss mask, as it was before escaping."""
        return F.transform(
            spans,
            lambda at: self.unescape(
                F.substr(text, at["start"] + 1, at["end"] - at["start"])
            ),
        )

    def _rewrite(self, text: Column | str, after: str, replacement: str) -> Column:
        """Replace the first character of each control string, however it is escaped, and what comes ``after`` it."""
        text = F.col(text) if isinstance(text, str) else text
        starts = "|".join(
            rf"{_escape_regex(control[0])}(?=\\*+{_escape_regex(control[1:])})"
            for control in self.controls
        )
        # Few texts have any such character, and looking for one is far cheaper than the pattern.
        found = [
            text.contains(first + after)
            for first in sorted({control[0] for control in self.controls})
        ]
        rewritten = F.regexp_replace(
            text, f"({starts}){_escape_regex(after)}", replacement
        )
        return F.when(reduce(operator.or_, found), rewritten).otherwise(text)


def format_conversations(
    trees: ReplyTrees,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
    learned_roles: Collection[str] = ("assistant",),
    turns_per_row: int = 1000,
) -> DataFrame:
    """Format each of the best ``branches`` paths of every reply tree, or all its paths, as one conversation.

    The two constructors of ``ReplyTrees`` say what becomes of nulls, repeated rows and other columns, and
    ``best_paths`` how paths are ranked and ties broken. No messages give no rows.

    Returns ``conv_id``, ``branch``, ``leaf_id``, ``score``, ``n_turns``, ``part``, ``n_parts``, ``text`` and
    ``loss_spans``: the ``start`` and exclusive ``end``, in code points, of each text of a learned role, empty ones
    too. No text is shortened. A conversation is one row, part 0, unless it has over ``turns_per_row`` turns: then
    it goes on in further parts, which other tasks build.
    """
    paths = select_best_paths(trees.replies, branches)
    contents = trees.contents
    # Finding a text's paths and building them takes one shuffle if a tree and its paths fit a task, and else two.
    sizes = (
        trees.replies.select("conv_id")
        .union(paths.select("conv_id"))
        .groupBy("conv_id")
        .count()
    )
    large = keep(
        sizes.filter(F.col("count") > 2 * turns_per_row).select("conv_id"),
        "large-trees",
    )
    write = partial(
        _render_paths,
        template=template,
        learned_roles=learned_roles,
        turns_per_row=turns_per_row,
    )
    if large.isEmpty():
        return write(_join_contents_by_tree(paths, contents))

    large = broadcast_if_small(large, 16)
    together = _join_contents_by_tree(
        *(rows.join(large, "conv_id", "anti") for rows in (paths, contents))
    )
    spread = join_lookup(
        paths,
        contents.join(large, "conv_id", "semi").dropDuplicates(CONTENT_KEYS),
        CONTENT_KEYS,
    )
    return write(together).union(write(spread))


def _join_contents_by_tree(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """The paths with their roles and texts, partitioned by tree. A join would partition them by content instead."""
    rows = paths.unionByName(contents, allowMissingColumns=True).repartition("conv_id")
    known = {
        name: F.first(name, ignorenulls=True).over(Window.partitionBy(*CONTENT_KEYS))
        for name in ("role", "text")
    }
    return rows.withColumns(known).filter(F.col("branch").isNotNull())


def _render_paths(
    turns: DataFrame,
    template: ChatTemplate,
    learned_roles: Collection[str],
    turns_per_row: int,
) -> DataFrame:
    turns = turns.select(
        *PATH_COLUMNS,
        "depth",
        F.expr(f"depth DIV {turns_per_row}").alias("part"),
        F.col("role").isin(list(learned_roles)).alias("is_learned"),
        F.concat(
            F.lit(template.opening), template.escape("role"), F.lit(template.separator)
        ).alias("head"),
        template.escape("text").alias("body"),
    )
    written = F.concat("head", "body", F.lit(template.closing))
    along_the_row = Window.partitionBy("conv_id", "branch", "part").orderBy("depth")
    end = (F.sum(F.length(written)).over(along_the_row) - len(template.closing)).cast(
        "int"
    )
    span = F.when(
        F.col("is_learned"),
        F.struct((end - F.length("body")).alias("start"), end.alias("end")),
    )
    return (
        turns.select(
            *PATH_COLUMNS,
            "part",
            F.struct("depth", written.alias("text"), span.alias("span")).alias("turn"),
        )
        .groupBy(*PATH_COLUMNS, "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            *PATH_COLUMNS,
            "part",
            F.ceil(F.col("n_turns") / turns_per_row).alias("n_parts"),
            F.array_join("turns.text", "").alias("text"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def _escape_regex(text: str) -> str:
    """A pattern for exactly this text."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
