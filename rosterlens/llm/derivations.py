"""Find the minimum-cost edits that make roles alternate, using Knuth's lightest-derivation algorithm.

An item represents edits to a range of rows that move the dialogue from one state to another. Single edits are the
axioms, and each hyperedge combines two adjacent items: ``[i, p, j, q]`` and ``[j, q, k, r]`` give ``[i, p, k, r]``.
Its weight sums their costs and concatenates their audits. This weight is never less than that of the item being
extended, and it preserves the order of any two derivations of that item, since neither of two equal-cost audits of
the same rows is a prefix of the other. The first derivation of an item popped from the priority queue is therefore
optimal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

# A valid dialogue is either empty or an optional system turn followed by user/assistant pairs.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
_STATE_TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}

# Each row is encoded as its role's initial (uppercase if truncated), or as this marker if it must be deleted.
UNUSABLE = "-"


class EditCosts(NamedTuple):
    """Cost of each edit type, plus the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class DerivationItem(NamedTuple):
    """Edits to the rows in ``[start, end)`` that move the dialogue from state ``before`` to state ``after``."""

    cost: int
    audit: str
    start: int
    before: int
    end: int
    after: int


def min_cost_derivations(
    axioms: Iterable[DerivationItem], start_state: int
) -> Iterator[DerivationItem]:
    """Yield each item starting at row 0 in ``start_state`` once its minimum ``(cost, audit)`` is finalized."""
    axioms_by_start = defaultdict(list)
    for axiom in axioms:
        axioms_by_start[axiom.start, axiom.before].append(axiom)
    heap = [DerivationItem(0, "", 0, start_state, 0, start_state)]
    visited = set()
    while heap:
        item = heappop(heap)
        if (item.end, item.after) in visited:
            continue
        visited.add((item.end, item.after))
        yield item
        for cost, audit, _, _, end, next_state in axioms_by_start[item.end, item.after]:
            if (end, next_state) not in visited:
                heappush(
                    heap,
                    DerivationItem(
                        item.cost + cost,
                        item.audit + audit,
                        0,
                        start_state,
                        end,
                        next_state,
                    ),
                )


def segment_items(
    rows: str, is_first: bool, is_last: bool, costs: EditCosts
) -> list[DerivationItem]:
    """Return a conversation segment's minimum-cost derivation for each valid pair of start and end states."""
    axioms = list(_generate_edits(rows, is_last, costs))
    items = []
    for state in [START] if is_first else _STATE_TRANSITIONS:
        derivations = min_cost_derivations(axioms, state)
        items += (
            [_find_goal_item(derivations)]
            if is_last
            else [item for item in derivations if item.end == len(rows)]
        )
    return items


def chain_segments(
    segments: Sequence[Sequence[DerivationItem]],
) -> Iterator[DerivationItem]:
    """Select the item from each segment that belongs to the minimum-cost derivation of the whole conversation.

    Audits with the same segment and start state are prefix-free, so they can be compared by rank instead.
    """
    ranked = [sorted(items, key=lambda item: item.audit) for items in segments]
    axioms = (
        DerivationItem(
            item.cost, chr(rank), segment_idx, item.before, segment_idx + 1, item.after
        )
        for segment_idx, items in enumerate(ranked)
        for rank, item in enumerate(items)
    )
    return (
        items[ord(rank)]
        for items, rank in zip(
            ranked, _find_goal_item(min_cost_derivations(axioms, START)).audit
        )
    )


def _find_goal_item(derivations: Iterator[DerivationItem]) -> DerivationItem:
    return next(item for item in derivations if item.after == DONE)


def _generate_edits(
    rows: str, is_last: bool, costs: EditCosts
) -> Iterator[DerivationItem]:
    """Yield every possible single edit. An insertion at a segment boundary belongs to the later segment."""
    for state, transitions in _STATE_TRANSITIONS.items():
        next_state = transitions.get("u", AFTER_ASSISTANT)
        for i in range(len(rows) + is_last):
            yield DerivationItem(costs.insert, "I", i, state, i, next_state)
        for i, row in enumerate(rows):
            yield DerivationItem(costs.delete, "D", i, state, i + 1, state)
            if row != UNUSABLE:
                penalty = costs.truncated * row.isupper()
                yield DerivationItem(
                    penalty + costs.rerole, "R", i, state, i + 1, next_state
                )
                if row.lower() in transitions:
                    yield DerivationItem(
                        penalty, "K", i, state, i + 1, transitions[row.lower()]
                    )
    if is_last:
        yield from (
            DerivationItem(0, "", len(rows), state, len(rows), DONE)
            for state in (START, AFTER_ASSISTANT)
        )
