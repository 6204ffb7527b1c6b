"""Reference implementation of conversation repair, using left-to-right dynamic programming."""

from __future__ import annotations

from itertools import pairwise

_WHITESPACE = " \t\n\x0b\x0c\r"
_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
_INSERTED_ROLES = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def reference_repair(
    turns: list[tuple[int | None, str, str]],
) -> tuple[tuple, list[tuple[str, str]]]:
    """Return the report metrics and repaired ``(role, text)`` turns for sorted ``(turn, role, text)`` rows."""
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(_WHITESPACE)
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
        seen.add((role, text))

    # The state is the first letter of the last role. Each state maps to its minimum (cost, audit)
    # and the corresponding turns, stored as a linked list.
    best = _apply_insertions({"": (0, "", ())})
    for (_, role, text), fault in zip(turns, faults):
        candidates = []
        penalty = 3 * (fault == "truncated")
        for state, (cost, audit, path) in best.items():
            candidates.append((state, (cost + 4, audit + "D", path)))
            if fault not in ("blank", "duplicate"):
                candidates.append(
                    (
                        _INSERTED_ROLES[state][0],
                        (
                            cost + penalty + 3,
                            audit + "R",
                            (path, (_INSERTED_ROLES[state], text)),
                        ),
                    )
                )
                if role and role[0] in _ALLOWED_NEXT_ROLES[state]:
                    candidates.append(
                        (role[0], (cost + penalty, audit + "K", (path, (role, text))))
                    )
        best = _apply_insertions(_min_cost_by_state(candidates))

    (cost, audit, path), repaired = min(best[""], best["a"]), []
    while path:
        path, turn = path
        repaired.append(turn)
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal,
        cost,
        audit,
    ), repaired[::-1]


def _apply_insertions(best: dict) -> dict:
    for _ in range(2):
        insertions = [
            (
                _INSERTED_ROLES[state][0],
                (cost + 3, audit + "I", (path, (_INSERTED_ROLES[state], ""))),
            )
            for state, (cost, audit, path) in best.items()
        ]
        best = _min_cost_by_state([*best.items(), *insertions])
    return best


def _min_cost_by_state(candidates: list) -> dict:
    return dict(
        sorted(candidates, key=lambda candidate: candidate[1][:2], reverse=True)
    )
