"""Tests for conversation repair. All turns are synthetic, and most are deliberately malformed."""

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pytest

from rosterlens.llm.conversation_repair import repair_conversations
from rosterlens.llm.derivations import EditCosts, chain_segments, segment_items
from rosterlens.llm.turns import hash_transcripts
from tests.llm.dialogues import group_turns_by_conversation, make_turns_df
from tests.llm.plain_repair import reference_repair
from tests.support.compare import collect_sorted

COSTS = EditCosts()


def brute_force_best_edits(symbols: str) -> tuple[int, str]:
    """Return the minimum ``(cost, edit script)`` by trying every edit of every row, with up to two insertions per gap."""
    insertions = [
        (3 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for symbol in symbols:
        penalty = 3 * symbol.isupper()
        keep_or_relabel = [
            (penalty, "K", symbol.lower()),
            (penalty + 3, "R", "u"),
            (penalty + 3, "R", "a"),
        ]
        choices += [
            [(4, "D", ""), *([] if symbol == "-" else keep_or_relabel)],
            insertions,
        ]
    scripts = (zip(*script) for script in product(*choices))
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, roles in scripts
        if is_valid("".join(roles))
    )


def assert_repair_matches_reference(spark, rows, **options):
    result = repair_conversations(make_turns_df(spark, rows), **options)
    expected = {
        conv_id: reference_repair(turns)
        for conv_id, turns in sorted(group_turns_by_conversation(rows).items())
    }
    assert collect_sorted(result.report) == [
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    ]
    assert collect_sorted(result.turns, "conv_id", "turn", "role", "text") == [
        (conv_id, i, *turn)
        for conv_id, (_, turns) in expected.items()
        for i, turn in enumerate(turns)
    ]


def test_agenda_search_finds_minimum_cost_edit_script():
    patterns = [
        "".join(symbols)
        for size in range(3)
        for symbols in product("suaxSUA-", repeat=size)
    ]
    for symbols in [
        *patterns,
        *Random(1).sample(
            ["".join(triple) for triple in product("suaxUA-", repeat=3)], 25
        ),
    ]:
        [goal] = segment_items(symbols, True, True, COSTS)
        assert goal[:2] == brute_force_best_edits(symbols), symbols


@pytest.mark.parametrize("costs", [COSTS, EditCosts(0, 0, 1, 0), EditCosts(2, 1, 1, 5)])
def test_repair_is_independent_of_segment_boundaries(costs):
    rng = Random(2)
    for _ in range(300):
        symbols = "".join(rng.choices("suuuaaaxUA-", k=rng.randint(2, 30)))
        boundaries = [
            0,
            *sorted(
                rng.sample(range(1, len(symbols)), rng.randint(1, len(symbols) - 1))
            ),
            len(symbols),
        ]
        segments = [
            segment_items(symbols[a:b], a == 0, b == len(symbols), costs)
            for a, b in pairwise(boundaries)
        ]
        chained, [unsegmented] = list(chain_segments(segments)), segment_items(
            symbols, True, True, costs
        )
        assert (
            sum(item.cost for item in chained),
            "".join(item.audit for item in chained),
        ) == unsegmented[:2]


def test_repairs_known_conversation(spark):
    turns = [
        ("system", "Be brief"),
        *[("user", text) for text in ("Hi?", "Hi?", "Hello.", " ", "So!")],
    ]
    result = repair_conversations(
        make_turns_df(spark, [(1, 2 * i, *turn) for i, turn in enumerate(turns)])
    )
    assert (
        result.report.columns
        == "conv_id gaps blank duplicate truncated illegal cost audit".split()
    )
    # KKDRDKI has the same cost but loses the lexicographic tie-break.
    assert collect_sorted(result.report) == [
        (1, 5, 1, 1, 1, 4, 3 + 4 + 3 + 4 + 3, "KKDIKDR")
    ]
    assert collect_sorted(result.turns.drop("conv_id")) == [
        (0, "system", "Be brief", "K", 0),
        (1, "user", "Hi?", "K", 2),
        (2, "assistant", "", "I", None),
        (3, "user", "Hello.", "K", 6),
        (4, "assistant", "So!", "R", 10),
    ]
    transcript = b"system:Be brief\nuser:Hi?\nassistant:\nuser:Hello.\nassistant:So!"
    assert collect_sorted(hash_transcripts(result.turns)) == [
        (1, sha256(transcript).hexdigest())
    ]


@pytest.mark.parametrize("segment_rows", [3, 1024])
def test_edge_case_conversations_match_reference(spark, as_on_a_cluster, segment_rows):
    rng = Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None, "é"]
    texts = [
        None,
        "",
        " \t\x0b\n",
        "\xa0",
        "Cut off",
        "Done.\r\n",
        "Done. ",
        "x" * 100_000 + "?",
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 12)]),
            rng.choice(roles),
            rng.choice([*texts, *[f"{n}!"] * 12]),
        )
        for n, conv_id in enumerate(rng.choices([None, *range(-3, 60)], k=500))
    ]
    assert_repair_matches_reference(
        spark, [*rows, *rows[:30], (99, None, None, None)], segment_rows=segment_rows
    )


def test_skewed_conversation_matches_reference(spark, as_on_a_cluster):
    rng = Random(4)
    roles = [
        rng.choice([("user", "assistant")[turn % 2]] * 20 + ["user", "system"])
        for turn in range(4000)
    ]
    rows = [
        (7, turn, role, rng.choice([f"{turn}."] * 9 + ["Again.", "Cut"]))
        for turn, role in enumerate(roles)
    ]
    assert_repair_matches_reference(
        spark, [*rows, (6, 0, "user", "Before."), (8, 0, "assistant", "After.")]
    )


def test_empty_input_returns_empty_tables(spark):
    result = repair_conversations(make_turns_df(spark, []))
    assert (
        result.report.collect()
        == result.turns.collect()
        == hash_transcripts(result.turns).collect()
        == []
    )


def test_rejects_zero_insert_cost(spark):
    with pytest.raises(ValueError, match="inserting"):
        repair_conversations(make_turns_df(spark, []), EditCosts(insert=0))
