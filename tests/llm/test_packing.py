import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterlens.llm.packing import assemble_sequences, pack_pieces, plan_layouts
from rosterlens.llm.queries import packed_pieces
from rosterlens.llm.tokens import default_tokenizer_file, tokenize
from rosterlens.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
    load_sample_texts,
    shuffle_bytes_written,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


def test_token_ids_match_reference_tokenizer(spark, encode):
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "a",
        "é",
        "漢",
        "😀",
        "1",
        "<",
        ">",
    ]
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randint(0, 40)))
        for _ in range(3000)
    ]
    unicode_sweep = "".join(
        f"a{chr(code)}'s"
        for code in range(1, 0x20000, 7)
        if not 0xD800 <= code < 0xE000
    )
    long_texts = [
        "x" * 200_000,
        " " * 50_000,
        "<|endoftext|>" * 100,
        " ".join(unicode_sweep.split("a")),
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *fuzzed_texts, *long_texts]))
    actual = collect_by_id(tokenize(make_documents_df(spark, texts)), "ids")
    assert actual == {
        doc_id: np.array(encode(text), "<u4").tobytes()
        for doc_id, text in texts.items()
    }


def test_rejects_dtype_too_small_for_token_ids(spark):
    with pytest.raises(ValueError, match="don't fit"):
        tokenize(make_documents_df(spark, {}), dtype="u1")


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12) | st.integers(1, 4)))
def test_plan_assigns_each_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for runs, n_sequences in plan_layouts(histogram, 40):
        assert n_sequences > 0 and sum(length * count for length, count in runs) <= 40
        for length, count in runs:
            assigned_counts[length] += count * n_sequences
    assert assigned_counts == histogram


@pytest.mark.parametrize(
    "histogram",
    [
        {70: 9, 30: 9},
        {44: 6, 32: 6, 24: 6},
        {40: 6, 23: 6, 19: 6, 18: 6},
        {50: 4, 25: 8},
    ],
    ids=["single", "pair", "triple", "equal lengths"],
)
def test_complementary_lengths_pack_without_padding(histogram):
    layouts = plan_layouts(histogram, 100)
    assert 100 * sum(layout.sequences for layout in layouts) == sum(
        length * n for length, n in histogram.items()
    )


def count_planned_sequences(lengths, capacity):
    return sum(layout.sequences for layout in plan_layouts(Counter(lengths), capacity))


def brute_force_min_sequences(lengths, capacity):
    """Return the minimum sequence count by trying every assignment of pieces to sequences."""
    packings = {()}
    for length in lengths:
        placements = (
            ([*loads, 0], i) for loads in packings for i in range(len(loads) + 1)
        )
        candidates = (
            [*loads[:i], loads[i] + length, *loads[i + 1 :]] for loads, i in placements
        )
        packings = {
            tuple(sorted(filter(None, loads)))
            for loads in candidates
            if max(loads) <= capacity
        }
    return min(map(len, packings))


def test_small_plans_are_near_optimal():
    rng = random.Random(1)
    cases = [rng.choices(range(3, 22), k=rng.randint(1, 9)) for _ in range(400)]
    excess_counts = Counter(
        count_planned_sequences(lengths, 30) - brute_force_min_sequences(lengths, 30)
        for lengths in cases
    )
    assert excess_counts.keys() <= {0, 1} and excess_counts[1] <= 4


@pytest.mark.parametrize(
    "shortest, longest", [(1, 2048), (400, 1100), (600, 800), (1, 300)]
)
def test_plan_is_no_worse_than_best_fit_decreasing(shortest, longest):
    lengths = random.Random(longest).choices(range(shortest, longest + 1), k=20_000)
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(best_index)
                if best_index < len(remaining_capacities)
                else 2048
            )
            - length,
        )
    assert count_planned_sequences(lengths, 2048) <= len(remaining_capacities)


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = assign_doc_ids(
        *EDGE_CASE_TEXTS,
        *[random_text(seed, seed) for seed in range(60)],
        random_text(0, 3000),
        " a" * 31,
        " a" * 63,
    )
    packed_df = pack_pieces(
        tokenize(make_documents_df(spark, texts), end_id=0, max_length=32), 32
    )
    pieces = packed_df.orderBy("doc_id", "piece").collect()
    sequences = collect_by_id(assemble_sequences(packed_df), "ids")
    assert_contiguous(pieces, 32)

    reconstructed = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(reconstructed[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 32
        )
        sequence = np.frombuffer(sequences[piece.sequence_id], "<u4")
        reconstructed[piece.doc_id] += sequence[piece.offset :][: piece.length].tolist()
    assert reconstructed == {
        doc_id: [*encode(text), 0] for doc_id, text in texts.items()
    }


def test_token_ids_are_shuffled_only_during_sequence_assembly(spark, as_on_a_cluster):
    rng = random.Random(2)
    rows = [
        (n, 0, length, rng.randbytes(4 * length))
        for n, length in enumerate(rng.choices(range(1, 2049), k=1500))
    ]
    pieces_df = create_literal_df(
        spark, rows, "doc_id long, piece int, length long, ids binary"
    )
    size_expr = F.sum(F.length("ids"))
    total_bytes = sum(len(row[-1]) for row in rows)
    bytes_before = shuffle_bytes_written(spark)
    packed_df = pack_pieces(pieces_df)
    assert (
        packed_df.agg(size_expr, F.max("offset")).first()[0] == total_bytes
        and shuffle_bytes_written(spark) - bytes_before < 0.1 * total_bytes
    )
    assert (
        assemble_sequences(packed_df).agg(size_expr).first()[0] == total_bytes
        and shuffle_bytes_written(spark) - bytes_before < 1.2 * total_bytes
    )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="longer than"):
        pack_pieces(tokenize(make_documents_df(spark, {1: random_text(1, 50)})), 8)


def test_sample_packs_with_minimal_padding(spark, sample_dir, encode, as_on_a_cluster):
    token_ids = {
        doc_id: np.array([*encode(text), 0], "<u4")
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert_contiguous(pieces, 2048)
    assert sum(piece.length for piece in pieces) == total_tokens
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert (
        len({piece.sequence_id for piece in pieces}) <= 1.002 * total_tokens / 2048 + 1
    )
