import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.llm.queries import secret_report
from rosterlens.llm.secret_scan import (
    BASE_RULES,
    RULES,
    find_secrets,
    redact_secrets,
    build_trigram_postings,
)
from rosterlens.llm.trigram_queries import MATCH_ALL, build_trigram_query
from rosterlens.storage import write_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
    load_sample_texts,
    shuffle_bytes_written,
)
from tests.support.compare import collect_sorted

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "TEST" * 4
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def reference_spans(text, assign_group=2):
    text = text or ""
    spans = [
        ("assign", *match.span(assign_group))
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "pattern, alternatives",
    [
        ("AKIA[A-Z]+", ["aki kia"]),
        ("ab[cd]e|xyz", ["abc bce", "abd bde", "xyz"]),
        ("api_?k", ["api pi_ i_k", "api pik"]),
        ("abc.*def", ["abc def"]),
        ("(abc)+(def)*", ["abc"]),
    ],
)
def test_builds_trigram_query_from_pattern(pattern, alternatives):
    assert build_trigram_query(pattern) == {
        frozenset(alternative.split()) for alternative in alternatives
    }


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{32,}",
        "abc|d",
        "(abc)?",
        "[^a]bc",
        r"\p{L}abc",
        "[a[b]c]de",
        "(?!abc).",
    ],
)
def test_falls_back_to_full_scan_without_known_required_trigrams(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", ".", "é"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,5}"]),
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=200)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True)).lower()
    assert any(
        all(trigram in text for trigram in alternative)
        for alternative in build_trigram_query(pattern)
    )


def test_secret_spans_match_reference(spark, as_on_a_cluster):
    fragments = [
        "Token",
        "API_key",
        "apikey",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "A1" * 6, "ab" * 8]
    rng = random.Random(2)
    fuzzed_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    special_cases = [
        "token=secret: abcdefghij",
        f"token={ACCESS_KEY}",
        "secret=" + "0f" * 16,
        "é token=12345678 " * 5000,
    ]
    texts = assign_doc_ids(*EDGE_CASE_TEXTS, *fuzzed_texts, *special_cases)
    actual = collect_sorted(
        find_secrets(make_documents_df(spark, texts), BASE_RULES),
        "doc_id",
        "kind",
        "start",
        "end",
    )
    assert actual == sorted(
        (doc_id, *span)
        for doc_id, text in texts.items()
        for span in reference_spans(text)
    )


def test_postings_are_doc_id_bitmaps(spark):
    postings_df = build_trigram_postings(
        make_documents_df(spark, {0: "xABCx", 2: "abcd", 65: "bcd", 3: "ab"}),
        ["abc", "bcd"],
    )
    assert collect_sorted(postings_df) == [
        ("abc", 0, 0b101),
        ("bcd", 0, 0b100),
        ("bcd", 1, 0b10),
    ]


def test_replaces_secrets_with_marker(spark):
    expected = {
        None: None,
        "nothing here": "nothing here",
        ACCESS_KEY: "#",
        f"😀 token={ACCESS_KEY}.x and {'a' * 32} é": "😀 token=# and # é",
        f"{'a' * 32}{ACCESS_KEY}!": "#!",
        "db://me:made-up@host": "db://me:#@host",
        f"Bearer {'x' * 20}, ghp_{'x' * 36}, xoxb-{'1' * 10}": "Bearer #, #, #",
        f"eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 8}": "#",
        "<-----BEGIN TEST PRIVATE KEY-----\nxyz\n-----END TEST PRIVATE KEY----->": "<#>",
    }
    redacted_df = redact_secrets(
        make_documents_df(spark, dict(enumerate(expected))), marker="#"
    )
    assert collect_by_id(redacted_df, "text") == dict(enumerate(expected.values()))


def test_secret_report_matches_reference_on_sample(spark, sample_dir):
    def build_expected_row(spans):
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    actual = collect_by_id(
        secret_report(spark, sample_dir), "n_assign", "n_access", "n_hex", "base_sha256"
    )
    texts = load_sample_texts(sample_dir)
    assert actual == {
        doc_id: build_expected_row(reference_spans(text, assign_group=0))
        for doc_id, text in texts.items()
    }


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    spans_by_text = {
        None: "",
        "token=1234567": "",
        '😀 "Password" : "12345678"': "assign:3:24",
        f"token={ACCESS_KEY}": "assign:0:26,access:6:26",
        f"{'0' * 32}api_key={'f' * 32}": "hex:0:33,assign:32:72,hex:40:72",
    }
    write_table(
        make_documents_df(spark, dict(enumerate(spans_by_text))),
        f"{tmp_path}/documents.parquet",
    )
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in spans_by_text.values()
    ]
    assert collect_by_id(
        secret_report(spark, str(tmp_path)), "spans", "base_sha256"
    ) == dict(enumerate(expected))


def test_texts_without_candidates_are_not_shuffled(spark, tmp_path, as_on_a_cluster):
    # This alphabet cannot produce any rule's trigrams.
    texts = {seed: random_text(seed, 3000, "cdfjlmnqvz") for seed in range(200)}
    docs_df = write_table(
        make_documents_df(spark, texts | {70: ACCESS_KEY}), f"{tmp_path}/docs"
    )
    bytes_before = shuffle_bytes_written(spark)
    assert collect_by_id(redact_secrets(docs_df), "text") == texts | {70: "<SECRET>"}
    assert shuffle_bytes_written(spark) - bytes_before < 0.02 * sum(
        map(len, texts.values())
    )
