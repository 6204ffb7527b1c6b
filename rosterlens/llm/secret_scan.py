"""Detect and redact credentials using a trigram inverted index and only built-in functions.

Each rule's pattern is converted to a Boolean trigram query. Intersecting the posting lists gives the candidate
documents, and the regex runs only on those. A rule with no required trigrams scans every document.
Bloom filters keep non-candidate texts out of the shuffles.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.text import lower_case
from rosterlens.llm.corpus import deduplicate_by_key, select_texts
from rosterlens.llm.staging import keep, prefilter_by_key
from rosterlens.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query
from rosterlens.operators.joins import union_all


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for text that matches ``secret``, follows ``lead`` and has at least ``min_length`` characters.

    A match whose secret is too short is dropped but still consumes its text. Patterns must not match the empty string.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1

    @property
    def pattern(self) -> str:
        return f"({self.lead})(?:{self.secret})"


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"[A-Za-z0-9+/_.~=-]{20,}", r"\bBearer\x20+"),
    SecretRule("url_password", r"[^\s/@<>]+(?=@)", r"://[^\s:/@]+:"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``rule`` (its index in ``rules``), ``kind``, ``start`` and ``end``.

    Positions are 0-based code point offsets, and ``end`` is exclusive. Matches of one rule are leftmost and
    non-overlapping; matches of different rules may overlap. Null and empty texts produce no rows. A final column,
    ``match_start``, is the offset of the full match, including the ``lead`` prefix before the secret.
    """
    texts = select_texts(docs)
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }

    matches = []
    if full_scan_filters := {
        rule_id: F.lit(True) for rule_id in queries if rule_id not in indexed_queries
    }:
        matches.append(_verify(texts, rules, full_scan_filters))
    if indexed_queries:
        trigrams = {
            trigram
            for query in indexed_queries.values()
            for alternative in query
            for trigram in alternative
        }
        candidates = keep(
            _intersect_postings(
                build_trigram_postings(texts, trigrams), indexed_queries
            ),
            "secret-candidates",
        )
        rule_filters = {
            rule_id: F.getbit(f"rule_{rule_id}", _bitmap_bit()) == 1
            for rule_id in indexed_queries
        }
        block_start = F.shiftleft("block", 6)
        block_docs = candidates.withColumn(
            "doc_id", F.explode(F.sequence(block_start, block_start + 63))
        )
        candidate_texts = prefilter_by_key(
            texts,
            block_docs.filter(reduce(operator.or_, rule_filters.values())),
            "doc_id",
        )
        matches.append(
            _verify(
                candidate_texts.withColumn("block", _bitmap_block()).join(
                    candidates, "block"
                ),
                rules,
                rule_filters,
            )
        )

    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "rule").orderBy("number")
    )
    kind, min_length = (
        F.lit([getattr(rule, name) for rule in rules])[F.col("rule")]
        for name in ("kind", "min_length")
    )
    secret_length = F.col("length") - F.col("lead")
    valid_matches = (
        union_all(matches).withColumn("end", end).filter(secret_length >= min_length)
    )
    start_cols = {
        "start": F.col("end") - secret_length,
        "match_start": F.col("end") - F.col("length"),
    }
    return valid_matches.withColumns(start_cols).select(
        "doc_id", "rule", kind.alias("kind"), "start", "end", "match_start"
    )


def build_trigram_postings(texts: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build posting lists for the given lowercase trigrams, with columns ``trigram``, ``block`` and ``docs``.

    Each list is split into blocks of 64 ids, with ``docs`` as the bitmap, so common trigrams do not become hot keys.
    """
    lowercased = texts.select("doc_id", lower_case(F.col("text")).alias("text"))
    matched_trigrams = F.filter(
        F.lit(sorted(trigrams)), lambda trigram: F.contains("text", trigram)
    )
    bitmap = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _bitmap_bit())
    ).alias("docs")
    postings = lowercased.select("doc_id", F.explode(matched_trigrams).alias("trigram"))
    return postings.groupBy("trigram", _bitmap_block().alias("block")).agg(bitmap)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    marker: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret, or run of overlapping or adjacent secrets, with ``marker``.

    Rows without secrets are unchanged, so a null text stays null. In the other rows, only the text is updated, along
    with ``length_column`` if given, which is set to the new character count.
    """
    docs = deduplicate_by_key(docs)
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    secrets = find_secrets(docs, rules).withColumn(
        "reach", F.max("end").over(preceding_window)
    )
    # A secret that starts after all preceding secrets have ended marks the end of a span of text to keep.
    keep_span = F.struct(
        F.coalesce("reach", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    keep_spans = F.collect_list(
        F.when(F.col("reach").isNull() | (F.col("reach") < F.col("start")), keep_span)
    )
    edits = secrets.groupBy("doc_id").agg(
        F.sort_array(keep_spans).alias("stretches"), F.max("end").alias("tail")
    )
    edits = keep(edits, "secret-edits")
    packed_docs = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))

    # Indexing into a character array keeps the cost linear regardless of how many secrets a text contains.
    characters = F.when(F.col("tail").isNotNull(), F.split("row.text", "")).alias(
        "characters"
    )
    candidate_docs = prefilter_by_key(packed_docs, edits, "doc_id").join(
        edits, "doc_id", "left"
    )

    def extract_span(span: Column) -> Column:
        span_chars = F.transform(
            F.sequence(span["start"], span["end"] - 1), lambda i: F.get("characters", i)
        )
        return F.when(
            span["end"] > span["start"], F.array_join(span_chars, "")
        ).otherwise("")

    tail_span = F.struct(
        F.col("tail").alias("start"), F.size("characters").cast("long").alias("end")
    )
    redacted_text = F.array_join(
        F.transform(F.array_append("stretches", tail_span), extract_span), marker
    )
    updated_row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if length_column:
        length = F.length("redacted").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(
            length_column, F.coalesce(length, F.col("row")[length_column])
        )
    redacted_docs = (
        candidate_docs.select("*", characters)
        .withColumn("redacted", redacted_text)
        .select(updated_row.alias("row"))
    )
    return redacted_docs.union(
        prefilter_by_key(packed_docs, edits, "doc_id", "anti").select("row")
    ).select("row.*")


def _bitmap_block() -> Column:
    return F.shiftright("doc_id", 6)


def _bitmap_bit() -> Column:
    return F.col("doc_id").bitwiseAND(63).cast("int")


def _intersect_postings(
    postings: DataFrame, queries: Mapping[int, TrigramQuery]
) -> DataFrame:
    """Return the blocks that contain candidate documents, with a ``rule_<rule_id>`` bitmap for each query."""

    def evaluate_query(query: TrigramQuery) -> Column:
        alternatives = (
            reduce(
                Column.bitwiseAND, [F.col("lists")[trigram] for trigram in alternative]
            )
            for alternative in sorted(map(sorted, query))
        )
        return reduce(
            Column.bitwiseOR, [F.coalesce(bitmap, F.lit(0)) for bitmap in alternatives]
        )

    bitmaps = {
        f"rule_{rule_id}": evaluate_query(query) for rule_id, query in queries.items()
    }
    posting_lists = F.map_from_entries(
        F.collect_list(F.struct("trigram", "docs"))
    ).alias("lists")
    blocks = (
        postings.groupBy("block").agg(posting_lists).withColumns(bitmaps).drop("lists")
    )
    return blocks.filter(reduce(Column.bitwiseOR, map(F.col, bitmaps)) != 0)


def _verify(
    texts: DataFrame, rules: Sequence[SecretRule], rule_filters: Mapping[int, Column]
) -> DataFrame:
    """Run each rule's regex on the texts that pass its filter and return one row per match.

    No built-in function returns the offsets of all matches, so each row has the match's ``length`` and the length of
    the preceding ``gap``, from which the offsets can be derived.
    """

    def match_rule(rule_id: int) -> Column:
        pattern = F.lit(rules[rule_id].pattern)
        parts = {
            "gap": F.split("text", pattern),
            "length": F.regexp_extract_all("text", pattern, 0),
            "lead": F.regexp_extract_all("text", pattern, 1),
        }
        lengths = F.arrays_zip(
            *[
                F.transform(strings, F.length).alias(name)
                for name, strings in parts.items()
            ]
        )
        matches = F.when(rule_filters[rule_id] & F.rlike("text", pattern), lengths)
        return F.struct(F.lit(rule_id).alias("rule"), matches.alias("matches"))

    return (
        texts.select("doc_id", F.inline(F.array(*map(match_rule, rule_filters))))
        .select("doc_id", "rule", F.posexplode("matches").alias("number", "match"))
        .select("doc_id", "rule", "number", "match.*")
        .filter(F.col("length").isNotNull())
    )
