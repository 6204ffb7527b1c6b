"""Finding benchmark passages in training documents with a positional inverted index, in built-in functions only.

The index stores a posting for every word of the corpus. A phrase is looked up by its rarest words: their postings,
each moved back by the word's offset in the phrase, agree where the phrase can start. A posting also hints at the
next word, which rules out most of them before they are shuffled. The few places left are then compared with the
phrase word by word, in passages of bounded length. Bloom filters keep other terms and texts out of the shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.corpus import lower_ascii, select_texts
from rosterlens.llm.staging import (
    MaterializeFn,
    broadcast_if_small,
    keep,
    scratch_tables,
    prefilter_by_key,
)

# Runs of digits, ASCII letters and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# So many of a phrase's lists are intersected, but none that is so many times as long as the shortest:
# comparing a few more places with the phrase is then cheaper than reading it.
_MAX_POSTING_LISTS = 3
_MAX_POSTING_LIST_RATIO = 8

# About one posting in so many has the right hint by chance.
_HINT_SELECTIVITY = 32

_PASSAGE_WORDS = 256


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for every document.

    Each run of ``window`` words of a benchmark item (``item_id``, ``text``) is searched for; a shorter item is
    searched for whole. ``n_hit`` counts the document's words inside any occurrence, and it is ``contaminated`` if
    these are at least ``min_percent`` of its words. Texts without words, null ones too, match nothing. A repeated
    item is listed once, and one without an id hits words but isn't listed. A long text needs memory in proportion to
    its length, however many matches it has. For ``slop`` see ``find_phrases``.
    """
    texts = select_texts(docs)
    with scratch_tables(docs.sparkSession, "decontamination") as store:
        index = store(_build_postings(texts))
        windows = store(_extract_benchmark_ngrams(benchmark, window))
        matches = _find_phrases(index, texts, windows, slop, store)

        span = F.struct("start", (F.col("start") + F.size("words")).alias("end"))
        hits = (
            matches.join(broadcast_if_small(windows, _estimate_phrase_bytes()), "words")
            .groupBy("doc_id")
            .agg(
                _span_coverage(F.collect_set(span)).alias("covered"),
                F.collect_set("item_id").alias("item_ids"),
            )
        )
        lengths = index.filter(F.col("hint").isNull()).selectExpr(
            "doc_id", "position + 1L AS n_words"
        )
        counted = (
            texts.select("doc_id")
            .join(lengths, "doc_id", "left")
            .fillna(0)
            .join(hits, "doc_id", "left")
        )
        # With slop, the last occurrence can reach past the end of the document.
        n_hit = F.col("covered.words") - F.greatest(
            F.col("covered.end") - F.col("n_words"), F.lit(0)
        )
        item_ids = F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids")
        measured = counted.select(
            "doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).alias("n_hit"), item_ids
        )
        contaminated = (F.col("n_hit") > 0) & (
            100 * F.col("n_hit") >= min_percent * F.col("n_words")
        )
        return keep(measured.withColumn("contaminated", contaminated), "contamination")


def build_positional_index(docs: DataFrame) -> DataFrame:
    """A posting for each word: ``term`` (its hash with A-Z lower-cased), ``doc_id``, ``position`` and ``hint``.

    Positions count from 0. The hint is one byte about the next word, and null for a text's last.
    """
    return _build_postings(select_texts(docs))


def find_phrases(
    index: DataFrame, docs: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Every occurrence of each phrase (``words``, in lower case), as ``doc_id``, ``start`` and ``words``.

    ``index`` is the stored ``positional_index`` of the documents. A phrase occurs where its first word stands if
    every other word is at most ``slop`` positions from where the phrase has it, so 0 finds exact phrases.
    """
    with scratch_tables(docs.sparkSession, "phrases") as store:
        return keep(
            _find_phrases(index, select_texts(docs), phrases, slop, store),
            "phrase-matches",
        )


def _build_postings(texts: DataFrame) -> DataFrame:
    words = _explode_words(
        texts.select("doc_id", _extract_words(F.col("text")).alias("words")), "position"
    )
    return words.select(
        F.xxhash64(lower_ascii(F.col("word"))).alias("term"),
        "doc_id",
        "position",
        "hint",
    )


def _explode_words(rows: DataFrame, position: str) -> DataFrame:
    """A row for each of the ``words``. Its ``hint`` holds bits of the next one's size and initial, but not its case."""
    pairs = F.arrays_zip(
        F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next")
    )
    hint = F.octet_length("pair.next").bitwiseAND(7) * 32 + F.ascii(
        "pair.next"
    ).bitwiseAND(31)
    exploded = rows.select(
        *rows.drop("words").columns, F.posexplode(pairs).alias(position, "pair")
    )
    return exploded.withColumns({"word": F.col("pair.word"), "hint": hint}).drop("pair")


def _find_phrases(
    index: DataFrame,
    texts: DataFrame,
    phrases: DataFrame,
    slop: int,
    store: MaterializeFn,
) -> DataFrame:
    phrases = store(
        phrases.select("words")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    probes = store(_select_rarest_terms(index, phrases, slop, store))

    starts = F.array(
        *[
            F.col("position") - F.col("offset") + shift
            for shift in range(-slop, slop + 1)
        ]
    )
    candidates = store(
        prefilter_by_key(index, probes, "term")
        .join(broadcast_if_small(probes, 64), "term")
        .filter(F.col("wanted_hint").isNull() | (F.col("hint") == F.col("wanted_hint")))
        .withColumn("start", F.explode(starts))
        .filter(F.col("start") >= 0)
        .groupBy("doc_id", "phrase", "start", "length", "all_lists")
        .agg(F.bit_or("list").alias("lists"))
        .filter(F.col("lists") == F.col("all_lists"))
        .selectExpr(
            "doc_id",
            "phrase",
            "start",
            "length",
            f"int(start DIV {_PASSAGE_WORDS}) AS passage",
        )
    )

    def is_near(word: Column, offset: Column) -> Column:
        around = [
            lower_ascii(F.get("nearby", offset + shift))
            for shift in range(2 * slop + 1)
        ]
        return F.when(offset == 0, around[slop] == word).otherwise(
            F.array_contains(F.array(*around), word)
        )

    longest = phrases.agg(F.max(F.size("words"))).first()[0] or 0
    nearby = F.slice(
        "passage_words", F.col("start") % _PASSAGE_WORDS + 1, F.col("length") + 2 * slop
    )
    return (
        _split_into_passages(
            prefilter_by_key(texts, candidates, "doc_id"),
            before=slop,
            after=longest + slop,
        )
        .join(candidates, ["doc_id", "passage"])
        .select("doc_id", "phrase", "start", nearby.alias("nearby"))
        .join(broadcast_if_small(phrases, _estimate_phrase_bytes()), "phrase")
        .filter(F.forall(F.transform("words", is_near), lambda is_there: is_there))
        .select("doc_id", "start", "words")
    )


def _split_into_passages(texts: DataFrame, before: int, after: int) -> DataFrame:
    """Each text's words in numbered passages, each with so many of the words before and after it."""
    padded = F.concat(
        F.array_repeat(F.lit(None).cast("string"), before),
        _extract_words(F.col("text")),
    ).alias("padded")
    firsts = F.sequence(
        F.lit(1), F.greatest(F.size("padded"), F.lit(1)), F.lit(_PASSAGE_WORDS)
    )
    passages = F.transform(
        firsts, lambda first: F.slice("padded", first, before + _PASSAGE_WORDS + after)
    )
    return texts.select("doc_id", padded).select(
        "doc_id", F.posexplode(passages).alias("passage", "passage_words")
    )


def _select_rarest_terms(
    index: DataFrame, phrases: DataFrame, slop: int, store: MaterializeFn
) -> DataFrame:
    """The terms to look each phrase up by. ``list`` is a bit of its own for each, and ``all_lists`` their sum."""
    words = _explode_words(phrases.withColumn("length", F.size("words")), "offset")
    # With slop, the phrase's next word needn't be the text's.
    terms = words.withColumns(
        {
            "term": F.xxhash64("word"),
            "wanted_hint": F.when(F.lit(slop == 0), F.col("hint")),
        }
    )
    frequencies = store(prefilter_by_key(index, terms, "term").groupBy("term").count())

    size = F.coalesce("count", F.lit(0)) / F.when(
        F.col("wanted_hint").isNull(), 1
    ).otherwise(_HINT_SELECTIVITY)
    phrase = Window.partitionBy("phrase")
    rank = F.row_number().over(phrase.orderBy("size", "offset"))
    return (
        terms.join(frequencies, "term", "left")
        .withColumn("size", size)
        .withColumns({"rank": rank, "shortest": F.min("size").over(phrase)})
        .filter(
            (F.col("rank") <= _MAX_POSTING_LISTS)
            & (F.col("size") <= _MAX_POSTING_LIST_RATIO * F.col("shortest"))
        )
        .select(
            "term",
            "wanted_hint",
            "phrase",
            "length",
            "offset",
            F.expr("shiftleft(1, rank)").alias("list"),
        )
        .withColumn("all_lists", F.sum("list").over(phrase))
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        "item_id", _extract_words(lower_ascii(F.col("text"))).alias("words")
    ).filter(F.size("words") > 0)
    first = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    )
    words = F.slice("words", "first", window).alias("words")
    return items.withColumn("first", first).select("item_id", words).distinct()


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _estimate_phrase_bytes() -> Column:
    return F.octet_length(F.array_join("words", "")) + 16 * F.size("words") + 48


def _span_coverage(spans: Column) -> Column:
    """How many ``words`` the spans cover together, and the ``end`` of the last."""

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["end"])
        words = so_far["words"] + end - F.greatest(so_far["end"], span["start"])
        return F.struct(words.alias("words"), end.alias("end"))

    return F.aggregate(
        F.sort_array(spans),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        add,
    )
