import gzip

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rosterlens.llm.token_files import (
    count_corpus_tokens,
    count_tokens,
    write_token_corpus,
    write_token_files,
)
from rosterlens.llm.tokens import tokenize
from rosterlens.session import settings
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    random_text,
)
from tests.support.compare import collect_sorted
from tests.support.file_systems import file_split_conf, mount_hadoop_path

FILES = {
    "empty": [],
    "only separators": [9, 9, 9],
    "unterminated 100%": [1] * 30,
    "long": [1] * 50 + [9] + [2] * 6 + [9, 3],
    "straddling": [9 << 8, 0, 9],
    "a+b ends like a separator begins": [9, 9 << 8],
    "begins like a byte order mark": [0xBBEF, 0xBF, 9, 0, 1 << 8],
    "random": np.random.default_rng(0).integers(0, 10, 500).tolist(),
}


def reference_documents(file_name, tokens, separator):
    start = 0
    ends = [i for i, token in enumerate(tokens) if token == separator]
    for doc_index, end in enumerate(ends):
        yield file_name, doc_index, start, end - start, True
        start = end + 1
    if start < len(tokens):
        yield file_name, len(ends), start, len(tokens) - start, False


@pytest.mark.parametrize(
    "dtype, separator, block_tokens, n_ranges",
    [
        ("<u2", 9, 1, 90),
        ("<u4", 9, 7, 12),
        ("<u2", 9, 1000, 1),
        ("<u2", 0, 5, 39),
        ("<u2", 0xBF, 5, 1),
    ],
)
def test_counts_documents_across_block_boundaries(
    spark, tmp_path, dtype, separator, block_tokens, n_ranges
):
    for name, tokens in FILES.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    with settings(spark, file_split_conf(n_ranges)):
        counts_df = count_tokens(spark, str(tmp_path), separator, dtype, block_tokens)
    expected = sorted(
        row
        for name, tokens in FILES.items()
        for row in reference_documents(name, tokens, separator)
    )
    assert (
        collect_sorted(counts_df.withColumn("file", F.substring_index("file", "/", -1)))
        == expected
    )


def test_reads_small_and_large_files_from_hadoop_path(spark, tmp_path):
    document = np.append(
        np.random.default_rng(1).integers(0, 50256, 999), 50256
    ).astype("<u2")
    for n_documents in (10, 12_000):
        np.tile(document, n_documents).tofile(tmp_path / f"{n_documents}.bin")
    counts_df = count_tokens(spark, mount_hadoop_path(spark, tmp_path), 50256).filter(
        "start = 1000 * number AND terminated"
    )
    assert collect_sorted(
        counts_df.groupBy("file", "n_tokens").count(), "n_tokens", "count"
    ) == [(999, 10), (999, 12_000)]


@pytest.mark.parametrize("n_texts, records_per_file", [(0, 0), (40, 0), (40, 3)])
def test_counts_map_to_doc_ids_for_any_file_size(
    spark, tmp_path, n_texts, records_per_file
):
    texts = assign_doc_ids(
        *[*EDGE_CASE_TEXTS, *(random_text(seed, seed**3) for seed in range(28))][
            :n_texts
        ]
    )
    docs_df = make_documents_df(spark, texts).withColumns(
        dict.fromkeys([*COLLIDING_COLUMNS, "kind", "place"], F.lit("clash"))
    )
    tokens_df = tokenize(docs_df.union(docs_df), dtype="<u2", special_tokens=False)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": str(records_per_file)}):
        write_token_corpus(tokens_df.repartition(3), f"{tmp_path}/corpus", 50256)
    counts_df = count_corpus_tokens(spark, f"{tmp_path}/corpus", 50256)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == collect_sorted(
        tokens_df, "doc_id", "length"
    )


def test_rejects_compressed_file(spark, tmp_path):
    (tmp_path / "tokens.gz").write_bytes(gzip.compress(bytes([1, 9] * 500)))
    with pytest.raises(Exception, match="is compressed"):
        count_tokens(spark, str(tmp_path), 9, "u1")


def test_token_counts_round_trip_through_files(spark, tmp_path):
    docs_df = make_documents_df(
        spark,
        assign_doc_ids(*EDGE_CASE_TEXTS, "a <|endoftext|> b!", random_text(1, 20_000)),
    )
    tokens_df = tokenize(docs_df, dtype="<u2", special_tokens=False)
    write_token_files(tokens_df, f"{tmp_path}/tokens", 50256)
    counts_df = count_tokens(spark, f"{tmp_path}/tokens", 50256, block_tokens=1000)
    assert collect_sorted(counts_df.filter("terminated"), "n_tokens") == collect_sorted(
        tokens_df, "length"
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 9).isEmpty()


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    # Deliberately truncated in the middle of a token ID.
    (tmp_path / "cut").write_bytes(b"\x01\x00\x09")
    with pytest.raises(PythonException, match="inside a token id"):
        count_tokens(spark, str(tmp_path), 9)
