"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rosterlens.sources.tables import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "a",
    "É",
    "12 34",
    "😀 😀",
    "\x00",
    "Ab  cD\r\nef\x0bgh ij",
    "same",
    "same",
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = "row words start end block score fingerprint component_id piece length ids tail count".split()


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None], partitions: int = 3
) -> DataFrame:
    return create_literal_df(
        spark, texts.items(), "doc_id long, text string"
    ).repartition(partitions)


def assign_doc_ids(*texts: str | None) -> dict[int, str | None]:
    """Assign increasing IDs to the texts, ranging from negative values to values beyond 32 bits."""
    return {(i - 5) ** 7: text for i, text in enumerate(texts)}


def random_text(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def load_sample_texts(
    data_dir: str, table: str = "documents", key: str = "doc_id"
) -> dict[int, str | None]:
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[key, "text"]
    ).to_pydict()
    return dict(zip(columns[key], columns["text"]))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def shuffle_bytes_written(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by the local session."""
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    return executor_source.metricRegistry().counter("shuffleBytesWritten").getCount()
