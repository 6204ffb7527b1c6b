"""Check that all text operators handle null IDs, duplicate rows, column name collisions and empty tables consistently."""

import pytest
from pyspark.sql import functions as F

from rosterlens.llm.backoff import score_documents
from rosterlens.llm.decontamination import measure_contamination
from rosterlens.llm.language import fit_language_model, identify_languages
from rosterlens.llm.packing import pack_pieces
from rosterlens.llm.quality import fit_quality_model, score_quality
from rosterlens.llm.queries import tokenize_for_training
from rosterlens.llm.repeats import remove_repeats
from rosterlens.llm.secret_scan import find_secrets
from rosterlens.llm.simhash import group_near_duplicates
from rosterlens.sources.tables import create_literal_df
from tests.llm.corpora import COLLIDING_COLUMNS, random_text
from tests.support.compare import assert_same_rows

OPERATORS = {
    "packing": lambda df: pack_pieces(tokenize_for_training(df)),
    "backoff": lambda df: score_documents(df, passes=1),
    "secrets": find_secrets,
    "contamination": lambda df: measure_contamination(
        df, df.selectExpr("1 AS item_id", "'b' AS text")
    ),
    "simhash": group_near_duplicates,
    "language": lambda df: identify_languages(df, fit_language_model(df)),
    "repeats": remove_repeats,
    "quality": lambda df: score_quality(
        df, fit_quality_model(df, df.withColumn("quality", df.doc_id % 2))
    ),
}

SCHEMA = "doc_id long, text string, lang string"

# The token is a dummy value, not a real credential.
ROWS = [
    (1, random_text(1, 50), "x"),
    (2, random_text(1, 50), None),
    (3, None, "y"),
    (4, "", "y"),
    (5, "b token=12345678", "y"),
]


@pytest.mark.parametrize("name", OPERATORS)
def test_ignores_null_ids_duplicates_and_colliding_columns(spark, name):
    dirty_df = create_literal_df(
        spark, [*ROWS, *ROWS, (None, "no id", "z"), (5, "a lesser text", "y")], SCHEMA
    )
    dirty_df = dirty_df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("clash")))
    assert_same_rows(
        OPERATORS[name](dirty_df).collect(),
        OPERATORS[name](create_literal_df(spark, ROWS, SCHEMA)).collect(),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](create_literal_df(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_single_row_with_null_text(spark, name):
    assert len(
        OPERATORS[name](create_literal_df(spark, [(1, None, None)], SCHEMA)).collect()
    ) == (name != "secrets")
