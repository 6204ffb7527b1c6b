import pytest

from rosterlens.llm.lots import ROW_ID, join_by_row_id, materialize_with_row_ids


@pytest.mark.parametrize("n_rows, partitions", [(0, 1), (700, 20), (150_000, 2)])
def test_join_by_row_id_matches_rows_one_to_one(
    spark, as_on_a_cluster, n_rows, partitions
):
    materialized_df = materialize_with_row_ids(
        spark.range(n_rows, numPartitions=partitions).selectExpr("id DIV 2 AS half"),
        "numbers",
    )
    joined_df = join_by_row_id(
        materialized_df,
        materialized_df.selectExpr(
            ROW_ID, "nullif(half % 1000, 7) AS rest"
        ).repartition(3),
    )
    assert joined_df.columns == ["half", "rest"]
    assert (
        joined_df.filter("rest <=> nullif(half % 1000, 7)").count()
        == joined_df.count()
        == n_rows
    )


def test_materialize_leaves_catalog_unchanged(spark):
    tables_before = spark.catalog.listTables()
    assert materialize_with_row_ids(spark.range(5), "numbers").count() == 5
    assert spark.catalog.listTables() == tables_before
