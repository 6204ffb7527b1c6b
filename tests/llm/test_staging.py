from concurrent.futures import ThreadPoolExecutor

from rosterlens.llm import staging
from rosterlens.llm.staging import keep, prefilter_by_key


def test_prefilter_at_capacity_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "_FILTER_WORDS", 1000)
    df = spark.range(100_000)
    keys_df = spark.range(8000)
    assert prefilter_by_key(df, keys_df, "id", "anti").filter("id < 8000").isEmpty()
    n_passed = prefilter_by_key(df, keys_df, "id").count()
    assert (
        n_passed < 8000 + 92_000 / 20
        and n_passed + prefilter_by_key(df, keys_df, "id", "anti").count() == 100_000
    )


def test_concurrent_writes_preserve_session_config(spark):
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda size: keep(spark.range(size), "numbers"),
                [1, 10**6, 10, 10**5] * 2,
            )
        )
    assert spark.conf.getAll == original_conf
