"""Approximate distinct counts of the programme's cohorts, coaches and places, using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.geo import has_coordinates
from rosterlens.reports.measures import sums
from rosterlens.reports.summary import TOTAL_LABEL
from rosterlens.schema import COHORT_KEYS, COORDINATES
from rosterlens.sources.tables import create_literal_df

# 2^14 registers give a standard error of 0.8%, so a 5% error is more than six standard deviations.
_HLL_LG_CONFIG_K = 14
_PARTITIONS_PER_MERGE = 512


def office_reach(sites: DataFrame) -> DataFrame:
    """Return the exact site count and approximate distinct cohorts, coaches and places per office, plus a Total row.

    Only sketches are shuffled. They are first merged within groups of input partitions, so that no single
    task receives a sketch from every partition of a very large scan.
    """
    has_coach = F.col("coach").isNotNull()
    key_hashes = {
        "cohorts": F.when(
            has_coach & F.col("cohort_name").isNotNull(), F.xxhash64(*COHORT_KEYS)
        ),
        "coaches": F.when(has_coach, F.xxhash64("coach")),
        "places": F.when(has_coordinates(), F.xxhash64(*COORDINATES)),
    }
    merge_aggs = [
        *sums(["site_count"]),
        *[F.hll_union_agg(name).alias(name) for name in key_hashes],
    ]
    office_sketches = (
        sites.dropna(subset="office")
        .withColumns(
            {
                **key_hashes,
                "merge_group": F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE),
            }
        )
        .groupBy("office", "merge_group")
        .agg(
            F.count("*").alias("site_count"),
            *[
                F.hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name)
                for name in key_hashes
            ],
        )
        .groupBy("office")
        .agg(*merge_aggs)
    )
    empty_total = create_literal_df(sites.sparkSession, [[True]], "is_total boolean")
    return (
        office_sketches.withColumn("is_total", F.explode(F.lit([False, True])))
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy(
            F.when(F.col("is_total"), TOTAL_LABEL)
            .otherwise(F.col("office"))
            .alias("office"),
            "is_total",
        )
        .agg(*merge_aggs)
        .withColumns({name: F.hll_sketch_estimate(name) for name in key_hashes})
    )
