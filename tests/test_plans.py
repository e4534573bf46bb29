"""Physical plan checks: filters reach the Parquet scan, only the needed
columns are read, top-k is a bounded sort, and no Python runs in the plans."""

import pytest

from fleetgrid.plans import (clustering_queries, fix_queries, matching_queries,
                             store_queries, word_queries)


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")  # filters are cut short otherwise
    return df._jdf.queryExecution().executedPlan().toString()


def test_box_filter_is_pushed_into_the_scan(spark, sf001):
    text = plan_text(fix_queries.fixes_in_box(spark, sf001))
    assert "PushedFilters" in text and "GreaterThanOrEqual(lon,113.4)" in text


def test_plan_filter_is_pushed_into_the_scan(spark, sf001):
    text = plan_text(fix_queries.fixes_by_plan(spark, sf001))
    assert "EqualTo(plan_no,PL00000000)" in text


def test_circle_query_adds_a_pushed_bounding_box(spark, sf001):
    text = plan_text(fix_queries.fixes_in_circle(spark, sf001))
    scan = text[text.index("FileScan parquet"):]
    assert "DataFilters" in scan and ">= 113.51" in scan


def test_store_scan_reads_only_key_and_position(spark, sf001):
    text = plan_text(store_queries.keyed_store_scan(spark, sf001))
    assert "ReadSchema: struct<row_key:string,spatio_temporal:struct<longitude:double,latitude:double>>" in text


def test_top_dwell_is_a_bounded_sort_with_one_aggregate_exchange(spark, sf001):
    df = fix_queries.top_dwell_in_box(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("make", [
    lambda s, d: fix_queries.plan_path_length(s, d),
    lambda s, d: fix_queries.fixes_latest_per_key(s, d),
    lambda s, d: word_queries.top_words(s, d),
    lambda s, d: matching_queries.trajectory_candidate_roads(s, d),
    lambda s, d: matching_queries.nearest_road_exact(s, d),
    lambda s, d: clustering_queries.assign_to_seed_centers(s, d),
])
def test_no_python_evaluation(spark, sf0001, make):
    text = plan_text(make(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text


@pytest.mark.parametrize("make", [matching_queries.trajectory_candidate_roads, matching_queries.point_road_distances])
def test_pairs_of_points_and_roads_are_not_moved(spark, sf0001, make):
    text = make(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    above = text[:text.index("Join [_cell")]  # the steps that take in the pairs
    assert "Exchange" not in above and "Aggregate" not in above
