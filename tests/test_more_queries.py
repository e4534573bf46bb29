import math

import pytest
from pyspark.sql import functions as F

from fleetgrid.operators import words
from fleetgrid.plans import fix_queries, store_queries, word_queries

CASES = [
    (fix_queries, "fix_preview"), (fix_queries, "fixes_latest_per_key"),
    (fix_queries, "same_second_conflicts"), (fix_queries, "plan_path_length"),
    (store_queries, "keyed_store_scan"), (store_queries, "store_scan_in_box"),
    (store_queries, "store_plan_scan"), (store_queries, "table_row_counts"),
    (store_queries, "store_upsert_from_fixes"), (store_queries, "keyed_store_load"),
    (word_queries, "word_count_job"), (word_queries, "word_count_keep_empty"),
    (word_queries, "top_words"),
]


def test_word_tokenizers(spark):
    lines = spark.createDataFrame([("a b  a ",), ("",), ("  ",), (" B",), (None,)], "value string")
    plain = {r["word"]: r["n"] for r in words.word_count(lines).collect()}
    assert plain == {"a": 2, "b": 1, "B": 1}
    legacy = {r["word"]: r["n"] for r in words.word_count(lines, keep_empty=True).collect()}
    assert legacy == {"a": 2, "b": 1, "B": 1, "": 3}


def test_dwell_percentiles_within_rank_tolerance(spark, sf001):
    got = {r["p"]: r["dwell_ms"] for r in fix_queries.approx_dwell_percentiles(spark, sf001).collect()}
    spans = sorted(r["dwell_ms"] for r in fix_queries.dwell_by_plan(spark, sf001).collect())
    n = len(spans)
    for p, v in got.items():
        target = math.ceil(p * n)
        ranks = [i + 1 for i, s in enumerate(spans) if s == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_upsert_is_idempotent(spark, sf001):
    once = store_queries.store_upsert_from_fixes(spark, sf001)
    fixes = spark.read.parquet(f"{sf001}/fixes.parquet").filter(F.col("ts").isNotNull())
    from fleetgrid.operators import keyed
    tie = ["received_at", "truck_no", "lat", "lon", "speed"]
    twice = keyed.merge(once, keyed.to_keyed_rows(fixes, carry=tie), [F.col(c) for c in tie])
    assert twice.count() == once.count()
    assert twice.exceptAll(once).count() == 0
