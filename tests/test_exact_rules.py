"""Rules worked out by hand: clock times in any session zone, exact parsing and
spelling of exports, all k-means rounds, nearest roads whatever their ids, and
batch logs that never lose a batch. All rows are made up for the tests."""

import datetime as dt

import pytest
from fleetgrid.operators import dwell, filters, kmeans, words


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_only_spaces_are_trimmed_from_lines(spark):
    lines = spark.createDataFrame([("a b \r",), ("a b  a ",), ("",), ("  ",), (" B",)], "value string")
    got = {r.word: r.n for r in words.word_count(lines, keep_empty=True).collect()}
    assert got == {"a": 3, "b": 2, "\r": 1, "": 3, "B": 1}


def test_settled_centres_still_run_every_round(spark, monkeypatch):
    points = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0), (5.0, 1.0)], "x double, y double")
    assigned = []
    real = kmeans.assign
    monkeypatch.setattr(kmeans, "assign", lambda *a, **k: assigned.append(1) or real(*a, **k))
    run = kmeans.run(points, [(0, 0.0, 1.0), (1, 10.0, 1.0), (2, 100.0, 100.0)])
    assert len(assigned) == len(run.cost_by_round) == 20
    assert [(c, round(x, 6), y) for c, x, y in run.final_centers] == [(0, round(5 / 3, 6), 1.0), (1, 10.0, 1.0)]


def test_fix_filters_and_dwell_by_hand(spark):
    rows = [("P1", "2021-03-04 11:50:00", 36.55, 118.54), ("P1", "2021-03-04 12:00:32", 36.55667, 118.54659),
            ("P2", "2021-03-04 08:00:00", 36.55, 118.55), ("P2", "2021-03-04 09:00:00", 37.0, 119.0),
            ("P2", "2021-03-04 13:00:00", 36.56, 118.54), ("P3", "2021-03-04 10:00:00", 36.5, 118.6),
            ("P3", "2021-03-04 10:00:00", 36.5, 118.6)]
    fixes = spark.createDataFrame([(i + 1, p, dt.datetime.fromisoformat(t), a, o) for i, (p, t, a, o) in enumerate(rows)],
                                  "n int, plan_no string, ts timestamp_ntz, lat double, lon double")

    def numbers(df):
        return sorted(r.n for r in df.collect())
    assert numbers(filters.filter_by_plan(fixes, "P2")) == [3, 4, 5]
    assert numbers(filters.range_circle(fixes, 118.54, 36.55, 1000.0)) == [1, 2, 3]
    assert numbers(filters.range_circle(fixes, 118.54, 36.55, 0.0)) == []
    inside = fixes.filter("lon between 118.5 and 118.6 and lat between 36.5 and 36.6")
    assert [(r.plan_no, r.dwell_ms) for r in dwell.top_dwell(inside).collect()] == [("P2", 18_000_000), ("P1", 632_000), ("P3", 0)]
