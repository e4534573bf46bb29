"""Trajectories from fixes, trucks near the depot, and meetings. Hand-written rows are made up for the tests."""

import datetime as dt

import pytest

from fleetgrid.operators import meetings
from fleetgrid.plans import fix_queries
from tests.oracle import assert_same

FIX = "plan_no string, truck_no string, ts timestamp_ntz, lat double, lon double, speed double, received_at timestamp_ntz"


def at(text):
    return text and dt.datetime.fromisoformat(f"2026-03-08 {text}")


def fix(truck, ts, lat=34.8, lon=113.5, received="23:00:00", plan="P"):
    return (plan, truck, at(ts), lat, lon, 1.0, at(received))


@pytest.mark.parametrize("name", ["nearest_trucks_at_time", "truck_meetings"])
def test_matches_reference_sql(spark, sf001, odd_dir, name):
    for tables in (sf001, odd_dir):
        assert_same(getattr(fix_queries, name)(spark, tables), tables, name)


def test_meetings_across_the_date_line_and_at_the_limits(spark):
    rows = [fix("A", "10:00:00", 0.0, 180.0), fix("B", "10:02:00", 0.0, -179.999),       # 111 m, exactly two minutes
            fix("A", "10:10:00", 0.0, 179.9995), fix("B", "10:12:00", 0.0, 180.0),       # exactly the gap later
            fix("B", "10:22:01", 0.0, 180.0), fix("A", "10:22:01", 0.0, 180.0),          # a second too late
            fix("C", "10:30:00", 50.0, 8.0), fix("D", "10:32:01", 50.0, 8.0),            # too long apart
            fix("C", "11:00:00", 50.0, 8.0), fix("D", "11:00:00", 50.0018, 8.0),         # 200.2 m
            fix("E", "12:00:00"), fix("E", "12:01:00")]
    fixes = spark.createDataFrame(rows + rows[:3], FIX)
    got = [(r.truck_a, r.truck_b, r.first_ts, r.last_ts, round(r.min_dist_m)) for r in meetings.meetings(fixes).orderBy("first_ts").collect()]
    assert got == [("A", "B", at("10:02:00"), at("10:12:00"), 56), ("A", "B", at("10:22:01"), at("10:22:01"), 0)]
    assert meetings.meetings(fixes.limit(0)).count() == 0


def test_fixes_are_moved_with_one_number_for_their_cell(spark):
    plan = meetings.contacts(spark.createDataFrame([fix("A", "10:00:00")], FIX), 200.0, 120)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_cell" in plan
