"""Visits, stops, percentiles, change feeds and folders of exports, with answers
worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from fleetgrid.operators import filters, percentiles, visits

FIX = "plan_no string, truck_no string, ts timestamp_ntz, lat double, lon double, speed double, received_at timestamp_ntz"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-08 {text}")


def fix(truck, ts, speed, received="23:00:00", lat=34.8, lon=113.5):
    return ("P", truck, ts and at(ts), lat, lon, speed, at(received))


def test_a_difference_of_exactly_the_gap_stays_in_the_visit(spark):
    times = ["10:09:59", "10:00:00", "10:19:59", "10:20:00", "10:30:01", "10:30:01", None]
    fixes = spark.createDataFrame([fix("T", t, 1.0) for t in times], FIX)
    got = [tuple(r) for r in visits.visits(fixes).orderBy("visit_no").collect()]
    assert got == [("P", 1, at("10:00:00"), at("10:20:00"), 4, 1_200_000), ("P", 2, at("10:30:01"), at("10:30:01"), 2, 0)]
    assert visits.visits(fixes.limit(0)).count() == 0


def test_stops_go_on_across_hours_and_end_where_a_truck_moves(spark):
    rows = [fix("A", "10:55:00", 0.0), fix("A", "11:01:00", 0.0), fix("A", "11:05:00", 0.0),   # one stop over the hour
            fix("A", "11:06:00", 5.0), fix("A", "11:07:00", 0.0), fix("A", "11:09:00", 0.0),   # too short
            fix("B", "10:58:00", 0.0), fix("B", "10:59:30", 3.0), fix("B", "11:02:00", 0.0),   # moved before the hour
            fix("C", "10:00:00", 0.0), fix("C", "10:10:00", 0.0), fix("C", "10:20:01", 0.0),   # last one is too late
            fix("D", "10:00:00", 0.0), fix("D", "10:02:00", None), fix("D", "10:04:00", 0.0),  # unknown speed plays no part
            fix("E", "10:00:00", 0.0), fix("E", "10:02:00", 0.0), fix("E", "10:02:00", 9.0, "23:30:00"), fix("E", "10:05:00", 0.0),
            fix("F", "09:59:00", 0.0), fix("F", "10:08:00", 0.0), fix("F", "10:55:00", 2.0),
            fix(None, "10:00:00", 0.0), fix("G", "10:00:00", 0.0, lat=0.0, lon=0.0), fix("G", "10:04:00", 0.0, lat=0.0, lon=0.0)]
    got = {(r.truck_no, r.first_ts, r.last_ts, r.n_fixes) for r in visits.stops(spark.createDataFrame(rows + rows[:5], FIX)).collect()}
    assert got == {("A", at("10:55:00"), at("11:05:00"), 3), ("C", at("10:00:00"), at("10:10:00"), 2),
                   ("D", at("10:00:00"), at("10:04:00"), 2), ("F", at("09:59:00"), at("10:08:00"), 2)}


def test_percentiles_are_exact_for_even_and_odd_counts(spark):
    rows = spark.createDataFrame([("even", v) for v in (4.0, 1.0, 2.0, 2.0)] + [("odd", v) for v in (9.0, 1.0, 5.0)]
                                 + [("one", 7.0), ("one", None)], "k string, v double")
    got = {r.k: (r.n, r.mid, round(r.high, 9)) for r in
           percentiles.exact_percentiles(rows, ["k"], "v", {"mid": 0.5, "high": 0.9}).collect()}
    assert got == {"even": (4, 2.0, 3.4), "odd": (3, 5.0, 8.2), "one": (1, 7.0, 7.0)}


def test_positions_beyond_the_degree_range_wrap_round(spark):
    fixes = spark.createDataFrame([(1, 113.55 + 360, 34.8), (2, 113.55 - 180, 180 - 34.8), (3, 114.55, 34.8)], "n int, lon double, lat double")
    assert sorted(r.n for r in filters.range_circle(fixes, 113.55, 34.8, 3000.0).collect()) == [1, 2]
