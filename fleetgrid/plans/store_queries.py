"""Jobs over the keyed fix store: scans, range scans, upserts and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators import filters, keyed
from fleetgrid.plans.params import BOX, SCAN_END, SCAN_PLAN, SCAN_START
from fleetgrid.session import new_scratch_path
from fleetgrid.sources import exports, sinks
from fleetgrid.sources.tables import read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fix_store")


def keyed_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, longitude and latitude of every stored row; prints the stored row count."""
    store = _store(spark, tables_dir)
    print(f"fix_store rows: {store.count()}")
    return keyed.scan_positions(store)


def store_scan_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose position lies in the inspection box (nested-field pushdown)."""
    pos = _store(spark, tables_dir).select(
        "row_key", F.col("spatio_temporal.longitude").alias("lon"),
        F.col("spatio_temporal.latitude").alias("lat"),
        F.col("spatio_temporal.timestamp").alias("ts"))
    return filters.range_rect(pos, **BOX)


def store_plan_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One plan's stored fixes in a time range, by row-key range."""
    return keyed.plan_time_scan(_store(spark, tables_dir), SCAN_PLAN, SCAN_START, SCAN_END)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the roads, trajectories and fix store tables."""
    parts = [read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows")
             for name in ("roads", "trajectories", "fix_store")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_upsert_from_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the typed fixes into the store and writes the result as a new sorted table.

    Incoming rows per key follow the batch de-duplication rule (latest
    received_at, then truck_no, lat, lon, speed, nulls lowest); any incoming
    row replaces the stored row of its key. Applying the same fixes twice
    yields the same store.
    """
    store = _store(spark, tables_dir)
    fixes = read_table(spark, tables_dir, "fixes").filter(F.col("ts").isNotNull())
    tie = ["received_at", "truck_no", "lat", "lon", "speed"]
    incoming = keyed.to_keyed_rows(fixes, carry=tie)
    merged = keyed.merge(store, incoming, [F.col(c) for c in tie])
    return sinks.write_table(merged, new_scratch_path(spark, "fix_store_upsert"))


def keyed_store_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the valid export lines into the store, the last line in arrival order
    (src_file, then line_no) winning each key; writes the merged store as a new table.

    The quarantine of the same load is written beside it.
    """
    store = _store(spark, tables_dir)
    classified = exports.classify_lines(read_table(spark, tables_dir, "fix_lines"))
    base = new_scratch_path(spark, "fix_store_load")
    sinks.write_table(classified.filter(exports.is_bad(F.col("status")))
                      .select("src_file", "line_no", "line", F.col("status").alias("reason")),
                      f"{base}/quarantine")
    valid = classified.filter(F.col("status") == "valid")
    incoming = keyed.to_keyed_rows(valid, carry=["src_file", "line_no"])
    merged = keyed.merge(store, incoming, [F.col("src_file"), F.col("line_no")])
    return sinks.write_table(merged, f"{base}/store")


def store_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fixes that a load of the export lines adds or alters, for jobs that
    then need to process only these."""
    incoming = keyed.to_keyed_rows(exports.load_fixes(read_table(spark, tables_dir, "fix_lines")),
                                   carry=["src_file", "line_no"])
    return keyed.changes(_store(spark, tables_dir), keyed.newest_per_key(incoming, ["src_file", "line_no"]))
