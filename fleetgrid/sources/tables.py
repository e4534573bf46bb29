"""Loading the Parquet tables of a dataset folder.

A dataset folder holds one ``<name>.parquet`` per table. Loads are lazy and
carry no schema inference cost; the declared column lists below are what the
operators rely on, and ``read_table`` checks them so that a wrong folder fails
early with a clear message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Stored columns of each table, in stored order.
TABLE_COLUMNS = {
    "fixes": ["plan_no", "truck_no", "ts", "lat", "lon", "speed", "received_at"],
    "fix_lines": ["src_file", "line_no", "line"],
    "fix_store": ["row_key", "spatio_temporal", "attribute", "others"],
    "roads": ["road_id", "road_class", "start_lon", "start_lat", "end_lon", "end_lat"],
    "trajectories": ["traj_id", "points"],
    "cluster_points": ["point_id", "x", "y"],
    "seed_centers": ["cluster_id", "x", "y"],
    "notes": ["note_id", "value"],
}

FIX_COLUMNS = TABLE_COLUMNS["fixes"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``tables_dir``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    expected = TABLE_COLUMNS.get(name)
    if expected is not None:
        missing = [c for c in expected if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*expected)
    return df
