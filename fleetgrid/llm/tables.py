"""Reading the corpus tables, and expressions that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold_case(text: Column) -> Column:
    """Lower-cases A-Z and nothing else. Pure ASCII texts take the fast path."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def total_bytes(df: DataFrame, column: str) -> int:
    """Bytes of text in a column, for deciding whether a side may be broadcast."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0
