"""Word counts over the free-text notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators import words
from fleetgrid.plans.params import TOP_WORDS
from fleetgrid.session import new_scratch_path
from fleetgrid.sources import sinks
from fleetgrid.sources.tables import read_table


def _notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "notes")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts space-separated words (empty tokens dropped) and writes ``(word,n)`` lines."""
    counts = words.word_count(_notes(spark, tables_dir))
    base = new_scratch_path(spark, "word_count")
    table = sinks.write_table(counts, f"{base}/table")
    sinks.write_text(table, sinks.pair_line(F.col("word"), F.col("n")), f"{base}/text")
    return table


def word_count_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count with the legacy tokenizer that keeps leading and inner empty tokens."""
    return words.word_count(_notes(spark, tables_dir), keep_empty=True)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent words of the notes."""
    return words.top_words(words.word_count(_notes(spark, tables_dir)), TOP_WORDS)
