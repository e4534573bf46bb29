"""From raw documents to token ids: drops poor texts, copies, near copies and
texts that hold benchmark passages, then encodes what is left.

Each stage takes all documents that the one before it kept and is written before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgrid.llm import decontaminate, exact_copies, jaccard, queries
from fleetgrid.llm.tables import read
from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text looks like those labelled as good."""
    scored = queries.score_quality(docs, read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"),
                                   keep=[c for c in docs.columns if c != "doc_id"])
    return scored.filter("predicted = 1").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word runs."""
    return jaccard.keep_one_of_each(docs, size=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.encode_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_scratch_path(spark, name.replace(" ", "-")))
    return docs
