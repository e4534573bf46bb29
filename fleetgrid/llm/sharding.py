"""Dealing records out to shards by rendezvous hashing.

Every shard draws a number for every record key, which depends on the two alone,
and the greatest number wins the record. A further shard therefore takes records
only into itself, and a removed one gives up only its own. A shard of twice the
weight gets about twice the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.numbering import number_rows
from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table


def shard_of(key: Column, weights: list[float]) -> Column:
    """Number of the shard that wins the key. Null keys are all alike and share one
    shard; a weight must be positive."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def draw(weight: Column, shard: Column) -> Column:
        # Uniform between 0 and 1, from 53 bits of the hash.
        u = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 11) + 0.5) / float(1 << 53)
        return F.struct((-weight / F.log(u)).alias("number"), (-shard).alias("minus_shard"))

    drawn = F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw)
    return -F.array_max(drawn).getField("minus_shard")


def assign_shards(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document and its place there.

    One row per row of ``docs``: ``doc_id, size, text_crc32, shard, slot`` and
    ``grown_shard``, where it would lie with one more shard of weight 1. ``size`` is
    the text's bytes in UTF-8 plus 1; null texts count as empty. Slots run from 0
    without gaps in the order of ids. Only the id decides the shard, so repeated ids
    share one, each row with a slot of its own. Texts are not moved.
    """
    text = F.coalesce(text_col, F.lit(""))
    key = F.col(id_col)
    small = docs.select(key.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), shard_of(key, weights).alias("shard"),
                        shard_of(key, [*weights, 1.0]).alias("grown_shard"))
    small = write_table(small, new_scratch_path(docs.sparkSession, "shard-assignments"))
    return number_rows(small, ["shard", "doc_id"], within=["shard"], position="slot")


def write_shards(docs: DataFrame, path: str, weights: list[float], id_col: str = "doc_id",
                 rows_per_file: int = 500_000) -> None:
    """Writes ``docs`` with all columns as a new folder with one subfolder per shard
    (``shard=0``, ...), each in as many files as its rows need."""
    rows = docs.count()
    parts = max(len(weights), -(-rows // rows_per_file))
    piece = F.pmod(F.xxhash64(F.lit("piece"), F.col(id_col).cast("string")), F.lit(-(-parts // len(weights))))
    (docs.withColumn("shard", shard_of(F.col(id_col), weights)).repartition(parts, "shard", piece)
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
