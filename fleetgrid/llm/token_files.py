"""Token ids as ORC files for training.

Documents are laid out in ascending id order, one range of ids per file. ORC
stores the ids with integer run-length encoding in stripes that readers take in
parallel; row indexes and Bloom filters on the document id let a lookup skip
stripes and row groups without reading them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.llm import wordhash as wh
from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table

END_ID = 0
FILE_TEXT_BYTES = 64 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Writes ``shard, doc_id, ids`` to a new folder of ORC files.

    Each document's ids end with ``end_id``; null and empty texts have that id
    only. ``shard`` numbers the files' id ranges in ascending order. Rows with
    equal ids stay together. Further columns of ``docs`` are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from fleetgrid.llm.encoding import TextEncoder
        encoder = TextEncoder(tokenizer_file)
        for batch in wh.text_blocks(batches):
            ids, first = encoder.encode(batch.column("text"))
            ids = np.insert(ids, first[1:], end_id)
            lists = pa.ListArray.from_arrays(pa.array((first + np.arange(len(first))).astype(np.int32)), pa.array(ids))
            yield pa.record_batch([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, -(-size // FILE_TEXT_BYTES), docs.sparkSession.sparkContext.defaultParallelism)
    (texts.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, ids array<int>")
     .select(F.spark_partition_id().alias("shard"), "doc_id", "ids")
     .write.mode("errorifexists").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.create.index", "true").option("compression", "zstd").orc(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold: ``doc_id, start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            data = lists.flatten().to_numpy().astype("<u4")
            crc = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([batch.column("shard"), batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)),
                                   pa.array(crc, pa.int64())], names=["shard", "doc_id", "n_tokens", "ids_crc32"])

    stored = spark.read.schema("shard int, doc_id long, ids array<int>").orc(path)
    rows = stored.mapInArrow(measure, "shard int, doc_id long, n_tokens long, ids_crc32 long")
    rows = write_table(rows, new_scratch_path(spark, "token-measures"))  # read twice below
    # One row per file is added up in order, then each file on its own.
    before = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total")).withColumn(
        "before", F.sum("total").over(Window.orderBy("shard")) - F.col("total")).select("shard", "before")
    here = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("here", F.coalesce(here, F.lit(0))).join(before, "shard")
            .select("doc_id", (F.col("before") + F.col("here")).alias("start"), "n_tokens", "ids_crc32"))
