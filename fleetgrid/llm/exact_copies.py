"""Exact duplicates by an extendible-hash index kept in shared files.

Every text gets a 64-bit key, and the index lists the keys of all texts. The
leading bits of a key choose a slot of the directory, which points to a bucket.
A bucket with more distinct keys than its capacity is split in two by its next
bit, and the directory doubles when a bucket needs more bits than it has. Copies
share one key and count once, so a hot text never forces a split.

Only texts whose key occurs more than once can have copies, so only these move.
Each bucket belongs to one task, which chains the texts that share a key and
compares their bytes.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.tables import fold_case
from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table

BUCKET_KEYS = 5_000
# The directory has at most 2 ** MOST_BITS slots. Beyond that buckets grow instead; results stay the same.
MOST_BITS = 16
# Texts with more copies than this are combined where they lie before their bucket's owner gets them.
HOT_COPIES = 100
# Repeated keys are broadcast up to this number (16 bytes each) and joined by a shuffle beyond it.
BROADCAST_KEYS = 1_000_000


def _slot(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def split_buckets(loads: dict[int, int], bits: int, bucket_keys: int) -> tuple[list[int], int]:
    """The directory, as the bucket of every slot, and its depth in bits.

    ``loads`` counts the keys by their first ``bits`` bits, the most that the
    directory may use.
    """
    before = [0, *accumulate(loads.get(i, 0) for i in range(1 << bits))]

    def keys(prefix: int, depth: int) -> int:
        width = bits - depth
        return before[(prefix + 1) << width] - before[prefix << width]

    directory, depth = [(0, 0)], 0  # for each slot, the prefix of its bucket and how many bits that has
    while True:
        full = {b for b in directory if b[1] < bits and keys(*b) > bucket_keys}
        if not full:
            names = {bucket: i for i, bucket in enumerate(dict.fromkeys(directory))}
            return [names[bucket] for bucket in directory], depth
        if any(own == depth for _, own in full):
            directory, depth = [bucket for bucket in directory for _ in (0, 1)], depth + 1
        directory = [(slot >> (depth - own - 1), own + 1) if (prefix, own) in full else (prefix, own)
                     for slot, (prefix, own) in enumerate(directory)]


def repeated_keys(index: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """``key, copies, bucket`` for every key of the index that occurs more than once."""
    spark = index.sparkSession
    keys = write_table(index.groupBy("key").agg(F.count("*").alias("copies")), new_scratch_path(spark, "copy-keys"))
    loads = keys.groupBy(_slot(MOST_BITS).alias("slot")).count().collect()
    directory, depth = split_buckets({r["slot"]: r["count"] for r in loads}, MOST_BITS, bucket_keys)
    slots = spark.createDataFrame(list(enumerate(directory)), "slot long, bucket long")
    return (keys.filter("copies > 1").withColumn("slot", _slot(depth)).join(F.broadcast(slots), "slot")
            .select("key", "copies", "bucket"))


def chain_copies(texts: DataFrame) -> DataFrame:
    """``key, text_sha256, keep_id, group_size`` of all texts that occur more than once.

    ``texts`` has ``bucket, key, copies, doc_id, body``. Rows meet by their bucket
    alone, so one task owns it and all texts that share a key.
    """
    hot = (texts.filter(F.col("copies") > HOT_COPIES).groupBy("bucket", "key", "body")
           .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")))
    others = (texts.filter(F.col("copies") <= HOT_COPIES)
              .select("bucket", "key", "body", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("n")))
    return (hot.unionByName(others).repartition("bucket").groupBy("bucket", "key", "body")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
            .filter("group_size > 1")
            .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))


def _body(text: Column) -> Column:
    return fold_case(F.coalesce(text, F.lit("")))


def _judge(docs: DataFrame, id_col: str, text_col: str, bucket_keys: int) -> DataFrame:
    """The columns of ``find_copies`` and the key of each text."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    body = _body(F.col("text"))
    index = write_table(rows.select("doc_id", F.xxhash64(body).alias("key"), F.sha2(body, 256).alias("text_sha256")),
                        new_scratch_path(spark, "copy-index"))
    repeated = write_table(repeated_keys(index, bucket_keys), new_scratch_path(spark, "copy-buckets"))
    few = repeated.count() <= BROADCAST_KEYS
    # Texts without copies are read for their key alone.
    moved = rows.withColumn("key", F.xxhash64(body)).join(F.broadcast(repeated) if few else repeated, "key")
    chains = chain_copies(moved.select("bucket", "key", "copies", "doc_id", body.alias("body")))
    return (index.join(chains, ["key", "text_sha256"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
                    "text_sha256", "key"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Groups equal texts and says which row of each group stays.

    Texts are equal when identical after lower-casing A-Z only; a null text
    counts as empty, and empty texts are equal to each other. The row with the
    largest id stays. One row per input row: ``doc_id, keep_id, group_size,
    kept, text_sha256``. Rows repeated with the same id count as members and
    share their fate. An empty table gives an empty result; further columns of
    ``docs`` are ignored.
    """
    return _judge(docs, id_col, text_col, bucket_keys).drop("key")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text; all columns stay.

    That row is the one ``find_copies`` keeps. Of rows that repeat both id and
    text any one stays. Different texts under one id are judged on their own.
    """
    found = write_table(_judge(docs, id_col, text_col, BUCKET_KEYS).filter("group_size > 1").select("doc_id", "key", "kept"),
                        new_scratch_path(docs.sparkSession, "copies"))
    dropped = found.filter("not kept").select("doc_id", "key")
    again = found.filter("kept").groupBy("doc_id", "key").count().filter("count > 1").select("doc_id", "key")
    keyed = docs.withColumn("_key", F.xxhash64(_body(F.col(text_col))))

    def matching(rows: DataFrame, how: str) -> DataFrame:
        return keyed.join(rows.select(F.col("doc_id").alias(id_col), F.col("key").alias("_key")), [id_col, "_key"], how)

    if again.isEmpty():
        return matching(dropped, "left_anti").select(*docs.columns)
    once = matching(again, "left_semi").dropDuplicates([id_col, "_key"])
    return matching(dropped.unionByName(again), "left_anti").unionByName(once).select(*docs.columns)
