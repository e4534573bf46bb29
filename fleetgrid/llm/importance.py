"""Drawing the documents that are most like a target, by importance resampling.

A text's features are its runs of words, counted in buckets by hash. A bucket's
gain tells how much more common it is in the target than in the documents, and a
document's weight is the mean gain of its features. With a random number added
that depends on the document's id alone, the highest scores are a weighted sample
without repeats, the same in every run.

Features are found with Arrow's kernels: a batch is lower-cased, split and
flattened at once, its words become numbers, and runs of several words are formed
from these numbers shifted against each other, so that each distinct run is hashed once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.llm import wordhash as wh
from fleetgrid.llm.numbering import number_rows
from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table

# Words are runs of digits, letters and non-ASCII characters; these lie between.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(column: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every feature of a column, and the words of each text."""
    parts = pc.split_pattern_regex(pc.ascii_lower(column.fill_null("")), GAP)
    words, text = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    words, text = words.filter(real), text.filter(real).to_numpy()
    coded = words.dictionary_encode()
    names = coded.dictionary.cast(pa.binary()).to_pylist()
    word = coded.indices.to_numpy().astype(np.int64)
    run, crc = word, np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    texts, found = [text], [crc[run] % buckets]
    for size in range(2, longest + 1):
        # A run is the one a word shorter, and the word that follows in the same text.
        whole = text[size - 1:] == text[:len(text) - size + 1]
        pairs = run[:len(whole)] * len(names) + word[size - 1:]
        distinct, at = np.unique(pairs, return_inverse=True)
        crc = np.fromiter((zlib.crc32(b" " + names[w], int(crc[r])) for r, w in zip(distinct // len(names), distinct % len(names))),
                          np.int64, len(distinct))
        run = at
        texts.append(text[:len(whole)][whole])
        found.append(crc[run][whole] % buckets)
    return np.concatenate(texts), np.concatenate(found), np.bincount(text, minlength=len(column))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of the column ``text`` fall in each bucket. Every task sends one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in wh.text_blocks(batches):
            total += np.bincount(features(batch.column("text"), buckets, longest)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    sums = (texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(buckets, dtype=np.int64)
    total[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common a bucket is in the target,
    rounded down. Every bucket counts once more than it was seen."""
    size = len(source)
    ratio = (target + 1.0) * (source.sum() + float(size)) / ((source + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             longest: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text") -> DataFrame:
    """Scores every document and draws the best ``percent`` hundredths, rounded down, of
    those with at least ``least_words`` words.

    Words are runs of digits, letters and non-ASCII characters with A-Z lower-cased;
    features are the runs of 1 to ``longest`` words, repeats counted. One row per row
    of ``docs``: ``doc_id, n_words, n_features, weight, score, rank``; ``rank`` runs
    from 1 by falling score, ties to the smaller id, and is null where not drawn. Null
    texts have no words; documents without words weigh 0. An empty target makes all
    gains depend on the documents alone. Repeated ids are drawn as rows of their own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    gain = gains(bucket_counts(texts, buckets, longest),
                 bucket_counts(target.select(F.col(target_col).alias("text")), buckets, longest))
    shared = spark.sparkContext.broadcast(gain)  # one number per bucket

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wh.text_blocks(batches):
            text, bucket, words = features(batch.column("text"), buckets, longest)
            n = np.bincount(text, minlength=batch.num_rows)
            order = np.argsort(text, kind="stable")
            upto = np.append(0, np.cumsum(shared.value[bucket[order]]))
            ends = np.cumsum(n)
            weight = (upto[ends] - upto[ends - n]) // np.maximum(n, 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(words.astype(np.int64)), pa.array(n.astype(np.int64)), pa.array(weight)],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((F.coalesce(draw, F.lit(0)) + 0.5) / 4294967296.0)))
    scored = (texts.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + noise))
    scored = write_table(scored, new_scratch_path(spark, "importance-scores"))

    # Scores are whole numbers of a narrow range, so their counts tell where the draw ends.
    long_enough = F.col("n_words") >= least_words
    by_score = scored.filter(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    wanted = (by_score.agg(F.sum("n")).first()[0] or 0) * percent // 100
    higher = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = by_score.withColumn("higher", higher).filter(F.col("higher") < wanted).agg(F.min("score")).first()[0]
    may = long_enough & (F.col("score") >= last) if last is not None else F.lit(False)
    ranked = number_rows(scored.filter(may), [F.desc("score"), "doc_id"])
    ranked = ranked.withColumn("rank", F.when(F.col("position") < wanted, F.col("position") + 1)).drop("position")
    return ranked.unionByName(scored.filter(~may).withColumn("rank", F.lit(None).cast("long")))
