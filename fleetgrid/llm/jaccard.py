"""Similarity join of documents by the Jaccard measure of their word n-grams.

Two sets that are similar enough share one of their rarest n-grams, so only a
prefix of each set, rarest first, is joined. Pairs that meet there must pass
filters on length, on the positions of the shared n-gram, and on the suffix: a
bit sketch that bounds how many n-grams differ. Who passes is verified once on
the whole sets.

The result is the connected components of all links. Documents with equal sets
are one from the start. Then every prefix n-gram compares its documents with a
single one of them, which already ties large groups of near copies together, and
only documents that are still apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.llm import wordhash as wh
from fleetgrid.llm.components import components
from fleetgrid.llm.idfilter import IdFilter
from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table

# Text taken at a time; signing it needs about sixty times as much memory.
BLOCK_BYTES = 1 << 19
# Counters of how common n-grams are; they share counters by hash, which can only
# make the order less sharp, never the result wrong.
COUNTER_BITS = 18
# A sketch has at least this many longs, and so many that a text has half as many n-grams as bits.
SKETCH_LONGS = 16
# Rows that meet in the join of n-grams carry a brief sketch of this many longs.
BRIEF_LONGS = 8


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text, as (row, hash) in ascending order."""
    raw, offsets = wh.text_bytes(column)
    starts, ends, first = wh.word_spans(raw, offsets)
    words = np.diff(first)
    doc, place = wh.spread(np.where(words >= size, words - size + 1, np.minimum(words, 1)))
    at = first[doc] + place
    grams = wh.span_hashes(wh.word_hashes(raw, starts, ends, fold=True), at, np.minimum(at + size, first[doc + 1]))
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
    return doc[new], grams[new]


def _frequencies(texts: DataFrame, size: int):
    """Broadcast counters of all n-grams, ``2 ** COUNTER_BITS`` whatever the input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in wh.text_blocks(batches, block_bytes=BLOCK_BYTES):
            _, grams = _sets(batch.column("text"), size)
            total += np.bincount((grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["slot", "n"])

    counts = texts.select("text").mapInArrow(wh.releasing(count), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    table[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    return texts.sparkSession.sparkContext.broadcast(table)


def _signatures(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size ``n``, two sums that identify the set, the sketch and the prefix."""
    common = _frequencies(texts, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wh.text_blocks(batches, block_bytes=BLOCK_BYTES):
            rows = batch.num_rows
            doc, grams = _sets(batch.column("text"), size)
            n = np.bincount(doc, minlength=rows)
            sums = np.zeros((2, len(grams) + 1), dtype=np.uint64)
            np.cumsum(grams, out=sums[0, 1:])
            np.cumsum(wh.mix(grams ^ np.uint64(wh.BASE)), out=sums[1, 1:])
            ends = np.append(0, np.cumsum(n))
            # A bit tells whether an odd number of n-grams fell on it. Sizes are powers of two, so
            # that the halves of a sketch, laid over each other, are the one of half the size.
            longs = np.maximum(SKETCH_LONGS, 1 << np.ceil(np.log2(np.maximum(n, 1) / 32)).astype(np.int64).clip(0))
            at = np.append(0, np.cumsum(longs))
            bits = np.bincount(at[doc] * 64 + (grams & (longs[doc] * 64 - 1).astype(np.uint64)).astype(np.int64), minlength=at[-1] * 64) & 1
            sketch = np.packbits(bits.astype(np.uint8)).view(np.int64)
            order = np.lexsort((grams, common.value[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], doc))
            _, place = wh.spread(n)
            prefix = n - -(-n * percent // 100) + 1
            prefix[n == 0] = 0
            chosen = grams[order][place < prefix[doc]]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(prefix)).astype(np.int32)), pa.array(chosen.view(np.int64)))
            sketches = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(sketch))
            sum1, sum2 = (pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n), sum1, sum2, sketches, lists],
                                  names=["doc_id", "n", "sum1", "sum2", "sketch", "prefix"])

    return texts.mapInArrow(wh.releasing(sign), "doc_id long, n long, sum1 long, sum2 long, sketch array<long>, prefix array<long>")


def _whole_sets(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id, grams`` of the documents in ``ids`` (and a few by chance)."""
    wanted = IdFilter.build(ids, "doc_id")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.test(batch.column("slot"))))
            for block in wh.text_blocks(iter([batch]), block_bytes=BLOCK_BYTES):
                doc, grams = _sets(block.column("text"), size)
                ends = np.append(0, np.cumsum(np.bincount(doc, minlength=block.num_rows)))
                yield pa.record_batch([block.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(ends.astype(np.int32)), pa.array(grams.view(np.int64)))], names=["doc_id", "grams"])

    return texts.withColumn("slot", wanted.slot("doc_id")).mapInArrow(wh.releasing(collect), "doc_id long, grams array<long>")


def _near(percent: int) -> Column:
    """Length and positional filters for rows ``x`` and ``y`` that share an n-gram."""
    length = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    most = F.least(F.col("x.pos"), F.col("y.pos")) + F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos"))
    return length & ((100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n")))


def _alike(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Suffix filter for pairs ``a, b``: sets differ in at least as many n-grams as their sketches in bits."""
    for k in "ab":
        pairs = pairs.join(signed.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("sketch").alias(f"s_{k}")), k)

    def folded(own: str, other: str) -> Column:
        # Sets of similar size have sketches of the same size, or one of twice the size.
        half = F.size(other)
        halves = F.zip_with(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(own) > half, halves).otherwise(F.col(own))

    differ = F.aggregate(F.zip_with(folded("s_a", "s_b"), folded("s_b", "s_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, bits: total + bits)
    total = F.col("n_a") + F.col("n_b")
    return pairs.filter((100 + percent) * (total - differ) >= 2 * percent * total).select("a", "b")


def _brief(sketch: str) -> Column:
    """A sketch folded to ``BRIEF_LONGS``: places a whole number of times as far apart fall on each other."""
    folded = [f"aggregate(sequence(0, cast(size({sketch}) div {BRIEF_LONGS} as int) - 1), 0L, (x, k) -> x ^ {sketch}[k * {BRIEF_LONGS} + {i}])"
              for i in range(BRIEF_LONGS)]
    return F.expr(f"array({', '.join(folded)})")


def _briefly_alike(percent: int) -> Column:
    total = F.col("x.n") + F.col("y.n")
    differ = sum((F.bit_count(F.col("x.brief")[i].bitwiseXOR(F.col("y.brief")[i])) for i in range(BRIEF_LONGS)), F.lit(0))
    return (100 + percent) * (total - differ) >= 2 * percent * total


def _pair() -> list[Column]:
    return [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]


def _verify(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that link; only sets that occur in a pair are built."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = write_table(_whole_sets(texts, ids, size), new_scratch_path(texts.sparkSession, "whole-sets"))
    left, right = (sets.select(F.col("doc_id").alias(k), F.col("grams").alias(f"grams_{k}")) for k in "ab")
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return both.filter((100 + percent) * shared >= percent * (F.size("grams_a") + F.size("grams_b"))).select("a", "b")


def link_similar(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Which documents are linked, directly or through others.

    Words are runs of anything but white space, with A-Z lower-cased. A document's
    set holds its distinct runs of ``size`` words; with fewer words, all of them
    as one. Two documents link when their sets' intersection is at least
    ``percent`` hundredths of their union. One row per document: ``doc_id,
    n_shingles, component_id`` (smallest id reachable by links). Null texts and
    those without words have empty sets and are linked with nothing. Ids must be
    unique integers; further columns are ignored.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        return write_table(df, new_scratch_path(spark, label))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(_signatures(texts, size, percent), "ngram-prefixes")
    same = ["n", "sum1", "sum2"]
    classes = signed.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    members = stored(signed.select("doc_id", *same).join(classes, same, "left")
                     .select("doc_id", "n", F.coalesce("first_id", "doc_id").alias("first_id")), "equal-sets")
    firsts = members.filter("doc_id = first_id and n > 0").select("doc_id")

    # N-grams that only one document has in its prefix join with nothing.
    gram = Window.partitionBy("gram")
    rows = (signed.join(firsts, "doc_id", "left_semi").select("doc_id", "n", F.posexplode("prefix").alias("pos", "gram"))
            .withColumn("many", F.count("*").over(gram))
            .withColumn("lead", F.min(F.struct(F.xxhash64("gram", "doc_id"), "doc_id", "pos", "n")).over(gram))
            .filter("many > 1").select("gram", "doc_id", "pos", "n", F.col("lead.doc_id").alias("lead_id"),
                                       F.col("lead.pos").alias("lead_pos"), F.col("lead.n").alias("lead_n")))
    rows = stored(rows, "shared-ngrams")

    leads = rows.filter("doc_id <> lead_id").select(F.struct("doc_id", "n", "pos").alias("x"), F.struct(
        F.col("lead_id").alias("doc_id"), F.col("lead_n").alias("n"), F.col("lead_pos").alias("pos")).alias("y"))
    first_pairs = stored(_alike(leads.filter(_near(percent)).select(*_pair()).distinct(), signed, percent), "first-pairs")
    first_links = stored(_verify(first_pairs, texts, size, percent), "first-links")

    group = components(first_links).withColumnRenamed("id", "doc_id")
    apart = stored(rows.select("gram", "doc_id", "pos", "n").join(group, "doc_id", "left")
                   .withColumn("group", F.coalesce("component_id", "doc_id")).drop("component_id"), "grouped-ngrams")
    mixed = (apart.groupBy("gram").agg(F.min("group").alias("main"), F.max("group").alias("other"))
             .filter("main <> other").select("gram", "main"))
    apart = stored(apart.join(mixed, "gram").join(signed.select("doc_id", _brief("sketch").alias("brief")), "doc_id"), "mixed-ngrams")
    # One side leaves out the first group of each n-gram: its members are together already.
    # Both sides have the same columns and no filter of their own, so one shuffle serves both.
    x, y = apart.alias("x"), apart.alias("y")
    rest = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.main") == F.col("y.main"))
                  & (F.col("x.group") != F.col("y.main")) & (F.col("x.group") != F.col("y.group"))
                  & _near(percent) & _briefly_alike(percent)).select(*_pair()).distinct()
    rest = stored(_alike(rest.join(first_pairs, ["a", "b"], "left_anti"), signed, percent), "other-pairs")
    linked = components(first_links.union(_verify(rest, texts, size, percent)))
    return (members.join(linked, members["first_id"] == linked["id"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "first_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of linked ones; all columns stay."""
    others = link_similar(docs, **options).filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
