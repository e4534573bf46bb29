"""Text quality by voting among the nearest labelled texts.

A text is described by its words (counted by hash), by how its characters follow
one another (classes of characters, with runs taken as one) and by how often a
word repeats the word before it. Latent-semantic analysis of a bounded sample of labelled texts turns
these counts into short vectors. The labelled vectors are broadcast; every text
is compared with all of them by exact cosine products, one block at a time, and
its nearest neighbours vote with the weight of their similarity.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetgrid.llm import wordhash as wh

CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
           b".", b",;:", b"!?", b"'\"`()[]{}<>", b"*#$%&|~^=+_\\/@", b"-")
N_CLASSES = len(CLASSES) + 1
REPEATS = 4
N_SHAPES = N_CLASSES ** 3 + REPEATS
N_WORDS = 4096  # counters that words share by hash
N_TERMS = N_SHAPES + N_WORDS
TEXTS_AT_ONCE = 250  # each has a counter for every term
CLASS_OF = np.zeros(256, dtype=np.int64)
for _i, _chars in enumerate(CLASSES):
    CLASS_OF[list(_chars)] = _i
CLASS_OF[list(range(0x20)) + [0x7F]] = N_CLASSES - 1
CLASS_OF[[0x09, 0x0A, 0x0D]] = [3, 4, 4]


@dataclass
class Neighbours:
    """The labelled sample in latent space, with what maps a text there."""
    weights: np.ndarray     # importance of each term
    axes: np.ndarray        # terms x dimensions
    vectors: np.ndarray     # labelled texts x dimensions, of length one
    labels: np.ndarray
    votes: np.ndarray       # weight of a text of each label, undoing the balanced sampling
    base: float             # share of label 1, the score of a text without terms


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of all terms for each text of a column; nulls are empty texts."""
    raw, offsets = wh.text_bytes(column)
    texts = len(column)
    kind = CLASS_OF[raw]
    turn = np.ones(len(raw), dtype=bool)
    turn[1:] = kind[1:] != kind[:-1]
    turn[offsets[:-1][offsets[:-1] < len(raw)]] = True
    at = np.flatnonzero(turn)
    row = np.searchsorted(offsets, at, side="right") - 1
    kind = kind[at]
    whole = row[2:] == row[:-2]
    code = (kind[:-2] * N_CLASSES + kind[1:-1]) * N_CLASSES + kind[2:]
    counts = np.bincount((row[2:] * N_TERMS + code)[whole], minlength=texts * N_TERMS).reshape(texts, N_TERMS)

    starts, ends, first = wh.word_spans(raw, offsets)
    words = wh.word_hashes(raw, starts, ends, fold=True)
    owner = np.repeat(np.arange(texts), np.diff(first))
    for back in range(1, REPEATS + 1):  # the same word one to four words ago
        again = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
        counts[:, N_SHAPES - back] = np.bincount(owner[back:][again], minlength=texts)
    slot = N_SHAPES + (words % np.uint64(N_WORDS)).astype(np.int64)
    counts += np.bincount(owner * N_TERMS + slot, minlength=texts * N_TERMS).reshape(texts, N_TERMS)
    return counts


def _dense(sample: pa.Table) -> np.ndarray:
    """The counts of all terms, from lists of those that occur."""
    x = np.zeros((len(sample), N_TERMS), dtype=np.float32)
    for terms, times, rows in zip(sample.column("terms").chunks, sample.column("times").chunks,
                                  np.split(x, np.cumsum([len(c) for c in sample.column("terms").chunks])[:-1])):
        text = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        rows[text, terms.flatten().to_numpy()] = times.flatten().to_numpy()
    return x


def _weighted(counts: np.ndarray) -> np.ndarray:
    """Shape and words count alike, however many terms a text has of each. Counts in
    single precision are changed in place."""
    x = np.sqrt(counts, out=counts) if counts.dtype == np.float32 else np.sqrt(counts, dtype=np.float32)
    for part in (x[:, :N_SHAPES], x[:, N_SHAPES:]):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-12)
    return x


def _latent(sample: pa.Table, dimensions: int) -> tuple[np.ndarray, ...]:
    """Weights and axes of the terms, and the vectors and labels of the sampled texts."""
    y = sample.column("label").to_numpy().astype(np.float32)
    x = _weighted(_dense(sample))
    weights = np.log((1 + len(y)) / (1 + np.count_nonzero(x, axis=0))).astype(np.float32) + 1
    x *= weights
    # The axes of the terms follow from those of the texts, which are fewer. Finding those takes
    # the most memory, so the counts are made again afterwards instead of being kept meanwhile.
    alike = (x @ x.T).astype(np.float64)
    del x
    power, along = (a.astype(np.float32) for a in np.linalg.eigh(alike))
    del alike
    strong = np.flatnonzero(power > 1e-6 * power.max(initial=0))[::-1][:dimensions]
    along = along[:, strong] / np.sqrt(power[strong])
    x = _weighted(_dense(sample))
    x *= weights
    axes = x.T @ along
    vectors = x @ axes
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return weights, axes, vectors, y


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500, dimensions: int = 128) -> Neighbours:
    """Fits the neighbours on at most ``per_label`` texts of each label.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, label`` (1 or 0;
    others are ignored). The sample is the texts whose hashed ids come first, so
    it is the same in every run.
    """
    labels = labels.filter("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    picked = None
    for label in (0, 1):
        some = labels.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        picked = some if picked is None else picked.unionByName(some)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in wh.text_blocks(batches) for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            counts = term_counts(batch.column("text"))
            text, term = np.nonzero(counts)  # a text has few of all terms
            ends = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=len(counts)))).astype(np.int32))
            yield pa.record_batch([batch.column("label"), pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                                   pa.ListArray.from_arrays(ends, pa.array(counts[text, term].astype(np.int32)))],
                                  names=["label", "terms", "times"])

    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(picked), "doc_id").select("text", "label")  # at most 2 * per_label ids
              .mapInArrow(wh.releasing(count), "label int, terms array<int>, times array<int>"))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), kinds)
        yield pa.record_batch([pa.array([pickle.dumps(_latent(rows, dimensions))], pa.binary())], names=["model"])

    # One task fits the bounded sample; the driver sees only the small model.
    kinds = pa.schema({"label": pa.int32(), "terms": pa.list_(pa.int32()), "times": pa.list_(pa.int32())})
    fitted = sample.repartition(1).mapInArrow(wh.releasing(decompose), "model binary")
    weights, axes, vectors, y = pickle.loads(fitted.first()[0])
    seen = np.array([(y == label).sum() for label in (0, 1)])
    votes = np.array([totals.get(label, 0) / max(1, seen[label]) for label in (0, 1)], dtype=np.float32)
    total = sum(totals.values())
    return Neighbours(weights, axes, vectors, y, votes, totals.get(1, 0) / total if total else 0.5)


def score_counts(model: Neighbours, counts: np.ndarray, nearest: int) -> np.ndarray:
    scores = np.full(len(counts), model.base)
    known = counts.any(axis=1)
    if not len(model.labels) or not known.any():
        return scores
    v = (_weighted(counts[known]) * model.weights) @ model.axes
    v /= np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)
    cosine = v @ model.vectors.T
    k = min(nearest, cosine.shape[1])
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.exp(20 * (np.take_along_axis(cosine, near, axis=1) - 1)) * model.votes[model.labels.astype(int)[near]]
    scores[known] = (weight * model.labels[near]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-30)
    return np.clip(scores, 0, 1)


def score(docs: DataFrame, model: Neighbours, nearest: int = 25, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, score`` for every text: the likelihood of label 1, from 0 to 1.

    Texts without words get the share of
    label 1 among the labels, or 0.5 without labels. Equal texts score equally.
    The columns named by ``keep`` stay beside the score, so that texts can be
    chosen by it without a join.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most 2 * per_label vectors

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wh.text_blocks(batches, block_bytes=1 << 20):
            values = [score_counts(shared.value, term_counts(batch.column("text").slice(i, TEXTS_AT_ONCE)), nearest)
                      for i in range(0, batch.num_rows, TEXTS_AT_ONCE)]
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(np.concatenate(values))], names=[*kept, "score"])

    kept = ["doc_id", *keep]
    rows = docs.select(*dict.fromkeys([*kept, "text"]))
    return rows.mapInArrow(wh.releasing(scores), StructType([*docs.select(*kept).schema, StructField("score", DoubleType())]))
