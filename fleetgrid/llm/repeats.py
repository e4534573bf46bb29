"""Passages that repeat across or within texts.

Every window of a fixed number of words gets a Rabin-Karp hash. Windows travel
in packed runs to the task that owns their range of hash values, which keeps the
first occurrence of each (smallest document id, then earliest start) and reports
all later ones; these merge into maximal intervals of words to remove. Repeats
within one block of texts are settled before anything is shuffled, so a passage
that a large share of all documents holds costs each owner one entry per block.
Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm import wordhash as wh
from fleetgrid.llm.idfilter import IdFilter
from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table

WINDOW = 20
# Bytes of text whose windows one owner sorts at a time.
OWNER_BYTES = 10 << 20


def _pack(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None) -> bytes:
    """Ids and places as planes of equally significant bytes, which compress well."""
    columns = [np.diff(ids, prepend=0).view(np.uint64), places.astype(np.uint32)]
    planes = b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)
    return planes + (b"" if hashes is None else hashes.tobytes())


def _unpack(blob: bytes | pa.Buffer, width: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Ids and places of what ``_pack`` made; ``width`` is 20 with hashes."""
    raw = np.frombuffer(blob, np.uint8)
    n = len(raw) // width
    ids = np.cumsum(np.ascontiguousarray(raw[:8 * n].reshape(8, n).T).view(np.int64).ravel())
    return ids, np.ascontiguousarray(raw[8 * n:12 * n].reshape(4, n).T).view(np.uint32).ravel()


def _hashes(blob: pa.Buffer) -> np.ndarray:
    """The hashes where they lie in what ``_pack`` made, without a copy."""
    return np.frombuffer(blob, np.uint64, offset=len(blob) // 20 * 12)


def _repeated(parts: list[np.ndarray]) -> np.ndarray:
    """The values that occur more than once in all parts together, sorted."""
    values = np.concatenate(parts)
    values.sort()
    return np.unique(values[1:][values[1:] == values[:-1]])


def _later(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which windows have an equal one with a smaller id or an earlier place. Those
    at the same place of the same id stem from a repeated row and are no earlier."""
    order = np.lexsort((places, ids, hashes))
    if len(order) == 0:
        return np.zeros(0, dtype=bool)
    ids, places, hashes = ids[order], places[order], hashes[order]
    opens = np.append(True, hashes[1:] != hashes[:-1])
    first = np.flatnonzero(opens)[np.cumsum(opens) - 1]  # of the windows equal to each
    later = np.empty(len(order), dtype=bool)
    later[order] = (ids != ids[first]) | (places != places[first])
    return later


def find_repeats(docs: DataFrame, window: int = WINDOW, owner_bytes: int = OWNER_BYTES) -> DataFrame:
    """``doc_id, starts, ends``: maximal intervals of words, each covered by windows
    that also start earlier. Documents without such windows have no row; those in
    several rows can have several."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(size // owner_bytes).bit_length())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wh.text_blocks(batches):
            raw, offsets = wh.text_bytes(batch.column("text"))
            starts, ends, first = wh.word_spans(raw, offsets)
            doc, place = wh.spread(np.maximum(np.diff(first) - (window - 1), 0))
            if len(doc) == 0:
                continue
            at = first[doc] + place
            hashes = wh.span_hashes(wh.word_hashes(raw, starts, ends), at, at + window)
            ids = batch.column("doc_id").to_numpy()
            block = int(ids[0])
            later = _later(ids[doc], place, hashes)
            owner = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(doc), np.int64)
            rows = [(-1 - block % (1 << bits), _pack(ids[doc[later]], place[later]))] if later.any() else []
            order = np.argsort(owner, kind="stable")
            order = order[~later[order]]
            cuts = np.flatnonzero(np.diff(owner[order], prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = order[a:b]
                rows.append((int(owner[part[0]]), _pack(ids[doc[part]], place[part], hashes[part])))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([block] * len(rows), pa.int64()),
                                   pa.array([r[1] for r in rows], pa.binary())], names=["owner", "block", "packed"])

    def judge(group: pa.Table) -> pa.Table:
        if group.column("owner")[0].as_py() < 0:  # settled
            return group.select(["block", "packed"])
        # Most windows occur once: only the others are unpacked and sorted.
        blobs = [b.as_buffer() for b in group.column("packed")]
        repeated = _repeated([_hashes(b) for b in blobs])
        blocks, parts = [], []
        for block, blob in zip(group.column("block").to_pylist(), blobs):
            hashes = _hashes(blob)
            at = np.searchsorted(repeated, hashes)
            hit = np.flatnonzero(repeated.take(at, mode="clip") == hashes) if len(repeated) else at[:0]
            if len(hit):
                ids, places = _unpack(blob, 20)
                blocks.append(block)
                parts.append((ids[hit], places[hit], hashes[hit]))
        found = []
        if parts:
            later = _later(*(np.concatenate(c) for c in zip(*parts)))
            cuts = np.cumsum([len(p[0]) for p in parts])[:-1]
            found = [(block, _pack(p[0][x], p[1][x])) for block, p, x in zip(blocks, parts, np.split(later, cuts)) if x.any()]
        return pa.table({"block": pa.array([f[0] for f in found], pa.int64()), "packed": pa.array([f[1] for f in found], pa.binary())})

    def merge(group: pa.Table) -> pa.Table:
        parts = [_unpack(b.as_buffer()) for b in group.column("packed")]
        ids, places = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((places, ids))
        ids, places = ids[order], places[order].astype(np.int64)
        opens = np.ones(len(ids), dtype=bool)
        opens[1:] = (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + window)
        at = np.flatnonzero(opens)
        ends = places[np.append(at[1:], len(ids)) - 1] + window
        docs_at = np.flatnonzero(np.diff(ids[at], prepend=ids[0] - 1))
        offsets = pa.array(np.append(docs_at, len(at)), pa.int32())
        return pa.table({"doc_id": ids[at][docs_at],
                         "starts": pa.ListArray.from_arrays(offsets, pa.array(places[at].astype(np.int32))),
                         "ends": pa.ListArray.from_arrays(offsets, pa.array(ends.astype(np.int32)))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInArrow(windows, "owner long, block long, packed binary")
            .groupBy("owner").applyInArrow(judge, "block long, packed binary")
            .groupBy("block").applyInArrow(merge, "doc_id long, starts array<int>, ends array<int>"))


def _kept_texts(column: pa.Array, starts=None, ends=None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words, removed words and the kept words joined by single spaces, for each text.
    Intervals may overlap and reach beyond the text."""
    raw, offsets = wh.text_bytes(column)
    opens, closes, first = wh.word_spans(raw, offsets)
    removed = np.zeros(len(opens) + 1, dtype=np.int64)
    if starts is not None:
        counts = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        shift = np.repeat(first[:-1], counts)
        last = np.repeat(first[1:], counts)
        np.add.at(removed, np.minimum(starts.flatten().to_numpy() + shift, last), 1)
        np.add.at(removed, np.minimum(ends.flatten().to_numpy() + shift, last), -1)
    keep = np.cumsum(removed)[:-1] == 0
    n_words = np.diff(first)
    kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[first])
    opens, closes = opens[keep], closes[keep]
    # Each kept word brings the byte after it as its space, except the last of its text.
    edge = np.zeros(len(raw) + 2, dtype=np.int8)
    last = np.zeros(len(opens), dtype=bool)
    last[(np.cumsum(kept) - 1)[kept > 0]] = True
    edge[opens] += 1
    np.subtract.at(edge, closes + ~last, 1)
    chosen = np.cumsum(edge[:len(raw)]) > 0
    spaced = raw.copy()
    spaced[closes[~last]] = 0x20
    out = spaced[chosen]
    cuts = np.concatenate([[0], np.cumsum(chosen)])[offsets]
    return n_words, n_words - kept, [out[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


def remove_repeats(docs: DataFrame, window: int = WINDOW, owner_bytes: int = OWNER_BYTES) -> DataFrame:
    """What is left of every text without its repeated passages.

    Words are runs of anything but white space and are compared unchanged. A
    word goes when a window of ``window`` words that covers it also starts
    earlier: in a document with a smaller id, or earlier in the same document.
    Windows are judged on the input, so the first occurrence always stays. One
    row per document: ``doc_id, n_words, n_removed, kept_text, kept_sha256``;
    ``kept_text`` joins the kept words by single spaces and is null where nothing
    was removed. Null and empty texts have no words. Ids are integers. A repeated
    row is the same document again and gives the same result again; what goes from
    one of several texts under one id goes from all at the same place. Further
    columns are ignored.
    """
    spark = docs.sparkSession
    found = write_table(find_repeats(docs, window, owner_bytes), new_scratch_path(spark, "repeats"))
    hit = IdFilter.build(found, "doc_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts that can't have repeats are done here; only the others travel.
        for batch in wh.text_blocks(batches):
            maybe = hit.test(batch.column("slot"))
            n_words, _, kept = _kept_texts(batch.column("text"))
            sha = [None if m else hashlib.sha256(k).hexdigest() for m, k in zip(maybe, kept)]
            text = pa.array([k.decode() if m else None for m, k in zip(maybe, kept)], pa.string())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words), pa.array(sha, pa.string()), text],
                                  names=["doc_id", "n_words", "kept_sha256", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wh.text_blocks(batches):
            _, gone, kept = _kept_texts(batch.column("text"), batch.column("starts"), batch.column("ends"))
            sha = [s or hashlib.sha256(k).hexdigest() for s, k in zip(batch.column("kept_sha256").to_pylist(), kept)]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(gone),
                 pa.array([k.decode() if g else None for g, k in zip(gone, kept)], pa.string()), pa.array(sha, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    first = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("slot", hit.slot("doc_id"))
             .mapInArrow(digest, "doc_id long, n_words long, kept_sha256 string, text string"))
    # A document in several rows can have been found in several blocks.
    whole = (found.groupBy("doc_id").agg(F.collect_set(F.struct("starts", "ends")).alias("parts"))
             .select("doc_id", F.flatten("parts.starts").alias("starts"), F.flatten("parts.ends").alias("ends")))
    return (first.join(whole, "doc_id", "left").withColumn("text", F.coalesce("text", F.lit("")))
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"))
