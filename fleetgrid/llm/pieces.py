"""SentencePiece encoding by matching all pieces in a suffix array, and decoding.

The distinct words of a batch are put one after another and their positions
sorted by what follows. A binary search finds the range of positions where each
piece of the vocabulary occurs. Every occurrence is an edge of the text's
lattice. Edges are sorted by where they end and relaxed in that order: an edge
extends the segmentation that ends where it starts, if the model would not have
merged anything across that border. For merge-based (BPE) models exactly one edge
into each position passes, and following them back from a word's end gives the
ids that the model's own merging gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm import wordhash as wh
from fleetgrid.llm.encoding import PieceCache

MARK = "▁"  # stands for a space inside pieces
NEVER = 1 << 40
MEMO_BITS = 20
PIECES_AT_ONCE = 20_000
BLOCK_BYTES = 1 << 19  # text encoded at a time


class PieceModel:
    """Tables of a vocabulary. A piece's time is its rank among the merges."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        plain = [i for i in range(self.size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                                     or model.is_unused(i))]
        names = {i: model.id_to_piece(i).replace(MARK, " ") for i in plain}
        ids = {name: i for i, name in names.items()}
        self.bytes_of = [b""] * self.size
        for i in range(self.size):
            if model.is_byte(i):
                self.bytes_of[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
            elif i in names:
                self.bytes_of[i] = names[i].encode()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        self.lengths = np.array([len(b) for b in self.bytes_of])
        self.time = np.array([0 if len(names.get(i, "")) <= 1 else 1 - round(model.get_score(i)) for i in range(self.size)])

        # Every way to put a piece together from two others, and the one merging takes.
        self.left, self.right = np.full(self.size, -1), np.full(self.size, -1)
        joins, reachable = {}, []
        for i, name in names.items():
            for k in range(1, len(name)):
                a, b = ids.get(name[:k]), ids.get(name[k:])
                if a is not None and b is not None:
                    joins[a * self.size + b] = i
            parts = [ids.get(c, -1) for c in name]
            last = (-1, -1)
            while len(parts) > 1:
                merges = [(self.time[j], k, j) for k in range(len(parts) - 1)
                          if (j := ids.get(self._name(names, parts[k], parts[k + 1]), -1)) >= 0]
                if not merges:
                    break
                _, k, j = min(merges)
                last = (parts[k], parts[k + 1])
                parts[k:k + 2] = [j]
            if parts == [i]:
                reachable.append(i)
                self.left[i], self.right[i] = last
        self.pieces = np.array(sorted(reachable, key=lambda i: self.bytes_of[i]))
        keys = np.array(sorted(joins), dtype=np.int64)
        self.join_keys, self.join_times = keys, self.time[[joins[k] for k in keys.tolist()]]
        self.memo_keys = np.full(1 << MEMO_BITS, -1, dtype=np.int64)
        self.memo = np.zeros(1 << MEMO_BITS, dtype=bool)

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
        """The least and greatest eight bytes that begin with each piece; for longer pieces
        the next eight bytes from each ``start`` on, and how many bits of them are unused."""
        names = [self.bytes_of[i] for i in self.pieces]
        low, high = (np.array([int.from_bytes(n[:8].ljust(8, fill), "big") for n in names], dtype=np.uint64) for fill in (b"\0", b"\xff"))
        rest = [(start, np.array([int.from_bytes(n[start:start + 8].ljust(8, b"\0"), "big") for n in names], dtype=np.uint64),
                 np.array([8 * max(0, 8 - max(0, len(n) - start)) for n in names], dtype=np.uint64))
                for start in range(8, int(self.lengths.max()), 8)]
        return low, high, rest

    @staticmethod
    def _name(names: dict[int, str], a: int, b: int) -> str | None:
        return names[a] + names[b] if a >= 0 and b >= 0 else None

    def _merged_time(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.join_keys, key), len(self.join_keys) - 1)
        return np.where(self.join_keys[at] == key, self.join_times[at], NEVER)

    def _border_holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves ``a`` and ``b`` apart: no symbol at the end of ``a``
        is joined with one at the start of ``b`` before either becomes part of more."""
        holds = np.ones(len(a), dtype=bool)
        x, x_until = a, np.full(len(a), NEVER)
        rows = np.arange(len(a))
        while len(rows):
            y, y_until, own, z, z_until = b[rows], np.full(len(rows), NEVER), rows, x, x_until
            while len(own):
                when = np.maximum(self._merged_time(z, y), np.maximum(self.time[z], self.time[y]))
                # Of equal merges the left one comes first.
                holds[own[(when < z_until) & (when <= y_until) & (when < NEVER)]] = False
                deeper = self.left[y] >= 0
                own, z, z_until, y = own[deeper], z[deeper], z_until[deeper], y[deeper]
                y_until, y = self.time[y], self.left[y]
            deeper = (self.right[x] >= 0) & holds[rows]
            rows, x = rows[deeper], x[deeper]
            x_until, x = self.time[x], self.right[x]
        return holds

    def border_holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The same, remembering what was asked before."""
        key = a * self.size + b
        slot = (key.astype(np.uint64) * np.uint64(wh.BASE) >> np.uint64(64 - MEMO_BITS)).astype(np.int64)
        out = self.memo[slot]
        new = np.flatnonzero(self.memo_keys[slot] != key)
        if len(new):
            keys, back = np.unique(key[new], return_inverse=True)
            fresh = self._border_holds(keys // self.size, keys % self.size)[back]
            out[new] = fresh
            self.memo_keys[slot[new]] = key[new]
            # Keys may share a slot; what it remembers must belong to the key it kept.
            kept = self.memo_keys[slot[new]] == key[new]
            self.memo[slot[new][kept]] = fresh[kept]
        return out


@lru_cache(maxsize=1)
def load_model(path: str) -> PieceModel:
    """Once per worker process; ``path`` is a model file that every machine has."""
    return PieceModel(path)


def _heads(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, first byte highest."""
    padded = np.concatenate([raw, np.zeros(64, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(raw) + 56, dtype=np.uint64)
    for k in range(8):
        out |= padded[k:k + len(out)] << np.uint64(8 * (7 - k))
    return out


def occurrences(model: PieceModel, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and piece of every occurrence of every piece in ``raw``."""
    heads = _heads(raw)
    suffixes = np.argsort(heads[:len(raw)])
    ordered = heads[suffixes]
    low, high, rest = model.spelled
    first = np.searchsorted(ordered, low)
    which, place = wh.spread(np.searchsorted(ordered, high, side="right") - first)
    at, piece = suffixes[first[which] + place], model.pieces[which]
    # Suffixes are sorted by their first eight bytes; longer pieces compare the rest.
    good = np.ones(len(at), dtype=bool)
    long = np.flatnonzero(model.lengths[piece] > 8)
    for start, tails, spare in rest:
        long = long[model.lengths[piece[long]] > start]
        w = which[long]
        shift = np.minimum(spare[w], np.uint64(63))
        good[long] &= (heads[np.minimum(at[long] + start, len(heads) - 1)] >> shift) == (tails[w] >> shift)
    return at[good], piece[good]


def segment(model: PieceModel, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words ``raw[start:end]`` in order, and how many each has.
    Words are apart by at least one byte, which belongs to none."""
    at, piece = occurrences(model, raw)
    unit = np.searchsorted(starts, at, side="right") - 1
    to = at + model.lengths[piece]
    inside = (to <= ends[unit]) & (at >= starts[unit])
    at, piece, unit, to = at[inside], piece[inside], unit[inside], to[inside]

    # Characters outside the vocabulary are edges of their own, written as bytes.
    lead = np.flatnonzero((raw & 0xC0) != 0x80)
    size = np.select([raw[lead] < 0x80, raw[lead] < 0xE0, raw[lead] < 0xF0], [1, 2, 3], 4)
    covered = np.zeros(len(raw) + 1, dtype=bool)
    covered[at[model.lengths[piece] == size[np.searchsorted(lead, at)]]] = True
    owner = np.maximum(np.searchsorted(starts, lead, side="right") - 1, 0)
    alone = ~covered[lead] & (lead >= starts[owner]) & (lead < ends[owner])
    at, to = np.append(at, lead[alone]), np.append(to, (lead + size)[alone])
    piece, unit = np.append(piece, np.full(alone.sum(), -1)), np.append(unit, owner[alone])

    step = to - starts[unit]
    order = np.argsort(step, kind="stable")
    at, to, piece = at[order], to[order], piece[order]
    unset, begin = -3, -2
    last = np.full(len(raw) + 1, unset, dtype=np.int64)
    came_from = np.zeros(len(raw) + 1, dtype=np.int64)
    last[starts] = begin
    cuts = np.flatnonzero(np.diff(step[order], prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        before = last[at[a:b]]
        passes = before != unset
        asked = np.flatnonzero((before >= 0) & (piece[a:b] >= 0))
        passes[asked] = model.border_holds(before[asked], piece[a:b][asked])
        last[to[a:b][passes]] = piece[a:b][passes]
        came_from[to[a:b][passes]] = at[a:b][passes]

    found = []
    here, live = ends.copy(), np.flatnonzero(ends > starts)
    while len(live):
        end = here[live]
        found.append((live, end, last[end]))
        here[live] = came_from[end]
        live = live[here[live] > starts[live]]
    if not found:
        return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
    unit, end, piece = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(end)
    unit, end, piece = unit[order], end[order], piece[order]
    sizes = np.where(piece >= 0, 1, end - came_from[end])
    token, place = wh.spread(sizes)
    ids = np.where(piece[token] >= 0, piece[token], model.byte_ids[raw[came_from[end[token]] + place]])
    return ids.astype(np.int32), np.bincount(unit, weights=sizes, minlength=len(starts)).astype(np.int64)


class PieceEncoder(PieceCache):
    """Pieces of text begin at the first space after another character: no
    vocabulary entry holds a space behind anything but spaces."""

    def __init__(self, path: str):
        super().__init__()
        self.model = load_model(path)

    def cut(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        space = raw == 0x20
        return np.flatnonzero(space[1:] & ~space[:-1]) + 1

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Every byte takes part in many occurrences, so only some pieces are in memory at a time.
        done = [self._encode_some(pieces[i:i + PIECES_AT_ONCE]) for i in range(0, len(pieces), PIECES_AT_ONCE)]
        return np.concatenate([ids for ids, _ in done]), np.concatenate([sizes for _, sizes in done])

    def _encode_some(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [p.encode() for p in pieces]
        raw = np.frombuffer(b"\0".join(encoded) + b"\0", dtype=np.uint8)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ends = np.cumsum(sizes + 1) - 1
        return segment(self.model, raw, ends - sizes, ends)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` with the ids that the model's own library gives.

    Null and empty texts have no ids. Models must be merge-based with byte
    fallback, a space put before each text and no other normalising. Further
    columns of ``docs`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        for batch in wh.text_blocks(batches, block_bytes=BLOCK_BYTES):
            ids, first = encoder.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
            yield pa.record_batch([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    # A mark in the text itself reads as a space, as in the library.
    spaced = F.when(F.length("text") > 0, F.concat(F.lit(" "), F.replace("text", F.lit(MARK), F.lit(" ")))).otherwise("")
    return docs.select("doc_id", F.coalesce(spaced, F.lit("")).alias("text")).mapInArrow(wh.releasing(run), f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, text`` from ``doc_id, ids``; a null list gives an empty text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        table = np.frombuffer(b"".join(model.bytes_of), dtype=np.uint8)
        begin = np.cumsum(model.lengths) - model.lengths
        for whole in batches:
            for row in range(0, whole.num_rows, 500):
                batch = whole.slice(row, 500)
                ids = batch.column("ids").flatten().to_numpy()
                token, place = wh.spread(model.lengths[ids])
                raw = table[begin[ids][token] + place]
                counts = batch.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                ends = np.append(0, np.cumsum(model.lengths[ids]))[np.append(0, np.cumsum(counts))]
                texts = [raw[a + 1:b].tobytes().decode(errors="replace") for a, b in zip(ends[:-1], ends[1:])]
                yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                                      names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(wh.releasing(run), f"doc_id {kind}, ids array<int>, text string")
