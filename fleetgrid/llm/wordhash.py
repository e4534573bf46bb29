"""Splitting whole texts into words and hashing words and word windows.

Everything works on the UTF-8 bytes of an Arrow batch at once, so a task never
builds a Python object per word. A word is a run of bytes for which a 256-entry
table is true; as bytes above 0x7F are always word bytes here, characters are
never cut. Hashes are Rabin-Karp sums modulo 2**64 with an odd base, whose
powers have inverses, so the hash of any span comes from two prefix sums; a
final mixing step spreads them over all 64 bits.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 4096
BASE = 0x9E3779B97F4A7C15 | 1


def _table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


# Words between white space (space, tab, line breaks).
NOT_SPACE = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def release_memory() -> None:
    """Gives freed memory back to the system. Worker processes live on after a task and
    would otherwise keep what it used at most, while other tasks need memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def releasing(work: Callable) -> Callable:
    """``work`` on the batches of a task, after which its memory is given back."""
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()
    return run


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices of at most ``BLOCK_ROWS`` rows and about ``block_bytes``
    of text (one row at least), so memory is bounded by the longest text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = _offsets(batch.column(batch.schema.get_field_index(text)))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1
            stop = min(max(stop, row + 1), row + BLOCK_ROWS, batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    raw = np.frombuffer(column.buffers()[1], dtype=kind)
    return raw[column.offset:column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, one after another, and the offset of
    each text's start (with the end of the last). Nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("")
    offsets = _offsets(column)
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words
    before it (with the total at the end)."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    np.take(is_word, raw, out=inside[:-1])
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = ~inside
    closes[1:] &= inside[:-1]
    closes[0] = False
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    touching = cuts[inside[cuts] & inside[cuts - 1]]  # the last word of a text meets the next text
    opens[touching] = True
    closes[touching] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(size, base, dtype=np.uint64)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of each span ``values[start:end]`` of unsigned 64-bit values."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    size = 1 << max(16, int(len(values)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


# One random-looking value per byte, and the same with A-Z as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_VALUES = BYTE_VALUES[LOWER]


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``fold`` takes A-Z as a-z."""
    return span_hashes((FOLDED_VALUES if fold else BYTE_VALUES)[raw], starts, ends)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: the group of each member, and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)
