"""Encoding whole texts, many at a time.

Tokenizers never join characters across certain spaces, so the ids of a text are
those of its pieces between such spaces. Natural text repeats its pieces: a task
encodes each distinct piece once and puts the texts together from them, which
gives the same ids as encoding every text on its own.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgrid.llm import wordhash as wh

# A task forgets what it knows beyond this many pieces, or characters and ids of pieces.
KNOWN_PIECES = 1_000_000
KNOWN_LENGTH = 32 << 20
RUN_PIECES = 500


class PieceCache:
    """Made once per task. Subclasses say where texts may be cut and how pieces are encoded."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.length = 0
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def cut(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin, besides the beginnings of texts."""
        raise NotImplementedError

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in order, and how many each piece has."""
        raise NotImplementedError

    def _learn(self, pieces: list[str]) -> np.ndarray:
        new = [p for p in pieces if p not in self.known]
        length = sum(map(len, new))
        if len(self.known) + len(new) > KNOWN_PIECES or self.length + length > KNOWN_LENGTH:
            self._forget()
            new, length = pieces, sum(map(len, pieces))
        if new:
            ids, sizes = self.encode_pieces(new)
            self.length += length + len(ids)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column's texts in order, and where each text's ids begin
        (with the total at the end). Nulls are empty texts."""
        raw, offsets = wh.text_bytes(column)
        begins = np.zeros(len(raw), dtype=bool)
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        begins[self.cut(raw, offsets)] = True
        cuts = np.flatnonzero(begins)
        if len(cuts) == 0:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        bounds = np.append(cuts, len(raw)).astype(np.int32 if len(raw) < 1 << 31 else np.int64)
        kind = pa.StringArray if bounds.dtype == np.int32 else pa.LargeStringArray
        pieces = pc.dictionary_encode(kind.from_buffers(len(cuts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(raw))))
        which = self._learn(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        sizes = self.ends[which + 1] - self.ends[which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.ends[which] - total[:-1], sizes)
        at += np.arange(len(at))
        return self.ids[at], total[np.searchsorted(cuts, offsets)]


class TextEncoder(PieceCache):
    """Byte-level BPE; ``path`` is a tokenizer file that every machine has.

    Names of special tokens in a text become these tokens, as the tokenizer does
    by default, or are spelled out like other text with ``spell_special``.
    """

    def __init__(self, path: str, spell_special: bool = False):
        from tokenizers import Tokenizer  # only tasks that encode need the library

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = spell_special
        self.sizes = self.token_bytes()

    def token_bytes(self) -> np.ndarray:
        """Bytes of text that each id stands for: its name has one character per byte."""
        sizes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for name, i in self.tokenizer.get_vocab().items():
            sizes[i] = len(name)
        return sizes

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that could stand between two others are encoded many in a row, and
        their ids told apart by the bytes they stand for."""
        runs, last_joins = [], False
        for p in pieces:
            joins = len(p) > 1 and p[0] == " " and not p[1].isspace() and not p[-1].isspace()
            if joins and last_joins and len(runs[-1]) < RUN_PIECES:
                runs[-1].append(p)
            else:
                runs.append([p])
            last_joins = joins
        encoded = self.tokenizer.encode_batch_fast(["".join(r) for r in runs], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.int32)
        token_ends = np.cumsum(self.sizes[ids])
        piece_ends = np.cumsum(pc.binary_length(pa.array(pieces, pa.string())).to_numpy().astype(np.int64))
        return ids, np.diff(np.searchsorted(token_ends, piece_ends, side="right"), prepend=0)

    def cut(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Single spaces between two characters that are certainly no white space."""
        at = np.flatnonzero(raw == 0x20)
        at = at[(at > 2) & (at < len(raw) - 1)]
        before, after = raw[at - 1], raw[at + 1]
        # Unicode's spaces begin with these bytes in UTF-8.
        wide = np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])
        plain = (before > 0x20) & ((before < 0x7F) | ((before >= 0x80) & (raw[at - 2] != 0xC2) & ~wide[raw[at - 3]]))
        plain &= (after > 0x20) & (after != 0x7F) & (after != 0xC2) & ~wide[after]
        at = at[plain]
        border = np.zeros(len(raw) + 1, dtype=bool)
        border[offsets] = True
        return at[~border[at + 1] & ~border[at]]
