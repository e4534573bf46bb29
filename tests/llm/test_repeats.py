"""Removal of repeated passages against a brute-force version over made-up rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetgrid.llm.repeats import _hashes, _pack, _repeated, _unpack, remove_repeats


def brute(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, out = set(), {}
    for i in sorted(words):
        w, gone = words[i], set()
        for a in range(len(w) - window + 1):
            key = tuple(w[a:a + window])
            if key in seen:
                gone |= set(range(a, a + window))
            seen.add(key)
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("window,owner_bytes", [(3, 1 << 20), (20, 500)])
def test_matches_brute_force(spark, window, owner_bytes):
    rng = random.Random(window)
    vocabulary = ["a", "B", "b", "é", "ß.", "long-word", "x" * 50, " ", "the"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (window, window + 1, 3 * window)]
    rows = [(5, None), (6, ""), (7, " \n\t "), (8, "one")]
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else
                 [rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(rng.randrange(30))] for _ in range(4)]
        rows.append((1000 - i * 7, rng.choice(["", "  "]) + rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    rows += [(2000 + i, " ".join(passages[2])) for i in range(40)] + [(9, "same " * 500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, block string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(docs, window, owner_bytes).collect()}
    assert got == brute(rows, window)


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "a b c d e"), (2, "x a b c y"), (3, "q r s t"), (3, "q r s t"), (4, "q r s u")]
    docs = spark.createDataFrame(rows + rows[1:2] * 3 + [(4, "q")], "doc_id long, text string")
    for parts in (1, 6):
        got = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeats(docs.repartition(parts), 3).collect())
        assert got == [(1, 5, 0)] + [(2, 5, 3)] * 4 + [(3, 4, 0)] * 2 + [(4, 1, 1), (4, 4, 3)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_windows_are_found_without_copying_the_others():
    n = 500_000
    ids, places = np.arange(n) // 100, np.arange(n) % 100
    hashes = np.arange(n, dtype=np.uint64)
    hashes[-2:] = 7
    blob = pa.py_buffer(_pack(ids, places, hashes))
    assert np.shares_memory(_hashes(blob), np.frombuffer(blob, np.uint8))
    assert _repeated([_hashes(blob)[:n // 2], _hashes(blob)[n // 2:]]).tolist() == [7]
    assert [x.tolist() for x in _unpack(blob, 20)] == [ids.tolist(), places.tolist()]
