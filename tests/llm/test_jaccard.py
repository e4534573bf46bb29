"""Similarity links and components against brute force over made-up rows."""

import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from fleetgrid.llm import jaccard
from fleetgrid.llm.components import components
from fleetgrid.llm.jaccard import keep_one_of_each, link_similar


def brute_components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def brute(rows, size, percent):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = brute_components(sets, linked)
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize("size,percent,seed", [(4, 85, 1), (2, 60, 2), (4, 85, 3)])
def test_matches_brute_force(spark, size, percent, seed):
    rng = random.Random(seed)
    bases = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (5, 30, 120, 300)]
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "one two"), (5, "ONE\ttwo"), (6, "one"), (7, "two one")]
    for i in range(220):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = rng.choice(["É", "é", "x", f"y{rng.randrange(50)}"])
        rows.append((2000 - 5 * i, " ".join(words)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n long").repartition(4)
    expected = brute(rows, size, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs, size, percent).collect()}
    assert got == expected
    if seed == 3:
        kept = keep_one_of_each(docs, size=size, percent=percent)
        assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in expected.items() if c == i}


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, j) for j in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    label = brute_components({i for x in links for i in x}, links)
    assert got == {i: c for i, c in label.items() if i != c}


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_memory_of_signing_does_not_grow_with_the_batch(monkeypatch):
    class Texts:  # keeps what each batch of texts is given to
        def mapInArrow(self, work, schema):
            self.work = work
            return self

    monkeypatch.setattr(jaccard, "_frequencies", lambda *_: SimpleNamespace(value=np.zeros(1 << jaccard.COUNTER_BITS, np.int64)))
    sign = jaccard._signatures(Texts(), 5, 80).work
    words = [f"w{i}" for i in range(5000)]
    rng = random.Random(4)
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(2000)]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts)})
    tracemalloc.start()
    rows = sum(signed.num_rows for signed in sign(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 50 << 20
