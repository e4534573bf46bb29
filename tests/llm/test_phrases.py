"""Phrase mining against a plain version. All rows are made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from fleetgrid.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string"


def plain(docs, longest, least, cover, top):
    runs, words_of = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    runs[lang, tuple(words[i:i + size])] += 1
    found = {k: n for k, n in runs.items() if len(k[1]) > 1 and n >= least}
    rows = []
    for (lang, p), a in found.items():
        inside = any(l == lang and len(q) > len(p) and 100 * n >= cover * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                     for (l, q), n in found.items())
        if inside:
            continue
        score, _, l, r = min((1_000_000 * a * a // (runs[lang, p[:k]] * runs[lang, p[k:]]), k, runs[lang, p[:k]], runs[lang, p[k:]])
                             for k in range(1, len(p)))
        rows.append((lang, -score, -a, " ".join(p).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, words_of[lang], -score))
    return out


@pytest.mark.parametrize("longest,range_bytes", [(3, 1 << 30), (3, 500), (4, 3000)])
def test_phrases_equal_a_plain_version(spark, longest, range_bytes):
    rng = random.Random(longest)
    vocabulary = ["new", "York", "CITY", "of", "the", "Öl", "öl", "a\x00b", "x-y", "\U0001F600"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"]) for _ in range(rng.randrange(60)))
             for _ in range(120)]
    texts += ["New York City of the"] * 30 + [None, "", " . ", "z " * 5000, "q" * 50_000]
    docs = [(t, rng.choice(["en", "de", None])) for t in texts]
    table = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(docs)], SCHEMA).repartition(4)
    got = phrases.find_phrases(table, longest, least=4, top=25, range_bytes=range_bytes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain(docs, longest, 4, 50, 25))


def test_no_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert phrases.find_phrases(empty).count() == 0
    few = spark.createDataFrame([(1, "one two three", "en", ""), (2, None, None, "")], SCHEMA)
    assert phrases.find_phrases(few).count() == 0


def test_an_automaton_is_cut_in_several_smaller_batches():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(50)]
    whole = phrases._build(pa.record_batch({"lang": pa.array(["en"] * 50), "text": pa.array(texts)}), 3)
    cuts = list(phrases._cut(whole, 5))
    assert len(cuts) == phrases.CUTS
    owners = [o for c in cuts for o in c.column("owner").to_pylist()]
    assert owners == sorted(set(owners))
    united = phrases._unite([phrases._read(row) for c in cuts for row in c.to_pylist()])
    assert phrases._frequent(united, 1).sort_by("phrase") == phrases._frequent(whole, 1).sort_by("phrase")
