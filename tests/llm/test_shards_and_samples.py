"""Shards and importance samples against plain versions. All rows are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from fleetgrid.llm import importance, sharding
from fleetgrid.llm.numbering import number_rows

ODD = ["", None, "a", "Ünï çode ÄB Ab", "the cat sat. The CAT\x00sat\n" * 3, "x" * 70_000, "the cat sat", "the cat sat", " !? ", "日本語 テキスト 1a"]


def documents(spark, texts):
    rows = [(i, t, None, f"s{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, shard string, weight string")


def test_rows_are_numbered_without_gaps(spark):
    rows = spark.range(1000).selectExpr("id % 3 as g", "id % 7 as v", "id").repartition(5)
    got = number_rows(rows, ["g", "v", "id"], within=["g"]).collect()
    want = {}
    for r in sorted(got, key=lambda r: (r.g, r.v, r.id)):
        want[r.g] = want.get(r.g, -1) + 1
        assert r.position == want[r.g]
    assert len(got) == 1000 and number_rows(rows.limit(0), ["v"]).count() == 0


def test_a_further_shard_takes_rows_only_into_itself(spark):
    docs = documents(spark, ODD * 200)
    got = sharding.assign_shards(docs, [1.0, 1.0, 2.0]).collect()
    assert len(got) == len(ODD) * 200 + 1
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == {0, 1, 2} and abs(sizes[2] - 1000) < 120 and abs(sizes[0] - 500) < 100
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert all(r.grown_shard in (r.shard, 3) for r in got) and any(r.grown_shard == 3 for r in got)
    grown = {r.doc_id: r.shard for r in sharding.assign_shards(docs, [1.0, 1.0, 2.0, 1.0]).collect()}
    for r in got:
        text = (ODD[r.doc_id % len(ODD)] or "").encode()
        assert (r.size, r.text_crc32, r.grown_shard) == (len(text) + 1, zlib.crc32(text), grown[r.doc_id])
    assert sharding.assign_shards(docs.limit(0), [1.0]).count() == 0
    nobody = spark.createDataFrame([(None, "a"), (None, "b")], "doc_id long, text string")
    assert len({r.shard for r in sharding.assign_shards(nobody, [1.0] * 5).collect()}) == 1
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, [1.0, 0.0])


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = documents(spark, ODD * 20).drop("shard")
    sharding.write_shards(docs, str(tmp_path / "out"), [1.0] * 4, rows_per_file=30)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.select(*docs.columns).exceptAll(docs).count() == docs.exceptAll(back.select(*docs.columns)).count() == 0
    want = {(r.doc_id, r.shard) for r in sharding.assign_shards(docs, [1.0] * 4).collect()}
    assert {(r.doc_id, r.shard) for r in back.collect()} == want


def plain_features(text, longest):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_samples_equal_a_plain_version(spark, longest):
    texts = ODD + [f"word{i % 17} word{i % 5} the cat and {i} more words here" for i in range(300)]
    items = ["The cat sat here", None, "", "word3 word1"]
    buckets, percent, least = 50, 15, 5
    docs = documents(spark, texts)
    target = spark.createDataFrame([(t,) for t in items], "text string")
    rows = list(enumerate(texts)) + [(len(texts) - 1, texts[-1])]

    def counts(all_texts):
        c = Counter(zlib.crc32(f.encode()) % buckets for t in all_texts for f in plain_features(t, longest)[1])
        return c, sum(c.values())
    s, s_all = counts(t for _, t in rows)
    t, t_all = counts(items)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets)))) for b in range(buckets)]
    want = []
    for i, text in rows:
        words, found = plain_features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    drawn = sorted((w for w in want if w[1] >= least), key=lambda w: (-w[4], w[0]))
    drawn = drawn[:len(drawn) * percent // 100]
    got = importance.resample(docs, target, percent, least, buckets, longest, seed=7).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    assert [(r.doc_id, r.rank) for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == [(w[0], i + 1) for i, w in enumerate(drawn)]


def test_samples_of_empty_tables(spark):
    docs = documents(spark, ODD)
    none = docs.limit(0)
    assert importance.resample(none, docs).count() == 0
    got = importance.resample(docs, none, percent=100, least_words=0).collect()
    assert sorted(r.rank for r in got) == list(range(1, len(ODD) + 2))
    assert all(r.rank is None for r in importance.resample(docs, none, percent=0).collect())
