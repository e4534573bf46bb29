"""Exact copies and benchmark passages, against brute-force versions over small made-up rows."""

import hashlib
import re

import pytest

from fleetgrid.llm.decontaminate import find_contamination, remove_contaminated, remove_spans
from fleetgrid.llm.exact_copies import chain_copies, drop_copies, find_copies, split_buckets

DOCS = "doc_id long, text string, lang string, body string"


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_copies_match_brute_force(spark):
    texts = ["Same text", "same TEXT", "same text ", None, "", "École", "école", "x" * 200_000, "X" * 200_000, "alone"]
    texts += ["hot"] * 50
    docs = spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in find_copies(docs, bucket_keys=2).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, t in enumerate(texts):
        group = [j for j, u in enumerate(texts) if fold(u) == fold(t)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
        assert got[i].text_sha256 == hashlib.sha256(fold(t).encode()).hexdigest()
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.keep_id for r in got.values()}


def test_overfull_buckets_split_and_the_directory_doubles():
    # 3-bit loads: the slots from 4 on are nearly empty and stay one bucket.
    loads = {0: 5, 1: 4, 2: 1, 3: 1, 7: 2}
    assert split_buckets(loads, 3, 100) == ([0], 0)
    assert split_buckets(loads, 3, 11) == ([0, 1], 1)
    assert split_buckets(loads, 3, 9) == ([0, 1, 2, 2], 2)
    assert split_buckets(loads, 3, 5) == ([0, 1, 2, 2, 3, 3, 3, 3], 3)
    assert split_buckets(loads, 3, 1)[1] == 3  # no more bits: bucket 0 stays overfull
    assert split_buckets({}, 3, 1) == ([0], 0)


def test_one_task_owns_a_bucket(spark):
    rows = [(i % 7, 1, 2 + i % 2 * 200, i, "same") for i in range(14)]
    texts = spark.createDataFrame(rows, "bucket long, key long, copies long, doc_id long, body string").repartition(5)
    # Copies in different buckets have different owners and never meet.
    assert sorted((r.keep_id, r.group_size) for r in chain_copies(texts).collect()) == [(i + 7, 2) for i in range(7)]
    plan = chain_copies(texts)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(bucket#\d+L, \d+\), REPARTITION_BY_COL", plan)


def test_texts_that_only_share_a_key_stay_apart(spark):
    rows = [(0, 1, 2, 1, "a"), (0, 1, 2, 2, "b"), (0, 1, 300, 3, "a"), (0, 1, 300, 4, "c")]
    texts = spark.createDataFrame(rows, "bucket long, key long, copies long, doc_id long, body string")
    assert [(r.keep_id, r.group_size) for r in chain_copies(texts).collect()] == [(3, 2)]


def test_repeated_rows_leave_one_copy(spark):
    rows = [(1, "A b"), (2, "a B"), (2, "a b"), (2, "other"), (3, None), (3, None), (4, "x")]
    docs = spark.createDataFrame([(i, t, "en", "clash") for i, t in rows], DOCS)
    assert sorted((r.doc_id, fold(r.text)) for r in drop_copies(docs).collect()) == [(2, "a b"), (2, "other"), (3, ""), (4, "x")]


def brute_hits(text, items, window=10):
    def split(s):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(s))
    w, hit, found = split(text), set(), set()
    for item, body in items:
        v = split(body)
        n = min(window, len(v))
        for i in range(len(v) - n + 1 if n else 0):
            for j in range(len(w) - n + 1):
                if w[j:j + n] == v[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("window", [3, 10])
def test_contamination_matches_brute_force(spark, window):
    passage = "One two, three four FIVE six-seven eight nine ten eleven twelve thirteen"
    items = [(2, passage), (10, "tiny item"), (7, None), (8, "..."), (9, "two three four five six seven eight nine ten eleven")]
    texts = [passage.upper(), f"before {passage} after {passage}", "a tiny, item! here", "nothing to see", None, "",
             "one two three four five six seven eight nine ten", "one two three", "été " * 3000 + passage, "tiny"]
    docs = spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in find_contamination(docs, bench, window=window).collect()}
    for i, t in enumerate(texts):
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == brute_hits(t, items, window), t
    clean = {i for i, t in enumerate(texts) if not brute_hits(t, items)[1]}
    assert {r.doc_id for r in remove_contaminated(docs, bench).collect()} == clean


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "say a b c now"), (1, "say a b c now"), (2, "clean"), (2, "clean")]
    docs = spark.createDataFrame([(i, t, "en", "clash") for i, t in rows], DOCS)
    bench = spark.createDataFrame([(5, "a b c")], "item_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in find_contamination(docs, bench).collect())
    assert got == [(1, 5, 3, ["5"]), (2, 1, 0, [])]


def test_spans_are_cut_and_the_rest_stays(spark):
    docs = spark.createDataFrame([(1, "Keep this. A b c d; and this!", "en", ""), (2, "Untouched, text.", "en", "")], DOCS)
    bench = spark.createDataFrame([(1, "a B c D")], "item_id long, text string")
    assert [r.text for r in remove_spans(docs, bench).orderBy("doc_id").collect()] == \
        ["Keep this; and this!", "Untouched, text."]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert find_copies(docs).count() == 0
    assert find_contamination(docs, bench).count() == 0
    some = spark.createDataFrame([(1, "a b", "en", "")], DOCS)
    assert find_contamination(some, bench).first().n_words == 2
