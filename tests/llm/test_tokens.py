"""Token files and section counts against the tokenizer library on made-up texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetgrid.llm import wordhash as wh
from fleetgrid.llm.token_counts import count_section_tokens
from fleetgrid.llm.token_files import read_token_index, write_token_files

TEXTS = ["Two  spaces, it's fine\n\nNew line. ", None, "", " ", "a b  c  d e　 f", "été à la  carte à", "don 's 's",
         "<|endoftext|> in text", "tab\t x\r\n y", "x" * 5000 + " end", "日本 語 です 🙂 ok", "word " * 3000, "\n", "a\n\nb", "\n\n\n x \n",
         "a <|endoftext|> b", "x<|endoftext|>y <|endoftext|><|endoftext|>  <|endoftext|>\n", "to à to\x85 to \x1c to", " lead", "trail ", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(tokenizer_file):
    t = Tokenizer.from_file(tokenizer_file)
    return [t.encode(x or "", add_special_tokens=False) for x in TEXTS]


@pytest.fixture(scope="module")
def expected_spelled(tokenizer_file):
    t = Tokenizer.from_file(tokenizer_file)
    t.encode_special_tokens = True
    return [t.encode(x or "", add_special_tokens=False) for x in TEXTS]


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(100 - 3 * i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_files_hold_the_library_ids(spark, tokenizer_file, expected, tmp_path):
    write_token_files(frame(spark).repartition(3), f"{tmp_path}/ids", tokenizer_file)
    got = read_token_index(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    start = 0
    for row, (i, e) in zip(got, reversed(list(enumerate(expected))), strict=True):
        ids = np.array(e.ids + [0], dtype="<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (100 - 3 * i, start, len(ids), zlib.crc32(ids)), TEXTS[i]
        start += len(ids)
    with pytest.raises(Exception):  # an existing folder is never overwritten
        write_token_files(frame(spark), f"{tmp_path}/ids", tokenizer_file)


def test_section_counts_follow_the_library_offsets(spark, tokenizer_file, expected_spelled):
    rows = count_section_tokens(frame(spark).coalesce(1), tokenizer_file).collect()
    for i, (text, e) in enumerate(zip(TEXTS, expected_spelled)):
        own = sorted((r for r in rows if r.doc_id == 100 - 3 * i), key=lambda r: r.section)
        lines = (text or "").encode().splitlines(keepends=True) if "\r" not in (text or "") else None
        assert sum(r.n_tokens for r in own) == len(e.ids)
        assert sum(r.length for r in own) == len((text or "").encode())
        if text and text.isascii() and lines and not set(text) & set("\x1c\x0b\x0c"):
            assert [r.length for r in own] == [len(x) for x in lines]
            for r in own:
                spans = [(a, b) for a, b in e.offsets if r.start <= a < r.start + r.length]
                assert (r.n_tokens, r.n_crossing) == (len(spans), sum(b > r.start + r.length for _, b in spans)), text[:30]


def test_empty_table(spark, tokenizer_file, tmp_path):
    write_token_files(frame(spark, []), f"{tmp_path}/ids", tokenizer_file)
    assert read_token_index(spark, f"{tmp_path}/ids").count() == 0
    assert count_section_tokens(frame(spark, []), tokenizer_file).count() == 0


def test_memory_is_given_back_after_the_last_batch(monkeypatch):
    released = []
    monkeypatch.setattr(wh, "release_memory", lambda: released.append(True))
    rows = wh.releasing(lambda batches: (b for b in batches))(iter([1, 2]))
    assert next(rows) == 1 and not released
    assert list(rows) == [2] and released == [True]
