"""Encoding and decoding against the tokenizers library, on made-up texts with odd ones."""

import hashlib
import os
import random
import time

import numpy as np
import pytest

from radiuslens.llm import bpe, bpe_codec

SIGNS = ["'", "s", "re", "ll", " ", "  ", "\n", "a", "B", "1", "!", "é", "　", "\xa0", "<|endoftext|>", "<|end", "aaaa", "中", "😀", "\0"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return pytest.importorskip("tokenizers").Tokenizer.from_file(path)


def runs(ids, counts):
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_ids_and_texts_equal_the_library(path, library, monkeypatch):
    random.seed(7)
    texts = ["".join(random.choices(SIGNS, k=random.randint(0, 14))) for _ in range(3000)] + [None, "", "the end"]
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for long_word in (bpe_codec.LONG_WORD, 2):
        monkeypatch.setattr(bpe_codec, "LONG_WORD", long_word)
        codec = bpe_codec.Codec(bpe_codec.Vocabulary(path))
        ids, counts = codec.encode(texts)
        assert runs(ids, counts) == expected
        assert codec.decode(ids, counts) == [t or "" for t in texts]


def test_any_ids_decode_as_the_library_does(path, library):
    random.seed(8)
    made_up = [[random.randrange(50257) for _ in range(random.randint(0, 20))] for _ in range(2000)]
    codec = bpe_codec.Codec(bpe_codec.Vocabulary(path))
    got = codec.decode(np.array(sum(made_up, []), np.int64), np.array([len(m) for m in made_up]))
    assert got == library.decode_batch(made_up, skip_special_tokens=False)


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "a", "ab"])
def test_a_million_letters_without_a_blank_take_seconds(path, library, letters):
    random.seed(9)
    text = "".join(random.choices(letters, k=1_000_000))
    expected = library.encode(text, add_special_tokens=False).ids
    began = time.monotonic()
    ids, _ = bpe_codec.Codec(bpe_codec.Vocabulary(path)).encode([text])
    counted = bpe.TokenCounter(bpe.BytePairs(path)).count([text])
    assert ids.tolist() == expected and counted.tolist() == [len(expected)]
    assert time.monotonic() - began < 60


def test_digests_of_stored_documents(spark, tmp_path, path, library):
    rows = [(1, "one two  two", 0), (1, "one two  two", 0), (2, None, 0), (3, "", 0), (None, "é<|endoftext|>", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, ids int").write.parquet(f"{tmp_path}/documents.parquet")
    stored = spark.read.parquet(f"{tmp_path}/documents.parquet")
    in_two_steps = bpe_codec.decode_ids(bpe_codec.encode_texts(stored, "doc_id", "text", path), "doc_id", path)
    assert sorted(in_two_steps.collect(), key=str) == sorted(bpe_codec.round_trips(stored, "doc_id", "text", path).collect(), key=str)
    got = sorted(map(tuple, bpe_codec.document_round_trips(spark, str(tmp_path)).collect()), key=str)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, len(ids), digest(",".join(map(str, ids))), digest(text or "")))
    assert got == sorted(expected, key=str)
