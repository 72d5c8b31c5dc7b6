"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

import base64
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from radiuslens.llm import bpe, jaccard_join, language, order_minhash, recurrent_lm, secrets, unigram, vector_neighbours, warc
from radiuslens.llm.ragged import text_chunks
from radiuslens.session import new_work_dir

WORDS = "the of and a to in is that it was for on are as with his they at be this".split()


def made_up_texts(n=40, seed=1):
    random.seed(seed)
    texts = [" ".join(random.choices(WORDS, k=random.randint(1, 120))) for _ in range(n)]
    for i in range(10):
        near = texts[i].split()
        near[len(near) // 2] = "changed"
        texts.append(" ".join(near))
    return texts + [texts[0], texts[0].upper(), None, "", "  \n", "one", "one two", "\U0001f600 中文 " * 3]


def frame(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, content string")


def test_byte_pair_counts_equal_the_tokenizer_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    random.seed(2)
    signs = ["'", "s", "re", "ll", " ", "  ", "\n", "a", "B", "1", "!", "é", "　", "\xa0", "<|endoftext|>", "aaaa", "中", "😀"]
    texts = ["".join(random.choices(signs, k=random.randint(0, 12))) for _ in range(3000)] + [None]
    counter = bpe.TokenCounter(bpe.BytePairs(path))
    got = np.concatenate([counter.count(texts[a:b]) for a, b in text_chunks(texts, 5000)])
    library = tokenizers.Tokenizer.from_file(path)
    assert got.tolist() == [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_decode_to_the_text_and_score_best(spark):
    model = unigram.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [t or "" for t in made_up_texts()] + [" a  b ", "▁", "ab\tc", "  "]
    ids, n = unigram.encode_texts(texts, model)
    assert unigram.decode_ids(ids, n, model) == texts

    pieces = {t: s for t, s in zip(model.text, model.scores) if not t.startswith("<")}
    word = "▁thereisthat"
    best = {0: 0.0}
    for end in range(1, len(word) + 1):
        best[end] = max(best[a] + pieces[word[a:end]] for a in range(end) if word[a:end] in pieces)
    ids, _ = unigram.encode_texts(["thereisthat"], model)
    assert model.scores[ids].sum() == pytest.approx(best[len(word)])


def test_long_words_get_the_pieces_of_the_search_in_step(monkeypatch):
    model = unigram.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    random.seed(5)
    texts = ["".join(random.choices("abcdeXYZ019+/é中\U0001f600▁", k=n)) for n in (257, 900, 40)] + ["a" * 700, "one two " + "the" * 200]
    ids, n = unigram.encode_texts(texts, model)
    assert unigram.decode_ids(ids, n, model) == texts
    monkeypatch.setattr(unigram, "LONG_WORD", 10_000)
    in_step, m = unigram.encode_texts(texts, model)
    assert ids.tolist() == in_step.tolist() and n.tolist() == m.tolist()


def test_secrets_are_found_once_per_blob_and_masked(spark):
    # Made-up credentials in the shapes that the rules look for.
    texts = ["password = hunter22 and token=ab token:abcdef", "k AKIA" + "A1" * 8, "é " + "0f" * 12, None, "", "token=token:abcdefg"]
    versions = frame(spark, texts + texts[:1])
    ledger = f"{new_work_dir(spark, 'ledger-test')}/ledger"
    for _ in range(2):
        found = {r["doc_id"]: [(f["kind"], f["start"], f["end"]) for f in r["findings"]] for r in secrets.scan_versions(versions, ledger).collect()}
    assert secrets.read_ledger(spark, ledger).count() == 5
    assert found == {0: [("assign", 0, 19), ("assign", 33, 45)], 1: [("access", 2, 22)], 2: [("hex", 2, 26)], 3: [], 4: [], 5: [], 6: found[0]}
    masked = secrets.scan_versions(versions.where("doc_id < 3"), ledger).select(secrets.redact(F.col("text"), F.col("findings"))).collect()
    assert sorted(r[0] for r in masked) == ["[secret] and token=ab [secret]", "k [secret]", "é [secret]"]


@pytest.mark.parametrize("words, percent, block_rows", [(3, 90, 1024), (5, 80, 1024), (1, 50, 1024), (1, 50, 3), (1, 70, 5)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, words, percent, block_rows):
    # Small blocks cut families into several, as very large ones are.
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    texts = made_up_texts()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    rule = jaccard_join.Likeness(words, percent)
    found = {r["node"]: r["component"] for r in jaccard_join.near_duplicates(frame(spark, texts), "doc_id", "text", rule).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == root


def test_vector_links_equal_all_pairs(spark):
    random_ = np.random.default_rng(3)
    base = random_.normal(size=(60, 16))
    values = np.concatenate([base, base[:20] + random_.normal(scale=0.02, size=(20, 16)), base[:5]]).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(values)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, values[0], None), (904, [], 1)]
    found = {r["vec_id"]: r["n_links"] for r in vector_neighbours.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(values) / np.linalg.norm(values, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    assert found == {i: int(n) - 1 for i, n in enumerate(near.sum(axis=1))} | dict.fromkeys(range(900, 905), 0)


@pytest.mark.parametrize("deviations, recall", [(vector_neighbours.DEVIATIONS, 0.9), (None, 1.0)])
def test_vector_links_over_many_cells_count_for_both_ends(spark, deviations, recall):
    """Neighbours that differ mostly along a few directions are the hardest for the search."""
    random_ = np.random.default_rng(6)
    spread = np.array([1.0] * 6 + [0.05] * 26)
    base = random_.normal(size=(1500, 32)) * spread
    values = np.concatenate([base, base + random_.normal(size=base.shape) * spread * 0.12, base[:50]])
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(values.tolist())], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in vector_neighbours.linked_vectors(rows, deviations=deviations).collect()}
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    got = np.array([found[i] for i in range(len(values))])
    assert (got <= near).all() and got.sum() >= recall * near.sum()
    # Each link has two ends.
    assert got.sum() % 2 == 0


def test_archives_give_back_every_payload_and_skip_by_header(spark):
    warc.register(spark)
    pages = spark.createDataFrame([(1, "u", "héllo\r\n\r\nx"), (2, None, None), (3, "v\r\nX: y", "héllo\r\n\r\nx"), (4, "w", "")], "page_id long, url string, html string")
    path = f"{new_work_dir(spark, 'warc-test')}/w"
    warc.archive_records(pages, "page_id", "url", "html").write.format("warc").mode("append").save(path)
    rows = {r["record_id"]: r for r in spark.read.format("warc").load(path).collect()}
    assert {k: v["record_type"] for k, v in rows.items()} == {"urn:page:1": "response", "urn:page:2": "response", "urn:page:3": "revisit", "urn:page:4": "revisit"}
    body = "héllo\r\n\r\nx".encode()
    assert bytes(rows["urn:page:1"]["payload"]) == body and rows["urn:page:3"]["payload_length"] == len(body)
    assert rows["urn:page:3"]["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert spark.read.format("warc").load(path).where("record_type = 'revisit'").count() == 2


def test_language_of_held_out_texts(spark):
    random.seed(4)
    kinds = {"aa": WORDS, "bb": "der die und das ist nicht ein zu den mit von auf".split()}
    rows = [(i, " ".join(random.choices(kinds[k], k=20)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    model = language.train(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"), "doc_id", "text", "lang")
    names, scores = language.identify([r[1] for r in rows[60:]] + [None, "", "12 %"], model)
    assert names.tolist() == [r[2] for r in rows[60:]] + ["und"] * 3 and scores[-3:].tolist() == [0, 0, 0]


def test_fingerprints_follow_order_and_edits():
    random.seed(5)
    text = "".join(random.choices("abcdefgh ", k=4000))
    near = text[:2000] + "X" + text[2000:]
    turned = text[2000:] + text[:2000]
    mark = order_minhash.fingerprint
    assert order_minhash.likeness(mark(text), mark(text)) == 1
    assert order_minhash.likeness(mark(text), mark(near)) > 0.9
    assert order_minhash.likeness(mark(text), mark(turned)) < 0.8
    assert order_minhash.likeness(mark(""), mark("")) == 1 and order_minhash.likeness(mark(""), mark("a")) == 0


def test_recurrent_model_learns_and_its_probabilities_sum_to_one():
    words = 1024
    net = recurrent_lm.Network.from_counts(np.ones(words), 5)
    ids, lengths = np.tile(np.arange(8), 4000), np.full(40, 800)
    learner = recurrent_lm.Learner(net)
    for _ in range(4):
        learner.train(ids, lengths, 0)
    trained = learner.net
    assert recurrent_lm.network_scores(trained, ids, lengths, 0).sum() > 0.8 * recurrent_lm.network_scores(net, ids, lengths, 0).sum()
    state = np.repeat(np.random.default_rng(1).normal(size=(1, recurrent_lm.STATE)), words + 1, axis=0)
    value, _ = trained.log_likelihood(state.astype(np.float32), np.arange(words + 1))
    assert np.exp(value).sum() == pytest.approx(1, abs=1e-3)


def test_learned_words_and_their_classes_grow_with_the_vocabulary(spark):
    counts = spark.range(1, 5001).select(F.col("id").alias("word"), F.lit(20).cast("long").alias("n"))
    few, many = (recurrent_lm.read_vocabulary(counts.where(F.col("word") <= n)) for n in (500, 5000))
    assert (few.learned, many.learned) == (500, 5000)
    few, many = (np.diff(recurrent_lm.class_edges(v.learned)) for v in (few, many))
    assert len(many) > 2 * len(few) and many.max() > 2 * few.max()


def test_copies_of_a_text_are_learned_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "SHARD_ROWS", 20)
    # Made-up texts, most of them one text under many keys.
    texts = [f"text {i}" for i in range(64)]
    copied = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 100)], "doc_id long, text string")
    rounds = recurrent_lm.training_rounds(copied, "doc_id")
    spread = [part.withColumn("task", F.spark_partition_id()).groupBy("text").agg(F.countDistinct("task").alias("tasks")) for part in rounds]
    tasks = [r["tasks"] for part in spread for r in part.collect()]
    assert tasks and min(tasks) > 1


def test_every_training_document_reaches_the_network(spark):
    # Made-up texts.
    texts = frame(spark, [f"text {i}" for i in range(200)])
    learned = [r["text"] for part in recurrent_lm.training_rounds(texts, "doc_id") for r in part.collect()]
    assert sorted(learned) == sorted(f"text {i}" for i in range(200))
