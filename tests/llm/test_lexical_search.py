"""Ranked search against plain scoring of every document, on made-up texts with odd ones."""

import math
import random
import re
from collections import Counter

import pytest

from radiuslens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(documents, queries, top):
    counts = [(doc, Counter(terms(text))) for doc, text in documents]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in queries:
        scores = []
        for (doc, c), size in zip(counts, sizes):
            m = 75 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def made_up(n=300):
    random.seed(11)
    words = [f"{a}{b}" for a in "the é Zu q7 xx".split() for b in range(40)]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ,-\n"[i % 4].join(random.choices(words, weights, k=random.choice([1, 5, 30, 200]))) for i in range(n)]
    documents = list(enumerate(texts)) + [(1000, texts[3]), (1001, texts[3]), (1002, None), (1003, ""), (1004, "-- ."), (None, texts[4])]
    documents += [(1005, "the0 " * 300), (1006, texts[5].upper())]
    queries = [(i, " ".join(random.choices(words, weights, k=12))) for i in range(15)]
    return documents, queries + [(50, texts[3]), (51, None), (52, ""), (53, "unheard"), (54, "THE0 the0"), (None, texts[7])]


def found(spark, documents, queries, top=5):
    docs = spark.createDataFrame([(*d, 1, 1) for d in documents], "doc_id long, text string, item int, key int")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    rows = lexical_search.search(docs.repartition(3), "doc_id", "text", asked, "item_id", "text", top).collect()
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("bits, query_chars", [(32, 10**7), (1, 10**7), (32, 1500)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, bits, query_chars):
    # One bit an entry gives signatures so full that most documents have to be scored exactly.
    monkeypatch.setattr(lexical_search, "BITS_PER_ENTRY", bits)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", query_chars)
    documents, queries = made_up()
    assert found(spark, documents, queries) == plain_ranking(documents, queries, 5)


def test_bounds_exclude_most_documents(spark):
    documents, queries = made_up()
    asked = lexical_search.Queries([text for _, text in queries])
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    index = lexical_search.build_index(docs, "doc_id", "text", asked.terms).cache()
    held = Counter(t for _, text in documents for t in set(terms(text)))
    lengths = [len(terms(text)) for _, text in documents]
    asked.weigh(sum(n > 0 for n in lengths), sum(lengths), {i: held[t.decode()] for i, t in enumerate(asked.terms) if held[t.decode()]})
    for item, _, _, score in plain_ranking(documents, list(enumerate(t for _, t in queries)), 5):
        asked.least[item] = score if asked.least[item] == 1 else min(score, asked.least[item])
    assert lexical_search.not_excluded(index, asked).count() < 0.1 * len(documents) * len(queries)


def test_nothing_to_search(spark):
    documents, queries = made_up(20)
    assert found(spark, [], queries) == [] and found(spark, documents, []) == [] and found(spark, [(1, "-")], queries) == []
