"""Ranked search against a plain version that scores every document for every query."""

import math
import random
import re

import numpy as np

from lanedrift.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_ranking(docs, queries, k=10):
    lower = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    split = [(doc_id, lower(text)) for doc_id, text in docs if lower(text)]
    length = sum(len(terms) for _, terms in split)
    rows = []
    for item_id, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * len(split) + 2) / (2 * sum(t in terms for _, terms in split) + 1))) for t in set(lower(text))}
        scores = []
        for doc_id, terms in split:
            damping = 10 + 90 * len(terms) * len(split) // length
            score = sum(w * (10**9 * terms.count(t) // (1000 * terms.count(t) + 8 * damping)) for t, w in weights.items() if t in terms)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


def made_up(seed, n):
    rng = random.Random(seed)
    return [" ".join(f"w{min(int(rng.paretovariate(0.6)), 900)}" for _ in range(rng.randrange(1, 60))) for _ in range(n)]


def test_ranking_equals_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE", 64)
    texts = made_up(1, 400)
    docs = list(enumerate(texts + texts[:30])) + [(900, None), (901, ""), (902, "--- !"), (None, texts[3]), (903, "W7, É-w9 été"), (904, "w2 " * 3000)]
    queries = list(enumerate(made_up(2, 25))) + [(50, None), (51, "É w9"), (52, "nowhere"), (53, "w1"), (53, "w1")]
    table = spark.createDataFrame([(i, t, 1, 1) for i, t in docs], "doc_id long, text string, score long, rank long").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = plain_ranking(docs, queries[:-1])
    assert sorted(map(tuple, lexical_search.rank_documents(table, asked).collect())) == sorted(expected)
    monkeypatch.setattr(lexical_search, "QUERY_GROUP", 10)
    assert sorted(map(tuple, lexical_search.rank_documents(table, asked).collect())) == sorted(expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.where("doc_id = 2"), queries).collect() == []
    assert lexical_search.rank_documents(docs, queries.where("item_id = 2")).collect() == []


def test_blocks_of_unlike_documents_are_skipped():
    rng = np.random.default_rng(4)
    # Eight made-up topics with fifty terms each; the query is about the first.
    rows = [np.unique(np.concatenate([rng.integers(50 * (i % 8), 50 * (i % 8) + 50, 30), [400]])) for i in range(1600)]
    terms, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
    weights = np.full(401, 1000)
    piece = lexical_search.Piece(np.arange(1600), sizes, terms, np.full(len(terms), 500_000), weights)
    results = [lexical_search.Results(10)]
    scored = lexical_search.search_piece(piece, [np.append(np.arange(12), 400)], weights, results)
    full = [(-len(np.intersect1d(r, np.append(np.arange(12), 400))), i) for i, r in enumerate(rows)]
    assert results[0].doc_ids.tolist() == [i for _, i in sorted(full)[:10]]
    assert scored <= 400
