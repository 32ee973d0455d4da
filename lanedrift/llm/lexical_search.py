"""Ranks documents for text queries by their common terms, by blocks of similar documents that are skipped where they can't matter.

1. One pass over the texts keeps, of each document, its length and how often it holds
   each term of the queries. From these come the term's weights.
2. Tasks take these short vectors in pieces. The posting list of a term, the documents
   of the piece that hold it, is cut into blocks of similar documents: those nearest to
   the same pivot. A block's summary has, in every coordinate, the largest value of its
   documents.
3. A summary's score is at least that of each document in its block. A query skips a
   block only where this bound is below the score of its last result so far, and a
   whole list where documents that hold none of its heavier terms can't reach that
   score. All others are scored exactly, so that results are those of a full search.

Queries are taken in groups of ``QUERY_GROUP``, each with a pass of its own over the documents.

Defined cases: texts that are null or without terms are no documents to the statistics
and match nothing; documents without a doc_id count for the statistics but can't be
named in a result; rows that repeat a doc_id are ranked one by one, queries that repeat
id and text once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.llm.shared import slices, written

QUERY_GROUP = 1000  # queries that the driver holds at once
PIECE, PIVOTS = 4096, 32  # documents in a piece, and most blocks in a list

# Letters (A-Z in lower case), digits and all bytes of other characters; the rest parts terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times`` of every document with a term: its length, and how often it holds terms of ``vocabulary``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                if terms := terms_of(text):
                    found = Counter(map(vocabulary.get, terms))
                    found.pop(None, None)
                    rows.append((doc_id, len(terms), list(found), list(found.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "times"]).astype({"doc_id": "Int64", "n": "int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        count, "doc_id bigint, n bigint, terms array<int>, times array<int>"
    )


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_values(times: np.ndarray, n: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What a term adds to a score, per unit of its weight: more with its occurrences, less in documents longer than usual."""
    damping = 10 + (90 * n.astype(object) * documents // length).astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` with so many numbers from each start."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Piece:
    """Vectors of some documents, one after the other, and the posting lists of their terms, cut into blocks."""

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray):
        self.doc_ids, self.sizes, self.terms, self.values = doc_ids, sizes, terms, values
        self.starts = np.cumsum(sizes) - sizes
        self.most = np.zeros(len(weights), dtype=np.int64)
        np.maximum.at(self.most, terms, values)
        pivots = np.zeros((len(weights), PIVOTS), dtype=np.float32)
        for i, doc in enumerate(np.linspace(0, len(sizes) - 1, PIVOTS).astype(int)):
            own = slice(self.starts[doc], self.starts[doc] + sizes[doc])
            weighted = values[own] * weights[terms[own]].astype(np.float32)
            pivots[terms[own], i] = weighted / (np.linalg.norm(weighted) or 1)
        near = np.add.reduceat(pivots[terms] * (values * weights[terms]).astype(np.float32)[:, None], self.starts)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        nearest = near.argmax(axis=1)
        order = np.lexsort((nearest[owner], terms))
        self.listed, self.pivot = owner[order], nearest
        self.lists = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The blocks of documents that hold ``term``, and their summaries, one a row."""
        docs = self.listed[self.lists[term] : self.lists[term + 1]]
        cuts = np.flatnonzero(np.diff(self.pivot[docs])) + 1
        block = np.zeros(len(docs), dtype=np.int64)
        block[cuts] = 1
        at = _ranges(self.starts[docs], self.sizes[docs])
        summaries = np.zeros((len(cuts) + 1, len(self.most)), dtype=np.int64)
        np.maximum.at(summaries.reshape(-1), np.repeat(np.cumsum(block), self.sizes[docs]) * len(self.most) + self.terms[at], self.values[at])
        return np.split(docs, cuts), summaries

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs`` for a query with ``weights`` for all terms."""
        at = _ranges(self.starts[docs], self.sizes[docs])
        return np.add.reduceat(weights[self.terms[at]] * self.values[at], np.cumsum(self.sizes[docs]) - self.sizes[docs])


class Results:
    """The ``k`` best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.doc_ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A document with a lower score can't become a result."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, doc_ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.doc_ids, doc_ids[good]])
        best = np.lexsort((doc_ids, -scores))[: self.k]
        self.scores, self.doc_ids = scores[best], doc_ids[best]


def search_piece(piece: Piece, queries: list[np.ndarray], weights: np.ndarray, results: list[Results]) -> int:
    """Takes the documents of ``piece`` into the results of all queries; returns how many documents were scored."""
    lists: dict[int, list[int]] = {}
    for query, terms in enumerate(queries):
        gains = weights[terms] * piece.most[terms]
        order = np.argsort(gains, kind="stable")
        # Documents with only the lightest terms can't reach the results.
        for term in terms[order[np.cumsum(gains[order]) >= results[query].least]].tolist():
            if piece.most[term]:
                lists.setdefault(term, []).append(query)
    blocks: list[list[tuple[int, np.ndarray]]] = [[] for _ in queries]
    for term, asking in lists.items():
        docs, summaries = piece.blocks(term)
        for query in asking:
            bounds = summaries[:, queries[query]] @ weights[queries[query]]
            blocks[query] += [(int(bounds[i]), docs[i]) for i in np.flatnonzero(bounds >= results[query].least)]
    scored = 0
    for query, found in enumerate(blocks):
        found.sort(key=lambda x: -x[0])
        own = np.zeros(len(weights), dtype=np.int64)
        own[queries[query]] = weights[queries[query]]
        is_new = np.ones(len(piece.sizes), dtype=bool)
        at, step = 0, 2
        # The best blocks come first and raise the bar for the rest.
        while at < len(found) and found[at][0] >= results[query].least:
            docs = np.unique(np.concatenate([docs for bound, docs in found[at : at + step] if bound >= results[query].least]))
            docs = docs[is_new[docs]]
            is_new[docs] = False
            if len(docs):
                results[query].add(piece.scores(docs, own), piece.doc_ids[docs])
            scored, at, step = scored + len(docs), at + step, 2 * step
    return scored


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, length: int, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = [Results(k) for _ in queries]
        for batch in batches:
            for begin in range(0, len(batch), PIECE):
                part = batch.iloc[begin : begin + PIECE]
                sizes = part["terms"].str.len().to_numpy(dtype=np.int64)
                times = np.concatenate(part["times"].to_numpy()).astype(np.int64)
                values = term_values(times, np.repeat(part["n"].to_numpy(), sizes), documents, length)
                piece = Piece(part["doc_id"].to_numpy(dtype=np.int64), sizes, np.concatenate(part["terms"].to_numpy()), values, weights)
                search_piece(piece, queries, weights, results)
        for query, found in enumerate(results):
            yield pd.DataFrame({"query": query, "doc_id": found.doc_ids, "score": found.scores})

    return search


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each row of ``queries(item_id, text)``."""
    spark = docs.sparkSession
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    groups = asked.count() // QUERY_GROUP + 1
    ranked = None
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        vocabulary = {term: i for i, term in enumerate(sorted({term for row in rows for term in terms_of(row.text)}))}
        vectors = written(term_vectors(docs, vocabulary), "term-vectors")
        documents, length = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # terms of the queries
        weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], dtype=np.int64)
        terms = [np.array(sorted({vocabulary[term] for term in terms_of(row.text)}), dtype=np.int64) for row in rows]
        found = vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).select("doc_id", "n", "terms", "times").mapInPandas(
            _search(terms, weights, documents, length, k), "query int, doc_id bigint, score bigint"
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], "query int, item_id bigint")
        best = best.join(names, "query").select("item_id", "rank", "doc_id", "score")
        ranked = best if ranked is None else ranked.union(best)
    return ranked
