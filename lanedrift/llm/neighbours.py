"""Nearest neighbours by inner product, searched along shifted Hilbert curves and completed exactly.

1. Vectors are projected on a few random directions, and the cells they fall in
   are numbered along a Hilbert curve. Each curve has its own directions and shift,
   so that neighbours parted by one curve's edges stay together on another.
2. Spark range-sorts all curves. Each query is compared with the window of rows
   around it on every curve, and its windows are merged: the ``k`` best found so
   far give a score that any nearer vector must reach.
3. Curve windows alone find most neighbours only where vectors have some structure.
   So a last pass takes all vectors in blocks of curve neighbours. A block is skipped
   for the queries whose score it can't reach by its centre and radius; the others
   are compared with it. The result is therefore exact.

Vectors that repeat count once in the search: among equal scores the smaller ids
win, so only the first ids of a repeated vector can be in any result.

Defined cases: vectors that are null, zero, of an unusual length or hold null or
non-finite components take no part; rows that repeat id and vector count once; with
fewer than ``k`` candidates a query gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.llm.shared import written

CURVES, DIRECTIONS, BITS = 4, 8, 6
WINDOW = 256  # rows on either side of a query that it is compared with, on each curve
BLOCK_ROWS = 1024  # curve neighbours that are skipped or compared together
GROUP_BLOCKS, GROUP_QUERIES = 64, 4096  # blocks and queries that meet in one task


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of cell coordinates (each below ``2 ** bits``) along a Hilbert curve."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            is_set = (axis >> bit) & 1 == 1
            swap = np.where(is_set, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(is_set, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> bit) & 1)
    return key


def _on_curves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every vector once for each curve, with its key."""
    for batch in batches:
        if batch.empty:
            continue
        vectors = np.stack(batch["vector"].to_numpy()).astype(np.float64)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for curve in range(CURVES):
            random = np.random.default_rng(curve)
            places = unit @ random.standard_normal((vectors.shape[1], DIRECTIONS))  # about standard normal
            cells = ((places + random.random(DIRECTIONS)) / 6 + 0.5) * (1 << BITS)
            yield batch.assign(curve=curve, key=hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS))


def _in_windows(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors, asks, done = np.empty(0, np.int64), None, np.empty(0, bool), 0

        def compare(until: int) -> pd.DataFrame:
            rows = []
            for i in done + np.flatnonzero(asks[done:until]):
                low = max(0, min(i - WINDOW, len(ids) - 2 * WINDOW - 1))
                scores = vectors[low : low + 2 * WINDOW + 1] @ vectors[i]
                best = np.argpartition(-scores, k - 1)[:k] if len(scores) > k else np.arange(len(scores))
                rows.append((ids[i], ids[low + best], scores[best]))
            return pd.DataFrame(rows, columns=["query", "ids", "scores"])

        for batch in batches:
            if batch.empty:
                continue
            new = np.stack(batch["vector"].to_numpy()).astype(np.float64)
            ids, asks = np.concatenate([ids, batch["vec_id"]]), np.concatenate([asks, batch["asks"]])
            vectors = new if vectors is None else np.concatenate([vectors, new])
            ready = max(done, len(ids) - WINDOW)  # later rows still wait for their right-hand neighbours
            yield compare(ready)
            drop = max(0, ready - 2 * WINDOW)
            ids, asks, vectors, done = ids[drop:], asks[drop:], vectors[drop:], ready - drop
        if vectors is not None:
            yield compare(len(ids))

    return search


def _in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Consecutive rows as one row each ``BLOCK_ROWS``: their ids and vectors as bytes."""
    for batch in batches:
        for begin in range(0, len(batch), BLOCK_ROWS):
            part = batch.iloc[begin : begin + BLOCK_ROWS]
            vectors = np.stack(part["vector"].to_numpy()).astype(np.float32)
            yield pd.DataFrame({"ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()]})


def best_of(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Index of the ``k`` best rows of each query: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, queries))
    ordered = queries[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
    return order[rank < k]


def _reachable(k: int):
    def search(queries: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(queries) and len(blocks):
            asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            length, least = np.linalg.norm(asked, axis=1), queries["least"].to_numpy(np.float64).copy()
            for raw_ids, raw in zip(blocks["ids"], blocks["vectors"]):
                ids = np.frombuffer(raw_ids, np.int64)
                vectors = np.frombuffer(raw, np.float32).reshape(len(ids), -1).astype(np.float64)
                centre = vectors.mean(axis=0)
                radius = np.linalg.norm(vectors - centre, axis=1).max()
                # Rounding grows with the lengths of both vectors.
                scale = length * np.linalg.norm(vectors, axis=1).max()
                open_ = np.flatnonzero(asked @ centre + length * radius + 1e-9 * scale >= least)
                scores = asked[open_] @ vectors.T
                row, column = np.nonzero(scores >= (least - 1e-12 * scale)[open_, None])
                new = [open_[row], ids[column], scores[row, column]]
                found = [np.concatenate(x) for x in zip(found, new)]
                kept = best_of(*found, k)
                found = [x[kept] for x in found]
                full = np.flatnonzero(np.bincount(found[0], minlength=len(asked)) == k)
                worst = np.full(len(asked), np.inf)
                np.minimum.at(worst, found[0], found[2])
                least[full] = np.maximum(least[full], worst[full])
        names = queries["query"].to_numpy(np.int64)[found[0]] if len(queries) else found[0]
        return pd.DataFrame({"query": names, "vec_id": found[1], "score": found[2]})

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct ``vec_id, vector`` of the rows that take part in a search."""
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where(
        "vec_id is not null and vector is not null"
    )
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = given.where(~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))
    # One row, for the length that most vectors have.
    usual = sound.groupBy(F.size("vector").alias("usual")).count().orderBy(F.desc("count"), "usual").limit(1).select("usual")
    return sound.join(F.broadcast(usual), F.size("vector") == F.col("usual")).select("vec_id", "vector").distinct()


def nearest(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each queried row.

    Rows whose ``vec_id`` is divisible by ``every`` are queries; each searches all rows but its own.
    """
    sound = written(usable(vectors), "vectors")
    asks = F.col("vec_id") % every == 0
    names = sound.groupBy("vector").agg(F.min("vec_id").alias("name"), F.max(asks).alias("asked"))
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    # One more than k, as a query's own row drops out at the end.
    points = written(
        sound.withColumn("place", first).where(F.col("place") <= k + 1).join(names, "vector").select(
            "vec_id", "vector", (F.col("asked") & (F.col("vec_id") == F.col("name"))).alias("asks")
        ),
        "search-points",
    )
    curves = points.mapInPandas(_on_curves, "vec_id bigint, vector array<float>, asks boolean, curve int, key bigint")
    windows = curves.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id").mapInPandas(
        _in_windows(k + 1), "query bigint, ids array<bigint>, scores array<double>"
    )
    pairs = windows.select("query", F.explode(F.arrays_zip("ids", "scores")).alias("found"))
    merged = pairs.groupBy("query").agg(F.collect_set(F.struct("found.scores", "found.ids")).alias("found"))  # k + 1 for each curve at most
    merged = merged.select("query", F.get(F.sort_array("found", asc=False), F.lit(k))["scores"].alias("least"))
    queries = written(
        points.where("asks").join(merged, F.col("vec_id") == F.col("query")).select("query", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least")),
        "search-queries",
    )
    query_groups = queries.count() // GROUP_QUERIES + 1
    block_groups = points.count() // (GROUP_BLOCKS * BLOCK_ROWS) + 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = curves.where("curve = 0").repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").mapInPandas(
        _in_blocks, "ids binary, vectors binary"
    )
    blocks = blocks.withColumn("block_group", F.pmod(F.xxhash64("ids"), F.lit(block_groups)).cast("int")).withColumn("query_group", each(query_groups))
    asked = queries.withColumn("query_group", F.pmod(F.xxhash64("query"), F.lit(query_groups)).cast("int")).withColumn("block_group", each(block_groups))
    found = asked.groupBy("query_group", "block_group").cogroup(blocks.groupBy("query_group", "block_group")).applyInPandas(
        _reachable(k + 1), "query bigint, vec_id bigint, score double"
    )
    own = sound.where(asks).join(names, "vector").select(F.col("vec_id").alias("query_id"), F.col("name").alias("query"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = own.join(found, "query").where("query_id != vec_id").withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
