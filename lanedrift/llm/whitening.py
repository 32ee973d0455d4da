"""Whitens embedding vectors: independent directions of variance one, from exact sums.

1. Every entry becomes a whole number, ``floor(scale * entry)``. Each distinct vector counts once in the fit.
2. Sums of products are counted by bits. In each task an entry's distance from its
   dimension's least value is cut into bit planes, and a plane's bits of many rows are
   packed into words. Two planes meet by AND; their common bits, weighted by both
   planes' places, add up to the exact sum of products. Spark adds up the tasks' sums.
3. The sums are centred as whole numbers, so nothing is lost where the mean is large
   against the spread, and only then divided for the eigenvectors.

Defined cases: vectors that are null or empty, hold null or non-finite entries, or have
another length than most (ties: the shorter) take no part, nor do those with entries of
2**31 or more, which the exact sums can't hold. Rows that repeat an id stay. Directions
without variance are left out; without any vector there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanedrift.llm.shared import written

SCALE = 256
_PIECE = 1 << 14  # rows whose bit planes are held at once
_SUM = "total decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """Sums of the fitted vectors and their directions of most variance, one a column."""

    n: int
    sums: np.ndarray  # Python integers
    directions: np.ndarray
    variances: np.ndarray
    trace: float


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``vec_id, x``: the entries of every usable vector as whole numbers."""
    sound = F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0**31))  # NaN is above all numbers
    # A null vector must not reach the transformation, whatever order the filter and it are computed in.
    x = F.when(sound & (F.size(column) > 0), F.transform(column, lambda c: F.floor(c.cast("double") * SCALE)))
    scaled = vectors.select(F.col(id_column).cast("long").alias("vec_id"), x.alias("x")).where(F.col("x").isNotNull())
    usual = scaled.groupBy(F.size("x").alias("usual")).count().orderBy(F.desc("count"), "usual").limit(1).select("usual")
    return scaled.join(F.broadcast(usual), F.size("x") == F.col("usual")).select("vec_id", "x")  # one row


def product_sums(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in exact Python integers, by common bits of packed bit planes."""
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    places = max(int(shifted.max()).bit_length(), 1)
    words = -(-len(x) // 64)
    planes = np.zeros((x.shape[1], places, words * 8), dtype=np.uint8)
    for place in range(places):
        bits = np.packbits((shifted >> np.uint64(place) & np.uint64(1)).astype(np.uint8).T, axis=1)
        planes[:, place, : bits.shape[1]] = bits
    packed = planes.view(np.uint64)
    weights = np.array([1 << place for place in range(places)], dtype=object)
    products = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for i in range(x.shape[1]):
        for place in range(places):
            common = np.bitwise_count(packed[i, place] & packed[i:]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (common.astype(object) @ weights) << place
    products = np.triu(products) + np.triu(products, 1).T
    sums, low = shifted.astype(object).sum(axis=0), low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _sums_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task: the number of rows at (-1, -1), the sum of dimension i at (i, -1), those of products at (i, j)."""
    n, sums, products = 0, 0, 0
    for batch in batches:
        for begin in range(0, len(batch), _PIECE):
            x = np.stack(batch["x"].iloc[begin : begin + _PIECE].to_numpy())
            n, sums, products = n + len(x), sums + x.astype(object).sum(axis=0), products + product_sums(x)
    if n:
        upper = np.triu_indices(len(sums))
        i = np.concatenate([[-1], np.arange(len(sums)), upper[0]])
        j = np.concatenate([[-1], np.full(len(sums), -1), upper[1]])
        yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(int(v)) for v in [n, *sums, *products[upper]]]})


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Up to ``components`` directions of most variance of ``distinct(x)``; ``None`` without rows.

    Only the sums reach the driver: one for each pair of dimensions, whatever the number of rows.
    """
    found = distinct.select("x").mapInPandas(_sums_of_task, f"i int, j int, {_SUM}").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not found:
        return None
    by_place = {(r.i, r.j): int(r.total) for r in found}
    n, size = by_place.pop((-1, -1)), max(i for i, _ in by_place) + 1
    sums = np.array([by_place[i, -1] for i in range(size)], dtype=object)
    products = np.array([[by_place[min(i, j), max(i, j)] for j in range(size)] for i in range(size)], dtype=object)
    covariance = (n * products - np.outer(sums, sums)).astype(np.float64) / float(n) ** 2
    variances, directions = np.linalg.eigh(covariance)
    kept = np.argsort(-variances, kind="stable")[:components]
    kept = kept[variances[kept] > size * np.finfo(np.float64).eps * variances.max()]
    return Whitening(n, sums, directions[:, kept], variances[kept], float(np.trace(covariance)))


def _whitened(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Distances ``n * x - sums`` as exact integers, and whitened coordinates."""
    most = model.n * int(np.abs(x).max()) + int(abs(model.sums).max())
    fits = most < 2**52 and x.shape[1] * most**2 < 2**63
    apart = model.n * x - model.sums.astype(np.int64) if fits else model.n * x.astype(object) - model.sums
    return apart, (apart.astype(np.float64) / model.n) @ model.directions / np.sqrt(model.variances)


def whiten(whole: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of every row of ``whole(vec_id, x)``.

    ``deviation`` is the sum over dimensions of ``(n * x - sums) ** 2``, exact; null where it exceeds a bigint.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                apart, coordinates = _whitened(np.stack(batch["x"].to_numpy()), model)
                squares = pd.array([v if v < 2**63 else None for v in (apart**2).sum(axis=1).tolist()], dtype="Int64")
                yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": squares, "whitened": list(coordinates)})

    return whole.select("vec_id", "x").mapInPandas(apply, "vec_id bigint, deviation bigint, whitened array<double>")


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest distance of an entry of the fitted rows' whitened covariance from the identity matrix."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(model.variances),) * 2)
        for batch in batches:
            if len(batch):
                coordinates = _whitened(np.stack(batch["x"].to_numpy()), model)[1]
                total += coordinates.T @ coordinates
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    found = distinct.select("x").mapInPandas(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    return max((abs(r.total / model.n - (r.i == r.j)) for r in found), default=0.0)


def whitened_components(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per usable vector and component, with the fit's own measures beside it."""
    whole = whole_vectors(vectors)
    distinct = written(whole.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.variances]) if len(model.variances) else F.array().cast("array<double>")
    rows = whiten(whole, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(distinct, model)).alias("identity_error"),
    )
