"""Deals rows out to shards in a uniformly random order, with shard sizes at most one apart.

1. Rows are written once with their place: the task that wrote them and their number in it.
   From then on a place is data, so a task that runs again deals out the same rows.
2. How many rows each part sends to each shard is drawn from the multivariate
   hypergeometric law: just the numbers that a random order of all rows would give,
   while every shard gets its exact size. The matrix is never held whole. The parts are
   the leaves of a binary tree, each node splits its numbers between its halves by its
   own seed, and a task draws its part's row on the way down.
3. Each part permutes its rows and cuts them at those numbers. The shards permute what
   they have received: rows fall into buckets and are ordered there by random keys.

So every order of all rows is equally likely, and no shard's rows ever meet in one task.

Defined cases: rows that repeat are dealt out one by one; nulls and empty texts need
nothing special; with fewer rows than shards the last shards are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.llm.shared import written

BUCKET_ROWS = 10_000  # about so many rows of a shard are ordered together
_PART = 33  # monotonically_increasing_id has the task above this bit


def draw_marked(total: int, marked: int, taken: int, chance: float) -> int:
    """How many of ``taken`` rows, drawn from ``total`` without return, are among ``marked`` ones, at quantile ``chance``."""
    least, most = max(0, taken + marked - total), min(marked, taken)
    if least == most:
        return least
    mean = taken * marked / total
    spread = (mean * (1 - marked / total) * (total - taken) / max(total - 1, 1)) ** 0.5
    # Beyond twelve deviations lies less than a double can tell.
    least, most = max(least, int(mean - 12 * spread) - 40), min(most, int(mean + 12 * spread) + 40)
    x = np.arange(least, most, dtype=np.float64)
    steps = np.log(marked - x) + np.log(taken - x) - np.log(x + 1) - np.log(total - marked - taken + x + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    shares = np.cumsum(np.exp(logs - logs.max()))
    return least + int(np.searchsorted(shares, chance * shares[-1], side="right"))


def shard_sizes(rows: int, shards: int) -> list[int]:
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def rows_to_shards(ends: np.ndarray, part: int, shards: int, seed: int) -> np.ndarray:
    """How many rows part ``part`` sends to each shard; ``ends`` are the running sums of the parts' rows."""
    first, last = 0, len(ends)
    numbers = shard_sizes(int(ends[-1]), shards)
    while last - first > 1:
        middle = (first + last) // 2
        before = int(ends[first - 1]) if first else 0
        total, taken = int(ends[last - 1]) - before, int(ends[middle - 1]) - before
        left = []
        for marked, chance in zip(numbers, np.random.default_rng((seed, first, last)).random(shards)):
            left.append(draw_marked(total, marked, taken, chance))
            total, taken = total - marked, taken - left[-1]
        if part < middle:
            numbers, last = left, middle
        else:
            numbers, first = [a - b for a, b in zip(numbers, left)], middle
    return np.array(numbers, dtype=np.int64)


def _shard_of(parts: np.ndarray, ends: np.ndarray, shards: int, seed: int):
    """The shard of each place."""

    def shard(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, order, cuts = -1, None, None
        for places in batches:
            place = places.to_numpy()
            part = np.searchsorted(parts, place >> _PART)
            found = np.empty(len(place), dtype=np.int32)
            for one in np.unique(part):
                if one != at:
                    size = int(ends[one] - (ends[one - 1] if one else 0))
                    at, order = one, np.random.default_rng((seed, int(one))).permutation(size)
                    cuts = np.cumsum(rows_to_shards(ends, int(one), shards, seed))
                own = part == one
                found[own] = np.searchsorted(cuts, order[place[own] & ((1 << _PART) - 1)], side="right")
            yield pd.Series(found)

    return F.pandas_udf(shard, "int")


def deal_out(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """``row, shard, slot``: every row, its shard and its place there, counted from 0 without gaps."""
    placed = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "placed-rows")
    # One number for each task that wrote rows.
    counts = sorted(placed.groupBy(F.shiftright("place", _PART).alias("part")).count().collect())
    if not counts:
        return placed.select("row", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    parts, ends = np.array([r[0] for r in counts]), np.cumsum([r[1] for r in counts])
    buckets = int(ends[-1]) // (shards * BUCKET_ROWS) + 1
    dealt = placed.withColumns({
        "shard": _shard_of(parts, ends, shards, seed)("place"),
        "bucket": F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(buckets)).cast("int"),
    })
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "bucket").orderBy(F.xxhash64(F.lit(seed), "place"), "place")
    return dealt.join(starts, ["shard", "bucket"]).select("row", "shard", (F.col("start") + F.row_number().over(order) - 1).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 16, seed: int = 17) -> None:
    """Writes the rows of each shard to ``folder/shard=<number>``; within a file they are in the order of their slots."""
    ordered = deal_out(docs, shards, seed).sortWithinPartitions("shard", "slot")
    ordered.select("row.*", "shard").write.partitionBy("shard").parquet(folder)
