"""Groups documents whose sets of word shingles are nearly equal.

1. Every text becomes its set of distinct shingles, as 64-bit hashes, and a
   SuperMinHash signature: each shingle ranks the signature's cells by a random
   permutation, a cell keeps the smallest rank and fraction that reach it, and
   ranks above the largest value kept need not be drawn.
2. Equal sets are one node from here on, named by its smallest doc_id.
3. Signatures are cut into bands. Nodes with an equal band share a bucket. With
   30 bands of 5 cells, a pair at similarity 0.8 shares none seven times in a million.
4. In each bucket nodes are compared with one of them, the hub, never all with
   all; a node takes the hub that it shares most buckets with. Links are
   confirmed on the full sets and joined to groups by union-find. The first hub is
   the node whose buckets are fullest: where many copies differ from one text and
   still more from each other, that is the text in their middle. The next one is random.
5. In the end the nodes outside their bucket's largest group are compared with all
   nodes of other groups that share one of their rarest shingles; how many of these
   count depends on both sizes. So no link that could still join two groups is left out.

Defined cases: texts without words have an empty set and are linked with nothing;
rows without doc_id can't be named in a group and stay alone, with a null group;
rows that repeat a doc_id count as one document where their sets are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.llm.components import components
from lanedrift.llm.shared import slices, spread_bits, written

BANDS, CELLS = 30, 5
HUB_ROUNDS = 2
_UPPER_TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_CHUNK = 1 << 14  # shingles whose permutations are held at once


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, one text after the other in ascending order, and the number of each text."""
    split = [(text or "").encode("utf-8", "replace").translate(_UPPER_TO_LOWER).split() for text in texts]
    flat = np.empty(sum(map(len, split)), dtype=object)
    flat[:] = [word for words in split for word in words]
    hashes = pd.util.hash_array(flat) if len(flat) else np.empty(0, np.uint64)
    sets, at = [], 0
    for words in split:
        own = hashes[at : at + len(words)]
        at += len(words)
        size = min(width, len(own))
        total = np.full(max(len(own) - size + 1, 0) if size else 0, size, dtype=np.uint64)
        for k in range(size):
            total = spread_bits(total * np.uint64(0x9E3779B97F4A7C15) + own[k : len(own) - size + 1 + k])
        sets.append(np.unique(total))
    return np.concatenate(sets) if sets else np.empty(0, np.uint64), np.array([len(s) for s in sets], dtype=np.int64)


def super_minhash(shingles: np.ndarray, sizes: np.ndarray, cells: int) -> np.ndarray:
    """One signature row per set; empty sets keep the largest value everywhere."""
    largest = np.uint64(0xFFFFFFFFFFFFFFFF)
    values = np.full((len(sizes), cells), largest, dtype=np.uint64)
    flat = values.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Sets of like size need about as many ranks, so they share a chunk.
    order = np.argsort(np.repeat(sizes, sizes), kind="stable")
    for begin in range(0, len(order), _CHUNK):
        part = order[begin : begin + _CHUNK]
        own, doc = shingles[part], owner[part]
        places = np.tile(np.arange(cells, dtype=np.uint16), (len(part), 1))
        rows, active = np.arange(len(part)), np.unique(doc)
        is_open = np.ones(len(sizes), dtype=bool)
        for rank in range(cells):
            drawn = spread_bits(own[rows] + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            swap = rank + ((drawn >> np.uint64(32)) * np.uint64(cells - rank) >> np.uint64(32)).astype(np.int64)
            cell = places[rows, swap]
            places[rows, swap] = places[rows, rank]
            np.minimum.at(flat, doc[rows] * cells + cell, np.uint64(rank << 32) | (drawn & np.uint64(0xFFFFFFFF)))
            done = active[(values[active].max(axis=1) >> np.uint64(32)) <= rank]
            if len(done):
                is_open[done] = False
                active, rows = active[is_open[active]], rows[is_open[doc[rows]]]
                if not len(rows):
                    break
    return values


def _nodes(width: int):
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, "text"):
            shingles, sizes = shingle_sets(batch["text"].tolist(), width)
            bands = super_minhash(shingles, sizes, BANDS * CELLS).reshape(len(sizes), BANDS, CELLS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sizes), 1))
            for cell in range(CELLS):
                keys = spread_bits(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, cell])
            full, starts = sizes > 0, np.concatenate([[0], np.cumsum(sizes)[:-1]])
            sums = np.zeros((2, len(sizes)), dtype=np.uint64)
            if full.any():
                for i, seed in enumerate((0x632BE59BD9B4E019, 0xD6E8FEB86659FD93)):
                    sums[i, full] = np.add.reduceat(spread_bits(shingles ^ np.uint64(seed)), starts[full])
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"), "n_shingles": sizes,
                    "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64), "bands": list(keys.view(np.int64)),
                }
            )

    return hashed


def _sets(width: int):
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, "text"):
            shingles, sizes = shingle_sets(batch["text"].tolist(), width)
            yield pd.DataFrame({"node": batch["doc_id"], "shingles": np.split(shingles.view(np.int64), np.cumsum(sizes)[:-1])})

    return hashed


def with_times(shingles: DataFrame) -> DataFrame:
    """The rows whose ``shingle`` others have too, with its number of rows, ``times``.

    Counts are a table of their own, so that the join can split the rows of a frequent shingle over tasks.
    """
    times = written(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "shingle-counts")
    return shingles.join(times, "shingle")


def possible_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``members(node, n, group, outside)`` of different groups, one of them outside, that can be similar enough.

    Two sets of ``n`` and ``m`` shingles that are similar enough share ``need`` of them, so
    each has a shared one among its ``n - need + 1`` rarest. Copies with many changes of
    their own have little else there, so that they only meet those with the same changes.
    """
    shingles = members.join(sets, "node").select("node", "n", "group", "outside", F.explode("shingles").alias("shingle"))
    sorted_ = with_times(shingles).groupBy("node", "n", "group", "outside").agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("shared"))
    # Shingles that no other member has come first of all and lead to no pair.
    alone = F.col("n") - F.size("shared")
    # No set that is similar enough shares fewer than this.
    rest = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone).cast("int")
    rare = written(
        sorted_.where(rest > 0).select("node", "n", alone.alias("alone"), "group", "outside", F.posexplode(F.slice("shared", F.lit(1), rest)).alias("at", "one")).select(
            "node", "n", "group", "outside", (F.col("alone") + F.col("at")).alias("place"), "one.shingle"
        ),
        "rare-shingles",
    )
    other = rare.where("outside").select("shingle", *[F.col(c).alias(f"one_{c}") for c in ("node", "n", "group", "place")])
    need = F.ceil((F.col("n") + F.col("one_n")) * percent / (100 + percent))
    near = rare.join(other, "shingle").where(
        (F.col("group") != F.col("one_group")) & (100 * F.least("n", "one_n") >= percent * F.greatest("n", "one_n"))
        & (F.col("place") <= F.col("n") - need) & (F.col("one_place") <= F.col("one_n") - need)
    )
    return near.select(F.least("node", "one_node").alias("a"), F.greatest("node", "one_node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id`` and ``kept``, true for the smallest doc_id of each group.

    Links two documents if ``100 * intersection >= percent * union`` of their
    sets of shingles of ``width`` words (A-Z in lower case).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = written(
        texts.mapInPandas(_nodes(width), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"), "shingle-sets"
    )
    key = ["set_a", "set_b", "n_shingles"]
    full = hashed.where("n_shingles > 0 and doc_id is not null")
    nodes = full.groupBy(*key).agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(
        *key[:2], F.col("first.doc_id").alias("node"), F.col("n_shingles").alias("n"), F.col("first.bands").alias("bands")
    )
    nodes = written(nodes, "shingle-nodes")
    banded = nodes.select("node", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("low"), F.max("node").alias("high"))
    company = F.sum("size").over(Window.partitionBy("node")).alias("company")  # over one node's bands
    buckets = written(banded.join(shared.where("low != high"), "band").select("node", "n", "band", company), "buckets")
    candidates = buckets.select("node").distinct()
    sets = written(
        texts.join(candidates, texts.doc_id == candidates.node, "left_semi").mapInPandas(_sets(width), "node bigint, shingles array<bigint>"),
        "candidate-sets",
    )
    alike = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)

    def confirmed(pairs: DataFrame) -> DataFrame:
        one, other = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
        both = F.size(F.array_intersect("a_set", "b_set"))
        return pairs.join(one, "a").join(other, "b").where(
            100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)
        ).select("a", "b")

    links = groups = None
    for step in range(HUB_ROUNDS + 1):
        named = buckets.withColumn("group", F.col("node")) if groups is None else buckets.join(
            groups.withColumnRenamed("component", "group"), "node", "left"
        ).withColumn("group", F.coalesce("group", "node"))
        if step < HUB_ROUNDS:
            order = F.xxhash64("node", F.lit(step)) if step else -F.col("company")
            hubs = named.groupBy("band").agg(F.min(F.struct(order.alias("order"), "node", "n", "group")).alias("hub"))
            near = named.join(hubs, "band").where((F.col("group") != F.col("hub.group")) & alike(F.col("n"), F.col("hub.n")))
            counted = near.groupBy(F.col("node").alias("a"), F.col("hub.node").alias("b")).agg(F.count(F.lit(1)).alias("times"))
            pairs = counted.groupBy("a").agg(F.max(F.struct("times", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
        else:
            sizes = named.groupBy("band", "group").agg(F.count(F.lit(1)).alias("nodes"))
            main = sizes.groupBy("band").agg(F.max(F.struct("nodes", "group")).alias("main"), F.count(F.lit(1)).alias("groups"))
            mixed = named.join(main.where("groups > 1"), "band").groupBy("node").agg(
                F.first("n").alias("n"), F.first("group").alias("group"), F.max(F.col("group") != F.col("main.group")).alias("outside")
            )
            pairs = possible_pairs(written(mixed, "mixed-nodes"), sets, percent)
        new = written(confirmed(pairs), "near-links")
        links = new if links is None else links.union(new)
        groups = components(links)
    members = nodes.join(groups, "node", "left").select(
        *[F.col(c).alias(f"_{c}") for c in ("set_a", "set_b", "n")], F.coalesce("component", "node").alias("component_id")
    )
    same = [F.col("set_a") == F.col("_set_a"), F.col("set_b") == F.col("_set_b"), F.col("n_shingles") == F.col("_n")]
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return hashed.join(members, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that nearly equal a kept one."""
    dropped = near_duplicates(docs, width, percent).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")
