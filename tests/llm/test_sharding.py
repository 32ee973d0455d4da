"""Dealing rows out to shards: exact sizes, the right law of the numbers, and whole rows."""

from collections import Counter
from math import comb

import numpy as np
from pyspark.sql import functions as F

from lanedrift.llm import sharding


def test_numbers_follow_the_hypergeometric_law():
    quantiles = (np.arange(20000) + 0.5) / 20000
    drawn = Counter(sharding.draw_marked(12, 5, 6, q) for q in quantiles)
    for k in range(6):
        assert abs(drawn[k] / 20000 - comb(5, k) * comb(7, 6 - k) / comb(12, 6)) < 1e-4
    assert sharding.draw_marked(10**11, 10**11 // 16, 5 * 10**10, 0.5) == 3125000000


def test_matrix_has_exact_sums_and_no_favoured_cell():
    ends = np.cumsum([3, 0, 5, 1, 4])
    total = np.zeros((5, 3))
    for seed in range(2000):
        matrix = np.array([sharding.rows_to_shards(ends, part, 3, seed) for part in range(5)])
        assert matrix.sum(axis=1).tolist() == [3, 0, 5, 1, 4] and matrix.sum(axis=0).tolist() == [5, 4, 4]
        total += matrix
    expected = np.outer([3, 0, 5, 1, 4], [5, 4, 4]) / 13
    assert np.abs(total / 2000 - expected).max() < 0.08


def test_every_row_has_a_place_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 20)
    # Repeated rows, nulls, and names that the result uses too.
    rows = [(i % 300 or None, None if i % 7 == 0 else "", i, i) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long, slot long").repartition(5)
    dealt = sharding.deal_out(docs, 16).collect()
    assert Counter(tuple(r.row) for r in dealt) == Counter(rows)
    slots = {}
    for r in dealt:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [62] * 5 + [63] * 11
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    # Neighbours in the input end up apart.
    place = {r.row.slot: r.slot for r in dealt}
    assert np.mean([abs(place[i] - place[i + 1]) for i in range(1002)]) > 15


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert sorted(r.shard for r in sharding.deal_out(docs, 16).collect()) == [0, 1]
    assert sharding.deal_out(docs.where("doc_id > 5")).collect() == []


def test_shards_are_written_in_order(spark, scratch):
    docs = spark.range(100).withColumnRenamed("id", "doc_id")
    sharding.write_shards(docs, scratch + "/shards", 4)
    written = spark.read.parquet(scratch + "/shards")
    slots = {r.row.doc_id: r.slot for r in sharding.deal_out(docs, 4).collect()}
    for shard in range(4):
        own = [slots[r.doc_id] for r in written.where(F.col("shard") == shard).coalesce(1).collect()]
        assert own == list(range(25))
