"""Tables stored by day: changes that are stopped, repeated, added to and merged."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanedrift.plans.job import publish_days, published_table
from lanedrift.sinks.day_table import DayTable, by_day, counted_by_day
from lanedrift.sources.tables import TableSource

SCHEMA = T.StructType([T.StructField("logymd", T.StringType()), T.StructField("n", T.LongType())])


def _frame(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _held(table, spark):
    return Counter(map(tuple, table.read(spark).collect()))


def test_changes_by_day(spark, scratch):
    table = DayTable(scratch + "/table", SCHEMA)
    assert table.read(spark).collect() == []
    first = [("a", 1), ("a", 1), ("b", 2), (None, 3), ("2026/03 x", 4)]
    table.add(_frame(spark, *first), label="batch 1")
    table.add(_frame(spark, *first), label="batch 1")
    assert _held(table, spark) == Counter(first)
    table.add(_frame(spark), label="batch 2")
    table.replace(_frame(spark, ("b", 5), ("a", 9)), ["b", None, "2026/03 x"])
    assert _held(table, spark) == Counter([("a", 1), ("a", 1), ("b", 5)])
    assert [r.n for r in table.read(spark, ["b", "c"]).collect()] == [5]


def test_small_files_are_merged_at_once(spark, scratch, monkeypatch):
    table = DayTable(scratch + "/table", SCHEMA)
    for i in range(6):
        table.add(_frame(spark, ("a", i), ("a", 0), *([("b", i)] if i < 2 else [])))
    before = _held(table, spark)
    reader = table.read(spark)
    monkeypatch.setattr(DayTable, "_commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.merge_small_files(spark)
    monkeypatch.undo()
    assert _held(table, spark) == before
    assert table.merge_small_files(spark) == ["a"] and table.merge_small_files(spark) == []
    assert _held(table, spark) == before and len(table.read(spark, ["a"]).inputFiles()) == 1
    assert Counter(map(tuple, reader.collect())) == before  # a reader that began before still has its files


def test_large_days_get_several_files(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join partitions as small as these
    rows = spark.range(1000).select(F.when(F.col("id") < 950, "a").otherwise("b").alias("logymd"), F.col("id").alias("n"))
    try:
        by_day(rows, file_rows=300).write.partitionBy("logymd").parquet(scratch + "/rows")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = Counter(name.split("/")[-2] for name in spark.read.parquet(scratch + "/rows").inputFiles())
    assert 1 < files["logymd=a"] <= 4 and files["logymd=b"] == 1 and spark.read.parquet(scratch + "/rows").count() == 1000


def test_equal_rows_are_counted_in_small_tasks(spark):
    """Also when most rows share a battle; sizes may be larger than the days are."""
    rows = spark.range(2000).select(
        F.when(F.col("id") < 1800, "a").alias("logymd"), F.when(F.col("id") < 1400, 7).alias("battleid"), (F.col("id") / 2).cast("long").alias("x")
    )
    for sizes in (None, {"a": 2500, None: 200, "b": 10}):
        counted = counted_by_day(rows, sizes, file_rows=300).select("*", F.spark_partition_id().alias("task")).collect()
        assert len(counted) == 1000 and {r.n for r in counted} == {2}
        tasks = Counter(r.task for r in counted)
        assert max(tasks.values()) <= 250 and len({(r.task, r.logymd) for r in counted}) == len(tasks)


@pytest.mark.parametrize("stopped_at", [1, 2])
def test_a_stopped_publication_can_be_repeated(spark, data_root, scratch, monkeypatch, stopped_at):
    """The first run starts the table and then replaces a day; it is stopped before either step shows."""
    published, path = TableSource(f"{data_root}/sf0.001").published(spark), f"{scratch}/published"
    day = published.agg(F.max("logymd")).first()[0]
    fresh = published.where(F.col("logymd") == day).drop("published_at").limit(1)
    commit, calls = DayTable._commit, []

    def stop(*args):
        calls.append(1)
        return 1 / 0 if len(calls) == stopped_at else commit(*args)

    monkeypatch.setattr(DayTable, "_commit", stop)
    with pytest.raises(ZeroDivisionError):
        publish_days(spark, published, fresh, [day], path)
    publish_days(spark, published, fresh, [day], path)
    stored = published_table(path).read(spark)
    assert stored.where(F.col("logymd") == day).count() == 1
    key = lambda df: Counter(map(tuple, df.where(F.col("logymd") != day).select(*published.columns).collect()))
    assert key(stored) == key(published)
