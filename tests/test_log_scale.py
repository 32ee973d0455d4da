"""Jobs over whole logs: what one task holds, and how often the logs are exchanged."""

from collections import Counter

from pyspark.sql import functions as F

from lanedrift.operators import merge, quality
from lanedrift.streaming import landing

AUDIT = "logymd string, battleid long, accountid long, zoneid long, heroid long, pvptype long, isinvalidbattle long, fake_ai long"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _audit(spark):
    rows = [("a", 1, i, 5, i, 1, 0, 0) for i in range(11)] + [("a", 1, 0, 5, 0, 1, 0, 0), ("a", 2, 1, 6, 1, 1, 0, 1), ("a", 2, 2, 5, 1, 1, 0, None)]
    return spark.createDataFrame(rows + [("b", None, None, 5, 1, 1, 0, 1)], AUDIT)


def _only_grouped_after_exchange(df):
    return "Aggregate" not in _plan(df).rsplit("Exchange hashpartitioning(logymd", 1)[1]


def test_repeated_rows_are_counted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 50)
    log = spark.range(2000).select(F.when(F.col("id") < 900, "a").otherwise("b").alias("logymd"), (F.col("id") / 10).cast("long").alias("battleid"), (F.col("id") % 5).alias("x"))
    tasks = Counter()
    for row in quality.distinct_rows(log).select(F.spark_partition_id().alias("task"), "_n").collect():
        assert row._n == 2
        tasks[row.task] += row._n
    assert tasks.total() == 2000 and max(tasks.values()) <= 200
    assert _only_grouped_after_exchange(quality.duplicate_rows(log))


def test_battle_server_rows_meet_once(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 5)
    report = quality.duplicate_audit_rows(_audit(spark))
    assert sorted(map(tuple, report.collect())) == [("a", 14, 1, 2, 1, 1), ("b", 1, 0, 0, 1, 0)]
    assert _only_grouped_after_exchange(report) and _plan(report).count("Exchange hashpartitioning") == 2


def test_flags_and_zones_of_a_battle_meet_once(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 5)
    rates = quality.ai_battle_rate(_audit(spark))
    assert sorted(map(tuple, rates.collect())) == [("a", 5, 2, 1, 0.5), ("a", 6, 1, 1, 1.0)]
    assert _only_grouped_after_exchange(rates) and _plan(rates).count("Exchange hashpartitioning") == 2


def test_stored_rows_are_exchanged_once_for_their_report(spark, scratch, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 5)
    _audit(spark).write.parquet(f"{scratch}/rows")
    report = landing.day_report(spark.read.parquet(f"{scratch}/rows"), "battle_audit")
    assert sorted((r.logymd, r.row_count, r.distinct_rows, r.battles) for r in report.collect()) == [("a", 14, 13, 2), ("b", 1, 1, 0)]
    by_battle = [line for line in _plan(report).splitlines() if "Exchange hashpartitioning" in line and "battleid" in line]
    assert len(by_battle) == 1 and "REPARTITION_BY_NUM" in by_battle[0]


def test_logs_are_exchanged_once_to_be_merged(spark):
    plays = spark.createDataFrame(
        [("a", 1, 1, 1, 5), ("a", 1, 1, 1, 5), ("a", 1, 2, 2, 5), ("b", 1, 2, 2, 5), ("b", 1, 2, 2, 5), ("a", 1, None, 2, 5), ("a", 1, None, 2, 5)],
        "logymd string, battleid long, accountid long, heroid long, zoneid long",
    ).select("*", *[F.lit(None).cast("timestamp" if c == "endtime" else "long").alias(c) for c in merge.PLAY_VALUES])
    audit = spark.createDataFrame([("a", 1, 1, 6, 1, 1, 0, 0), ("a", 1, 2, 6, 2, 1, 0, 0), ("a", 1, 3, 6, 3, 1, 0, 0)], AUDIT)
    tagged = merge.tagged_rows(plays, audit)
    merged = merge.merged_participants(tagged)
    assert _plan(merged).count("Exchange") == 1
    records = merge.participant_records(merged).select("accountid", "source", "play_zone", "audit_zone").collect()
    assert sorted(map(tuple, records)) == [(1, "both", 5, 6), (3, "audit", None, 6)]
    rest = merge.set_aside(tagged, merged).select("logymd", "log", "reason").collect()
    assert sorted(map(tuple, rest)) == [
        ("a", "battle_audit", "conflict"), ("a", "battle_plays", "conflict"), ("a", "battle_plays", "missing_key"), ("b", "battle_plays", "conflict"),
    ]
