"""Streaming jobs fed in several out-of-order batches, with a restart between them."""

import os

from collections import Counter

import pyarrow.parquet as pq

from lanedrift.plans import core, quality
from lanedrift.streaming import daily, jobs


def _split(data_root, scratch, name, parts):
    table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
    # Late days first, so rows of earlier days arrive after rows of later ones.
    order = sorted(range(table.num_rows), key=lambda i: (-(i % parts), i))
    chunks = [order[i::parts] for i in range(parts)]
    files = []
    for i, rows in enumerate(chunks):
        path = f"{scratch}/staged/{name}_{i}.parquet"
        pq.write_table(table.take(sorted(rows)), path)
        files.append(path)
    return files


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


def test_streams_match_batch_results_across_restarts(spark, data_root, scratch):
    os.makedirs(f"{scratch}/staged")
    os.makedirs(f"{scratch}/source")
    plays = _split(data_root, scratch, "battle_plays", 3)
    audit = _split(data_root, scratch, "battle_audit", 3)
    work = f"{scratch}/work"
    for path in plays[:2] + audit[:1]:
        os.link(path, f"{scratch}/source/{os.path.basename(path)}")
    first = jobs.streaming_lane_shares(spark, f"{scratch}/source", work=work, files_per_batch=1)
    first.count()
    for path in plays[2:] + audit[1:]:
        os.link(path, f"{scratch}/source/{os.path.basename(path)}")
    final = jobs.streaming_lane_shares(spark, f"{scratch}/source", work=work, files_per_batch=1)
    assert _same(final, core.lane_shares(spark, f"{data_root}/sf0.001", days=None))


def test_flagged_and_late_rows_streams(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    assert _same(jobs.streaming_flagged_accounts(spark, base, work=f"{scratch}/f"), core.flagged_accounts(spark, base, days=None))
    assert _same(jobs.streaming_late_rows(spark, base, work=f"{scratch}/l"), quality.late_plays(spark, base))


def test_alert_stream_matches_digest(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    alerts = jobs.streaming_mismatch_alerts(spark, base, work=f"{scratch}/a")
    assert _same(alerts, core.lane_drift_digest(spark, base, days=None))


def test_alerts_are_compared_once(spark, data_root, scratch, monkeypatch):
    """Messages and results come from the same comparison, so the second table reads what the first one holds."""
    replace, read = jobs.replace_days, []
    monkeypatch.setattr(jobs, "replace_days", lambda result, *args: (read.extend(result.inputFiles()), replace(result, *args)))
    alerts = jobs.streaming_mismatch_alerts(spark, f"{data_root}/sf0.001", work=f"{scratch}/a")
    assert read and all("/messages/batch=0/" in file for file in read)
    assert _same(alerts, spark.read.parquet(f"{scratch}/a/messages"))


def test_a_landed_day_is_counted_in_one_task(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join partitions as small as these
    rows = [("a", i // 2, None) for i in range(200)] + [("b", None, 1)] * 3 + [(None, 5, None)]
    batch = spark.createDataFrame([(*row, "not landed") for row in rows], "logymd string, battleid long, heroid long, other string")
    try:
        daily.land(batch, ["logymd", "battleid", "heroid"], f"{scratch}/landed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    landed = spark.read.parquet(f"{scratch}/landed")
    assert {(r.logymd, r.battleid, r.heroid): r.n for r in landed.collect()} == Counter(rows)
    assert len(landed.inputFiles()) == 3
