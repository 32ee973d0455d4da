"""Runs into lasting tables: weekly publication, landed logs, and sheets that are corrected or chosen from a folder."""

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lanedrift.plans import core, publication
from lanedrift.sinks.day_table import DayTable
from lanedrift.sources import sheets
from lanedrift.sources.tables import TableSource, day_range
from lanedrift.streaming import landing


def _rows(df, columns=None):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_weekly_runs_add_up(spark, data_root, scratch):
    base, path = f"{data_root}/sf0.01", scratch + "/weekly"
    publication.weekly_publication(spark, base, ["2026-03-23"], path)
    both = publication.weekly_publication(spark, base, ["2026-03-25"], path)
    # The sheets saved last before 02:30 UTC of the two run dates.
    saved = {r.path: r.modificationTime for r in TableSource(base).sheet_files(spark).collect()}
    usable = {r.path for r in sheets.sheet_checks(TableSource(base).sheet_files(spark)).where("status = 'ok'").collect()}
    newest = lambda at: max((p for p in usable if saved[p] <= at), key=lambda p: (saved[p], p))
    columns = [c for c in both.columns if c != "run_date"]
    expected = Counter()
    for run, days in {"2026-03-23": day_range("2026-03-16", "2026-03-17"), "2026-03-25": day_range("2026-03-18", "2026-03-24")}.items():
        sheet = newest(datetime.fromisoformat(f"{run} 02:30:00"))
        expected += Counter((*row, run) for row in _rows(core.lane_drift_export(spark, base, days, sheet), columns).elements())
    old = TableSource(base).published(spark).where("logymd < '2026-03-16'")
    expected += Counter((*row, None) for row in _rows(old, columns).elements())
    assert _rows(both, [*columns, "run_date"]) == expected
    with pytest.raises(ValueError, match="no usable"):
        publication.weekly_publication(spark, base, ["2020-01-06"], path)
    assert _rows(publication.weekly_publication(spark, base, ["2026-03-25"], path), [*columns, "run_date"]) == expected


def test_whole_runs_return_what_they_wrote(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    assert _rows(publication.lane_drift_audit(spark, base)) == _rows(core.lane_drift_audit(spark, base))
    assert _rows(publication.lane_drift_export(spark, base)) == _rows(core.lane_drift_export(spark, base))
    found = publication.rerun_pending_days(spark, base, out=scratch + "/restart")
    recorded = spark.read.parquet(scratch + "/restart/runs")
    assert {r.logymd for r in found.collect()} == {r.logymd for r in recorded.where("status = 'ok'").collect()}


def test_landed_logs_survive_stops_and_late_rows(spark, data_root, scratch, monkeypatch):
    plays = spark.read.parquet(f"{data_root}/odd/battle_plays.parquet")
    audit = spark.read.parquet(f"{data_root}/odd/battle_audit.parquet")
    for i, part in enumerate(plays.randomSplit([1.0] * 7, seed=3)):  # every file has rows of every day
        part.coalesce(1).write.parquet(f"{scratch}/staged/{i}")
    os.makedirs(f"{scratch}/source")
    arrive = lambda i: [os.link(f.path, f"{scratch}/source/battle_plays_{i}.parquet") for f in os.scandir(f"{scratch}/staged/{i}") if f.name.endswith(".parquet")]
    for i in range(6):
        arrive(i)
    audit.coalesce(1).write.parquet(f"{scratch}/source/battle_audit.parquet")
    commit, calls = DayTable._commit, []

    def stop(*args):
        """The sixth change merges the five batches before it."""
        calls.append(1)
        return 1 / 0 if len(calls) == 6 else commit(*args)

    monkeypatch.setattr(DayTable, "_commit", stop)
    with pytest.raises(Exception):
        landing.land_log(spark, f"{scratch}/source", f"{scratch}/landed", "battle_plays", files_per_batch=1)
    assert len(calls) == 6
    arrive(6)
    report = landing.landed_logs(spark, f"{scratch}/source", f"{scratch}/landed", files_per_batch=1).collect()
    for log, table in (("battle_plays", plays), ("battle_audit", audit)):
        assert _rows(landing.landed_table(f"{scratch}/landed", log).read(spark), table.columns) == _rows(table)
        expected = table.groupBy("logymd").agg(F.count(F.lit(1)), F.count_distinct(F.struct(*table.columns)), F.count_distinct("battleid"))
        assert {tuple(r)[1:5] for r in report if r.log == log} == set(map(tuple, expected.collect()))
    assert all(r.files <= 4 for r in report)


RECORDS = 'id\tn\r\n\r\na\t"q\tr""s\nt"u\t\r\nb\tc\td\n7\t"x"\r8\ty'


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16", "gbk", "cp1252"])
def test_only_the_field_is_rewritten(encoding):
    text = RECORDS + {"cp1252": "é", "gbk": "金币"}.get(encoding, "金é")
    content = text.encode(encoding)
    places = sheets.field_places(text)
    plain = lambda field: field if not field.startswith('"') else None
    for own, record in zip(places, sheets.split_records(text), strict=True):
        assert len(own) == len(record) and all(plain(text[a:b]) in (None, value) for (a, b), value in zip(own, record))
    assert sheets.rewrite_field(content, 2, {}) == content
    expected = text.replace('"u\t\r\n', '"u\t4;1\r\n').replace("id\tn\r\n", "id\tn\t5\r\n")
    assert sheets.rewrite_field(content, 2, {1: "4;1", 0: "5"}) == expected.encode(encoding)
