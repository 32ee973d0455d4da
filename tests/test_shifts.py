"""Lane shifts, limits and merged logs: against SQL, and on small hand-made tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lanedrift.operators import merge, shifts
from lanedrift.plans import core, repair, shifts as plans, shifts_sql
from lanedrift.sinks.day_table import DayTable
from tests.compare import assert_same_rows, duckdb_frame

PAIRS = {
    "sources": (plans.lane_shift_sources, shifts_sql.LANE_SHIFT_SOURCES_SQL),
    "day": (plans.lane_shift_day, shifts_sql.LANE_SHIFT_DAY_SQL),
    "merge": (repair.battle_log_merge, shifts_sql.BATTLE_LOG_MERGE_SQL),
}


@pytest.mark.parametrize("name", PAIRS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, name, folder):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, f"{data_root}/{folder}"), duckdb_frame(f"{data_root}/{folder}", sql))


def test_limits_agree_with_single_runs(spark, data_root):
    """The usual limits give the run summary; larger ones give fewer heroes."""
    base = f"{data_root}/sf0.01"
    rows = {(r.logymd, r.min_rank, r.min_plays, round(r.second_share, 2)): r for r in plans.drift_sensitivity(spark, base).collect()}
    days = sorted({key[0] for key in rows})
    assert len(rows) == 45 * len(days)
    for r in core.run_summary(spark, base, days).collect():
        own = rows[r.logymd, 16, 10, 0.3]
        assert (own.compared, own.comparison_rows, own.mismatches) == (r.share_rows, r.comparison_rows, r.mismatches)
    assert all(rows[d, 31, 10, 0.3].compared <= rows[d, 16, 10, 0.3].compared <= rows[d, 1, 10, 0.3].compared for d in days)
    assert [tuple(r)[4:] for r in plans.drift_sensitivity(spark, base, ["2001-01-01"], min_ranks=[5], min_plays=[1], second_shares=[0.5]).collect()] == [(0,) * 5]


def test_players_follow_a_new_sheet(spark):
    """Made-up plays: hero 7 goes from mid to gold with the sheet of day 10, hero 8 is declared but never played."""
    change = lambda hero, old, new, kind="changed": ("old", "new", hero, kind, old, None, new, None)
    changes = spark.createDataFrame(
        [change(7, "中路", "金币路"), change(8, None, "游走"), change(9, "中路", "中路"), change(9, "中路", None), change(9, None, "中路", "added")],
        "old_path string, new_path string, heroid long, change string, old_primary string, old_secondary string, new_primary string, new_secondary string",
    )
    # 17:00 in UTC is the next day's night at UTC+8.
    sheets = spark.createDataFrame([("new", datetime(2026, 3, 9, 17, 0))], "path string, modificationTime timestamp")
    plays = {"2026-03-06": (9, 1), "2026-03-07": (1, 3), "2026-03-09": (0, 4), "2026-03-10": (50, 50), "2026-03-11": (6, 0), "2026-03-13": (1, 1), "2026-03-14": (0, 9)}
    counts = spark.createDataFrame(
        [(day, 7, gold, mid, 0, 0, 0, gold + mid) for day, (gold, mid) in plays.items()],
        "logymd string, heroid long, gold_n long, mid_n long, roam_n long, jungle_n long, exp_n long, total long",
    )
    got = {r.heroid: tuple(r)[2:] for r in shifts.config_responses(changes, sheets, counts).collect()}
    assert got == {
        7: ("2026-03-10", "中路", "金币路", 8, 8, 0.125, 0.875, 0.75),
        8: ("2026-03-10", None, "游走", 0, 0, None, None, None),
    }


def test_repairs_happen_once(spark, data_root, scratch):
    """A repaired log stays as it is when it is repaired again; results differ only where plays do."""
    base = f"{data_root}/sf0.01"
    rows = repair.repaired_log_drift(spark, base, path=scratch + "/plays").collect()
    plays = spark.read.parquet(f"{base}/battle_plays.parquet")
    repaired = DayTable(scratch + "/plays", plays.schema).read(spark)
    assert repaired.count() == merge.repaired_plays(plays).count() < plays.count()
    assert merge.repaired_plays(repaired).exceptAll(repaired).isEmpty() and repaired.exceptAll(merge.repaired_plays(repaired)).isEmpty()
    single = {(r.logymd, r.heroid): r for r in core.lane_comparison(spark, base, None).groupBy("logymd", "heroid").agg(F.max("mismatch").alias("m")).collect()}
    assert {(r.logymd, r.heroid): r.mismatch_before for r in rows if r.mismatch_before is not None} == {k: r.m for k, r in single.items()}
    assert any(r.changed for r in rows) and all(max(r.plays_before, r.plays_after) >= 10 for r in rows)


def test_every_row_is_merged_or_set_aside(spark, data_root, scratch):
    base = f"{data_root}/odd"
    merged = repair.battle_log_merge(spark, base, scratch + "/merged")
    plays, audit = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("battle_plays", "battle_audit"))
    tagged = merge.tagged_rows(plays, audit)
    rest = DayTable(scratch + "/merged/set-aside", merge.set_aside(tagged, merge.merged_participants(tagged)).schema).read(spark)
    found = merged.selectExpr("count(play_day) + count(audit_day)").first()[0]
    assert found + rest.count() == plays.distinct().count() + audit.distinct().count()
    assert {r.reason for r in rest.select("reason").distinct().collect()} == {"missing_key", "conflict"}
