"""Plan shape and properties of the core: pushed filters, no Python or cartesian nodes, order independence."""

import glob

import pandas as pd
from pyspark.sql import functions as F

from lanedrift.plans import core
from lanedrift.plans.core import clean_plays_from
from lanedrift.operators import shares
from lanedrift.sources.tables import TableSource


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plan_stays_in_the_jvm(spark, data_root):
    plan = _plan(core.lane_shares(spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "PushedFilters: [IsNotNull(logymd)" in plan
    assert "EqualTo(logymd,2026-03-25)" in plan


def test_day_filter_prunes_partitions(spark, data_root, scratch):
    src = TableSource(f"{data_root}/sf0.01")
    src.plays(spark).write.partitionBy("logymd").parquet(f"{scratch}/battle_plays.parquet")
    src.audit(spark).write.partitionBy("logymd").parquet(f"{scratch}/battle_audit.parquet")
    local = TableSource(scratch)
    df = shares.lane_shares(clean_plays_from(local.plays(spark), local.audit(spark), ["2026-03-25"]))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(logymd" in plan
    expected = core.lane_shares(spark, f"{data_root}/sf0.01")
    assert sorted(map(repr, df.collect())) == sorted(map(repr, expected.collect()))


def test_results_ignore_input_order_and_partitioning(spark, data_root):
    src = TableSource(f"{data_root}/sf0.01")
    plays = src.plays(spark).repartition(13).orderBy(F.rand(5))
    audit = src.audit(spark).repartition(3, "accountid")
    shuffled = shares.lane_shares(clean_plays_from(plays, audit, ["2026-03-25"]))
    doubled_audit = shares.lane_shares(clean_plays_from(src.plays(spark), src.audit(spark).unionByName(src.audit(spark)), ["2026-03-25"]))
    expected = sorted(map(repr, core.lane_shares(spark, f"{data_root}/sf0.01").collect()))
    assert sorted(map(repr, shuffled.collect())) == expected
    assert sorted(map(repr, doubled_audit.collect())) == expected


def test_lane_counts_add_up(spark, data_root):
    counts = core.lane_counts(spark, f"{data_root}/sf0.01", days=None)
    assert counts.where(F.col("gold_n") + F.col("mid_n") + F.col("roam_n") + F.col("jungle_n") + F.col("exp_n") != F.col("total")).count() == 0


def test_run_summary_counts_each_output_per_requested_day(spark, data_root):
    # One requested day has no data at all and must still get a row.
    days = ["2026-03-24", "2026-03-25", "1999-01-01"]
    for base in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        summary = {r.logymd: r for r in core.run_summary(spark, base, days=days).collect()}
        shares = dict(core.lane_shares(spark, base, days=days).groupBy("logymd").count().collect())
        compared = core.comparison(spark, base, days=days)
        rows = dict(compared.groupBy("logymd").count().collect())
        differing = dict(compared.where("mismatch").groupBy("logymd").count().collect())
        assert sorted(summary) == sorted(days)
        for day in days:
            r = summary[day]
            assert (r.share_rows, r.comparison_rows, r.mismatches) == (shares.get(day, 0), rows.get(day, 0), differing.get(day, 0))
            assert r.all_clear == (r.share_rows > 0 and r.mismatches == 0)


def test_persistent_mismatches_match_a_day_by_day_count(spark, data_root):
    from datetime import date, timedelta

    from lanedrift.plans import insights

    for base in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        rows = core.comparison(spark, base, days=None).select("heroid", "logymd", "mismatch", "reason").collect()
        days: dict = {}
        for r in rows:
            entry = days.setdefault(r.heroid, {}).setdefault(r.logymd, [False, None])
            if r.mismatch:
                entry[0] = True
                entry[1] = r.reason if entry[1] is None else min(entry[1], r.reason)
        for k in (1, 2):
            expected = {}
            for hero, per_day in days.items():
                differing = sorted(d for d, (differs, _) in per_day.items() if differs)
                if len(differing) < max(k, 1):
                    continue
                longest = run = 1
                for before, after in zip(differing, differing[1:]):
                    consecutive = date.fromisoformat(before) + timedelta(days=1) == date.fromisoformat(after)
                    run = run + 1 if consecutive else 1
                    longest = max(longest, run)
                expected[hero] = (len(per_day), len(differing), longest, per_day[differing[-1]][1])
            got = {r.heroid: (r.days_compared, r.days_differing, r.longest_streak, r.last_reason)
                   for r in insights.persistent_mismatches(spark, base, k=k).collect()}
            assert got == expected
