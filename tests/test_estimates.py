"""Approximate and learned jobs checked against exact answers and held-out accuracy."""

from pyspark.sql import functions as F

from lanedrift.functions.lanes import lane_share_columns
from lanedrift.operators import estimates as estimate_ops
from lanedrift.operators import reconcile, shares
from lanedrift.plans import core, estimates
from lanedrift.sources.sheets import sheet_config
from lanedrift.sources.tables import TableSource

SHEET = "file:/data/hero_config/hero_2026-03-24.tsv"


def test_distinct_players_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = estimates.approx_distinct_players(spark, base)
    exact = core.clean_plays(spark, base, days=None).where("heroid IS NOT NULL").groupBy("logymd", "heroid").agg(
        F.count_distinct("accountid").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    joined = approx.join(exact, ["logymd", "heroid"], "full").collect()
    assert joined
    for r in joined:
        assert r.plays == r.n
        if r.exact < 100:
            assert r.players == r.exact
        else:
            assert abs(r.players - r.exact) <= 0.05 * r.exact


def test_zone_accounts_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.1"
    approx = estimates.approx_zone_active_accounts(spark, base)
    plays = TableSource(base).plays(spark).where("zoneid IS NOT NULL")
    exact = plays.groupBy("logymd", "zoneid").agg(F.count_distinct("accountid").alias("exact"), F.count(F.lit(1)).alias("n"))
    bad = approx.join(exact, ["logymd", "zoneid"], "full").where(
        (F.col("plays") != F.col("n")) | (F.abs(F.col("accounts") - F.col("exact")) > 0.05 * F.col("exact"))
    )
    assert bad.count() == 0


def test_top_heroes_cover_heavy_hitters(spark, data_root):
    base = f"{data_root}/sf0.1"
    k = 10
    top = estimates.approx_top_heroes(spark, base, k)
    plays = TableSource(base).plays(spark)
    exact = plays.groupBy("logymd", "heroid").agg(F.count(F.lit(1)).alias("c"))
    day = plays.groupBy("logymd").agg(F.count(F.lit(1)).alias("N"))
    heavy = exact.join(day, "logymd").where(F.col("c") > F.col("N") / k).where("heroid IS NOT NULL")
    assert heavy.join(top, ["logymd", "heroid"], "left_anti").count() == 0
    off = top.join(exact, ["logymd", "heroid"]).join(day, "logymd").where(F.abs(F.col("plays") - F.col("c")) > F.col("N") / 1000)
    assert off.count() == 0
    assert top.groupBy("logymd").count().where("count > 10").count() == 0


def test_predictor_accuracy_on_consistent_rows(spark, data_root):
    base = f"{data_root}/sf0.1"
    days = ["2026-03-24", "2026-03-25"]
    predicted = estimates.declared_lane_predictor(spark, base, days=days, sheet=SHEET)
    observed = core.observed_lanes(spark, base, days=days)
    config = reconcile.declared_lanes(sheet_config(TableSource(base).sheet_files(spark), SHEET))
    rows = observed.join(config, "heroid").where(F.col("config_primary_route") == F.col("actual_primary"))
    scored = rows.join(predicted, ["logymd", "heroid"])
    total = scored.count()
    right = scored.where(F.col("predicted") == F.col("config_primary_route")).count()
    assert total > 0 and right >= 0.9 * total
    assert predicted.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_sampled_shares_track_full_shares(spark, data_root):
    base = f"{data_root}/sf0.1"
    sample = estimates.sampled_lane_shares(spark, base, fraction=0.5)
    full = core.lane_shares(spark, base)
    joined = sample.alias("s").join(full.alias("f"), ["logymd", "heroid"]).where(F.col("s.sampled_plays") >= 200)
    assert joined.count() > 0
    assert joined.where(F.abs(F.col("s.gold_lane_pct") - F.col("f.gold_lane_pct")) > 0.15).count() == 0


def test_battle_sample_is_the_full_cohort_of_kept_battles(spark, data_root):
    fraction, seed = 0.3, 5
    for base in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        sample = estimates.sampled_lane_shares(spark, base, days=None, fraction=fraction, seed=seed)
        kept = core.clean_plays(spark, base, days=None).where(estimate_ops.battle_in_sample(fraction, seed))
        expected = shares.lane_counts(kept).where("heroid IS NOT NULL").select(
            "logymd", "heroid", F.col("total").alias("sampled_plays"), *lane_share_columns()
        )
        got = sample.drop("estimated_plays")
        assert got.count() > 0
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_battle_sample_keeps_the_fraction_and_ignores_row_order(spark, data_root):
    base = f"{data_root}/sf0.01"
    src = TableSource(base)
    fraction, seed = 0.25, 11
    battles = src.audit(spark).select("logymd", "battleid").where("battleid IS NOT NULL").distinct()
    kept = battles.where(estimate_ops.battle_in_sample(fraction, seed)).count()
    total = battles.count()
    assert abs(kept / total - fraction) < 0.03
    # The same seed keeps the same rows however the input is partitioned.
    plays, audit = src.plays(spark), src.audit(spark)
    first = estimate_ops.sampled_lane_shares(plays, audit, fraction, seed)
    second = estimate_ops.sampled_lane_shares(plays.repartition(5, "accountid"), audit.repartition(3), fraction, seed)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
