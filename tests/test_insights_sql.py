"""Insight jobs against their SQL statements, run in DuckDB over the same tables."""

import pytest

from lanedrift.plans import insights, insights_sql
from tests.compare import assert_same_rows, duckdb_frame

PAIRS = [
    (insights.hero_lane_trend, insights_sql.HERO_LANE_TREND_SQL),
    (insights.hero_pick_rate, insights_sql.HERO_PICK_RATE_SQL),
    (insights.threshold_margin, insights_sql.THRESHOLD_MARGIN_SQL),
    (insights.hero_lane_entropy, insights_sql.HERO_LANE_ENTROPY_SQL),
    (insights.rank_band_lane_shares, insights_sql.RANK_BAND_LANE_SHARES_SQL),
    (insights.mode_lane_shares, insights_sql.MODE_LANE_SHARES_SQL),
    (insights.zone_lane_shares, insights_sql.ZONE_LANE_SHARES_SQL),
    (insights.account_main_lane, insights_sql.ACCOUNT_MAIN_LANE_SQL),
    (insights.top_heroes_per_lane, insights_sql.TOP_HEROES_PER_LANE_SQL),
    (insights.lane_share_intervals, insights_sql.LANE_SHARE_INTERVALS_SQL),
    (insights.account_hero_pool, insights_sql.ACCOUNT_HERO_POOL_SQL),
    (insights.lane_code_mix, insights_sql.LANE_CODE_MIX_SQL),
    (insights.share_rounding_residue, insights_sql.SHARE_ROUNDING_RESIDUE_SQL),
    (insights.hero_support_drops, insights_sql.HERO_SUPPORT_DROPS_SQL),
    (insights.hero_play_concentration, insights_sql.HERO_PLAY_CONCENTRATION_SQL),
    (insights.battle_lane_composition, insights_sql.BATTLE_LANE_COMPOSITION_SQL),
    (insights.cohort_effect, insights_sql.COHORT_EFFECT_SQL),
    (insights.hero_pair_cooccurrence, insights_sql.HERO_PAIR_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duckdb_frame(base, sql))
