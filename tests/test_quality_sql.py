"""Source-quality jobs against their SQL statements, run in DuckDB over the same tables."""

import pytest

from lanedrift.plans import quality, quality_sql
from tests.compare import assert_same_rows, duckdb_frame

PAIRS = [
    (quality.incomplete_battle_reasons, quality_sql.INCOMPLETE_BATTLE_REASONS_SQL),
    (quality.cohort_funnel, quality_sql.COHORT_FUNNEL_SQL),
    (quality.unknown_lane_codes, quality_sql.UNKNOWN_LANE_CODES_SQL),
    (quality.duplicate_play_rows, quality_sql.DUPLICATE_PLAY_ROWS_SQL),
    (quality.duplicate_audit_rows, quality_sql.DUPLICATE_AUDIT_ROWS_SQL),
    (quality.orphan_battles, quality_sql.ORPHAN_BATTLES_SQL),
    (quality.late_plays, quality_sql.LATE_PLAYS_SQL),
    (quality.zone_disagreements, quality_sql.ZONE_DISAGREEMENTS_SQL),
    (quality.ai_accounts, quality_sql.AI_ACCOUNTS_SQL),
    (quality.flagged_play_loss, quality_sql.FLAGGED_PLAY_LOSS_SQL),
    (quality.ai_battle_rate, quality_sql.AI_BATTLE_RATE_SQL),
    (quality.flagged_teammate_plays, quality_sql.FLAGGED_TEAMMATE_PLAYS_SQL),
    (quality.null_field_profile, quality_sql.NULL_FIELD_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duckdb_frame(base, sql))
