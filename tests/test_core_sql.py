"""Core jobs against their SQL statements, run in DuckDB over the same tables."""

import pytest

from lanedrift.plans import core, core_sql
from tests.compare import assert_same_rows, duckdb_frame

PAIRS = [
    (core.day_scan, core_sql.DAY_SCAN_SQL),
    (core.eligible_plays, core_sql.ELIGIBLE_PLAYS_SQL),
    (core.valid_audit_rows, core_sql.VALID_AUDIT_ROWS_SQL),
    (core.flagged_accounts, core_sql.FLAGGED_ACCOUNTS_SQL),
    (core.exclude_flagged, core_sql.EXCLUDE_FLAGGED_SQL),
    (core.roster_counts, core_sql.ROSTER_COUNTS_SQL),
    (core.complete_battles, core_sql.COMPLETE_BATTLES_SQL),
    (core.clean_plays, core_sql.CLEAN_PLAYS_SQL),
    (core.lane_bucket, core_sql.LANE_BUCKET_SQL),
    (core.lane_counts, core_sql.LANE_COUNTS_SQL),
    (core.lane_shares, core_sql.LANE_SHARES_SQL),
    (core.capped_shares, core_sql.CAPPED_SHARES_SQL),
    (core.lane_ranking, core_sql.LANE_RANKING_SQL),
    (core.observed_lanes, core_sql.OBSERVED_LANES_SQL),
    (core.share_percent_text, core_sql.SHARE_PERCENT_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duckdb_frame(base, sql))
