"""Run-log and published-table jobs against their SQL statements, run in DuckDB."""

import pytest

from lanedrift.plans import history, history_sql
from tests.compare import assert_same_rows, duckdb_frame

PAIRS = [
    (history.run_history, history_sql.RUN_HISTORY_SQL),
    (history.rerun_pending_days, history_sql.RERUN_PENDING_DAYS_SQL),
    (history.published_day_summary, history_sql.PUBLISHED_DAY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duckdb_frame(base, sql))
