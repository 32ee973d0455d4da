"""Run-log and published-table jobs, reading the tables under ``base``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanedrift.operators import history
from lanedrift.plans.core import DEFAULT_DAYS, DEFAULT_SHEET, comparison_from, export_rows
from lanedrift.sources.tables import TableSource, day_range, days_frame, select_days, typed, PUBLISHED_COLUMNS

# The log window the audit covers.
WINDOW_FIRST_DAY = "2026-03-16"
WINDOW_LAST_DAY = "2026-03-29"


def run_history(spark: SparkSession, base: str) -> DataFrame:
    """Attempts, successes and the latest successful output per day of the run log."""
    return history.run_history(TableSource(base).run_log(spark))


def rerun_pending_days(spark: SparkSession, base: str, first_day: str = WINDOW_FIRST_DAY,
                       last_day: str = WINDOW_LAST_DAY) -> DataFrame:
    """Days of the window with no successful finished run, which a restart must recompute."""
    src = TableSource(base)
    days = day_range(first_day, last_day)
    return history.pending_days(days_frame(spark, days), src.run_log(spark), select_days(src.plays(spark), days))


def published_day_summary(spark: SparkSession, base: str) -> DataFrame:
    """What the published table holds per day."""
    return history.published_day_summary(TableSource(base).published(spark))


def lane_drift_backfill(spark: SparkSession, base: str, days: Sequence[str] | None = None,
                        sheet: str = DEFAULT_SHEET) -> DataFrame:
    """The published table after re-publishing the requested days (default: the whole log window)."""
    src = TableSource(base)
    days = list(days) if days is not None else day_range(WINDOW_FIRST_DAY, WINDOW_LAST_DAY)
    fresh = export_rows(comparison_from(src.plays(spark), src.audit(spark), src.sheet_files(spark), days, sheet))
    published = typed(src.published(spark), PUBLISHED_COLUMNS)
    return history.republish(published, fresh, days_frame(spark, days))


def published_changes(spark: SparkSession, base: str, days: Sequence[str] = DEFAULT_DAYS,
                      sheet: str = DEFAULT_SHEET) -> DataFrame:
    """New, resolved, same and changed differences of a fresh run against the published table."""
    src = TableSource(base)
    fresh = export_rows(comparison_from(src.plays(spark), src.audit(spark), src.sheet_files(spark), days, sheet))
    published = typed(src.published(spark), PUBLISHED_COLUMNS)
    return history.published_changes(fresh, published, days_frame(spark, days))
