"""The lane audit from tables to comparison rows, one composable step at a time.

Each ``*_from`` function works on DataFrames; each plain function of
``(spark, base, ...)`` reads the tables under ``base`` and calls it, with the
audit's usual defaults for days and sheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.operators import cohort, reconcile, report, shares
from lanedrift.sources.sheets import sheet_config
from lanedrift.sources.tables import TableSource, days_frame, scan_audit, scan_plays
from lanedrift.spec import DEFAULT_SPEC, AuditSpec

# Day the audit looks at when none is given.
DEFAULT_DAYS: tuple[str, ...] = ("2026-03-25",)
# Sheet the audit compares with when none is given.
DEFAULT_SHEET = "file:/data/hero_config/hero_2026-03-24.tsv"


def _days(days: Sequence[str] | None) -> list[str] | None:
    return None if days is None else list(days)


# ---------------------------------------------------------------- DataFrame level


def clean_plays_from(plays: DataFrame, audit: DataFrame, days: Sequence[str] | None, spec: AuditSpec = DEFAULT_SPEC,
                     keep: tuple[str, ...] | None = cohort.PLAY_KEEP) -> DataFrame:
    """Clean plays of the requested days (``None`` for every day)."""
    return cohort.clean_plays(scan_plays(plays, _days(days)), scan_audit(audit, _days(days)), spec, keep=keep)


def shares_from(plays: DataFrame, audit: DataFrame, days: Sequence[str] | None, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    return shares.lane_shares(clean_plays_from(plays, audit, days, spec), spec)


def observed_from(plays: DataFrame, audit: DataFrame, days: Sequence[str] | None, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Share rows with observed primary and secondary lanes."""
    return shares.with_observed_lanes(shares_from(plays, audit, days, spec), spec)


def comparison_from(plays: DataFrame, audit: DataFrame, files: DataFrame, days: Sequence[str] | None, sheet: str,
                    spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Observed rows joined with every config row of their hero and compared."""
    observed = observed_from(plays, audit, days, spec)
    config = sheet_config(files, sheet, spec)
    return reconcile.comparison(observed, config, spec)


def audit_rows(compared: DataFrame) -> DataFrame:
    """The published columns of comparison rows."""
    return compared.select(*reconcile.AUDIT_COLUMNS)


def export_rows(compared: DataFrame) -> DataFrame:
    """Differing rows with ``logymd`` and the 13 export columns."""
    return reconcile.mismatches(compared).select("logymd", *reconcile.EXPORT_COLUMNS)


# ---------------------------------------------------------------- table level


def day_scan(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Requested days of the play log with only the audit's columns; repeats kept."""
    return scan_plays(TableSource(base).plays(spark), _days(days))


def eligible_plays(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Plays of ranked human-mode battles in live zones with a known lane and enough rank."""
    return cohort.eligible_plays(day_scan(spark, base, days))


def valid_audit_rows(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Battle-server rows usable for the roster check."""
    return cohort.valid_audit_rows(scan_audit(TableSource(base).audit(spark), _days(days)))


def flagged_accounts(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Accounts flagged as AI-controlled per day and zone, with their flagged battles."""
    return cohort.flagged_accounts(scan_audit(TableSource(base).audit(spark), _days(days)))


def exclude_flagged(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Eligible plays without those of accounts flagged that day in the same zone."""
    src = TableSource(base)
    eligible = cohort.eligible_plays(scan_plays(src.plays(spark), _days(days)))
    return cohort.exclude_flagged(eligible, scan_audit(src.audit(spark), _days(days)))


def roster_counts(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Distinct accounts, humans and heroes per battle among valid battle-server rows."""
    return cohort.roster_counts(scan_audit(TableSource(base).audit(spark), _days(days)))


def complete_battles(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Battles with ten distinct human accounts on ten distinct heroes."""
    return cohort.complete_battles(scan_audit(TableSource(base).audit(spark), _days(days)))


def clean_plays(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """The trusted cohort of the requested days."""
    src = TableSource(base)
    return clean_plays_from(src.plays(spark), src.audit(spark), days)


def lane_bucket(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Each play of the requested days with its lane name."""
    return shares.lane_bucket(day_scan(spark, base, days))


def lane_counts(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Clean plays per day and hero in each lane and in total."""
    return shares.lane_counts(clean_plays(spark, base, days))


def lane_shares(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Rounded lane shares per day and hero with enough support."""
    src = TableSource(base)
    return shares_from(src.plays(spark), src.audit(spark), days)


def capped_shares(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                  cap: int = DEFAULT_SPEC.result_cap) -> DataFrame:
    """Share rows of the ``cap`` smallest hero ids per day."""
    return shares.capped_shares(lane_shares(spark, base, days), cap)


def lane_ranking(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Each hero's five lanes ranked by rounded share."""
    return shares.lane_ranking(lane_shares(spark, base, days))


def observed_lanes(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Observed primary and secondary lanes per day and hero."""
    return shares.observed_lanes(lane_shares(spark, base, days))


def declared_lanes(spark: SparkSession, base: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Declared primary and secondary lanes of each config row of the sheet."""
    config = sheet_config(TableSource(base).sheet_files(spark), sheet)
    return reconcile.declared_lanes(config).select(
        "record_no", "heroid", "config_roadsort", "config_primary_route", "config_secondary_route"
    )


def comparison(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
               sheet: str = DEFAULT_SHEET) -> DataFrame:
    src = TableSource(base)
    return comparison_from(src.plays(spark), src.audit(spark), src.sheet_files(spark), days, sheet)


def lane_comparison(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                    sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Observed versus declared lanes, position by position, with the reason text."""
    return comparison(spark, base, days, sheet).select(
        "logymd", "heroid", "record_no", "primary_differs", "secondary_differs", "mismatch", "reason"
    )


def lane_drift_audit(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                     sheet: str = DEFAULT_SHEET) -> DataFrame:
    """The whole comparison: every share row with its declared lanes, mismatch flag and reason."""
    return audit_rows(comparison(spark, base, days, sheet))


def lane_drift_export(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                      sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Differing heroes of each day in export column order."""
    return export_rows(comparison(spark, base, days, sheet))


def run_summary(spark: SparkSession, base: str, days: Sequence[str] = DEFAULT_DAYS,
                sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Per requested day: share rows, comparison rows, mismatches and all-clear."""
    src = TableSource(base)
    compared = comparison_from(src.plays(spark), src.audit(spark), src.sheet_files(spark), days, sheet)
    return report.run_summary(days_frame(spark, days), compared)


def digest_preview(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                   sheet: str = DEFAULT_SHEET, n: int = DEFAULT_SPEC.digest_rows) -> DataFrame:
    """The first ``n`` differing heroes per day by hero id, with the day's total."""
    return report.digest_preview(comparison(spark, base, days, sheet), n)


def detail_blocks(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                  sheet: str = DEFAULT_SHEET) -> DataFrame:
    """The seven-line text block of each differing hero."""
    return report.detail_blocks(comparison(spark, base, days, sheet))


def lane_drift_digest(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                      sheet: str = DEFAULT_SHEET) -> DataFrame:
    """One digest message per day with share rows."""
    return report.digest(comparison(spark, base, days, sheet))


def share_percent_text(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Lane shares as percent text."""
    return report.share_percent_text(lane_shares(spark, base, days))
