"""Source-quality jobs over both logs, reading the tables under ``base``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.operators import cohort, quality
from lanedrift.plans.core import DEFAULT_DAYS
from lanedrift.sources.tables import TableSource, day_text, days_frame, scan_audit, scan_plays, select_days


def _days(days):
    return None if days is None else list(days)


def _plays_days(spark: SparkSession, base: str) -> DataFrame:
    plays = TableSource(base).plays(spark)
    return plays.select(day_text(plays).alias("logymd")).distinct()


def _audit_on_play_days(spark: SparkSession, base: str, days: Sequence[str] | None) -> DataFrame:
    """Battle-server rows of the requested days; by default, of every day in the play log."""
    audit = scan_audit(TableSource(base).audit(spark), _days(days))
    if days is None:
        # Calendar days; without the hint the whole log would be exchanged by day for this join.
        audit = audit.join(F.broadcast(_plays_days(spark, base)), "logymd", "left_semi")
    return audit


def unknown_lane_codes(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Lane codes outside the known ones, per day."""
    return quality.unknown_lane_codes(scan_plays(TableSource(base).plays(spark), _days(days)))


def duplicate_play_rows(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Exact repeated rows of the play log per day."""
    return quality.duplicate_rows(select_days(TableSource(base).plays(spark), _days(days)))


def duplicate_audit_rows(spark: SparkSession, base: str) -> DataFrame:
    """Repeated rows and over-full or short rosters of the battle-server log per day."""
    return quality.duplicate_audit_rows(TableSource(base).audit(spark))


def orphan_battles(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Battles in only one of the two logs, per day."""
    src = TableSource(base)
    plays = scan_plays(src.plays(spark), _days(days))
    out = quality.orphan_battles(plays, _audit_on_play_days(spark, base, days))
    if days is not None:
        out = days_frame(spark, days).join(out, "logymd", "left").select(
            "logymd", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("plays_only", "audit_only", "plays_only_rows")]
        )
    return out


def late_plays(spark: SparkSession, base: str) -> DataFrame:
    """Plays filed under another day than the one their battle ended on."""
    return quality.late_plays(TableSource(base).plays(spark))


def null_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls per column of both logs, per day."""
    src = TableSource(base)
    return quality.null_profile(src.plays(spark), "battle_plays").unionByName(
        quality.null_profile(src.audit(spark), "battle_audit")
    )


def _every_day(spark: SparkSession, base: str, days: Sequence[str] | None, counts: DataFrame) -> DataFrame:
    """``counts`` with a row of zeros for every requested day that has none; all days of the play log by default."""
    chosen = _days(days)
    if chosen is None:
        wanted = TableSource(base).plays(spark).select("logymd").where("logymd is not null").distinct()
    else:
        wanted = days_frame(spark, chosen)
    return wanted.join(counts, "logymd", "left").fillna(0)


def zone_disagreements(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Play and battle-server zones that disagree for the same account and battle, per day."""
    src = TableSource(base)
    counts = quality.zone_disagreements(scan_plays(src.plays(spark), _days(days)), scan_audit(src.audit(spark), _days(days)))
    return _every_day(spark, base, days, counts)


def ai_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts flagged as AI-controlled, with how often, over all days."""
    src = TableSource(base)
    return quality.ai_accounts(src.audit(spark), src.plays(spark))


def flagged_play_loss(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Eligible plays removed per day by the AI-account exclusion."""
    src = TableSource(base)
    eligible = cohort.eligible_plays(scan_plays(src.plays(spark), _days(days)))
    return _every_day(spark, base, days, quality.flagged_play_loss(eligible, _audit_on_play_days(spark, base, days)))


def ai_battle_rate(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Share of battles per day and zone with an AI-controlled participant."""
    return quality.ai_battle_rate(_audit_on_play_days(spark, base, days))


def cohort_funnel(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Plays and battles surviving each cohort stage, per requested day."""
    src = TableSource(base)
    plays = scan_plays(src.plays(spark), _days(days))
    audit = _audit_on_play_days(spark, base, days)
    requested = plays.select("logymd").distinct() if days is None else days_frame(spark, days)
    return quality.cohort_funnel(requested, plays, audit)


def incomplete_battle_reasons(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Battles failing the roster check, with the reason."""
    return cohort.incomplete_battle_reasons(scan_audit(TableSource(base).audit(spark), _days(days)))


def flagged_teammate_plays(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Complete battles that lost a flagged player's play and kept teammates' plays."""
    src = TableSource(base)
    plays = scan_plays(src.plays(spark), _days(days))
    audit = scan_audit(src.audit(spark), _days(days))
    eligible = cohort.eligible_plays(plays)
    return quality.flagged_teammate_plays(eligible, audit, cohort.clean_plays(plays, audit))

