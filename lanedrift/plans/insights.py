"""Lane-use insight jobs over the trusted cohort, reading the tables under ``base``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.operators import cohort, insights, pairs, reconcile, shares
from lanedrift.plans.core import DEFAULT_DAYS, DEFAULT_SHEET, clean_plays_from, comparison, observed_from, shares_from
from lanedrift.sources.sheets import sheet_config
from lanedrift.sources.tables import TableSource, day_range, scan_audit, scan_plays
from lanedrift.spec import DEFAULT_SPEC, AuditSpec

WIDE_KEEP = cohort.PLAY_KEEP + ("minranklevel", "realpvptype")


def _clean(spark: SparkSession, base: str, days: Sequence[str] | None, keep=cohort.PLAY_KEEP) -> DataFrame:
    src = TableSource(base)
    return clean_plays_from(src.plays(spark), src.audit(spark), days, keep=keep)


def _counts(spark: SparkSession, base: str, days: Sequence[str] | None) -> DataFrame:
    return shares.lane_counts(_clean(spark, base, days))


def hero_lane_trend(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Daily lane shares per hero with the change since the hero's previous day with shares."""
    src = TableSource(base)
    return insights.lane_trend(observed_from(src.plays(spark), src.audit(spark), days))


def persistent_mismatches(spark: SparkSession, base: str, days: Sequence[str] | None = None,
                          sheet: str = DEFAULT_SHEET, k: int = 3) -> DataFrame:
    """Heroes differing from the sheet on at least ``k`` days, with their longest streak."""
    src = TableSource(base)
    compared = reconcile.comparison(observed_from(src.plays(spark), src.audit(spark), days), sheet_config(src.sheet_files(spark), sheet))
    return insights.persistent_mismatches(compared, k)


def hero_pick_rate(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """How often each hero is picked in complete all-human battles, per day."""
    return insights.hero_pick_rate(_clean(spark, base, days))


def threshold_margin(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                     margin: float = 0.02) -> DataFrame:
    """Heroes whose secondary lane could flip: second share near the threshold or tied with the first."""
    src = TableSource(base)
    return insights.threshold_margin(shares_from(src.plays(spark), src.audit(spark), days), margin)


def hero_lane_entropy(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Spread of each hero's play over the lanes: entropy and lanes really used."""
    return insights.lane_entropy(_counts(spark, base, days))


def rank_band_lane_shares(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Lane shares per hero and rank band."""
    clean = _clean(spark, base, days, keep=WIDE_KEEP).withColumn("rank_band", insights.rank_band(F.col("minranklevel")))
    return insights.split_shares(clean, ("logymd", "heroid", "rank_band"))


def mode_lane_shares(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Lane shares per hero and human match mode."""
    return insights.split_shares(_clean(spark, base, days, keep=WIDE_KEEP), ("logymd", "heroid", "realpvptype"))


def zone_lane_shares(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Lane shares per day and zone."""
    return insights.zone_lane_shares(_clean(spark, base, days))


def account_main_lane(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Each account's main lane and spread over the clean cohort of the requested days."""
    return insights.account_main_lane(_clean(spark, base, days))


def top_heroes_per_lane(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS, k: int = 5) -> DataFrame:
    """The ``k`` most played heroes of each lane per day."""
    return insights.top_heroes_per_lane(_counts(spark, base, days), k)


def cohort_effect(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """How much the cohort rules move each hero's lane shares."""
    src = TableSource(base)
    plays = scan_plays(src.plays(spark), None if days is None else list(days))
    audit = scan_audit(src.audit(spark), None if days is None else list(days))
    eligible = cohort.eligible_plays(plays)
    return insights.cohort_effect(eligible, cohort.clean_plays(plays, audit))


def weekly_observed(spark: SparkSession, base: str, week_start: str, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Observed lanes per hero over the pooled clean plays of the seven days from ``week_start``."""
    days = day_range(week_start, (date.fromisoformat(week_start) + timedelta(days=6)).isoformat())
    counts = shares.lane_counts(_clean(spark, base, days), keys=("heroid",))
    pooled = shares.shares_from_counts(counts, spec, keys=("heroid",)).withColumn("logymd", F.lit(week_start))
    return shares.with_observed_lanes(pooled)


def weekly_drift_from(observed: DataFrame, config: DataFrame) -> DataFrame:
    """A week's observed lanes compared with the declared lanes of ``config``."""
    compared = reconcile.comparison(observed, config)
    return compared.select(
        F.col("logymd").alias("week_start"), "heroid", "plays", *shares.share_columns(), "actual_primary",
        "actual_secondary", "config_primary_route", "config_secondary_route", "mismatch", "reason",
    )


def weekly_lane_drift(spark: SparkSession, base: str, week_start: str = "2026-03-23", sheet: str = DEFAULT_SHEET) -> DataFrame:
    """A week's pooled clean plays per hero compared with the declared lanes."""
    return weekly_drift_from(weekly_observed(spark, base, week_start), sheet_config(TableSource(base).sheet_files(spark), sheet))


def rank_band_lane_drift(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                         sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Declared lanes against the lanes observed inside each rank band."""
    band = rank_band_lane_shares(spark, base, days)
    observed = shares.with_observed_lanes(band)
    compared = reconcile.comparison(observed, sheet_config(TableSource(base).sheet_files(spark), sheet))
    return compared.select(
        "logymd", "heroid", "rank_band", "actual_primary", "actual_secondary", "config_primary_route",
        "config_secondary_route", "mismatch", "reason",
    )


def lane_share_intervals(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Wilson confidence bounds of each hero's lane shares."""
    return insights.lane_share_intervals(_counts(spark, base, days))


def account_hero_pool(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Per account over eligible plays: heroes played and how concentrated play is."""
    src = TableSource(base)
    eligible = cohort.eligible_plays(scan_plays(src.plays(spark), None if days is None else list(days)))
    return insights.account_hero_pool(eligible)


def lane_code_mix(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Raw lane codes making up each lane per day."""
    return insights.lane_code_mix(_clean(spark, base, days))


def share_rounding_residue(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS) -> DataFrame:
    """Share rows whose rounded shares do not add up to one."""
    return insights.share_rounding_residue(shares.shares_from_counts(_counts(spark, base, days)))


def hero_support_drops(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Heroes compared on one day that fell below minimum support the next day."""
    src = TableSource(base)
    plays = src.plays(spark)
    if days is None:
        requested = scan_plays(plays, None).select("logymd").distinct()
    else:
        requested = spark.createDataFrame([(d,) for d in dict.fromkeys(days)], "logymd string")
    return insights.hero_support_drops(_counts(spark, base, days), requested)


def hero_play_concentration(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """How concentrated each day's clean cohort is on its most played heroes."""
    return insights.hero_play_concentration(_counts(spark, base, days))


def battle_lane_composition(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Lane make-up of each battle in the clean cohort."""
    return insights.battle_lane_composition(_clean(spark, base, days))


def unconfigured_heroes(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                        sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Heroes with shares but no row in the sheet."""
    src = TableSource(base)
    observed = observed_from(src.plays(spark), src.audit(spark), days)
    config = sheet_config(src.sheet_files(spark), sheet).select("heroid")
    return observed.join(config, "heroid", "left_anti").select("logymd", "heroid", "plays", "actual_primary", "actual_secondary")


def unplayed_configured_heroes(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                               sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Configured heroes that never reach the comparison on the requested days, with raw and clean plays."""
    src = TableSource(base)
    scanned = scan_plays(src.plays(spark), None if days is None else list(days))
    clean = cohort.clean_plays(scanned, scan_audit(src.audit(spark), None if days is None else list(days)))
    counts = shares.lane_counts(clean)
    compared_heroes = shares.shares_from_counts(counts).select("heroid")
    configured = sheet_config(src.sheet_files(spark), sheet).select("heroid").distinct()
    raw = scanned.groupBy("heroid").agg(F.count(F.lit(1)).alias("plays"))
    cleaned = counts.groupBy("heroid").agg(F.sum("total").cast("bigint").alias("clean"))
    zero = F.lit(0).cast("bigint")
    return (
        configured.join(compared_heroes, "heroid", "left_anti")
        .join(raw, "heroid", "left")
        .join(cleaned, "heroid", "left")
        .select("heroid", F.coalesce("plays", zero).alias("plays"), F.coalesce("clean", zero).alias("clean"))
    )


def mismatch_kinds(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                   sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Per day, differing heroes by kind: primary only, secondary only, both, unconfigured, swapped."""
    compared = comparison(spark, base, days, sheet)
    p, s = F.col("primary_differs"), F.col("secondary_differs")
    swapped = (
        F.col("config_secondary_route").isNotNull() & F.col("actual_secondary").isNotNull()
        & (F.col("actual_primary") == F.col("config_secondary_route"))
        & (F.col("actual_secondary") == F.col("config_primary_route"))
    )
    return compared.groupBy("logymd").agg(
        F.count_if(p & ~s).alias("primary_only"),
        F.count_if(~p & s).alias("secondary_only"),
        F.count_if(p & s).alias("both"),
        F.count_if(F.col("record_no").isNull()).alias("unconfigured"),
        F.count_if(F.coalesce(swapped, F.lit(False))).alias("swapped"),
    )


def declared_vs_observed_matrix(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                                sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Declared primary lane against observed primary lane, counted per day."""
    return comparison(spark, base, days, sheet).groupBy("logymd", "config_primary_route", "actual_primary").agg(
        F.count(F.lit(1)).alias("heroes")
    )



def hero_pair_cooccurrence(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """How often two heroes appear together in complete battles, with lift."""
    return pairs.hero_pair_cooccurrence(_clean(spark, base, days))
