"""Approximate, sampled and learned jobs, reading the tables under ``base``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.operators import estimates, graphs, models, reconcile, shares
from lanedrift.plans.core import DEFAULT_DAYS, DEFAULT_SHEET, clean_plays_from, observed_from
from lanedrift.session import checkpoint_dir
from lanedrift.sources.sheets import sheet_config
from lanedrift.sources.tables import TableSource, scan_audit, scan_plays


def _clean(spark: SparkSession, base: str, days: Sequence[str] | None) -> DataFrame:
    src = TableSource(base)
    return clean_plays_from(src.plays(spark), src.audit(spark), days)


def approx_distinct_players(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Estimated distinct players per day and hero in the clean cohort."""
    return estimates.approx_distinct_players(_clean(spark, base, days))


def approx_zone_active_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct active accounts per day and zone in the play log."""
    return estimates.approx_zone_active_accounts(scan_plays(TableSource(base).plays(spark), None))


def approx_top_heroes(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The most played heroes per day in the raw play log, from a bounded sketch."""
    return estimates.approx_top_heroes(scan_plays(TableSource(base).plays(spark), None), k)


def sampled_lane_shares(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                        fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Lane shares per day and hero from the clean plays of a seeded sample of battles."""
    src = TableSource(base)
    chosen = None if days is None else list(days)
    return estimates.sampled_lane_shares(scan_plays(src.plays(spark), chosen), scan_audit(src.audit(spark), chosen), fraction, seed)


def hero_lane_clusters(spark: SparkSession, base: str, days: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """Heroes clustered by their lane shares pooled over the clean cohort of the requested days."""
    counts = shares.lane_counts(_clean(spark, base, days), keys=("heroid",))
    pooled = shares.shares_from_counts(counts, keys=("heroid",))
    # One row per hero, checkpointed once: the fit and the scoring read it instead of recomputing the cohort.
    checkpoint_dir(spark)
    return models.hero_lane_clusters(pooled.checkpoint(eager=True), k=k)


def declared_lane_predictor(spark: SparkSession, base: str, days: Sequence[str] | None = DEFAULT_DAYS,
                            sheet: str = DEFAULT_SHEET) -> DataFrame:
    """A model of the declared primary lane from observed shares, applied to every compared hero."""
    src = TableSource(base)
    # One row per day and hero, checkpointed once: the labels, the fit and the scoring all read it.
    checkpoint_dir(spark)
    observed = observed_from(src.plays(spark), src.audit(spark), days).checkpoint(eager=True)
    labelled = reconcile.declared_lanes(sheet_config(src.sheet_files(spark), sheet)).join(
        observed.select("logymd", "heroid"), "heroid"
    )
    return models.declared_lane_predictor(observed, labelled)


def account_hero_communities(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Communities of clean-cohort accounts that play together."""
    return graphs.account_communities(_clean(spark, base, days))


