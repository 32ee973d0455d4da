"""Jobs on changes of lane use, reading the tables under ``base``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.functions.lanes import ranked_lanes
from lanedrift.operators import cohort, reconcile, shares, shifts, versions
from lanedrift.plans.core import DEFAULT_SHEET, clean_plays_from
from lanedrift.sources.sheets import sheet_config
from lanedrift.sources.tables import TableSource, day_range, day_text, days_frame
from lanedrift.spec import DEFAULT_SPEC


def config_change_response(spark: SparkSession, base: str, span: int = 3) -> DataFrame:
    """Whether players followed each newly declared primary lane: its share of plays before and after the change."""
    src = TableSource(base)
    files = src.sheet_files(spark)
    counts = shares.lane_counts(clean_plays_from(src.plays(spark), src.audit(spark), None))
    return shifts.config_responses(versions.sheet_version_diff(files), files, counts, span)


def lane_shift_sources(spark: SparkSession, base: str, week_start: str = "2026-03-23") -> DataFrame:
    """Per hero and lane: the change from the week before to the week from ``week_start``, split by its source."""
    first = date.fromisoformat(week_start)
    days = day_range((first - timedelta(days=7)).isoformat(), (first + timedelta(days=6)).isoformat())
    src = TableSource(base)
    return shifts.shift_sources(clean_plays_from(src.plays(spark), src.audit(spark), days), week_start)


def lane_shift_day(spark: SparkSession, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """The day on which each hero's lane use changed most."""
    src = TableSource(base)
    return shifts.shift_days(shares.lane_counts(clean_plays_from(src.plays(spark), src.audit(spark), days)))


def drift_sensitivity(
    spark: SparkSession, base: str, days: Sequence[str] | None = None, sheet: str = DEFAULT_SHEET,
    min_ranks: Sequence[int] = (1, 16, 31), min_plays: Sequence[int] = (10, 30, 100),
    second_shares: Sequence[float] = (0.20, 0.25, 0.30, 0.35, 0.40),
) -> DataFrame:
    """Differing heroes per day for every combination of the comparison's three limits.

    The logs are read and joined once, for the lowest rank. All combinations are worked
    out from the counts per day, hero and rank, which do not grow with the logs.
    """
    src = TableSource(base)
    plays = src.plays(spark)
    spec = replace(DEFAULT_SPEC, min_rank_level=min(min_ranks), min_support=min(min_plays))
    clean = clean_plays_from(plays, src.audit(spark), days, spec, keep=(*cohort.PLAY_KEEP, "minranklevel"))
    counts = shifts.count_lanes_and_ranks(clean, list(min_ranks), spec)
    keys = ("logymd", "heroid", "min_rank")
    ranked = shares.shares_from_counts(counts, spec, keys).withColumn("_ranked", ranked_lanes(spec))
    limits = lambda values, kind: F.explode(F.array(*[F.lit(v).cast(kind) for v in values]))
    second = F.get("_ranked", F.lit(1))
    observed = ranked.withColumn("min_plays", limits(min_plays, "int")).where("plays >= min_plays").withColumn(
        "second_share", limits(second_shares, "double")
    ).withColumns({
        "actual_primary": F.get("_ranked", F.lit(0))["lane"], "actual_secondary": F.when(second["share"] > F.col("second_share"), second["lane"]),
    })
    compared = reconcile.comparison(observed, sheet_config(src.sheet_files(spark), sheet))
    combination = ["logymd", "min_rank", "min_plays", "second_share"]
    sums = compared.groupBy(*combination).agg(
        F.count_distinct("heroid").alias("compared"), F.count(F.lit(1)).alias("comparison_rows"),
        *[F.count_if(name).alias(name) for name in ("primary_differs", "secondary_differs")], F.count_if("mismatch").alias("mismatches"),
    )
    wanted = plays.select(day_text(plays).alias("logymd")).distinct() if days is None else days_frame(spark, days)
    grid = wanted.withColumn("min_rank", limits(min_ranks, "int")).withColumn("min_plays", limits(min_plays, "int")).withColumn(
        "second_share", limits(second_shares, "double")
    )
    return grid.join(sums, combination, "left").fillna(0)
