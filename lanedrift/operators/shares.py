"""Per-hero lane counts, rounded shares, lane ranking and observed lanes.

Counting is one ``groupBy(logymd, heroid)`` with five conditional counts, so
Spark aggregates partially on the map side: a hero holding a large part of all
plays costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.functions.lanes import (
    lane_count_columns,
    lane_name,
    lane_share_columns,
    observed_lane_columns,
    ranked_lanes,
)
from lanedrift.spec import DEFAULT_SPEC, AuditSpec

SHARE_COLUMNS = tuple(f"{lane}_lane_pct" for lane in DEFAULT_SPEC.lane_order)


def share_columns(spec: AuditSpec = DEFAULT_SPEC) -> list[str]:
    return [f"{lane}_lane_pct" for lane in spec.lane_order]


def lane_bucket(plays: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Each play with the English name of its lane (null for unknown codes)."""
    return plays.select(
        "logymd", "battleid", "accountid", "heroid", "roadsort", lane_name(F.col("roadsort"), spec).alias("lane")
    )


def lane_counts(clean: DataFrame, spec: AuditSpec = DEFAULT_SPEC, keys: tuple[str, ...] = ("logymd", "heroid")) -> DataFrame:
    """Clean plays per key in each lane and in total (repeats counted each time)."""
    return clean.groupBy(*keys).agg(
        *lane_count_columns(F.col("roadsort"), spec), F.count(F.lit(1)).alias("total")
    )


def shares_from_counts(counts: DataFrame, spec: AuditSpec = DEFAULT_SPEC, keys: tuple[str, ...] = ("logymd", "heroid")) -> DataFrame:
    """Rounded lane shares for groups with enough support and a non-null hero."""
    supported = counts.where(F.col("total") >= spec.min_support)
    if "heroid" in keys:
        supported = supported.where(F.col("heroid").isNotNull())
    return supported.select(*keys, *lane_share_columns(spec=spec), F.col("total").alias("plays"))


def lane_shares(clean: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day and hero with at least ``min_support`` clean plays, the five rounded shares."""
    return shares_from_counts(lane_counts(clean, spec), spec)


def capped_shares(shares: DataFrame, cap: int) -> DataFrame:
    """Share rows with the ``cap`` smallest hero ids of each day.

    ``row_number() <= cap`` lets Spark apply a per-task group limit before the
    exchange, so at most ``cap`` rows per day and task are shuffled.
    """
    w = Window.partitionBy("logymd").orderBy("heroid")
    return shares.withColumn("_place", F.row_number().over(w)).where(F.col("_place") <= cap).drop("_place")


def lane_ranking(shares: DataFrame, spec: AuditSpec = DEFAULT_SPEC, keys: tuple[str, ...] = ("logymd", "heroid")) -> DataFrame:
    """Five rows per share row: ``lane_rank`` 1..5 by rounded share, ties in lane order."""
    ranked = shares.select(*keys, F.posexplode(ranked_lanes(spec)).alias("pos", "item"))
    return ranked.select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("lane_rank"),
        F.col("item.lane").alias("lane"),
        F.col("item.share").alias("share"),
    )


def with_observed_lanes(shares: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``actual_primary``, ``actual_secondary`` and ``second_share`` to share rows."""
    ranked = ranked_lanes(spec)
    return shares.withColumn("_ranked", ranked).withColumns(observed_lane_columns(F.col("_ranked"), spec)).drop("_ranked")


def observed_lanes(shares: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Observed primary lane and optional secondary lane of each share row."""
    return with_observed_lanes(shares, spec).select(
        "logymd", "heroid", "actual_primary", "actual_secondary", "second_share"
    )
