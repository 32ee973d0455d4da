"""Declared versus observed lanes: decode sheet lane lists, join, compare and explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanedrift.functions.lanes import declared_lane_labels, reason_text
from lanedrift.spec import DEFAULT_SPEC, AuditSpec

AUDIT_COLUMNS = (
    "logymd",
    "heroid",
    "hero_name",
    "config_roadsort",
    "config_primary_route",
    "config_secondary_route",
    "actual_primary",
    "actual_secondary",
    "gold_lane_pct",
    "mid_lane_pct",
    "roam_lane_pct",
    "jungle_lane_pct",
    "exp_lane_pct",
    "mismatch",
    "reason",
)

# Columns of the mismatch export, in file order.
EXPORT_COLUMNS = (
    "heroid",
    "hero_name",
    "config_roadsort",
    "config_primary_route",
    "config_secondary_route",
    "actual_primary",
    "actual_secondary",
    "gold_lane_pct",
    "mid_lane_pct",
    "roam_lane_pct",
    "jungle_lane_pct",
    "exp_lane_pct",
    "reason",
)


def declared_lanes(config: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``config_primary_route`` and ``config_secondary_route`` decoded from ``config_roadsort``."""
    lanes = declared_lane_labels(F.col("config_roadsort"), spec)
    return config.withColumn("_lanes", lanes).withColumns(
        {
            "config_primary_route": F.get(F.col("_lanes"), 0),
            "config_secondary_route": F.get(F.col("_lanes"), 1),
        }
    ).drop("_lanes")


def attach_declared(observed: DataFrame, config: DataFrame, spec: AuditSpec = DEFAULT_SPEC, keys: tuple[str, ...] = ("heroid",)) -> DataFrame:
    """Left-joins each observed row with every config row of its hero.

    A hero without a config row keeps one row with null config columns; a
    repeated config id gives one row per config row. No join strategy is forced:
    both sides are small (heroes per day, heroes per sheet), and AQE broadcasts
    whichever side its measured size allows, else keeps a sort-merge join.
    """
    declared = declared_lanes(config, spec)
    return observed.join(declared, list(keys), "left")


def compare_lanes(joined: DataFrame) -> DataFrame:
    """Adds ``primary_differs``, ``secondary_differs``, ``mismatch`` and ``reason``.

    Positions are compared null-safely: a null declared primary differs from any
    lane, and two missing secondaries are equal.
    """
    primary_differs = ~F.col("actual_primary").eqNullSafe(F.col("config_primary_route"))
    secondary_differs = ~F.col("actual_secondary").eqNullSafe(F.col("config_secondary_route"))
    out = joined.withColumns({"primary_differs": primary_differs, "secondary_differs": secondary_differs})
    return out.withColumns(
        {
            "mismatch": F.col("primary_differs") | F.col("secondary_differs"),
            "reason": reason_text(
                F.col("actual_primary"),
                F.col("actual_secondary"),
                F.col("config_primary_route"),
                F.col("config_secondary_route"),
                F.col("primary_differs"),
                F.col("secondary_differs"),
            ),
        }
    )


def comparison(observed: DataFrame, config: DataFrame, spec: AuditSpec = DEFAULT_SPEC, keys: tuple[str, ...] = ("heroid",)) -> DataFrame:
    """Observed lanes joined with declared lanes and compared; one row per pair."""
    return compare_lanes(attach_declared(observed, config, spec, keys))


def mismatches(compared: DataFrame) -> DataFrame:
    """Only the rows whose declared and observed lanes differ."""
    return compared.where(F.col("mismatch"))
