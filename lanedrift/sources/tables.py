"""Table readers with declared column types and day selection.

Tables are Parquet datasets. ``TableSource`` maps a table name to its location
under a base folder, so the same code reads a local copy or a partitioned lake
table (``logymd=...`` folders get partition pruning from the day filter).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the play log used by the audit, with their types.
PLAY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("logymd", "string"),
    ("battleid", "bigint"),
    ("accountid", "bigint"),
    ("zoneid", "bigint"),
    ("heroid", "bigint"),
    ("roadsort", "bigint"),
    ("battletype", "bigint"),
    ("minranklevel", "bigint"),
    ("realpvptype", "bigint"),
)

# Columns of the battle-server log, with their types.
AUDIT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("logymd", "string"),
    ("battleid", "bigint"),
    ("accountid", "bigint"),
    ("zoneid", "bigint"),
    ("heroid", "bigint"),
    ("pvptype", "bigint"),
    ("isinvalidbattle", "bigint"),
    ("fake_ai", "bigint"),
)

# Columns of the published differences table.
PUBLISHED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("logymd", "string"),
    ("heroid", "bigint"),
    ("hero_name", "string"),
    ("config_roadsort", "string"),
    ("config_primary_route", "string"),
    ("config_secondary_route", "string"),
    ("actual_primary", "string"),
    ("actual_secondary", "string"),
    ("gold_lane_pct", "double"),
    ("mid_lane_pct", "double"),
    ("roam_lane_pct", "double"),
    ("jungle_lane_pct", "double"),
    ("exp_lane_pct", "double"),
    ("reason", "string"),
    ("published_at", "timestamp"),
)


@dataclass(frozen=True)
class TableSource:
    """Locates the audit's tables under ``base``; ``layout`` formats each path."""

    base: str
    layout: str = "{base}/{name}.parquet"

    def path(self, name: str) -> str:
        return self.layout.format(base=self.base.rstrip("/"), name=name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def plays(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "battle_plays")

    def audit(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "battle_audit")

    def sheet_files(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "sheet_files")

    def published(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "published_diffs")

    def run_log(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "run_log")


def day_text(df: DataFrame, column: str = "logymd") -> Column:
    """The day column as ``yyyy-MM-dd`` text, whether stored as string or date."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return F.col(column)
    return F.date_format(F.col(column), "yyyy-MM-dd")


def typed(df: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` with their declared types (the day always as text)."""
    out = []
    for name, kind in columns:
        if name == "logymd":
            out.append(day_text(df, name).alias(name))
        elif df.schema[name].dataType.simpleString() == kind:
            out.append(F.col(name))
        else:
            out.append(F.col(name).cast(kind).alias(name))
    return df.select(*out)


def select_days(df: DataFrame, days: Sequence[str] | None, column: str = "logymd") -> DataFrame:
    """Rows whose day is one of ``days`` (exact text match); ``None`` keeps every day.

    The filter sits directly on the scan so it becomes a pushed (or partition) filter.
    """
    if days is None:
        return df
    return df.where(day_text(df, column).isin(list(days)))


def scan_plays(plays: DataFrame, days: Sequence[str] | None) -> DataFrame:
    """The requested days of the play log, with only the columns the audit uses."""
    return typed(select_days(plays, days), PLAY_COLUMNS)


def scan_audit(audit: DataFrame, days: Sequence[str] | None) -> DataFrame:
    """The requested days of the battle-server log, all eight columns."""
    return typed(select_days(audit, days), AUDIT_COLUMNS)


def days_frame(spark: SparkSession, days: Sequence[str]) -> DataFrame:
    """A one-column frame of requested days, for reports that need a row per day."""
    return spark.createDataFrame([(d,) for d in dict.fromkeys(days)], "logymd string")


def day_range(first: str, last: str) -> list[str]:
    """Calendar days from ``first`` to ``last`` inclusive, as ``yyyy-MM-dd``."""
    from datetime import date, timedelta

    start, end = date.fromisoformat(first), date.fromisoformat(last)
    return [(start + timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
