"""Jobs that write repaired or merged logs, stored by day, reading the tables under ``base``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.operators import merge, reconcile, shares
from lanedrift.plans.core import DEFAULT_SHEET, clean_plays_from
from lanedrift.session import new_folder
from lanedrift.sinks.day_table import DayTable, by_day
from lanedrift.sinks.files import stored
from lanedrift.sources.sheets import sheet_config
from lanedrift.sources.tables import TableSource, day_text, days_frame
from lanedrift.spec import DEFAULT_SPEC


def _hero_days(plays: DataFrame, audit: DataFrame, config: DataFrame, days: Sequence[str] | None, suffix: str) -> DataFrame:
    """Per day and hero: clean plays, observed lanes and whether they differ from the sheet; the last two only with enough plays."""
    counts = shares.lane_counts(clean_plays_from(plays, audit, days))
    observed = shares.with_observed_lanes(shares.shares_from_counts(counts, replace(DEFAULT_SPEC, min_support=1)))
    rows = reconcile.comparison(observed, config).groupBy("logymd", "heroid").agg(
        F.max("plays").alias("plays"), F.max("actual_primary").alias("primary"), F.max("actual_secondary").alias("secondary"),
        F.max("mismatch").alias("mismatch"),
    )
    enough = F.col("plays") >= DEFAULT_SPEC.min_support
    return rows.select(
        "logymd", "heroid", F.col("plays").alias(f"plays_{suffix}"), *[F.when(enough, F.col(c)).alias(f"{c}_{suffix}") for c in ("primary", "secondary", "mismatch")]
    )


def repaired_log_drift(spark: SparkSession, base: str, days: Sequence[str] | None = None, sheet: str = DEFAULT_SHEET, path: str | None = None) -> DataFrame:
    """Which heroes' results change when late plays are refiled and repeated rows dropped.

    The repaired play log is written to the day table at ``path``, a new one by default,
    and the second comparison reads it from there.
    """
    src = TableSource(base)
    plays, audit = src.plays(spark), src.audit(spark)
    config = sheet_config(src.sheet_files(spark), sheet)
    repaired = merge.repaired_plays(plays.withColumn("logymd", day_text(plays)))
    table = DayTable(path or new_folder(spark, "repaired-plays"), repaired.schema)
    table.replace(by_day(repaired), None)
    wanted = plays.select(day_text(plays).alias("logymd")).distinct() if days is None else days_frame(spark, days)
    before = _hero_days(plays, audit, config, days, "before")
    after = _hero_days(table.read(spark), audit, config, days, "after").join(wanted, "logymd", "left_semi")
    enough = F.greatest("plays_before", "plays_after") >= DEFAULT_SPEC.min_support
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in ("primary", "secondary", "mismatch")]
    return before.join(after, ["logymd", "heroid"], "full").where(enough).select(
        "logymd", "heroid", *[F.coalesce(f"plays_{x}", F.lit(0)).cast("bigint").alias(f"plays_{x}") for x in ("before", "after")],
        *[f"{c}_{x}" for c in ("primary", "secondary", "mismatch") for x in ("before", "after")],
        (~(same[0] & same[1] & same[2])).alias("changed"),
    )


def battle_log_merge(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Both logs as one record per battle participant, stored by day.

    Under ``path``, a new folder by default, ``records`` holds the merged table and
    ``set-aside`` the rows without a full key or in contradiction, with their log and reason.
    """
    src, path = TableSource(base), path or new_folder(spark, "merged-logs")
    tagged = merge.tagged_rows(src.plays(spark), src.audit(spark))
    # Read several times below, and comes out of a full exchange of the logs.
    merged = stored(merge.merged_participants(tagged), "participants")
    records, rest = merge.participant_records(merged), merge.set_aside(tagged, merged)
    DayTable(f"{path}/set-aside", rest.schema).replace(by_day(rest), None)
    table = DayTable(f"{path}/records", records.schema)
    table.replace(by_day(records), None)
    return table.read(spark)
