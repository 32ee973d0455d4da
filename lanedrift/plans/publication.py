"""Whole runs over the tables under ``base``: they write every output of a run, and return the table it leaves behind."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanedrift.operators import history, versions
from lanedrift.plans.core import DEFAULT_DAYS, DEFAULT_SHEET, audit_rows, comparison_from, export_rows
from lanedrift.plans.history import WINDOW_FIRST_DAY, WINDOW_LAST_DAY
from lanedrift.plans.job import RunOutputs, published_table, run_audit, run_pending
from lanedrift.session import new_folder
from lanedrift.sinks.day_table import DayTable
from lanedrift.sinks.files import write_table
from lanedrift.sources.tables import PUBLISHED_COLUMNS, TableSource, day_range, days_frame, select_days, typed
from lanedrift.spec import DEFAULT_SPEC, AuditSpec

# Time of day, at the servers, at which the weekly run starts.
START_TIME = "10:30:00"
# Two weekly runs and a restart between them.
RUN_DATES = ("2026-03-23", "2026-03-25", "2026-03-30")


def _run(spark: SparkSession, base: str, days: Sequence[str], sheet: str, out: str | None) -> RunOutputs:
    src = TableSource(base)
    return run_audit(spark, src.plays(spark), src.audit(spark), src.sheet_files(spark), src.published(spark), days, sheet, out or new_folder(spark, "run"))


def lane_drift_audit(spark: SparkSession, base: str, days: Sequence[str] = DEFAULT_DAYS, sheet: str = DEFAULT_SHEET, out: str | None = None) -> DataFrame:
    """Compares the days with the sheet, writes exports, digest, summary and published days, and returns the comparison."""
    return audit_rows(spark.read.parquet(_run(spark, base, days, sheet, out).comparison))


def lane_drift_export(spark: SparkSession, base: str, days: Sequence[str] = DEFAULT_DAYS, sheet: str = DEFAULT_SHEET, out: str | None = None) -> DataFrame:
    """The same run; returns the differing heroes, as in the day's CSV files."""
    return export_rows(spark.read.parquet(_run(spark, base, days, sheet, out).comparison))


def lane_drift_backfill(spark: SparkSession, base: str, days: Sequence[str] | None = None, sheet: str = DEFAULT_SHEET, out: str | None = None) -> DataFrame:
    """The same run over the whole window of the logs, or ``days``; returns the published table after it."""
    days = day_range(WINDOW_FIRST_DAY, WINDOW_LAST_DAY) if days is None else days
    return published_table(_run(spark, base, days, sheet, out).published).read(spark)


def rerun_pending_days(spark: SparkSession, base: str, first_day: str = WINDOW_FIRST_DAY, last_day: str = WINDOW_LAST_DAY, out: str | None = None) -> DataFrame:
    """The window's days without a successful run; they are computed and published now, and their outcome is recorded."""
    src, out = TableSource(base), out or new_folder(spark, "restart")
    window = day_range(first_day, last_day)
    pending = history.pending_days(days_frame(spark, window), src.run_log(spark), select_days(src.plays(spark), window))
    found = spark.read.parquet(write_table(pending, f"{out}/pending"))
    run_pending(spark, src, f"{out}/runs", out, first_day, last_day)
    return found


def weekly_table(path: str) -> DayTable:
    """The lasting table of weekly results; ``run_date`` tells which run wrote a row."""
    columns = [f"{name} {kind}" for name, kind in PUBLISHED_COLUMNS if name != "published_at"]
    return DayTable(path, T.StructType.fromDDL(", ".join([*columns, "run_date string"])))


def publish_week(spark: SparkSession, tables: TableSource, table: DayTable, run_date: str, spec: AuditSpec = DEFAULT_SPEC) -> None:
    """Compares the seven days before ``run_date`` with the newest valid sheet saved before the run, and replaces them in ``table``.

    Without such a sheet the run fails and changes nothing.
    """
    start = F.lit(f"{run_date} {START_TIME}{spec.day_utc_offset_hours:+03d}:00").cast("timestamp")
    files = tables.sheet_files(spark)
    sheet = versions.newest_sheet(files.where(F.col("modificationTime") <= start), spec)
    if sheet is None:
        raise ValueError(f"no usable configuration sheet was saved before the run of {run_date}")
    last = date.fromisoformat(run_date) - timedelta(days=1)
    days = day_range((last - timedelta(days=6)).isoformat(), last.isoformat())
    fresh = export_rows(comparison_from(tables.plays(spark), tables.audit(spark), files, days, sheet, spec))
    # A row for each differing hero.
    table.replace(fresh.withColumn("run_date", F.lit(run_date)).repartition("logymd"), days)


def weekly_publication(spark: SparkSession, base: str, runs: Sequence[str] = RUN_DATES, path: str | None = None) -> DataFrame:
    """The lasting table after the weekly runs of the given dates; it starts as the rows published earlier.

    With the same ``path``, later calls go on with the same table.
    """
    src, table = TableSource(base), weekly_table(path or new_folder(spark, "weekly"))
    if not table.changes(spark):
        earlier = typed(src.published(spark), PUBLISHED_COLUMNS).drop("published_at")
        table.add(earlier.withColumn("run_date", F.lit(None).cast("string")).repartition("logymd"))
    for run_date in runs:
        publish_week(spark, src, table, run_date)
    return table.read(spark)
