"""The scheduled lane audit: compute once, then publish every output of the run.

Run it for a list of days against one sheet::

    python -m lanedrift.plans.job --tables /lake/hero --days 2026-03-24 2026-03-25 \\
        --sheet file:/data/hero_config/hero_2026-03-24.tsv --out /lake/hero/runs/20260326

The comparison is written once as a Parquet table under the run folder; every
other output reads that table, so each output neither recomputes the cohort nor
depends on cached blocks that a lost executor would take with it.
"""

from __future__ import annotations

import argparse
import json
import time
from datetime import datetime, timezone
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanedrift.operators import cohort, history, reconcile, report, shares
from lanedrift.plans.core import DEFAULT_SHEET
from lanedrift.session import build_session
from lanedrift.sinks.day_table import DayTable
from lanedrift.sinks.files import write_day_csvs, write_table
from lanedrift.sources.sheets import read_sheet_folder, sheet_config
from lanedrift.sources.tables import PUBLISHED_COLUMNS, TableSource, day_range, days_frame, scan_audit, scan_plays, select_days, typed
from lanedrift.spec import DEFAULT_SPEC, AuditSpec


@dataclass(frozen=True)
class RunOutputs:
    """Where one run put its outputs."""

    comparison: str
    exports: dict[str, str]
    digest: str
    summary: str
    published: str


def published_table(path: str) -> DayTable:
    """The stored table of published differences."""
    return DayTable(path, T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in PUBLISHED_COLUMNS)))


def publish_days(spark: SparkSession, published: DataFrame, fresh: DataFrame, days: Sequence[str], path: str) -> str:
    """Replaces the requested days of the stored table at ``path``; a day without differences keeps no rows.

    The first run starts the table from the rows published earlier. Both steps happen
    as a whole or not at all, so that a run stopped anywhere can be repeated.
    """
    table = published_table(path)
    if not table.changes(spark):
        table.add(typed(published, PUBLISHED_COLUMNS).repartition("logymd"))
    table.replace(fresh.withColumn("published_at", F.current_timestamp()).repartition("logymd"), days)
    return path


def run_audit(
    spark: SparkSession,
    plays: DataFrame,
    audit: DataFrame,
    files: DataFrame,
    published: DataFrame,
    days: Sequence[str],
    sheet: str,
    out: str,
    spec: AuditSpec = DEFAULT_SPEC,
    table: str | None = None,
) -> RunOutputs:
    """Compares the requested days with the sheet and writes every output under ``out``.

    Outputs: the comparison table, one CSV export per day, the digest messages,
    the run summary, and the requested days of the stored table at ``table``
    (``<out>/published`` by default). A run that stopped can be repeated into the
    same folders.
    """
    days = list(dict.fromkeys(days))
    base = out.rstrip("/")
    clean = cohort.clean_plays(scan_plays(plays, days), scan_audit(audit, days), spec)
    observed = shares.with_observed_lanes(shares.lane_shares(clean, spec), spec)
    compared = reconcile.comparison(observed, sheet_config(files, sheet, spec), spec)

    comparison_path = write_table(compared, f"{base}/comparison")
    stored = spark.read.parquet(comparison_path)

    fresh = reconcile.mismatches(stored).select("logymd", *reconcile.EXPORT_COLUMNS)
    exports = write_day_csvs(fresh, days, f"{base}/export")

    digest_path = write_table(report.digest(stored, spec), f"{base}/digest")
    summary_path = write_table(report.run_summary(days_frame(spark, days), stored), f"{base}/summary")

    published_path = publish_days(spark, published, fresh, days, (table or f"{base}/published").rstrip("/"))
    return RunOutputs(comparison_path, exports, digest_path, summary_path, published_path)


RUN_LOG_SCHEMA = "run_id bigint, logymd string, started_at timestamp, finished_at timestamp, status string, rows_written bigint"


def _recorded_runs(spark: SparkSession, runs_folder: str) -> DataFrame:
    try:
        return spark.read.schema(RUN_LOG_SCHEMA).parquet(runs_folder)
    except AnalysisException:
        return spark.createDataFrame([], RUN_LOG_SCHEMA)


def run_pending(
    spark: SparkSession,
    tables: TableSource,
    runs_folder: str,
    out_root: str,
    first_day: str,
    last_day: str,
    sheet: str = DEFAULT_SHEET,
    spec: AuditSpec = DEFAULT_SPEC,
    files: DataFrame | None = None,
) -> RunOutputs | None:
    """Restart after a stop: recompute exactly the window days without a successful finished run.

    Earlier runs are the ``run_log`` table plus the rows this job appended to
    ``runs_folder``. The pending days are computed in one run; one row per day
    with its outcome and rows written is then appended to ``runs_folder``, so a
    later restart skips the days that finished. Returns ``None`` when nothing is pending.
    """
    runs = tables.run_log(spark).select(*[c.split()[0] for c in RUN_LOG_SCHEMA.split(", ")]).unionByName(
        _recorded_runs(spark, runs_folder)
    )
    window = day_range(first_day, last_day)
    pending = history.pending_days(days_frame(spark, window), runs, select_days(tables.plays(spark), window))
    days = [row.logymd for row in pending.select("logymd").orderBy("logymd").collect()]
    if not days:
        return None
    run_id = time.time_ns() // 1000
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    try:
        outputs = run_audit(spark, tables.plays(spark), tables.audit(spark), tables.sheet_files(spark) if files is None else files, tables.published(spark),
                            days, sheet, f"{out_root.rstrip('/')}/run_id={run_id}", spec, table=f"{out_root.rstrip('/')}/published")
    except Exception:
        outcome = spark.createDataFrame([(run_id, d, started, None, "failed", None) for d in days], RUN_LOG_SCHEMA)
        outcome.write.mode("append").parquet(runs_folder)
        raise
    summary = spark.read.parquet(outputs.summary).select("logymd", F.col("mismatches").alias("rows_written"))
    outcome = summary.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "logymd", F.lit(started).cast("timestamp").alias("started_at"),
        F.current_timestamp().alias("finished_at"), F.lit("ok").alias("status"), F.col("rows_written").cast("bigint"),
    )
    outcome.write.mode("append").parquet(runs_folder)
    return outputs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Compare observed hero lanes with a configuration sheet and publish the differences.")
    parser.add_argument("--tables", required=True, help="folder holding battle_plays, battle_audit, sheet_files and published_diffs")
    parser.add_argument("--days", nargs="+", help="days to compute, yyyy-MM-dd")
    parser.add_argument("--pending", nargs=2, metavar=("FIRST", "LAST"),
                        help="instead of --days, recompute the days of this window without a successful run")
    parser.add_argument("--runs", help="folder where --pending records each run's outcome")
    parser.add_argument("--sheet", default=DEFAULT_SHEET, help="path of the sheet in sheet_files or the sheet folder")
    parser.add_argument("--sheet-folder", help="read the sheets from this folder instead of the sheet_files table")
    parser.add_argument("--out", required=True, help="folder for the outputs; a repeated run replaces them")
    parser.add_argument("--published-table", help="stored table whose days are replaced; under --out by default")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if bool(args.days) == bool(args.pending) or (args.pending and not args.runs):
        parser.error("give either --days, or --pending with --runs")
    spark = build_session(args.master)
    src = TableSource(args.tables)
    files = read_sheet_folder(spark, args.sheet_folder) if args.sheet_folder else src.sheet_files(spark)
    if args.pending:
        outputs = run_pending(spark, src, args.runs, args.out, args.pending[0], args.pending[1], args.sheet, files=files)
    else:
        outputs = run_audit(spark, src.plays(spark), src.audit(spark), files, src.published(spark),
                            args.days, args.sheet, args.out, table=args.published_table)
    print(json.dumps(None if outputs is None else outputs.__dict__))


if __name__ == "__main__":
    main()
