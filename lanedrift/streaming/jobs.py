"""Streaming versions of the lane audit: shares, flagged accounts, late rows and mismatch alerts.

Each job reads the logs as file streams from a folder, keeps per-day results
current (see ``lanedrift.streaming.daily``) and, when called, processes what has
arrived and returns the current result table. The work folder holds the stream
checkpoint, the landed partials and the result; pass the same folder to resume.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanedrift.operators import cohort, quality, reconcile, report, shares
from lanedrift.plans.core import DEFAULT_SHEET
from lanedrift.session import checkpoint_dir
from lanedrift.sources.sheets import sheet_config
from lanedrift.sources.tables import TableSource, days_frame
from lanedrift.spec import DEFAULT_SPEC, AuditSpec
from lanedrift.streaming.daily import land, read_landed, read_result, replace_days, run_to_end, stream_table

PLAY_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if n == "logymd" else T.LongType()) for n in
     ("logymd", "battleid", "accountid", "zoneid", "heroid", "roadsort", "battletype", "minranklevel", "realpvptype")]
    + [T.StructField("endtime", T.TimestampType())]
)
AUDIT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if n == "logymd" else T.LongType()) for n in
     ("logymd", "battleid", "accountid", "zoneid", "heroid", "pvptype", "isinvalidbattle", "fake_ai")]
)
PLAY_KEYS = ["logymd", "battleid", "accountid", "zoneid", "heroid", "roadsort"]
AUDIT_KEYS = ["logymd", "battleid", "accountid", "zoneid", "heroid", "pvptype", "isinvalidbattle", "fake_ai"]

SHARES_SCHEMA = T.StructType(
    [T.StructField("logymd", T.StringType()), T.StructField("heroid", T.LongType())]
    + [T.StructField(f"{lane}_lane_pct", T.DoubleType()) for lane in DEFAULT_SPEC.lane_order]
    + [T.StructField("plays", T.LongType())]
)
FLAGGED_SCHEMA = T.StructType([T.StructField("logymd", T.StringType()), T.StructField("accountid", T.LongType()),
                               T.StructField("zoneid", T.LongType()), T.StructField("battles", T.LongType())])
LATE_SCHEMA = T.StructType([T.StructField("logymd", T.StringType()), T.StructField("end_day", T.StringType()),
                            T.StructField("plays", T.LongType()), T.StructField("battles", T.LongType())])
ALERT_SCHEMA = T.StructType([T.StructField("logymd", T.StringType()), T.StructField("count", T.LongType()),
                             T.StructField("text", T.StringType()), T.StructField("payload", T.StringType())])

_LANDED_PLAYS = T.StructType([f for f in PLAY_SCHEMA.fields if f.name in PLAY_KEYS])
_LANDED_AUDIT = AUDIT_SCHEMA


def _work_folder(spark: SparkSession, work: str | None, name: str) -> str:
    return work or f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _both_logs(spark: SparkSession, folder: str, files_per_batch: int | None) -> DataFrame:
    plays = stream_table(spark, folder, "battle_plays", PLAY_SCHEMA, files_per_batch).withColumn("kind", F.lit("play"))
    audit = stream_table(spark, folder, "battle_audit", AUDIT_SCHEMA, files_per_batch).withColumn("kind", F.lit("audit"))
    return plays.unionByName(audit, allowMissingColumns=True)


def _shares_for_days(spark: SparkSession, work: str, days: DataFrame, spec: AuditSpec) -> DataFrame:
    plays = read_landed(spark, f"{work}/partials/plays", _LANDED_PLAYS, days)
    audit = read_landed(spark, f"{work}/partials/audit", _LANDED_AUDIT, days).drop("n")
    counted = cohort.trusted(plays, audit, spec)
    sums = counted.groupBy("logymd", "heroid").agg(
        *[F.sum(F.when(F.col("roadsort").isin(*spec.log_lane_codes[lane]), F.col("n")).otherwise(0)).cast("long").alias(f"{lane}_n")
          for lane in spec.lane_order],
        F.sum("n").cast("long").alias("total"),
    )
    return shares.shares_from_counts(sums, spec)


def _land_logs(batch: DataFrame, work: str, batch_id: int, spec: AuditSpec) -> DataFrame:
    """Lands both logs of a micro-batch and returns the days it touched."""
    # A row for each calendar day of the batch.
    sizes = batch.groupBy("logymd").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("play", "audit")]).collect()
    plays = cohort.eligible_plays(batch.where(F.col("kind") == "play"), spec, keep=tuple(PLAY_KEYS))
    land(plays, PLAY_KEYS, f"{work}/partials/plays/batch={batch_id}", {row.logymd: row.play for row in sizes})
    land(batch.where(F.col("kind") == "audit"), AUDIT_KEYS, f"{work}/partials/audit/batch={batch_id}", {row.logymd: row.audit for row in sizes})
    return days_frame(batch.sparkSession, [row.logymd for row in sizes if row.logymd is not None])


def streaming_lane_shares(spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None,
                          spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-day hero lane shares kept current while both logs stream in from ``folder``."""
    work = _work_folder(spark, work, "lane-shares")

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = _land_logs(batch, work, batch_id, spec)
        replace_days(_shares_for_days(batch.sparkSession, work, days, spec), days, f"{work}/result")

    run_to_end(_both_logs(spark, folder, files_per_batch), handle, f"{work}/checkpoint")
    return read_result(spark, f"{work}/result", SHARES_SCHEMA)


def streaming_flagged_accounts(spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Flagged accounts per day and zone kept current while the battle-server log streams in."""
    work = _work_folder(spark, work, "flagged-accounts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = cohort.flagged_rows(batch)
        land(flagged, ["logymd", "accountid", "zoneid", "battleid"], f"{work}/partials/flagged/batch={batch_id}")
        days = batch.select("logymd").where(F.col("logymd").isNotNull()).distinct()
        schema = T.StructType([f for f in FLAGGED_SCHEMA.fields if f.name != "battles"] + [T.StructField("battleid", T.LongType())])
        landed = read_landed(batch.sparkSession, f"{work}/partials/flagged", schema, days)
        result = landed.where(F.col("accountid").isNotNull() & F.col("zoneid").isNotNull()).groupBy("logymd", "accountid", "zoneid").agg(
            F.count_distinct("battleid").alias("battles")
        )
        replace_days(result, days, f"{work}/result")

    run_to_end(stream_table(spark, folder, "battle_audit", AUDIT_SCHEMA, files_per_batch), handle, f"{work}/checkpoint")
    return read_result(spark, f"{work}/result", FLAGGED_SCHEMA)


def streaming_late_rows(spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None,
                        spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows filed under another day than their battle's end day, counted as the play log streams in."""
    work = _work_folder(spark, work, "late-rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("endtime").isNotNull()).withColumn("end_day", quality.local_day("endtime", spec.day_utc_offset_hours))
        land(dated.where(F.col("end_day") != F.col("logymd")), ["logymd", "end_day", "battleid"], f"{work}/partials/late/batch={batch_id}")
        days = batch.select("logymd").where(F.col("logymd").isNotNull()).distinct()
        schema = T.StructType([T.StructField("logymd", T.StringType()), T.StructField("end_day", T.StringType()), T.StructField("battleid", T.LongType())])
        landed = read_landed(batch.sparkSession, f"{work}/partials/late", schema, days)
        result = landed.groupBy("logymd", "end_day").agg(F.sum("n").cast("long").alias("plays"), F.count_distinct("battleid").alias("battles"))
        replace_days(result, days, f"{work}/result")

    run_to_end(stream_table(spark, folder, "battle_plays", PLAY_SCHEMA, files_per_batch), handle, f"{work}/checkpoint")
    return read_result(spark, f"{work}/result", LATE_SCHEMA)


def streaming_mismatch_alerts(spark: SparkSession, folder: str, sheet: str = DEFAULT_SHEET, work: str | None = None,
                              files_per_batch: int | None = None, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """One digest message per day, renewed whenever late rows change the day's differences.

    The sheet is decoded once, when the job starts, and kept as a checkpointed table.
    Every renewed message is also appended to ``<work>/messages`` with its batch id.
    """
    work = _work_folder(spark, work, "mismatch-alerts")
    checkpoint_dir(spark)
    config = sheet_config(TableSource(folder).sheet_files(spark), sheet, spec).checkpoint(eager=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = _land_logs(batch, work, batch_id, spec)
        observed = shares.with_observed_lanes(_shares_for_days(batch.sparkSession, work, days, spec), spec)
        messages = report.digest(reconcile.comparison(observed, config, spec), spec)
        renewed = f"{work}/messages/batch={batch_id}"
        messages.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(renewed)
        # Read back, so that the day's plays are compared once for both tables.
        replace_days(batch.sparkSession.read.schema(ALERT_SCHEMA).parquet(renewed), days, f"{work}/result")

    run_to_end(_both_logs(spark, folder, files_per_batch), handle, f"{work}/checkpoint")
    return read_result(spark, f"{work}/result", ALERT_SCHEMA)
