"""Repairs of the play log, and both logs as one record per battle participant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.operators.quality import local_day
from lanedrift.spec import DEFAULT_SPEC, AuditSpec

PARTICIPANT = ["battleid", "accountid", "heroid"]
PLAY_VALUES = ["roadsort", "battletype", "minranklevel", "realpvptype", "endtime"]
AUDIT_VALUES = ["pvptype", "isinvalidbattle", "fake_ai"]


def repaired_plays(plays: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Every play filed under the server-local day its battle ended, rows equal in all columns once."""
    return plays.withColumn("logymd", F.coalesce(local_day("endtime", spec.day_utc_offset_hours), F.col("logymd"))).distinct()


def tagged_rows(plays: DataFrame, audit: DataFrame) -> DataFrame:
    """The rows of both logs: ``log``, the participant's key, and the row in ``play`` or ``audit``."""
    tag = lambda df, log, values: df.select(
        F.lit(log).alias("log"), *PARTICIPANT, F.struct("logymd", "zoneid", *values).alias("play" if log == "battle_plays" else "audit")
    )
    return tag(plays, "battle_plays", PLAY_VALUES).unionByName(tag(audit, "battle_audit", AUDIT_VALUES), allowMissingColumns=True)


def merged_participants(tagged: DataFrame) -> DataFrame:
    """One row per participant found in either log, and every different row that cannot be merged, with its ``reason``.

    Rows meet by battle in the only exchange of the logs, and one sort puts a participant's rows
    next to each other, equal ones in sequence. So neither a second pass over the logs nor memory
    for all rows of a key is needed.
    """
    participant = Window.partitionBy(*PARTICIPANT)
    in_order = participant.orderBy("play", "audit")
    differ = lambda log: F.min(log).over(participant) != F.max(log).over(participant)
    unnamed = F.col("accountid").isNull() | F.col("heroid").isNull()
    same = F.lag("play").over(in_order).eqNullSafe(F.col("play")) & F.lag("audit").over(in_order).eqNullSafe(F.col("audit"))
    marked = tagged.repartition("battleid").select(
        "*", F.row_number().over(in_order).alias("_place"), same.alias("_same"),
        F.when(unnamed, "missing_key").when(differ("play") | differ("audit"), "conflict").alias("reason"),
        *[F.max(log).over(participant).alias(f"_{log}") for log in ("play", "audit")],
    )
    merged = F.col("reason").isNull()
    return marked.where((F.col("_place") == 1) | (~merged & ~F.col("_same"))).select(
        "log", "reason", *PARTICIPANT, *[F.when(merged, F.col(f"_{log}")).otherwise(F.col(log)).alias(log) for log in ("play", "audit")]
    )


def participant_records(merged: DataFrame) -> DataFrame:
    """The merged rows without contradiction, with the columns of both logs."""
    return merged.where(F.col("reason").isNull()).select(
        F.coalesce("audit.logymd", "play.logymd").alias("logymd"), *PARTICIPANT,
        F.when(F.col("play").isNull(), "audit").when(F.col("audit").isNull(), "plays").otherwise("both").alias("source"),
        F.col("play.logymd").alias("play_day"), F.col("audit.logymd").alias("audit_day"),
        F.col("play.zoneid").alias("play_zone"), F.col("audit.zoneid").alias("audit_zone"),
        *[F.col(f"play.{name}") for name in PLAY_VALUES], *[F.col(f"audit.{name}") for name in AUDIT_VALUES],
    )


def set_aside(tagged: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows left out of the records, with the columns of ``tagged``: those without a full key, and all rows of keys whose rows contradict each other."""
    rest = [name for name in tagged.columns if name != "log"]
    return merged.where(F.col("reason").isNotNull()).select(F.coalesce("audit.logymd", "play.logymd").alias("logymd"), "log", "reason", *rest)
