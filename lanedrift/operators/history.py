"""Run log and published-table operators: run history, pending days, backfill and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.sources.tables import PUBLISHED_COLUMNS

# Statuses that mean a finished run succeeded, after trimming and lower-casing.
SUCCESS_STATUSES = ("ok", "success")
FAILED_STATUS = "failed"


def normalized_status(status: F.Column) -> F.Column:
    """Status trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(status, r"(?U)^\s+|\s+$", ""))


def succeeded(runs: DataFrame) -> F.Column:
    return F.col("finished_at").isNotNull() & F.coalesce(normalized_status(F.col("status")).isin(*SUCCESS_STATUSES), F.lit(False))


def run_history(runs: DataFrame) -> DataFrame:
    """Per day of the run log: attempts, successes, failures and the latest successful output."""
    ok = succeeded(runs)
    latest_ok = F.max_by(
        F.struct(F.col("finished_at"), F.col("rows_written")),
        F.when(ok, F.struct(F.col("finished_at"), F.col("run_id"))),
    )
    return runs.groupBy("logymd").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("successes"),
        F.count_if(F.coalesce(normalized_status(F.col("status")) == FAILED_STATUS, F.lit(False))).alias("failures"),
        latest_ok.alias("_latest"),
        F.count_if(ok).alias("_ok"),
    ).select(
        "logymd", "attempts", "successes", "failures",
        F.when(F.col("_ok") > 0, F.col("_latest.finished_at")).alias("last_success_at"),
        F.when(F.col("_ok") > 0, F.col("_latest.rows_written")).alias("last_rows"),
    )


def pending_days(days: DataFrame, runs: DataFrame, plays: DataFrame) -> DataFrame:
    """Days of ``days`` without a successful finished run, with attempts, last status and plays.

    ``plays`` are these days of the play log; their rows are counted.
    """
    ok = succeeded(runs)
    per_day = runs.groupBy("logymd").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("_ok"),
        F.max_by(normalized_status(F.col("status")), F.struct(F.col("started_at"), F.col("run_id"))).alias("last_status"),
    )
    played = plays.groupBy("logymd").agg(F.count(F.lit(1)).alias("plays"))
    out = days.join(per_day, "logymd", "left").join(played, "logymd", "left")
    zero = F.lit(0).cast("bigint")
    return out.where(F.coalesce(F.col("_ok"), zero) == 0).select(
        "logymd", F.coalesce("attempts", zero).alias("attempts"), "last_status", F.coalesce("plays", zero).alias("plays")
    )


def published_day_summary(published: DataFrame) -> DataFrame:
    """Per day of the published table: rows, heroes, unconfigured rows, both-differ rows and last write."""
    both = F.col("reason").contains("主路(") & F.col("reason").contains("副路(")
    return published.groupBy("logymd").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("heroid").alias("heroes"),
        F.count_if(F.col("config_primary_route").isNull()).alias("unconfigured"),
        F.count_if(F.coalesce(both, F.lit(False))).alias("both_differ"),
        F.max("published_at").alias("last_published"),
    )


def republish(published: DataFrame, fresh: DataFrame, days: DataFrame, published_at: F.Column | None = None) -> DataFrame:
    """The published table after replacing ``days`` with ``fresh`` export rows.

    Rows of other days pass through unchanged; a requested day with no fresh rows
    keeps none. ``days`` is a one-column frame of requested days.
    """
    stamp = F.current_timestamp() if published_at is None else published_at
    kept = published.join(days, "logymd", "left_anti")
    new = fresh.join(days, "logymd", "left_semi").withColumn("published_at", stamp)
    columns = [name for name, _ in PUBLISHED_COLUMNS]
    return kept.select(*columns).unionByName(new.select(*[F.col(c).cast(t).alias(c) for c, t in PUBLISHED_COLUMNS]))


def published_changes(fresh: DataFrame, published: DataFrame, days: DataFrame) -> DataFrame:
    """Per requested day and hero: new, resolved, same or changed differences against the published table."""

    def side(df: DataFrame, name: str) -> DataFrame:
        pairs = df.join(days, "logymd", "left_semi").select("logymd", "heroid", "reason").distinct()
        return pairs.groupBy("logymd", "heroid").agg(
            F.array_sort(F.collect_set("reason")).alias(f"{name}_set"), F.min("reason").alias(f"{name}_reason")
        )

    both = side(fresh, "new").join(side(published, "old"), ["logymd", "heroid"], "full")
    status = (
        F.when(F.col("old_set").isNull(), "new")
        .when(F.col("new_set").isNull(), "resolved")
        .when(F.col("old_set") == F.col("new_set"), "same")
        .otherwise("changed")
    )
    return both.select("logymd", "heroid", status.alias("status"), "old_reason", "new_reason")
