"""Source-quality measures of both logs and of the cohort rules.

These explain why samples shrink: repeated rows, orphan battles, late rows,
nulls, zone disagreements and AI-controlled accounts. Each is a grouped
aggregate with partial aggregation before its exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.operators import cohort
from lanedrift.spec import DEFAULT_SPEC, AuditSpec

TASK_ROWS = 200_000


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def unknown_lane_codes(plays: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day, lane codes outside the known ones (null included), with plays, heroes and share of the day."""
    day_rows = plays.groupBy("logymd").agg(F.count(F.lit(1)).alias("_day_rows"))
    unknown = plays.where(~F.coalesce(F.col("roadsort").isin(*spec.known_codes), F.lit(False)))
    per_code = unknown.groupBy("logymd", "roadsort").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("heroid").alias("heroes")
    )
    return per_code.join(day_rows, "logymd").select(
        "logymd", "roadsort", "plays", "heroes", (F.col("plays") / F.col("_day_rows")).cast("double").alias("share")
    )


def by_battle(log: DataFrame) -> DataFrame:
    """The rows of a log with each day's battles whole in one task, of about ``TASK_ROWS`` rows.

    Groupings by day and battle then need no further exchange, and a task's memory does not grow
    with the log. Grouping inside each input file first would hold most of its rows in memory, as
    hardly any are equal; and tasks sized by bytes get very many rows of so few and like values.
    """
    return log.repartition(log.count() // TASK_ROWS + 1, "logymd", "battleid")


def distinct_rows(log: DataFrame) -> DataFrame:
    """The different rows of a log, nulls being equal, each with ``_n``, how often it occurs."""
    return by_battle(log).groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows over all columns (nulls equal), extra rows and repeated groups."""
    return distinct_rows(df).groupBy("logymd").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    ).select("logymd", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_rows"), "repeated_groups")


def duplicate_audit_rows(audit: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day of the battle-server log: rows, extra repeated rows, battles and short or long rosters."""
    seats = distinct_rows(audit.where(F.col("logymd").isNotNull())).groupBy("logymd", "battleid", "accountid").agg(
        F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_extra")
    )
    per_battle = seats.groupBy("logymd", "battleid").agg(
        F.sum("_rows").alias("_rows"), F.sum("_extra").alias("_extra"), F.count("accountid").alias("_accounts")
    )
    return per_battle.groupBy("logymd").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_extra").alias("extra_rows"),
        F.count("battleid").alias("battles"),
        F.count_if(F.col("_accounts") < spec.roster_size).alias("short_battles"),
        F.count_if(F.col("_accounts") > spec.roster_size).alias("long_battles"),
    )


def orphan_battles(plays: DataFrame, audit: DataFrame) -> DataFrame:
    """Per day: battles only in the play log, only in the battle-server log, and the play rows lost.

    Both logs are reduced to one row per battle and matched by one full outer
    join on ``(logymd, battleid)``; each side is already partitioned on that key
    by its own aggregation, so the join adds no exchange.
    """
    play_battles = plays.where(F.col("battleid").isNotNull()).groupBy("logymd", "battleid").agg(F.count(F.lit(1)).alias("_rows"))
    audit_battles = audit.where(F.col("battleid").isNotNull()).groupBy("logymd", "battleid").agg(F.lit(True).alias("_in_audit"))
    matched = play_battles.join(audit_battles, ["logymd", "battleid"], "full")
    only_plays = F.col("_in_audit").isNull()
    per_day = matched.groupBy("logymd").agg(
        F.count_if(only_plays).alias("plays_only"),
        F.count_if(F.col("_rows").isNull()).alias("audit_only"),
        F.sum(F.when(only_plays, F.col("_rows"))).cast("bigint").alias("plays_only_rows"),
    )
    days = plays.select("logymd").distinct()
    return days.join(per_day, "logymd", "left").select(
        "logymd",
        F.coalesce("plays_only", _zero()).alias("plays_only"),
        F.coalesce("audit_only", _zero()).alias("audit_only"),
        F.coalesce("plays_only_rows", _zero()).alias("plays_only_rows"),
    )


def local_day(ts_col: str, offset_hours: int) -> F.Column:
    """Server-local calendar day of a timestamp as ``yyyy-MM-dd``, independent of the session time zone."""
    days = F.floor((F.unix_micros(F.col(ts_col)) + F.lit(offset_hours * 3600 * 1_000_000)) / F.lit(86_400_000_000))
    return F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")


def late_plays(plays: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Plays filed under a day other than the server-local day their battle ended."""
    dated = plays.where(F.col("endtime").isNotNull()).withColumn("end_day", local_day("endtime", spec.day_utc_offset_hours))
    return dated.where(F.col("end_day") != F.col("logymd")).groupBy("logymd", "end_day").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("battleid").alias("battles")
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per day (null included) and column other than ``logymd``: rows and nulls."""
    columns = [c for c in df.columns if c != "logymd"]
    counts = df.groupBy("logymd").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    long = counts.unpivot(["logymd", "rows"], columns, "column_name", "nulls")
    return long.select(F.lit(table_name).alias("table_name"), "logymd", "column_name", "rows", F.col("nulls").cast("bigint"))


def zone_disagreements(plays: DataFrame, audit: DataFrame) -> DataFrame:
    """Per day: (battle, account) pairs in both logs, and those whose zone sets differ; days without such pairs have no row."""

    def zones(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("logymd", "battleid", "accountid").agg(F.array_sort(F.collect_set("zoneid")).alias(name))

    pairs = zones(plays, "play_zones").join(zones(audit, "audit_zones"), ["logymd", "battleid", "accountid"])
    return pairs.groupBy("logymd").agg(
        F.count("audit_zones").alias("matched"), F.count_if(F.col("play_zones") != F.col("audit_zones")).alias("disagreeing")
    )


def ai_accounts(audit: DataFrame, plays: DataFrame) -> DataFrame:
    """Accounts flagged as AI-controlled on any day, with flagged days and battles and their plays."""
    flagged = cohort.flagged_rows(audit).where(F.col("accountid").isNotNull()).groupBy("accountid").agg(
        F.count_distinct("logymd").alias("flagged_days"), F.count_distinct("battleid").alias("flagged_battles")
    )
    battles = audit.where(F.col("accountid").isNotNull()).groupBy("accountid").agg(
        F.count_distinct("battleid").alias("audit_battles")
    )
    played = plays.where(F.col("accountid").isNotNull()).groupBy("accountid").agg(F.count(F.lit(1)).alias("plays"))
    return flagged.join(battles, "accountid").join(played, "accountid", "left").select(
        "accountid", "flagged_days", "flagged_battles", "audit_battles", F.coalesce("plays", _zero()).alias("plays")
    )


def flagged_play_loss(eligible: DataFrame, audit: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day: eligible plays, those removed for AI flags, removed ones in complete battles, and accounts."""
    removed = eligible.join(cohort.flagged_keys(audit), ["logymd", "accountid", "zoneid"], "left_semi")
    complete = cohort.complete_battles(audit, spec).withColumn("_complete", F.lit(1))
    removed = removed.join(complete, ["logymd", "battleid"], "left")
    lost = removed.groupBy("logymd").agg(
        F.count(F.lit(1)).alias("removed"),
        F.count_if(F.col("_complete").isNotNull()).alias("removed_in_complete"),
        F.count_distinct("accountid").alias("accounts"),
    )
    total = eligible.groupBy("logymd").agg(F.count(F.lit(1)).alias("eligible"))
    return total.join(lost, "logymd", "left").select(
        "logymd",
        "eligible",
        F.coalesce("removed", _zero()).alias("removed"),
        F.coalesce("removed_in_complete", _zero()).alias("removed_in_complete"),
        F.coalesce("accounts", _zero()).alias("accounts"),
    )


def ai_battle_rate(audit: DataFrame) -> DataFrame:
    """Per day and zone: battles, battles with an AI-controlled participant, and their rate.

    A battle's rows meet in one exchange, which serves both its zones and its flag.
    """
    flag = (F.col("fake_ai").isNotNull() & (F.col("fake_ai") != 0)).cast("int")
    named = audit.where(F.col("logymd").isNotNull() & F.col("battleid").isNotNull())
    rows = by_battle(named.select("logymd", "battleid", "zoneid", flag.alias("_ai")))
    zones = rows.groupBy("logymd", "battleid", "zoneid").agg(F.max("_ai").alias("_ai"))
    known = zones.withColumn("_ai", F.max("_ai").over(Window.partitionBy("logymd", "battleid")))
    return known.groupBy("logymd", "zoneid").agg(
        F.count(F.lit(1)).alias("battles"), F.count_if(F.col("_ai") == 1).alias("ai_battles")
    ).select("logymd", "zoneid", "battles", "ai_battles", (F.col("ai_battles") / F.col("battles")).cast("double").alias("rate"))


def cohort_funnel(days: DataFrame, plays: DataFrame, audit: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Per requested day: rows surviving each cohort stage, heroes, and heroes with shares.

    Eligible plays are tagged once with their battle's completeness and their
    account's flag (two left joins), then every stage is a conditional count of
    one aggregation, instead of recomputing each stage's joins.
    """
    eligible = cohort.eligible_plays(plays, spec)
    complete = cohort.complete_battles(audit, spec)
    tagged = eligible.join(complete.withColumn("_complete", F.lit(True)), ["logymd", "battleid"], "left").join(
        cohort.flagged_keys(audit).withColumn("_flagged", F.lit(True)), ["logymd", "accountid", "zoneid"], "left"
    )
    unflagged = F.col("_flagged").isNull()
    clean = unflagged & F.col("_complete").isNotNull()
    per_hero = tagged.groupBy("logymd", "heroid").agg(
        F.count(F.lit(1)).alias("_eligible"), F.count_if(unflagged).alias("_unflagged"), F.count_if(clean).alias("_clean")
    )
    stages = per_hero.groupBy("logymd").agg(
        F.sum("_eligible").cast("bigint").alias("eligible"),
        F.sum("_unflagged").cast("bigint").alias("unflagged"),
        F.sum("_clean").cast("bigint").alias("clean"),
        F.count_if(F.col("heroid").isNotNull() & (F.col("_clean") > 0)).alias("heroes"),
        F.count_if(F.col("heroid").isNotNull() & (F.col("_clean") >= spec.min_support)).alias("share_heroes"),
    )
    out = (
        days.join(plays.groupBy("logymd").agg(F.count(F.lit(1)).alias("plays")), "logymd", "left")
        .join(stages, "logymd", "left")
        .join(complete.groupBy("logymd").agg(F.count(F.lit(1)).alias("complete")), "logymd", "left")
    )
    names = ["plays", "eligible", "unflagged", "complete", "clean", "heroes", "share_heroes"]
    return out.select("logymd", *[F.coalesce(n, _zero()).alias(n) for n in names])


def flagged_teammate_plays(eligible: DataFrame, audit: DataFrame, clean: DataFrame) -> DataFrame:
    """Complete battles that lost a flagged player's play but kept others: removed and kept counts."""
    removed = eligible.join(cohort.flagged_keys(audit), ["logymd", "accountid", "zoneid"], "left_semi").groupBy(
        "logymd", "battleid"
    ).agg(F.count(F.lit(1)).alias("removed"))
    kept = clean.groupBy("logymd", "battleid").agg(F.count(F.lit(1)).alias("kept"))
    return removed.join(kept, ["logymd", "battleid"]).select("logymd", "battleid", "removed", "kept")
