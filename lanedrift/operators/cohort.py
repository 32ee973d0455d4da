"""The trusted cohort: eligible plays of complete, all-human battles by unflagged accounts.

Every key includes ``logymd``, so a run over several days equals the union of
single-day runs. Shuffle plan for a run:

* the roster check groups the battle-server log by ``(logymd, battleid)``;
* plays are semi-joined to complete battles on the same key, so only the play
  side is exchanged (the aggregate is already partitioned on it);
* the surviving plays are anti-joined to flagged accounts on
  ``(logymd, accountid, zoneid)``. The flagged set is small in practice and
  AQE broadcasts it when its measured size allows; otherwise the join stays a
  sort-merge join, and AQE splits a hot account's partition (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanedrift.spec import DEFAULT_SPEC, AuditSpec

PLAY_KEEP = ("logymd", "battleid", "accountid", "zoneid", "heroid", "roadsort")


def eligible_plays(plays: DataFrame, spec: AuditSpec = DEFAULT_SPEC, keep: tuple[str, ...] | None = PLAY_KEEP) -> DataFrame:
    """Plays of ranked human-mode battles in live zones with a known lane and enough rank.

    A null in any tested column drops the row (SQL comparison semantics).
    """
    out = plays.where(
        (F.col("zoneid") < spec.test_zone_start)
        & (F.col("battletype") == spec.ranked_battle_type)
        & F.col("roadsort").isin(*spec.known_codes)
        & (F.col("minranklevel") >= spec.min_rank_level)
        & F.col("realpvptype").isin(*spec.human_modes)
    )
    return out.select(*keep) if keep else out


def valid_audit_rows(audit: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Battle-server rows of live zones, ranked mode and valid battles."""
    return audit.where(
        (F.col("zoneid") < spec.test_zone_start)
        & F.col("pvptype").isin(*spec.ranked_pvp_types)
        & (F.col("isinvalidbattle") == 0)
    )


def flagged_rows(audit: DataFrame) -> DataFrame:
    """Battle-server rows marking an AI-controlled account (no zone, mode or validity filter)."""
    return audit.where(F.col("fake_ai").isNotNull() & (F.col("fake_ai") != 0))


def flagged_keys(audit: DataFrame) -> DataFrame:
    """Distinct ``(logymd, accountid, zoneid)`` flagged as AI-controlled."""
    return flagged_rows(audit).select("logymd", "accountid", "zoneid").distinct()


def flagged_accounts(audit: DataFrame) -> DataFrame:
    """Flagged accounts per day and zone, with the number of battles that flagged them."""
    return (
        flagged_rows(audit)
        .where(F.col("accountid").isNotNull() & F.col("zoneid").isNotNull())
        .groupBy("logymd", "accountid", "zoneid")
        .agg(F.count_distinct("battleid").alias("battles"))
    )


def exclude_flagged(plays: DataFrame, audit: DataFrame) -> DataFrame:
    """Drop every play of an account flagged that day in the same zone.

    Plain equality: a play with a null account or zone is kept. The play columns
    keep their order.
    """
    return plays.join(flagged_keys(audit), ["logymd", "accountid", "zoneid"], "left_anti").select(*plays.columns)


def roster_counts(audit: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Per battle: distinct accounts, distinct human accounts, distinct heroes and rows.

    Exact distinct counts among valid rows; a null ``fake_ai`` is not human. Each
    battle's ids are gathered in sets, which takes one exchange and no copies of the
    rows; a battle has about ten participants.
    """
    return (
        valid_audit_rows(audit, spec)
        .groupBy("logymd", "battleid")
        .agg(
            F.size(F.collect_set("accountid")).cast("long").alias("accounts"),
            F.size(F.collect_set(F.when(F.col("fake_ai") == 0, F.col("accountid")))).cast("long").alias("humans"),
            F.size(F.collect_set("heroid")).cast("long").alias("heroes"),
            F.count(F.lit(1)).alias("audit_rows"),
        )
    )


def complete_battles(audit: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Battles with exactly ``roster_size`` distinct accounts, all human, on distinct heroes."""
    n = spec.roster_size
    return (
        roster_counts(audit, spec)
        .where((F.col("accounts") == n) & (F.col("humans") == n) & (F.col("heroes") == n))
        .select("logymd", "battleid")
    )


def clean_plays(
    plays: DataFrame, audit: DataFrame, spec: AuditSpec = DEFAULT_SPEC, keep: tuple[str, ...] | None = PLAY_KEEP
) -> DataFrame:
    """Eligible, unflagged plays that belong to complete all-human battles.

    ``plays`` and ``audit`` should already be cut to the requested days. Repeated
    plays are kept each time. The semi join runs first because it removes more
    rows than the anti join, which makes the second exchange smaller.
    """
    return trusted(eligible_plays(plays, spec, keep=keep), audit, spec)


def trusted(eligible: DataFrame, audit: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Eligible plays of complete battles whose account is not flagged that day in that zone."""
    in_complete = eligible.join(complete_battles(audit, spec), ["logymd", "battleid"], "left_semi")
    return exclude_flagged(in_complete, audit)


def incomplete_battle_reasons(audit: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Battles failing the roster check, with the first failing rule as ``reason``."""
    n = spec.roster_size
    counts = roster_counts(audit, spec)
    return counts.where(~((F.col("accounts") == n) & (F.col("humans") == n) & (F.col("heroes") == n))).select(
        "logymd",
        "battleid",
        "accounts",
        "humans",
        "heroes",
        F.when(F.col("accounts") != n, "accounts").when(F.col("humans") != n, "humans").otherwise("heroes").alias("reason"),
    )
