"""Approximate answers with bounded memory: distinct counts, heavy hitters and sampled shares.

Sketches aggregate partially on each task and merge after the exchange, so a
hot hero or zone costs one sketch per task, not a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanedrift.functions.lanes import lane_share_columns
from lanedrift.operators import cohort, shares
from lanedrift.spec import DEFAULT_SPEC, AuditSpec

# Theta sketches with 2^14 nominal entries: exact below 16,384 distinct values and a
# relative standard error near 0.8% above, so 5% is more than six standard errors.
THETA_LG_ENTRIES = 14

# Hash buckets of the battle sample; the kept fraction is a multiple of 1 / 2^20.
SAMPLE_BUCKETS = 1 << 20


def estimated_distinct(column: str, lg_entries: int = THETA_LG_ENTRIES) -> F.Column:
    """Estimated number of distinct non-null values of ``column``, as a long."""
    sketch = F.theta_sketch_agg(F.col(column), lg_entries)
    return F.round(F.theta_sketch_estimate(sketch)).cast("long")


def approx_distinct_players(clean: DataFrame) -> DataFrame:
    """Per day and hero: exact clean plays and the estimated number of distinct players."""
    return clean.where(F.col("heroid").isNotNull()).groupBy("logymd", "heroid").agg(
        F.count(F.lit(1)).alias("plays"), estimated_distinct("accountid").alias("players")
    )


def approx_zone_active_accounts(plays: DataFrame) -> DataFrame:
    """Per day and zone: exact rows and the estimated number of distinct active accounts."""
    return plays.where(F.col("zoneid").isNotNull()).groupBy("logymd", "zoneid").agg(
        F.count(F.lit(1)).alias("plays"), estimated_distinct("accountid").alias("accounts")
    )


def approx_top_heroes(plays: DataFrame, k: int = 10, tracked: int = 10000) -> DataFrame:
    """Per day, the ``k`` most played heroes from a frequent-items sketch of ``tracked`` counters.

    Every hero above ``rows / k`` is reported, and each estimate is within
    ``rows / tracked`` of the true count.
    """
    top = plays.groupBy("logymd").agg(F.expr(f"approx_top_k(heroid, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select("logymd", F.posexplode("_top").alias("_pos", "_item")).select(
        "logymd", (F.col("_pos") + 1).cast("int").alias("place"), F.col("_item.item").alias("heroid"),
        F.col("_item.count").cast("long").alias("plays"),
    )


def battle_in_sample(fraction: float, seed: int) -> F.Column:
    """True for rows of the battles in a seeded hash sample holding about ``fraction`` of them.

    The choice depends only on ``(seed, logymd, battleid)``: both logs keep the
    same battles, and a task rerun after a lost executor keeps the same rows,
    whatever order a shuffle delivers them in.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("logymd"), F.col("battleid")), F.lit(SAMPLE_BUCKETS))
    return bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS)))


def sampled_lane_shares(plays: DataFrame, audit: DataFrame, fraction: float, seed: int,
                        spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Lane shares per day and hero from the clean plays of a hash sample of battles.

    The sample is taken on both logs before the roster check, so the roster
    aggregation and the joins see only ``fraction`` of the battles. A battle is
    kept or dropped whole, which leaves its roster check unchanged: the sampled
    cohort is exactly the full cohort's plays in the kept battles. AI flags
    still come from the whole battle-server log (one cheap filtered scan),
    because a flag in any battle removes that account's plays for the day and
    zone. ``sampled_plays`` is the sample size and ``estimated_plays`` scales it
    back up.
    """
    keep = battle_in_sample(fraction, seed)
    eligible = cohort.eligible_plays(plays, spec).where(keep)
    in_complete = eligible.join(cohort.complete_battles(audit.where(keep), spec), ["logymd", "battleid"], "left_semi")
    sample = cohort.exclude_flagged(in_complete, audit)
    counts = shares.lane_counts(sample, spec).where(F.col("heroid").isNotNull())
    return counts.select(
        "logymd", "heroid", F.col("total").alias("sampled_plays"),
        F.round(F.col("total") / F.lit(fraction)).cast("long").alias("estimated_plays"),
        *lane_share_columns(spec=spec),
    )
