"""Lane-use insights over the trusted cohort: trends, spreads, splits and rankings.

All inputs are cohort or share frames keyed by ``logymd``; windows are
partitioned by hero or by day and lane, whose sizes are bounded by the number of
days or heroes, never by the number of plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.functions.lanes import lane_count_columns, lane_name, lane_share_columns, ranked_lanes, rounded_share
from lanedrift.operators import shares as share_ops
from lanedrift.spec import DEFAULT_SPEC, AuditSpec


def _lanes(spec: AuditSpec) -> tuple[str, ...]:
    return spec.lane_order


def lane_trend(observed: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Share rows with the hero's previous day with shares and the change since then."""
    w = Window.partitionBy("heroid").orderBy("logymd")
    out = observed.withColumns(
        {"prev_day": F.lag("logymd").over(w), "prev_primary": F.lag("actual_primary").over(w)}
        | {f"_prev_{lane}": F.lag(f"{lane}_lane_pct").over(w) for lane in _lanes(spec)}
    )
    return out.select(
        "logymd",
        "heroid",
        *[f"{lane}_lane_pct" for lane in _lanes(spec)],
        "actual_primary",
        "prev_day",
        "prev_primary",
        (F.col("prev_day").isNotNull() & (F.col("actual_primary") != F.col("prev_primary"))).alias("primary_changed"),
        *[(F.col(f"{lane}_lane_pct") - F.col(f"_prev_{lane}")).alias(f"{lane}_delta") for lane in _lanes(spec)],
    )


def persistent_mismatches(compared: DataFrame, k: int) -> DataFrame:
    """Heroes differing on at least ``k`` days, with the longest run of consecutive differing days.

    One pass over the comparison: a window over each hero's days keeps a running
    count of differing days, so a differing day's calendar number minus that
    count labels its run. Counting the runs and then the hero both group on keys
    that start with the hero, so they reuse the window's partitioning.
    """
    per_day = compared.groupBy("heroid", "logymd").agg(
        F.max(F.col("mismatch").cast("int")).alias("differs"),
        F.min(F.when(F.col("mismatch"), F.col("reason"))).alias("day_reason"),
    )
    so_far = Window.partitionBy("heroid").orderBy("logymd").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day_no = F.unix_date(F.to_date("logymd"))
    runs = per_day.withColumn(
        "_run", F.when(F.col("differs") == 1, day_no - F.sum("differs").over(so_far))
    ).groupBy("heroid", "_run").agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum("differs").alias("_differing"),
        F.count_if(F.col("differs") == 1).alias("_streak"),
        # Days without a difference form the run with a null label; "" sorts before every day.
        F.when(F.col("_run").isNotNull(), F.max("logymd")).otherwise(F.lit("")).alias("_last_day"),
        F.max_by("day_reason", "logymd").alias("_last_reason"),
    )
    heroes = runs.groupBy("heroid").agg(
        F.sum("_days").cast("bigint").alias("days_compared"),
        F.sum("_differing").cast("bigint").alias("days_differing"),
        F.max("_streak").cast("int").alias("longest_streak"),
        F.max_by("_last_reason", "_last_day").alias("last_reason"),
    )
    return heroes.where((F.col("days_differing") >= k) & (F.col("days_differing") > 0)).select(
        "heroid", "days_compared", "days_differing", "longest_streak", "last_reason"
    )


def hero_pick_rate(clean: DataFrame) -> DataFrame:
    """Per day and hero: battles with the hero, plays, and the share of the day's battles.

    One pass over the cohort: plays are first counted per battle and hero, so a
    battle holds at most one row per hero; one row of each battle is marked,
    and a day window sums those marks into the day's battle count (battles
    whose clean plays all lack a hero count there too).
    """
    per_battle = clean.groupBy("logymd", "battleid", "heroid").agg(F.count(F.lit(1)).alias("_n"))
    first_of_battle = F.row_number().over(Window.partitionBy("logymd", "battleid").orderBy(F.asc_nulls_last("heroid"))) == 1
    per_hero = per_battle.withColumn("_first", first_of_battle.cast("long")).groupBy("logymd", "heroid").agg(
        F.count(F.lit(1)).alias("battles"), F.sum("_n").alias("plays"), F.sum("_first").alias("_firsts")
    )
    day_battles = F.sum("_firsts").over(Window.partitionBy("logymd"))
    return per_hero.withColumn("_day_battles", day_battles).where(F.col("heroid").isNotNull()).select(
        "logymd", "heroid", "battles", F.col("plays").cast("bigint").alias("plays"),
        (F.col("battles") / F.col("_day_battles")).cast("double").alias("pick_rate"),
    )


def threshold_margin(shares: DataFrame, margin: float, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Share rows whose second share lies within ``margin`` of the threshold, or ties the first.

    Shares have four decimals, so the comparison is done on exact decimals.
    """
    ranked = shares.withColumn("_r", ranked_lanes(spec))
    first, second = F.get(F.col("_r"), 0), F.get(F.col("_r"), 1)
    exact = "decimal(12,6)"
    near = F.abs(second["share"].cast(exact) - F.lit(spec.secondary_threshold).cast(exact)) <= F.lit(margin).cast(exact)
    tie = first["share"] == second["share"]
    return ranked.where(near | tie).select(
        "logymd",
        "heroid",
        first["lane"].alias("first_lane"),
        second["lane"].alias("second_lane"),
        second["share"].alias("second_share"),
        tie.alias("tie"),
        (second["share"] > spec.secondary_threshold).alias("secondary_present"),
    )


def lane_entropy(counts: DataFrame, spec: AuditSpec = DEFAULT_SPEC, min_total: int | None = None) -> DataFrame:
    """Entropy of each hero's lane distribution and the number of lanes with at least 10%."""
    min_total = spec.min_support if min_total is None else min_total
    probs = {lane: F.col(f"{lane}_n") / F.col("total") for lane in _lanes(spec)}
    entropy = -sum(F.when(p > 0, p * F.log(p)).otherwise(F.lit(0.0)) for p in probs.values())
    used = sum((F.col(f"{lane}_n") * 10 >= F.col("total")).cast("int") for lane in _lanes(spec))
    return counts.where(F.col("total") >= min_total).select(
        "logymd", "heroid", entropy.cast("double").alias("entropy"), used.cast("int").alias("lanes_used"),
        (used >= 3).alias("flex"),
    )


def rank_band(level: Column) -> Column:
    """Rank band of ``minranklevel``: ``16-20``, ``21-30`` or ``31+``."""
    return F.when(level <= 20, "16-20").when(level <= 30, "21-30").when(level > 30, "31+")


def split_shares(clean: DataFrame, keys: tuple[str, ...], spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Rounded lane shares per group of ``keys`` with at least ``min_support`` plays."""
    counts = clean.groupBy(*keys).agg(*lane_count_columns(F.col("roadsort"), spec), F.count(F.lit(1)).alias("total"))
    return counts.where(F.col("total") >= spec.min_support).select(
        *keys, *lane_share_columns(spec=spec), F.col("total").alias("plays")
    )


def zone_lane_shares(clean: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Plays, distinct heroes and rounded lane shares per day and zone."""
    counts = clean.groupBy("logymd", "zoneid").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("heroid").alias("heroes"),
        *lane_count_columns(F.col("roadsort"), spec),
    )
    return counts.select("logymd", "zoneid", F.col("total").alias("plays"), "heroes", *lane_share_columns(spec=spec))


def main_lane(counts: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> Column:
    """Label of the lane with most plays; ties go to the earlier lane in lane order."""
    items = [
        F.struct(F.col(f"{lane}_n").alias("n"), F.lit(-i).alias("tie"), F.lit(spec.label(lane)).alias("lane"))
        for i, lane in enumerate(_lanes(spec))
    ]
    return F.greatest(*items)


def account_main_lane(clean: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Each account's plays, main lane, its unrounded share and distinct heroes."""
    counts = clean.where(F.col("accountid").isNotNull()).groupBy("accountid").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("heroid").alias("heroes"),
        *lane_count_columns(F.col("roadsort"), spec),
    )
    top = main_lane(counts, spec)
    return counts.select(
        "accountid", "plays", top["lane"].alias("main_lane"), (top["n"] / F.col("plays")).cast("double").alias("main_share"), "heroes"
    )


def lane_long(counts: DataFrame, spec: AuditSpec = DEFAULT_SPEC, keys: tuple[str, ...] = ("logymd", "heroid")) -> DataFrame:
    """One row per key and lane: ``lane`` (label), ``lane_order`` and ``n``."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(i).alias("lane_order"), F.lit(spec.label(l)).alias("lane"), F.col(f"{l}_n").alias("n"))
                  for i, l in enumerate(_lanes(spec))])
    )
    return counts.select(*keys, "total", stacked.alias("_l")).select(*keys, "total", "_l.lane_order", "_l.lane", "_l.n")


def top_heroes_per_lane(counts: DataFrame, k: int, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day and lane, the ``k`` heroes with most plays in the lane (ties by smaller id)."""
    long = lane_long(counts, spec)
    lane_total = F.sum("n").over(Window.partitionBy("logymd", "lane"))
    place = F.row_number().over(Window.partitionBy("logymd", "lane").orderBy(F.desc("n"), F.asc_nulls_last("heroid")))
    ranked = long.withColumn("_lane_total", lane_total).where(F.col("n") > 0).withColumn("lane_place", place)
    return ranked.where(F.col("lane_place") <= k).select(
        "logymd", "lane", F.col("lane_place").cast("int").alias("lane_place"), "heroid",
        F.col("n").alias("plays"), (F.col("n") / F.col("_lane_total")).cast("double").alias("lane_share"),
    )


def cohort_effect(eligible: DataFrame, clean: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """How the cohort rules move each hero's shares: primary lanes and the largest shift."""
    elig = share_ops.lane_counts(eligible, spec)
    elig = elig.where(F.col("total") >= spec.min_support)
    elig_sh = elig.select("logymd", "heroid", F.col("total").alias("eligible_plays"), *lane_share_columns(spec=spec))
    elig_sh = elig_sh.withColumn("primary_eligible", F.get(ranked_lanes(spec), 0)["lane"])
    for lane in _lanes(spec):
        elig_sh = elig_sh.withColumnRenamed(f"{lane}_lane_pct", f"e_{lane}")
    cl = share_ops.lane_counts(clean, spec)
    cl_sh = cl.select("logymd", "heroid", F.col("total").alias("clean"), *lane_share_columns(spec=spec))
    cl_sh = cl_sh.withColumn("_primary", F.get(ranked_lanes(spec), 0)["lane"])
    # A null hero is a group like others.
    cl_sh = cl_sh.withColumnsRenamed({"logymd": "_logymd", "heroid": "_heroid"})
    same = (F.col("logymd") == F.col("_logymd")) & F.col("heroid").eqNullSafe(F.col("_heroid"))
    joined = elig_sh.join(cl_sh, same, "left").withColumn("clean", F.coalesce("clean", F.lit(0).cast("bigint")))
    enough = F.col("clean") >= spec.min_support
    shift = F.greatest(*[F.abs(F.col(f"e_{lane}") - F.col(f"{lane}_lane_pct")) for lane in _lanes(spec)])
    return joined.select(
        "logymd", "heroid", "eligible_plays", "clean", "primary_eligible",
        F.when(enough, F.col("_primary")).alias("primary_clean"),
        F.when(enough, shift).alias("max_shift"),
    )


def lane_share_intervals(counts: DataFrame, spec: AuditSpec = DEFAULT_SPEC, z: float = 1.96) -> DataFrame:
    """Wilson score interval of each lane's share, five rows per share row."""
    supported = counts.where((F.col("total") >= spec.min_support) & F.col("heroid").isNotNull())
    long = lane_long(supported, spec)
    n = F.col("total").cast("double")
    p = F.col("n") / n
    z2 = z * z
    center = (p + F.lit(z2) / (2 * n)) / (1 + F.lit(z2) / n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n)) / (1 + F.lit(z2) / n)
    return long.select(
        "logymd", "heroid", "lane", F.col("total").alias("plays"),
        rounded_share(F.col("n"), F.col("total"), spec).alias("share"),
        (center - half).alias("low"), (center + half).alias("high"),
    )


def lane_code_mix(clean: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw lane codes per day with their lane and their fraction of that lane's plays."""
    labels = {lane: spec.label(lane) for lane in _lanes(spec)}
    label = F.create_map(*[x for lane, lab in labels.items() for x in (F.lit(lane), F.lit(lab))])
    per_code = clean.groupBy("logymd", "roadsort").agg(F.count(F.lit(1)).alias("plays"))
    per_code = per_code.withColumn("lane", F.try_element_at(label, lane_name(F.col("roadsort"), spec)))
    lane_total = F.sum("plays").over(Window.partitionBy("logymd", "lane"))
    return per_code.select("logymd", "roadsort", "lane", "plays", (F.col("plays") / lane_total).cast("double").alias("lane_fraction"))


def share_rounding_residue(shares: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Share rows whose rounded shares, summed exactly, differ from one."""
    scale = 10 ** spec.share_decimals
    units = sum(F.round(F.col(f"{lane}_lane_pct") * scale).cast("long") for lane in _lanes(spec))
    return shares.withColumn("_units", units).where(F.col("_units") != scale).select(
        "logymd", "heroid", (F.col("_units") / F.lit(float(scale))).alias("share_sum")
    )


def hero_support_drops(counts: DataFrame, days: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Heroes with shares on a requested day but none on the next calendar day, also requested.

    ``days`` holds the requested days in a ``logymd`` column. Each hero's days
    are read in order once (a window over the hero's days, never the whole
    day), so the next day's plays come from ``lead`` instead of a self-join.
    """
    by_day = Window.partitionBy("heroid").orderBy("logymd")
    next_day = F.date_format(F.date_add(F.to_date("logymd"), 1), "yyyy-MM-dd")
    rows = counts.where(F.col("heroid").isNotNull()).select(
        "heroid", F.col("total").alias("plays_before"), next_day.alias("_next"),
        F.lead("logymd").over(by_day).alias("_lead_day"), F.lead("total").over(by_day).alias("_lead_total"),
    )
    plays_now = F.when(F.col("_lead_day") == F.col("_next"), F.col("_lead_total")).otherwise(F.lit(0).cast("bigint"))
    drops = rows.where(F.col("plays_before") >= spec.min_support).select(
        F.col("_next").alias("logymd"), "heroid", "plays_before", plays_now.alias("plays_now")
    )
    return drops.where(F.col("plays_now") < spec.min_support).join(days, "logymd", "left_semi")


def hero_play_concentration(counts: DataFrame) -> DataFrame:
    """Per day: plays, distinct heroes, the top hero's share and the top ten's share.

    One window ranks each day's heroes (heroes with plays, not rows), and one
    aggregation over the same day partition takes the totals and the top ten.
    """
    rank = Window.partitionBy("logymd").orderBy(F.col("heroid").isNull(), F.desc("total"), F.asc("heroid"))
    ranked = counts.select("logymd", "heroid", "total", F.when(F.col("heroid").isNotNull(), F.row_number().over(rank)).alias("_place"))
    day = ranked.groupBy("logymd").agg(
        F.sum("total").alias("plays"),
        F.count("heroid").alias("heroes"),
        F.max(F.when(F.col("_place") == 1, F.col("heroid"))).alias("top_hero"),
        F.max(F.when(F.col("_place") == 1, F.col("total"))).alias("_top_n"),
        F.sum(F.when(F.col("_place") <= 10, F.col("total"))).alias("_top10_n"),
    )
    return day.select(
        "logymd", F.col("plays").cast("bigint").alias("plays"), F.col("heroes").cast("bigint").alias("heroes"), "top_hero",
        (F.col("_top_n") / F.col("plays")).cast("double").alias("top_share"),
        (F.col("_top10_n") / F.col("plays")).cast("double").alias("top10_share"),
    )


def battle_lane_composition(clean: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean plays of each battle in each lane."""
    counts = clean.groupBy("logymd", "battleid").agg(*lane_count_columns(F.col("roadsort"), spec, suffix=""))
    total = sum(F.col(lane) for lane in _lanes(spec))
    return counts.select("logymd", "battleid", total.cast("bigint").alias("plays"), *_lanes(spec))


def account_hero_pool(eligible: DataFrame) -> DataFrame:
    """Per account: plays, distinct heroes, the most played hero and its share.

    Counting per (account, hero) first keeps a hyperactive account's work
    spread over the partial aggregation.
    """
    per_pair = eligible.where(F.col("accountid").isNotNull()).groupBy("accountid", "heroid").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.when(F.col("heroid").isNotNull(), F.struct(F.col("n"), (-F.col("heroid")).alias("neg_hero"))))
    per_account = per_pair.groupBy("accountid").agg(
        F.sum("n").alias("plays"), F.count("heroid").alias("heroes"), best.alias("_best")
    )
    return per_account.select(
        "accountid", F.col("plays").cast("bigint").alias("plays"), F.col("heroes").cast("bigint").alias("heroes"),
        (-F.col("_best.neg_hero")).alias("top_hero"), (F.col("_best.n") / F.col("plays")).cast("double").alias("top_share"),
    )
