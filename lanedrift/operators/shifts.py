"""Changes of a hero's lane use over time: their day, their source, and whether they follow the configuration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.functions.lanes import lane_count_columns
from lanedrift.operators.quality import local_day
from lanedrift.spec import DEFAULT_SPEC, AuditSpec


def _add(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def config_responses(changes: DataFrame, sheets: DataFrame, counts: DataFrame, span: int = 3, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Per newly declared primary lane: its share of the hero's plays in the ``span`` days before and after.

    ``changes`` are sheet version differences, ``sheets`` the files with their save
    times, ``counts`` plays per day, hero and lane. The day of the change itself
    belongs to neither side. Each change takes its own days from ``counts``, one row
    a day and hero, so that overlapping periods do not disturb each other.
    """
    declared = changes.where(
        (F.col("change") == "changed") & F.col("new_primary").isNotNull() & ~F.col("new_primary").eqNullSafe(F.col("old_primary"))
    )
    saved = sheets.select(F.col("path").alias("new_path"), local_day("modificationTime", spec.day_utc_offset_hours).alias("change_day"))
    offsets = F.array(*[F.lit(i) for i in range(-span, span + 1) if i])
    days = declared.join(saved, "new_path").select(
        "new_path", "heroid", "change_day", "old_primary", "new_primary", F.explode(offsets).alias("offset")
    ).withColumn("logymd", F.date_format(F.date_add(F.to_date("change_day"), F.col("offset")), "yyyy-MM-dd"))
    used = days.join(counts, ["logymd", "heroid"], "left")
    in_lane = F.coalesce(*[F.when(F.col("new_primary") == spec.label(lane), F.col(f"{lane}_n")) for lane in spec.lane_order])
    sides = {"before": F.col("offset") < 0, "after": F.col("offset") > 0}
    sums = used.groupBy("new_path", "heroid", "change_day", "old_primary", "new_primary").agg(
        *[F.coalesce(F.sum(F.when(side, F.col("total"))), F.lit(0)).cast("bigint").alias(f"plays_{name}") for name, side in sides.items()],
        *[F.sum(F.when(side, in_lane)).alias(f"_{name}") for name, side in sides.items()],
    )
    share = {name: F.when(F.col(f"plays_{name}") > 0, F.col(f"_{name}") / F.col(f"plays_{name}")) for name in sides}
    return sums.select(
        "new_path", "heroid", "change_day", "old_primary", "new_primary", "plays_before", "plays_after",
        share["before"].alias("share_before"), share["after"].alias("share_after"), (share["after"] - share["before"]).alias("shift"),
    )


def shift_sources(clean: DataFrame, week_start: str, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """How a hero's lane shares changed from the week before ``week_start`` to the week from it, and through whom.

    ``switch_part`` is what accounts that played the hero in both weeks changed
    themselves; ``crowd_part`` is the rest, due to other accounts and other numbers of
    plays. ``clean`` holds the plays of both weeks. They are counted per hero and
    account first, so that a hero with many plays is spread over tasks.
    """
    is_after = F.col("logymd") >= week_start
    lanes = spec.lane_order
    count = lambda side, name: [F.count_if(side & F.col("roadsort").isin(*spec.log_lane_codes[lane])).alias(f"{name}_{lane}") for lane in lanes]
    per_account = clean.where(F.col("heroid").isNotNull()).groupBy("heroid", "accountid").agg(*count(~is_after, "before"), *count(is_after, "after"))
    before, after = (_add([F.col(f"{name}_{lane}") for lane in lanes]) for name in ("before", "after"))
    returns = F.col("accountid").isNotNull() & (before > 0) & (after > 0)
    switched = [
        F.sum(F.when(returns, F.col(f"after_{lane}") - after * F.col(f"before_{lane}") / before)).alias(f"switched_{lane}") for lane in lanes
    ]
    per_hero = per_account.groupBy("heroid").agg(
        F.sum(before).alias("plays_before"), F.sum(after).alias("plays_after"), F.count_if(returns).alias("returning"),
        *[F.sum(f"{name}_{lane}").alias(f"{name}_{lane}") for name in ("before", "after") for lane in lanes], *switched,
    ).where((F.col("plays_before") >= spec.min_support) & (F.col("plays_after") >= spec.min_support))
    rows = per_hero.select("heroid", "plays_before", "plays_after", "returning", F.explode(F.array(*[
        F.struct(
            F.lit(spec.label(lane)).alias("lane"), (F.col(f"before_{lane}") / F.col("plays_before")).alias("share_before"),
            (F.col(f"after_{lane}") / F.col("plays_after")).alias("share_after"),
            F.coalesce(F.col(f"switched_{lane}") / F.col("plays_after"), F.lit(0.0)).alias("switch_part"),
        ) for lane in lanes
    ])).alias("use"))
    shift = F.col("use.share_after") - F.col("use.share_before")
    return rows.select(
        "heroid", "use.lane", "plays_before", "plays_after", "returning", "use.share_before", "use.share_after", shift.alias("shift"),
        "use.switch_part", (shift - F.col("use.switch_part")).alias("crowd_part"),
    )


def shift_days(counts: DataFrame, spec: AuditSpec = DEFAULT_SPEC, within: float = 1e-6) -> DataFrame:
    """The day that parts each hero's plays into the two most unlike halves, by the likelihood ratio of their lane use.

    ``counts`` has a row for each day and hero; the windows run over one hero's days.
    Days that part it as strongly as the best, up to ``within``, give way to the earliest.
    """
    lanes = spec.lane_order
    hero = Window.partitionBy("heroid")
    earlier = hero.orderBy("logymd").rowsBetween(Window.unboundedPreceding, -1)
    sides = counts.where(F.col("heroid").isNotNull()).select(
        "heroid", "logymd", *[F.coalesce(F.sum(f"{lane}_n").over(earlier), F.lit(0)).alias(f"before_{lane}") for lane in lanes],
        *[F.sum(f"{lane}_n").over(hero).alias(f"all_{lane}") for lane in lanes],
    ).withColumns({f"after_{lane}": F.col(f"all_{lane}") - F.col(f"before_{lane}") for lane in lanes})
    total = {name: _add([F.col(f"{name}_{lane}") for lane in lanes]) for name in ("before", "after", "all")}
    terms = [
        F.when(n > 0, n * F.log(n * total["all"] / (total[name] * F.col(f"all_{lane}")))).otherwise(0.0)
        for name in ("before", "after") for lane in lanes for n in [F.col(f"{name}_{lane}")]
    ]
    most = lambda name: F.array_max(F.array(*[
        F.struct(F.col(f"{name}_{lane}").alias("n"), F.lit(-i).alias("tie"), F.lit(spec.label(lane)).alias("lane")) for i, lane in enumerate(lanes)
    ]))["lane"]
    cuts = sides.withColumns({"plays_before": total["before"], "plays_after": total["after"]}).where(
        (F.col("plays_before") >= spec.min_support) & (F.col("plays_after") >= spec.min_support)
    ).withColumn("strength", 2 * _add(terms)).withColumn("_most", F.max("strength").over(hero))
    first = F.row_number().over(hero.orderBy("logymd"))
    return cuts.where(F.col("strength") >= F.col("_most") - within).withColumn("_place", first).where(F.col("_place") == 1).select(
        "heroid", F.col("logymd").alias("change_day"), "plays_before", "plays_after", most("before").alias("lane_before"),
        most("after").alias("lane_after"), "strength",
    )


def count_lanes_and_ranks(clean: DataFrame, ranks: list[int], spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Plays per day, hero and lane for each lowest rank of ``ranks``, counted in one pass.

    A play is counted once, under the highest of these ranks that it reaches, and then
    taken into the counts of all lower ones.
    """
    reached = F.size(F.filter(F.array(*[F.lit(rank) for rank in sorted(ranks)]), lambda rank: F.col("minranklevel") >= rank))
    bands = clean.where(reached > 0).groupBy("logymd", "heroid", reached.alias("reached")).agg(
        *lane_count_columns(F.col("roadsort"), spec), F.count(F.lit(1)).alias("total")
    )
    taken = F.slice(F.array(*[F.lit(rank) for rank in sorted(ranks)]), F.lit(1), F.col("reached"))
    names = [*[f"{lane}_n" for lane in spec.lane_order], "total"]
    return bands.withColumn("min_rank", F.explode(taken)).groupBy("logymd", "heroid", "min_rank").agg(*[F.sum(n).alias(n) for n in names])
