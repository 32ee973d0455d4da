"""Mixes sources to target weights along a training curriculum.

Every source has a weight that changes over training time, from 0 to 1. Its
integral is the source's share of all words taken; its running integral, scaled
to the words taken, is the source's cumulative demand. A source's documents form
one stream of words, repeated when the target is above the source's size. The
copy that starts at some word of the stream is read at the time at which demand
reaches that word, so each source runs through training as fast as its schedule
asks, and sorting all copies by time gives the training order.

Offsets in a source's stream are running sums. A source may hold a third of all
rows, so each source is first cut into buckets of bounded size by a hash: sums
run inside a bucket, and over one row per bucket.

Everything is a DataFrame operation. The choices depend on ids and sizes only,
so reruns agree.

Defined cases: a null text has no words; a document without words is never
taken; a null source is a source like others and sorts last; rows with equal
id, source and size share one decision; an empty table gives an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.llm.shared import words, written

# Points (time, weight) of a source's schedule, joined by straight lines from time 0 to time 1.
Schedule = tuple[tuple[float, float], ...]


@dataclass(frozen=True)
class MixSpec:
    """Schedules are dealt to the sources in name order and repeat.

    The defaults weigh sources 3, 1 and 2 over the whole training: the first kind
    fades, the second stays, the third grows.
    """

    schedules: tuple[Schedule, ...] = (((0.0, 4.0), (1.0, 2.0)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.0), (1.0, 3.0)))
    share: float = 1.5  # words taken, as a multiple of all words
    max_repeats: int = 2  # no source or document is taken more often
    bucket_rows: int = 20_000  # rows of a source whose offsets are summed together
    large_part: int = 64  # a document above this part of its source is kept away from the place where the stream is cut


def weight_of(schedule: Schedule) -> float:
    """Integral of the schedule over the whole training."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def time_of(schedule: Schedule, demand: Column) -> Column:
    """Time at which the running integral of the schedule reaches this fraction of its total."""
    area, before, result = demand * weight_of(schedule), 0.0, F.lit(1.0)
    pieces = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        inside, slope = area - before, (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(w0 * w0 + 2 * slope * inside, F.lit(0.0)))
        before += (t1 - t0) * (w0 + w1) / 2
        pieces.append((before, t0 + 2 * inside / F.greatest(w0 + root, F.lit(1e-12))))
    for until, value in reversed(pieces):
        result = F.when(area <= until, F.least(value, F.lit(1.0))).otherwise(result)
    return result


def source_targets(sizes: DataFrame, spec: MixSpec = MixSpec()) -> DataFrame:
    """Per source of ``sizes(source, size)``: rows, words, place in the list of schedules, and target words.

    Targets are in proportion to the weights, up to ``max_repeats`` times the
    source's size; what exceeds that goes to the others by weight. The windows
    without partitions run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").cast("long").alias("source_size"), F.count(F.lit(1)).alias("source_rows")
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(weight_of(s)) for s in spec.schedules])
    ranked = per_source.withColumn("schedule", ((F.row_number().over(by_name) - 1) % len(spec.schedules)).cast("int"))
    ranked = ranked.withColumn("weight", F.get(weights, F.col("schedule")))
    everything = Window.partitionBy()
    cap = F.col("source_size").cast("double") * spec.max_repeats
    # At the level where a source reaches its cap, the sources before it in this order are capped too.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    wanted = F.sum("source_size").over(everything) * spec.share
    filled = ranked.select(
        "*", wanted.alias("wanted"), F.sum(cap).over(filling).alias("capped_words"),
        (F.sum("weight").over(everything) - F.sum("weight").over(filling)).alias("weight_left"),
    ).withColumn("capped", F.col("capped_words") + cap / F.col("weight") * F.col("weight_left") <= F.col("wanted"))
    level = (F.col("wanted") - F.coalesce(F.sum(F.when(F.col("capped"), cap)).over(everything), F.lit(0.0))) / F.sum(
        F.when(~F.col("capped"), F.col("weight"))
    ).over(everything)
    target = F.when(F.col("capped"), cap).otherwise(F.least(cap, level * F.col("weight")))
    return filled.select("source", "source_size", "source_rows", "schedule", target.alias("target"))


def _fraction(*columns: Column) -> Column:
    """A hash of the columns as an even fraction in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def _with_starts(units: DataFrame, size: Column) -> DataFrame:
    """Adds ``start``, the words of the source's stream before each document; the stream runs by ``bucket``, then by ``at``."""
    bucket_words = units.groupBy("source", "bucket").agg(F.sum(size).alias("bucket_words"))
    along = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    starts = bucket_words.select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
        (F.sum("bucket_words").over(along) - F.col("bucket_words")).alias("bucket_start"),
    )
    inside = Window.partitionBy("source", "bucket").orderBy("at", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))
    summed = units.withColumn("_end", F.sum(size).over(inside)).join(starts, same)
    return summed.withColumn("start", F.col("bucket_start") + F.col("_end") - size).drop("_source", "_bucket", "bucket_start", "_end")


def plan_mix(docs: DataFrame, spec: MixSpec = MixSpec()) -> DataFrame:
    """Per distinct ``doc_id, source, size``: ``rows``, ``source_size``, ``target`` and ``positions``.

    ``positions`` holds the training time of every copy taken; none if it is empty.
    """
    sizes = written(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sizes, spec)
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    known = units.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    words_in, target, size = F.col("source_size").cast("double"), F.col("target"), (F.col("size") * F.col("rows")).cast("double")
    # The part of the source that is taken once more often than the rest.
    part = F.when(words_in > 0, target / words_in - F.floor(target / words_in)).otherwise(0.0)
    placed = known.withColumn("at", _fraction(F.col("doc_id"), F.col("size"))).withColumn(
        "large", size * spec.large_part > words_in
    )
    # Few documents are large; were one to sit where the stream is cut, the source would miss its target by its size.
    # So the number of copies is settled with large ones first or last by their hash: the cut falls between small ones.
    buckets = (F.floor(F.col("source_rows") / spec.bucket_rows) + 1).cast("long")
    by_hash = F.floor(F.col("at") * buckets)
    bucket = F.when(F.col("large") & (F.col("at") < part), F.lit(-1)).when(F.col("large"), buckets).otherwise(by_hash)
    cut = _with_starts(placed.withColumn("bucket", bucket.cast("long")), size)
    taken = [(copy * words_in + F.col("start") + size / 2 < target).cast("int") for copy in range(spec.max_repeats)]
    counted = cut.withColumn("copies", F.when(size > 0, sum(taken, F.lit(0))).otherwise(0)).drop("start")
    # The stream that is read: documents taken once more come before the cut, large and small ones mixed by their hash.
    side = (spec.max_repeats - F.col("copies")) * buckets
    offsets = _with_starts(counted.withColumn("bucket", (side + by_hash).cast("long")), size)
    times = []
    for copy in range(spec.max_repeats):
        demand = F.least(F.greatest((copy * words_in + F.col("start")) / target, F.lit(0.0)), F.lit(1.0))
        time = F.coalesce(*[F.when(F.col("schedule") == i, time_of(s, demand)) for i, s in enumerate(spec.schedules)])
        times.append(F.when(F.col("copies") > copy, time))
    return offsets.select(
        "doc_id", "source", "size", "rows", "source_size", "target", F.array_compact(F.array(*times)).alias("positions")
    )


def mix_report(docs: DataFrame, spec: MixSpec = MixSpec()) -> DataFrame:
    """Per row of ``docs``: its size, its source's size and target, the words taken of it, and its copies' times."""
    plan = plan_mix(docs, spec)
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.size("positions") * F.col("size")).cast("long").alias("taken"),
        "positions", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("_row"),
    ).drop("_row")


def mix(docs: DataFrame, spec: MixSpec = MixSpec()) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, range-sorted by training time."""
    taken = plan_mix(docs, spec).where(F.size("positions") > 0).select(
        F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "positions"
    )
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn(
        "size", F.size(words(F.col("row.text"))).cast("long")
    )
    same = (
        F.col("row.doc_id").eqNullSafe(F.col("_doc_id")) & F.col("row.source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    )
    copies = packed.join(taken, same).select("row", F.explode("positions").alias("position"))
    # The id breaks ties, so that equal times do not all land in one range.
    ordered = copies.repartitionByRange(F.col("position"), F.col("row.doc_id")).sortWithinPartitions("position", "row.doc_id")
    return ordered.select("row.*")
