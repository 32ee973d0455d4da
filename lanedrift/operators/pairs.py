"""Hero pair co-occurrence in complete battles without emitting pairs per battle.

Each battle's distinct heroes are gathered (at most the number of heroes, which
does not grow with the logs). Each task then builds the battle-by-hero
incidence matrix of its partition and multiplies it by its own transpose, so it
emits at most one row per hero pair and day, however many battles it holds,
plus one row per day, with null heroes, holding the number of battles it saw.
Spark sums those partial counts after one exchange; window functions then
attach each hero's own count and the day's battle count, so the cohort is
computed once and no count is joined back to the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTIAL_SCHEMA = "logymd string, hero_a long, hero_b long, battles long"

# Battles multiplied per chunk; keeps the incidence matrix a few megabytes.
_CHUNK = 20000


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    ids: dict[str, np.ndarray] = {}
    pending: dict[str, list[np.ndarray]] = {}
    seen: dict[str, int] = {}

    def flush(day: str, sets: list[np.ndarray]) -> None:
        heroes = np.unique(np.concatenate(sets)) if sets else np.empty(0, dtype=np.int64)
        known = ids.get(day)
        if known is not None:
            heroes = np.union1d(known, heroes)
            grown = np.zeros((len(heroes), len(heroes)), dtype=np.int64)
            pos = np.searchsorted(heroes, known)
            grown[np.ix_(pos, pos)] = totals[day]
            totals[day] = grown
        else:
            totals[day] = np.zeros((len(heroes), len(heroes)), dtype=np.int64)
        ids[day] = heroes
        for start in range(0, len(sets), _CHUNK):
            chunk = sets[start:start + _CHUNK]
            rows = np.repeat(np.arange(len(chunk)), [len(s) for s in chunk])
            cols = np.searchsorted(heroes, np.concatenate(chunk))
            incidence = np.zeros((len(chunk), len(heroes)), dtype=np.float32)
            incidence[rows, cols] = 1.0
            totals[day] += np.rint(incidence.T @ incidence).astype(np.int64)

    for batch in batches:
        for day, group in batch.groupby("logymd", sort=False):
            seen[day] = seen.get(day, 0) + len(group)
            pending.setdefault(day, []).extend(np.asarray(h, dtype=np.int64) for h in group["heroes"])
            if len(pending[day]) >= _CHUNK:
                flush(day, pending.pop(day))
    for day, sets in pending.items():
        flush(day, sets)
    for day, counts in totals.items():
        heroes = ids[day]
        a, b = np.nonzero(np.triu(counts))
        yield pd.DataFrame({"logymd": day, "hero_a": heroes[a], "hero_b": heroes[b], "battles": counts[a, b]})
    if seen:
        no_hero = pd.array([None] * len(seen), dtype="Int64")
        yield pd.DataFrame({"logymd": list(seen), "hero_a": no_hero, "hero_b": no_hero, "battles": list(seen.values())})


def hero_pair_cooccurrence(clean: DataFrame) -> DataFrame:
    """Per day and hero pair (``hero_a < hero_b``): battles with both, and lift.

    ``lift = battles * B / (battles with hero_a * battles with hero_b)`` where ``B``
    is the day's battles with clean plays. A battle whose clean plays all lack a
    hero counts in ``B`` only (``collect_set`` skips nulls, leaving an empty set).
    """
    sets = clean.groupBy("logymd", "battleid").agg(F.array_sort(F.collect_set("heroid")).alias("heroes"))
    partial = sets.select("logymd", "heroes").mapInPandas(_partial_counts, PARTIAL_SCHEMA)
    counts = partial.groupBy("logymd", "hero_a", "hero_b").agg(F.sum("battles").cast("long").alias("battles"))
    # Per day the counts hold one row per hero pair, one per hero (hero_a = hero_b) and
    # one day total (null heroes), so each window below sees a bounded group.
    alone = F.max(F.when(F.col("hero_a") == F.col("hero_b"), F.col("battles")))
    day_total = F.max(F.when(F.col("hero_a").isNull(), F.col("battles")))
    scored = counts.select(
        "logymd", "hero_a", "hero_b", "battles",
        alone.over(Window.partitionBy("logymd", "hero_a")).alias("_na"),
        alone.over(Window.partitionBy("logymd", "hero_b")).alias("_nb"),
        day_total.over(Window.partitionBy("logymd")).alias("_B"),
    )
    return scored.where(F.col("hero_a") < F.col("hero_b")).select(
        "logymd", "hero_a", "hero_b", "battles",
        (F.col("battles") * F.col("_B") / (F.col("_na") * F.col("_nb"))).cast("double").alias("lift"),
    )
