"""Deletes passages that an earlier document, or an earlier part of the same one, already holds.

A passage is a run of at least ``sure_words`` words, wherever in a line it begins
or ends. Every window of so many words is looked for in the whole corpus, and its
words are deleted where an earlier place holds the same window. Order is by doc_id,
then text, then word, so the first copy of each passage stays.

Most windows occur once, and winnowing leaves them out. Each window selects the
gram of ``gram_words`` words with the smallest hash in it; equal windows select
equal grams. The neighbouring windows that select one gram form a stretch.

1. Stretches whose gram occurs once hold no repeated window.
2. A stretch that equals an earlier one is repeated as a whole.
3. The windows of the other stretches are hashed one by one. Each hash has a first
   place of its own, so what follows or precedes a frequent sentence is compared
   with all places that hold it, and never pair by pair.

Defined cases: a null text stays null, and texts without repeated passages stay
as they are; blank lines stay, and lines that lose all words go; a passage that
overlaps its own copy stays once; a null doc_id sorts last; rows with equal id and
text count as one document and are treated alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanedrift.llm.shared import SPACES, spread_bits, written

GRAM_WORDS = 25
SURE_WORDS = 50
HAS_WORD = r"[^\x20\x09-\x0D]"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))
_PART_BYTES = 1 << 19  # text that is hashed at once
_ODD = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse."""
    return tuple(np.cumprod(np.full(1 << bits, x, dtype=np.uint64)) for x in (_ODD, pow(_ODD, -1, 1 << 64)))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each start and end; long runs cost no more than short ones."""
    up, down = _powers(len(values).bit_length())
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)])
    return spread_bits((running[ends] - running[starts]) * down[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin, with the end of the last."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    parted = np.ones(len(data) + 1, dtype=bool)  # no word goes on over this place
    parted[1:-1] = ~(inside[1:] & inside[:-1])
    parted[offsets] = True
    starts, ends = np.flatnonzero(inside & parted[:-1]), np.flatnonzero(inside & parted[1:]) + 1
    return run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends), np.searchsorted(starts, offsets)


def stretches(hashes: np.ndarray, bounds: np.ndarray, gram_words: int, sure_words: int) -> tuple[np.ndarray, ...]:
    """First and last window, hash of the gram and hash of all words, for every stretch of texts given by their words' hashes."""
    inside = np.arange(sure_words, len(hashes) + 1) <= np.repeat(bounds[1:], np.diff(bounds))[: max(len(hashes) - sure_words + 1, 0)]
    windows = np.flatnonzero(inside)
    if not len(windows):
        return windows, windows, np.empty(0, np.uint64), np.empty(0, np.uint64)
    starts = np.arange(len(hashes) - gram_words + 1)
    grams = run_hashes(hashes, starts, starts + gram_words)
    # The first of the smallest grams, so that equal windows select the same place in them.
    chosen = np.arange(len(inside))
    chosen = (chosen + np.lib.stride_tricks.sliding_window_view(grams, sure_words - gram_words + 1).argmin(axis=1))[windows]
    changes = chosen[1:] != chosen[:-1]
    first, last = windows[np.r_[True, changes]], windows[np.r_[changes, True]]
    return first, last, grams[chosen[np.r_[True, changes]]], run_hashes(hashes, first, last + sure_words)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in smaller ones of about ``_PART_BYTES`` of text; a longer text comes alone."""
    for batch in batches:
        sizes = np.array(pc.binary_length(batch["text"]).fill_null(0), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _PART_BYTES)) + 1
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def _rows(part: pa.RecordBatch, owner: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """``doc_id`` and ``text_hash`` of each row's document, and further columns."""
    arrays = {name: part[name].take(pa.array(owner)) for name in ("doc_id", "text_hash")}
    return pa.RecordBatch.from_pydict(arrays | {name: pa.array(x.view(np.int64)) for name, x in columns.items()})


def _stretches(gram_words: int, sure_words: int):
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            hashes, bounds = word_hashes(part["text"])
            first, last, grams, whole = stretches(hashes, bounds, gram_words, sure_words)
            owner = np.searchsorted(bounds, first, side="right") - 1
            yield _rows(part, owner, gram=grams, whole=whole, first=first - bounds[owner], last=last - bounds[owner])

    return select


def _windows(sure_words: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            hashes, bounds = word_hashes(part["text"])
            packed = np.array(part["runs"].flatten(), dtype=np.int64)
            owner = np.repeat(np.arange(len(part)), np.array(pc.list_value_length(part["runs"]), dtype=np.int64))
            first, last = packed >> 32, packed & 0xFFFFFFFF
            sizes = last - first + 1
            at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            owner = np.repeat(owner, sizes)
            start = at + bounds[owner]
            yield _rows(part, owner, window=run_hashes(hashes, start, start + sure_words), first=at)

    return hashed


def _by_document(runs: DataFrame) -> DataFrame:
    """``first`` and ``last`` of all runs of a document as one array of numbers; at most a few for each of its words."""
    packed = F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")
    return runs.groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set(packed).alias("runs"))


def repeated_runs(docs: DataFrame, gram_words: int = GRAM_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """``doc_id, text_hash`` and the ``first`` and ``last`` word of runs that an earlier place holds; runs may overlap."""
    texts = docs.where(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")
    )
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "first")
    found = written(
        texts.mapInArrow(_stretches(gram_words, sure_words), "doc_id long, text_hash long, gram long, whole long, first long, last long"), "stretches"
    )
    # Grams and origins are tables of their own, so that a join can split the rows of a frequent one over tasks.
    shared = written(found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "shared-grams")
    found = written(found.join(shared, "gram"), "shared-stretches")

    def first_places(rows: DataFrame, key: str, *others: Column) -> DataFrame:
        return rows.groupBy(key).agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("n"), *others)

    def later(rows: DataFrame, origins: DataFrame, key: str, last: Column) -> DataFrame:
        """The words of all rows but the first with an equal key."""
        same = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("text_hash") == F.col("origin.text_hash"))
        # A copy that overlaps the first one leaves it whole.
        first = F.when(same, F.greatest("first", F.col("origin.first") + sure_words)).otherwise(F.col("first"))
        return rows.join(origins.where("n > 1").select(key, "origin"), key).where(place > F.col("origin")).select(
            "doc_id", "text_hash", first.alias("first"), last.alias("last")
        )

    # Stretches of equal words have the same gram and length.
    origins = written(first_places(found, "whole", F.min("gram").alias("gram"), F.min(F.col("last") - F.col("first")).alias("more")), "first-stretches")
    whole = later(found, origins, "whole", F.col("last") + sure_words - 1)
    several = written(origins.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "unclear-grams")
    unclear = origins.join(several, "gram").select("origin.doc_id", "origin.text_hash", "origin.first", (F.col("origin.first") + F.col("more")).alias("last"))
    wanted = _by_document(unclear)
    windows = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_hash"))).select(
        "doc_id", "text_hash", "text", "runs"
    )
    windows = written(windows.mapInArrow(_windows(sure_words), "doc_id long, text_hash long, window long, first long"), "windows")
    repeated = written(first_places(windows, "window").where("n > 1"), "first-windows")
    single = later(windows, repeated, "window", F.col("first") + sure_words - 1)
    return whole.union(single).where("first <= last")


def without_words(text: bytes, runs: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the words of all runs, and the number of lines that lost any."""
    lines = text.split(b"\n")
    ends = np.cumsum([len(line.split()) for line in lines])
    steps = np.zeros(ends[-1] + 1, dtype=np.int64)
    np.add.at(steps, runs >> 32, 1)
    np.add.at(steps, (runs & 0xFFFFFFFF) + 1, -1)
    gone = np.cumsum(steps)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(gone)])
    left, changed, begin = [], 0, 0
    for line, end in zip(lines, ends.tolist()):
        lost = before[end] - before[begin]
        changed += int(lost > 0)
        if not lost:
            left.append(line)
        elif lost < end - begin:
            # What stays between deleted words keeps its own white space.
            spans = [m.span() for m in _WORD.finditer(line)]
            edges = np.flatnonzero(np.diff(np.r_[True, gone[begin:end], True].astype(np.int8)))
            left.append(
                b" ".join(
                    line[spans[a][0] if a else 0 : spans[b - 1][1] if b < len(spans) else len(line)] for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())
                )
            )
        begin = end
    return b"\n".join(left), changed


def _delete(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    done = [(None, 0) if run is None else without_words(text, np.asarray(run, np.int64)) for text, run in zip(texts, runs)]
    return pd.DataFrame({"text": [text for text, _ in done], "deleted": [n for _, n in done]})


def dedup_lines(docs: DataFrame, gram_words: int = GRAM_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """``row`` (the input row), ``text`` without repeated passages, and the number of lines that lost words to it, ``deleted``."""
    runs = _by_document(repeated_runs(docs, gram_words, sure_words))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    both = packed.join(runs, F.col("row.doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("row.text") == F.col("_hash")), "left")
    # Not deterministic, so that a filter on its result does not run it again.
    delete = F.pandas_udf(_delete, "text binary, deleted long").asNondeterministic()
    changed = F.col("runs").isNotNull()
    done = both.select("row", changed.alias("changed"), delete(F.when(changed, F.col("row.text").cast("binary")), "runs").alias("done"))
    return done.select("row", F.when(F.col("changed"), F.col("done.text").cast("string")).otherwise(F.col("row.text")).alias("text"), "done.deleted")


def without_repeats(docs: DataFrame, gram_words: int = GRAM_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """The rows of ``docs`` with repeated passages deleted; rows that lose their last word this way go, too.

    A column ``n_chars`` is brought up to date.
    """
    deduped = dedup_lines(docs, gram_words, sure_words).where((F.col("deleted") == 0) | F.col("text").rlike(HAS_WORD))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("deleted") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return deduped.select(row.alias("row")).select("row.*")
