"""Document quality from its lines: a linear-chain conditional random field.

Each line is good or bad. What speaks for either are shares measured on the line and
on its neighbours (symbols, capitals, digits, punctuation, repeated words and so on),
and the labels of neighbouring lines depend on each other. The forward-backward
algorithm gives every line's probability of being good; a document's score is their
mean, weighted by the lines' lengths.

The field is fitted on a bounded sample of labelled documents, whose lines take the
document's label. Its few dozen weights are then applied to every whole text. Neither
language, source nor id is an input.

Defined cases: a null text is scored like an empty one, which is a single empty line;
documents with contradicting labels are not used for fitting; without usable labels
every score is 0.5; rows with equal texts get equal scores.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanedrift.llm.shared import slices

SAMPLE_DOCUMENTS = 4000  # labelled documents that the field is fitted on
SAMPLE_LINES = 400  # longer documents are not used for fitting
STEPS, RATE, PENALTY = 250, 0.1, 1e-3
FEATURES = (
    "length", "capitals", "digits", "symbols", "punctuation", "letters", "word length", "same word again", "distinct words", "empty"
)
_FACTOR = 0x9E3779B97F4A7C15
_LOWER, _UPPER, _DIGIT, _SPACE, _POINT, _SYMBOL = range(6)


@cache
def _classes() -> np.ndarray:
    """Class of each character of the basic plane."""
    kinds = {"L": _LOWER, "M": _LOWER, "N": _DIGIT, "Z": _SPACE, "C": _SPACE}
    table = [kinds.get(unicodedata.category(chr(c))[0], _SYMBOL) for c in range(1 << 16)]
    for c in range(1 << 16):
        if unicodedata.category(chr(c)) in ("Lu", "Lt"):
            table[c] = _UPPER
    for c in ".,;:?!'\"()-¿¡’“”„«»–—":
        table[ord(c)] = _POINT
    return np.array(table, dtype=np.uint8)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, for hashes of substrings from running sums."""
    inverse = pow(_FACTOR, -1, 1 << 64)
    return tuple(np.cumprod(np.full(1 << bits, f, dtype=np.uint64), dtype=np.uint64) for f in (_FACTOR, inverse))


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of the lines of all texts, one text after the other, and each text's number of lines."""
    texts = [text or "" for text in texts]
    counts = np.array([text.count("\n") + 1 for text in texts], dtype=np.int64)
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    ends = np.flatnonzero(points == 10)
    n, lengths = len(ends), np.diff(np.r_[-1, ends]) - 1
    kinds = np.where(points < 1 << 16, _classes()[np.minimum(points, 0xFFFF)], _SYMBOL)
    line = np.repeat(np.arange(n), lengths + 1)
    found = np.bincount(line * 6 + kinds, minlength=n * 6).reshape(n, 6)
    found[:, _SPACE] -= 1  # the line's end
    is_space = kinds == _SPACE
    starts = np.flatnonzero(~is_space & np.r_[True, is_space[:-1]])
    stops = np.flatnonzero(~is_space & np.r_[is_space[1:], True]) + 1
    power, inverse = _powers(max(16, int(len(points)).bit_length()))
    running = np.r_[np.uint64(0), np.cumsum((points.astype(np.uint64) + np.uint64(1)) * power[: len(points)], dtype=np.uint64)]
    words = (running[stops] - running[starts]) * inverse[starts]
    of_line = line[starts]
    n_words = np.bincount(of_line, minlength=n)
    again = np.bincount(of_line[1:][(words[1:] == words[:-1]) & (of_line[1:] == of_line[:-1])], minlength=n)
    distinct = np.bincount(of_line[np.unique(words + of_line.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), return_index=True)[1]], minlength=n)
    filled = np.maximum(lengths - found[:, _SPACE], 1)
    letters = found[:, _LOWER] + found[:, _UPPER]
    some = np.maximum(n_words, 1)
    features = np.stack(
        [
            np.log1p(lengths), found[:, _UPPER] / np.maximum(letters, 1), found[:, _DIGIT] / filled, found[:, _SYMBOL] / filled,
            found[:, _POINT] / filled, letters / filled, np.minimum(filled / some, 50), again / some, distinct / some, n_words == 0,
        ],
        axis=1,
    )
    return features, lengths, counts


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features with those of the line before and after it in the same text, or zeros."""
    last = np.cumsum(counts) - 1
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[last - counts + 1] = 0
    after[last] = 0
    return np.concatenate([features, before, after], axis=1)


@dataclass(frozen=True)
class LineField:
    """Weights of the field. ``change[a, b]`` speaks for label b (1: good) after label a."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    change: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return np.concatenate([(features - self.centre) / self.scale, np.ones((len(features), 1))], axis=1)


def _steps(counts: np.ndarray) -> list[np.ndarray]:
    """Places of the first lines of all texts, of the second lines, and so on; longest texts first."""
    order = np.argsort(-counts, kind="stable")
    starts, ordered = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-ordered, -np.arange(counts.max(initial=0)), side="left")
    return [starts[:n] + t for t, n in enumerate(active)]


def messages(own: np.ndarray, steps: list[np.ndarray], change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of every line that come from the lines before it and from those after it."""
    before, after = np.zeros(len(own)), np.zeros(len(own))
    (t00, t01), (t10, t11) = change
    for last, here in zip(steps, steps[1:]):
        last = last[: len(here)]
        odds = own[last] + before[last]
        before[here] = np.logaddexp(t01, odds + t11) - np.logaddexp(t00, odds + t10)
    for here, last in zip(steps[-2::-1], steps[:0:-1]):
        odds = own[last] + after[last]
        after[here[: len(last)]] = np.logaddexp(t10, odds + t11) - np.logaddexp(t00, odds + t01)
    return before, after


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_field(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> LineField:
    """Maximum likelihood with a small penalty, by gradient ascent; ``labels`` holds one label per line."""
    width = features.shape[1]
    if len(features) == 0 or labels.min() == labels.max():
        return LineField(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    field = LineField(features.mean(axis=0), features.std(axis=0) + 1e-3, np.zeros(width + 1), np.zeros((2, 2)))
    x, steps = field.evidence(features), _steps(counts)
    left = np.concatenate([a[: len(b)] for a, b in zip(steps, steps[1:])] or [np.empty(0, np.int64)])
    right = np.concatenate(steps[1:] or [np.empty(0, np.int64)])
    seen = np.bincount(labels[left] * 2 + labels[right], minlength=4)
    values = np.zeros(width + 5)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        change, own = values[-4:].reshape(2, 2), x @ values[:-4]
        before, after = messages(own, steps, change)
        good = _sigmoid(own + before + after)
        a, b = (own + before)[left], (own + after)[right]
        joint = np.stack([np.full(len(a), change[0, 0]), b + change[0, 1], a + change[1, 0], a + b + change[1, 1]], axis=1)
        joint = np.exp(joint - joint.max(axis=1, keepdims=True))
        joint /= joint.sum(axis=1, keepdims=True)
        slope = np.concatenate([(labels - good) @ x, seen - joint.sum(axis=0)]) / len(x) - PENALTY * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(field.centre, field.scale, values[:-4], values[-4:].reshape(2, 2))


def text_scores(texts: list[str | None], field: LineField) -> np.ndarray:
    """Length-weighted mean probability of good lines, for each text."""
    features, lengths, counts = line_features(texts)
    own = field.evidence(with_neighbours(features, counts)) @ field.weights
    before, after = messages(own, _steps(counts), field.change)
    good, weight, first = _sigmoid(own + before + after), lengths + 1.0, np.cumsum(counts) - counts
    return np.clip(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first), 0, 1)


def _sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in slices([batch], "text"):
            features, _, counts = line_features(part["text"].tolist())
            near = np.split(with_neighbours(features, counts), np.cumsum(counts)[:-1])
            yield pd.DataFrame({"features": [x.tobytes() for x in near], "label": part["label"]})


def fit_quality(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fits the field on up to ``SAMPLE_DOCUMENTS`` documents of ``labels(doc_id, quality)``, chosen by a hash of their id."""
    clear = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("label"), F.max("quality").alias("other")
    ).where("label = other")
    chosen = clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).select(F.col("doc_id").alias("_doc_id"), "label")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc_id")).where(
        F.size(F.split(F.coalesce("text", F.lit("")), "\n")) <= SAMPLE_LINES
    )
    sample = texts.select("text", F.col("label").cast("int").alias("label")).limit(SAMPLE_DOCUMENTS).mapInPandas(
        _sampled, "features binary, label int"
    ).toPandas()
    width = 3 * len(FEATURES)
    lines = [np.frombuffer(x).reshape(-1, width) for x in sample["features"]]
    counts = np.array([len(x) for x in lines], dtype=np.int64)
    return fit_field(np.concatenate([np.empty((0, width)), *lines]), counts, np.repeat(sample["label"].to_numpy(dtype=np.int64), counts))


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id, score`` of every row; 1 is best."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, "text"):
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": text_scores(part["text"].tolist(), field)})

    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
