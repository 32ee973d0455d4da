"""Encodes texts into the pieces of a SentencePiece model, and decodes them, with batched numpy.

Texts are cut into words, each with the space before it, and every distinct word is
encoded once. Words of equal length advance together through one Viterbi search: at
each character, hashes of all substrings that end there probe the sorted hashes of the
pieces, and the best piece is stored with its backpointer.

In a unigram model the best path has the largest sum of scores. A byte-pair model has
no such sum: its result is the one path in which no merge across the border of two
neighbouring pieces would have come first. So there the search follows only pieces that
may stand behind the last one, which gives exactly the model's own merges.

Long words seldom have others of their length to advance with. Each is then searched alone,
in blocks of characters, and visits only pieces that occur in it.

Characters without a piece become their UTF-8 bytes. The model's file is read once, by
the program that starts the job; its table of pieces travels with the tasks.

Defined cases: null and empty texts have no pieces, and decode to an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanedrift.llm.shared import slices

SPACE = 0x2581  # stands for a space in pieces
LONG_WORD = 32  # longer words are also cut where no piece could join two characters
FEW_WORDS = 32  # so few long words of one length are searched one by one
LONE_BLOCK = 1 << 16
_FACTOR = 0x9E3779B97F4A7C15
_NONE = -1


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_FACTOR, -1, 1 << 64)
    return tuple(np.r_[np.uint64(1), np.cumprod(np.full(count, f, dtype=np.uint64), dtype=np.uint64)] for f in (_FACTOR, inverse))


def _hashes(points: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any substring follows, one row per word."""
    power, _ = _powers(points.shape[-1])
    sums = np.cumsum((points.astype(np.uint64) + np.uint64(1)) * power[:-1], axis=-1, dtype=np.uint64)
    return np.concatenate([np.zeros((*points.shape[:-1], 1), np.uint64), sums], axis=-1)


def _sieve(keys: np.ndarray) -> np.ndarray:
    """Marks the leading bits of spread keys, so that most probes that miss need no search."""
    marks = np.zeros(1 << 19, dtype=bool)
    marks[_mark(keys)] = True
    return marks


def _mark(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(45)


@dataclass(frozen=True)
class PieceTable:
    """Pieces in the order of their merges (characters first), or by score in a unigram model."""

    keys: np.ndarray  # sorted hashes of the pieces
    places: np.ndarray  # place in the order, for each key
    ids: np.ndarray  # the model's id, by place
    scores: np.ndarray  # zero in a byte-pair model
    left: np.ndarray  # the two pieces that merge into each; itself for characters
    right: np.ndarray
    pairs: np.ndarray  # sorted left * size + right, and what they merge into
    merged: np.ndarray
    joined: np.ndarray  # sorted pairs of characters that are neighbours in some piece
    longest: int
    byte_ids: np.ndarray
    spaces: tuple[tuple[int, ...], ...]  # ids for runs of so many spaces
    contents: tuple[bytes, ...]  # what each id decodes to

    key_sieve: np.ndarray
    pair_sieve: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of the piece with each hash, or -1."""
        found = np.full(hashes.shape, _NONE)
        likely = np.nonzero(self.key_sieve[_mark(hashes)])
        probes = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == probes, self.places[at], _NONE)
        return found

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece b behind piece a, instead of first joining parts of both."""
        fits, open_, size = np.ones(len(a), dtype=bool), np.arange(len(a)), len(self.ids)
        a, b, limit = a.copy(), b.copy(), np.full(len(a), size + 1)
        while len(open_):
            key = a * size + b
            earlier = self.pair_sieve[_mark(key)]
            likely = np.flatnonzero(earlier)
            at = np.minimum(np.searchsorted(self.pairs, key[likely]), len(self.pairs) - 1)
            earlier[likely] = (self.pairs[at] == key[likely]) & (self.merged[at] < limit[likely])
            fits[open_[earlier]] = False
            # Undo the later of the two merges that touch the border.
            single_a, single_b = self.right[a] == a, self.left[b] == b
            undo_a = ~single_a & ((a > b) | single_b)
            limit = np.where(undo_a, a, b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            on = ~earlier & ~(single_a & single_b)
            open_, a, b, limit = open_[on], a[on], b[on], limit[on]
        return fits


class Borders:
    """Remembers which pieces may follow which; most pairs come up again and again."""

    def __init__(self, table: PieceTable):
        self.table, self.keys, self.fits = table, np.full(1 << 19, -1), np.zeros(1 << 19, dtype=bool)

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * len(self.table.ids) + b
        at = _mark(key)
        fits = self.fits[at]
        new = np.flatnonzero(self.keys[at] != key)
        if len(new):
            fits[new] = self.table.may_follow(a[new], b[new])
            self.keys[at[new]], self.fits[at[new]] = key[new], fits[new]
        return fits


def _merge(symbols: list[str], rank: dict[str, int]) -> list[tuple[str, str]]:
    """The merges of a byte-pair model over these symbols, which shrink to what is left."""
    merges = []
    while True:
        found = [(rank[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in rank]
        if not found:
            return merges
        i = min(found)[1]
        merges.append((symbols[i], symbols[i + 1]))
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def piece_table(pieces: list[tuple[str, float, int]], byte_ids: list[int], contents: list[bytes], merges: bool) -> PieceTable:
    """Table of ``pieces`` (text, score, id). ``merges``: a byte-pair model, whose scores fall in the order of merges."""
    space = chr(SPACE)
    runs = {len(text): id_ for text, _, id_ in pieces if merges and set(text) == {space}}
    order = sorted((p for p in pieces if not (len(p[0]) > 1 and len(p[0]) in runs and set(p[0]) == {space})), key=lambda p: (merges and len(p[0]) > 1, -p[1]))
    rank = {p[0]: i for i, p in enumerate(order)}
    left, right, reachable = np.arange(len(order)), np.arange(len(order)), np.ones(len(order), dtype=bool)
    if merges:
        for i, (text, _, _) in enumerate(order):
            if len(text) > 1:
                steps = _merge(symbols := list(text), rank)
                reachable[i] = symbols == [text]
                if reachable[i]:
                    left[i], right[i] = rank[steps[-1][0]], rank[steps[-1][1]]
    split = np.flatnonzero(left != np.arange(len(order)))
    keys = left[split] * len(order) + right[split]
    by_key = np.argsort(keys)
    pairs, merged = (keys[by_key], split[by_key]) if len(split) else (np.array([-1]), np.array([0]))
    hashes = np.array([_hashes(np.array([*map(ord, p[0])]))[-1] for p in order], dtype=np.uint64)
    kept = np.flatnonzero(reachable)
    kept = kept[np.argsort(hashes[kept])]
    joined = {ord(a) << 32 | ord(b) for p in order for a, b in zip(p[0], p[0][1:])}
    spaces: list[tuple[int, ...]] = [()]
    run_rank = {space * n: 0 for n in runs if n > 1}
    for n in range(1, 2 * max(runs, default=0)):
        _merge(symbols := [space] * n, run_rank)
        spaces.append(tuple(runs[len(s)] for s in symbols) if 1 in runs else ())
    return PieceTable(
        keys=hashes[kept], places=kept, ids=np.array([p[2] for p in order]), scores=np.array([0.0 if merges else p[1] for p in order]),
        left=left, right=right, pairs=pairs, merged=merged,
        joined=np.array(sorted(joined) or [0], dtype=np.int64), longest=max(len(p[0]) for p in order), byte_ids=np.array(byte_ids), spaces=tuple(spaces),
        contents=tuple(contents), key_sieve=_sieve(hashes[kept]), pair_sieve=_sieve(pairs),
    )


def load_pieces(model_file: str) -> PieceTable:
    """Reads a SentencePiece model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    bytes_ = [i for i in ids if model.is_byte(i)]
    contents = [b""] * len(ids)
    for i in plain:
        contents[i] = model.id_to_piece(i).replace(chr(SPACE), " ").encode()
    for value, i in enumerate(bytes_):
        contents[i] = bytes([value])
    scores = [model.get_score(i) for i in plain]
    # Scores of a byte-pair model count its merges; those of a unigram model are logarithms.
    merges = all(score == round(score) for score in scores)
    return piece_table([(model.id_to_piece(i), score, i) for i, score in zip(plain, scores)], bytes_, contents, merges)


def encode_words(words: np.ndarray, borders: Borders) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words of equal length (rows of characters), one after the other, and their number per word.

    A character without a piece is given as ``-1 - character``.
    """
    table, (count, length) = borders.table, words.shape
    merges = len(table.merged) > 1
    sums, (_, inverse) = _hashes(words), _powers(length)
    best = np.full((count, length + 1), -np.inf)
    best[:, 0] = 0
    last, size = np.full((count, length + 1), _NONE), np.ones((count, length + 1), dtype=np.int64)
    found = [table.find((sums[:, n:] - sums[:, :-n]) * inverse[: length - n + 1]) for n in range(1, min(table.longest, length) + 1)]
    for end in range(1, length + 1):
        for n in range(min(len(found), end), 0, -1):
            piece = found[n - 1][:, end - n]
            # Merges lead to one path only, so what has been reached is settled.
            rows = np.flatnonzero((piece >= 0) & (last[:, end] < 0) if merges else piece >= 0)
            if not len(rows):
                continue
            if merges and end > n:
                before = last[rows, end - n]
                rows = rows[(before < 0) | borders.may_follow(before, piece[rows])]
            score = best[rows, end - n] + table.scores[piece[rows]]
            better = score > best[rows, end]
            rows = rows[better]
            best[rows, end], last[rows, end], size[rows, end] = score[better], piece[rows], n
        unknown = np.flatnonzero(found[0][:, end - 1] < 0)
        unknown = unknown[best[unknown, end] == -np.inf]
        best[unknown, end] = best[unknown, end - 1] - 1e6
    at, numbers = np.full(count, length), np.zeros(count, dtype=np.int64)
    ids = np.zeros((count, length), dtype=np.int64)
    while (on := np.flatnonzero(at > 0)).size:
        piece, here = last[on, at[on]], at[on]
        ids[on, length - 1 - numbers[on]] = np.where(piece >= 0, table.ids[piece], -1 - words[on, here - 1].astype(np.int64))
        at[on] -= size[on, here]
        numbers[on] += 1
    return ids[np.arange(length) >= (length - numbers)[:, None]], numbers


def _pieces_in(points: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and place of every piece that occurs, by end, and longer ones first."""
    sums, (_, inverse) = _hashes(points), _powers(len(points))
    starts, ends, places = [], [], []
    for n in range(min(table.longest, len(points)), 0, -1):
        found = table.find((sums[n:] - sums[:-n]) * inverse[: len(points) - n + 1])
        starts.append(np.flatnonzero(found >= 0))
        ends.append(starts[-1] + n)
        places.append(found[starts[-1]])
    starts, ends, places = map(np.concatenate, (starts, ends, places))
    order = np.argsort(ends, kind="stable")
    return starts[order], ends[order], places[order]


def encode_lone_word(word: np.ndarray, borders: Borders) -> np.ndarray:
    """Ids of one word of any length; the same result as ``encode_words``."""
    table, length, size = borders.table, len(word), len(borders.table.ids)
    merges, scores = len(table.merged) > 1, table.scores.tolist()
    best, last, width = [0.0] + [-np.inf] * length, [_NONE] * (length + 1), [1] * (length + 1)
    for begin in range(0, length, LONE_BLOCK):
        # Pieces that end in this block, and those that may stand before them.
        low, stop = max(0, begin - 2 * table.longest), min(begin + LONE_BLOCK, length)
        starts, ends, places = _pieces_in(word[low:stop], table)
        allowed: set[int] = set()
        if merges:
            first = np.searchsorted(ends, starts, side="left")
            before = np.searchsorted(ends, starts, side="right") - first
            pairs = np.unique(places[_gather(first, before)] * size + np.repeat(places, before))
            allowed = set(pairs[borders.may_follow(pairs // size, pairs % size)].tolist())
        bounds = np.searchsorted(ends, np.arange(begin - low + 1, stop - low + 2)).tolist()
        starts, places = (starts + low).tolist(), places.tolist()
        for end, here, after in zip(range(begin + 1, stop + 1), bounds, bounds[1:]):
            for start, piece in zip(starts[here:after], places[here:after]):
                if merges and last[start] >= 0 and last[start] * size + piece not in allowed:
                    continue
                if (score := best[start] + scores[piece]) > best[end]:
                    best[end], last[end], width[end] = score, piece, end - start
                    if merges:
                        break  # merges lead to one path only
            if best[end] == -np.inf:
                best[end] = best[end - 1] - 1e6
    ids, at = [], length
    while at > 0:
        ids.append(int(table.ids[last[at]]) if last[at] >= 0 else -1 - int(word[at - 1]))
        at -= width[at]
    return np.array(ids[::-1], dtype=np.int64)


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all ranges ``[start, start + length)``, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _with_bytes(ids: np.ndarray, numbers: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Replaces characters without a piece by the ids of their bytes."""
    unknown = np.flatnonzero(ids < 0)
    encoded = [chr(-1 - c).encode("utf-8", "replace") for c in ids[unknown].tolist()]
    widths = np.ones(len(ids), dtype=np.int64)
    widths[unknown] = [len(c) for c in encoded]
    owner = np.repeat(np.arange(len(numbers)), numbers)
    result = np.repeat(ids, widths)
    result[_gather((np.cumsum(widths) - widths)[unknown], widths[unknown])] = table.byte_ids[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    return result, np.bincount(owner, weights=widths, minlength=len(numbers)).astype(np.int64)


def _join_spaces(ids: np.ndarray, table: PieceTable) -> np.ndarray:
    """Merges neighbouring single spaces into the pieces for runs of them."""
    single = table.spaces[1][0]
    is_space = ids == single
    if not (is_space[1:] & is_space[:-1]).any():
        return ids
    edges = np.flatnonzero(np.diff(np.r_[False, is_space, False].astype(np.int8)))
    parts, at, longest = [], 0, len(table.spaces) // 2
    for begin, end in zip(edges[::2], edges[1::2]):
        whole, rest = divmod(end - begin, longest)
        parts += [ids[at:begin], np.repeat(table.spaces[longest], whole), np.array(table.spaces[rest], dtype=np.int64)]
        at = end
    return np.concatenate([*parts, ids[at:]])


class Encoder:
    """Encodes texts; remembers the words of earlier calls."""

    def __init__(self, table: PieceTable, remembered: int = 2_000_000):
        self.table, self.borders, self.remembered = table, Borders(table), remembered
        self._forget()

    def _forget(self) -> None:
        self.known, self.starts, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)

    def _learn(self, hashes: np.ndarray, begins: np.ndarray, lengths: np.ndarray, points: np.ndarray) -> None:
        order = np.argsort(lengths, kind="stable")
        ids, numbers = [self.ids], []
        for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            length = lengths[part[0]]
            if length > LONG_WORD and len(part) < FEW_WORDS:
                found = [encode_lone_word(points[begin : begin + length], self.borders) for begin in begins[part].tolist()]
                ids += found
                numbers.append(np.array([len(x) for x in found]))
                continue
            found = encode_words(points[begins[part][:, None] + np.arange(length)], self.borders)
            ids.append(found[0])
            numbers.append(found[1])
        numbers = np.concatenate(numbers)
        starts = len(self.ids) + np.cumsum(numbers) - numbers
        self.ids = np.concatenate(ids)
        known = np.r_[self.known, hashes[order]]
        by_hash = np.argsort(known, kind="stable")  # fast, as most are sorted already
        self.known, self.starts, self.numbers = known[by_hash], np.r_[self.starts, starts][by_hash], np.r_[self.numbers, numbers][by_hash]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of the pieces of each text."""
        spaced = [" " + text if text else "" for text in texts]
        points = np.frombuffer("".join(spaced).encode("utf-32-le", "replace"), dtype=np.uint32).copy()
        if not len(points):
            return [np.empty(0, np.int64) for _ in texts]
        points[points == 0x20] = SPACE
        is_start = points == SPACE
        begins = np.flatnonzero(is_start)
        lengths = np.diff(np.r_[begins, len(points)])
        if lengths.max() > LONG_WORD:
            inside = _gather(begins[lengths > LONG_WORD], lengths[lengths > LONG_WORD])
            inside = inside[~is_start[inside]]
            pairs = points[inside - 1].astype(np.int64) << 32 | points[inside]
            at = np.minimum(np.searchsorted(self.table.joined, pairs), len(self.table.joined) - 1)
            is_start[inside[self.table.joined[at] != pairs]] = True
            begins = np.flatnonzero(is_start)
            lengths = np.diff(np.r_[begins, len(points)])
        power, inverse = _powers(len(points))
        sums = np.r_[np.uint64(0), np.cumsum((points.astype(np.uint64) + np.uint64(1)) * power[:-1], dtype=np.uint64)]
        hashes = (sums[begins + lengths] - sums[begins]) * inverse[begins]
        del power, inverse, sums  # large, and not needed while words are searched
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.remembered:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], begins[first[new]], lengths[first[new]], points)
            at = np.searchsorted(self.known, distinct)
        at = at[which]
        numbers = self.numbers[at]
        ids = self.ids[_gather(self.starts[at], numbers)]
        if ids.min() < 0:
            ids, numbers = _with_bytes(ids, numbers, self.table)
        text_ends = np.cumsum([len(text) for text in spaced])
        word_ends = np.searchsorted(begins, text_ends)
        parts = np.split(ids, np.r_[0, np.cumsum(numbers)][word_ends][:-1])
        return [_join_spaces(part, self.table) for part in parts] if len(self.table.spaces) > 2 else parts


def decode(ids: np.ndarray | list[int], table: PieceTable) -> str:
    """The text that these pieces stand for."""
    return b"".join(map(table.contents.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, table: PieceTable) -> DataFrame:
    """The columns of ``docs`` in ``row``, with ``tokens`` and ``exact``: whether they decode to the very same text."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(table)
        for part in slices(batches, "text"):
            texts = [text or "" for text in part["text"]]
            tokens = encoder.encode(texts)
            part["tokens"] = [ids.astype(np.int32) for ids in tokens]
            part["exact"] = [decode(ids.tolist(), table) == text for ids, text in zip(tokens, texts)]
            yield part

    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema)
    done = plain.mapInPandas(encode, f"{schema}, tokens array<int>, exact boolean")
    return done.select(F.struct(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)]).alias("row"), "tokens", "exact")
