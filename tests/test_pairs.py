"""Pair counting from incidence matrices equals counting pairs battle by battle."""

from itertools import combinations

import pandas as pd

from lanedrift.operators import pairs


def test_partial_counts_match_brute_force(monkeypatch):
    monkeypatch.setattr(pairs, "_CHUNK", 3)
    # A battle with no hero ("d2", []) counts only in its day's total.
    battles = [("d1", [1, 2, 3]), ("d1", [2, 3]), ("d2", [5, 1]), ("d1", [4]), ("d2", []), ("d1", [3, 9, 2]), ("d2", [1, 5, 7]),
               ("d1", [1, 9])]
    batches = [pd.DataFrame({"logymd": [d for d, _ in battles[:4]], "heroes": [h for _, h in battles[:4]]}),
               pd.DataFrame({"logymd": [d for d, _ in battles[4:]], "heroes": [h for _, h in battles[4:]]})]
    got = {}
    for frame in pairs._partial_counts(iter(batches)):
        for r in frame.itertuples(index=False):
            key = (r.logymd, None if pd.isna(r.hero_a) else int(r.hero_a), None if pd.isna(r.hero_b) else int(r.hero_b))
            got[key] = got.get(key, 0) + int(r.battles)
    expected = {}
    for day, heroes in battles:
        expected[(day, None, None)] = expected.get((day, None, None), 0) + 1
        for h in heroes:
            expected[(day, h, h)] = expected.get((day, h, h), 0) + 1
        for a, b in combinations(sorted(heroes), 2):
            expected[(day, a, b)] = expected.get((day, a, b), 0) + 1
    assert got == expected
