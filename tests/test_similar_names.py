"""Company names spelled differently, compared with measuring every pair. All names are made up for the test."""

from __future__ import annotations

import itertools
import random

from rolodex.operators.similar_names import similar_companies


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


def _pairs(names):
    plain = {n.strip(" "): "".join(c for c in n.lower() if c.isalpha() or c.isdecimal()) for n in names if n}
    out = set()
    for a, b in itertools.combinations(sorted(n for n in plain if plain[n]), 2):
        longest = max(len(plain[a]), len(plain[b]))
        if abs(len(plain[a]) - len(plain[b])) <= longest // 10 and (d := _distance(plain[a], plain[b])) <= longest // 10:
            out.add((a, b, d))
    return out


def _edited(draw, name, edits):
    for _ in range(edits):
        i = draw.randrange(len(name))
        name = name[:i] + draw.choice(["", "é", "x" + name[i], "q"]) + name[i + 1:]
    return name


def test_no_pair_within_the_distance_is_missed(spark):
    draw = random.Random(5)
    names = [None, "", " ", "--", "N/A", "na", "Acme", "ACME ", "A.c.m.e", "Acne", "a" * 60, "a" * 55, "ab" * 30, "ab" * 28]
    for length in [8, 9, 10, 11, 18, 19, 20, 21, 27, 28, 29, 30, 31, 33, 36, 40, 45, 60, 110]:
        for _ in range(2):
            name = "".join(draw.choice("abcdef ") for _ in range(length - 6)).strip() + "system"
            names += [name, name.upper(), *[_edited(draw, name, e) for e in range(1, length // 10 + 2)]]
    table = spark.createDataFrame([(n,) for n in names], "company_name string")
    want = _pairs(names)
    got = [tuple(r) for r in similar_companies(table, table.limit(20)).collect()]
    assert set(got) == want and len(got) == len(want)
    assert {d for _, _, d in want} >= {0, 1, 2, 3, 4}
    assert similar_companies(table.limit(0)).isEmpty()
