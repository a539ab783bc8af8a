"""Table differences, file merging plans and duplicate persons against brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from lakeferry.operators.diff import table_diff
from lakeferry.plans.same_person import same_person
from tests.helpers import as_bag

LAYOUT = "id long, name string, value double, n long"


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def differences(new, old):
    new, old = ({r[0]: r[1:] for r in rows} for rows in (new, old))
    for key in new.keys() | old.keys():
        if key not in old:
            yield key, "missing", []
        elif key not in new:
            yield key, "extra", []
        elif changed := [c for c, a, b in zip(("name", "value", "n"), new[key], old[key]) if not same(a, b)]:
            yield key, "changed", changed


@pytest.mark.parametrize("width", [1, 7, 1024])
def test_table_diff(spark, width):
    draw = random.Random(1)
    old = [(i, draw.choice(["a", "A", " a", "é", None]), draw.choice([1.5, math.nan, None]), draw.choice([0, None])) for i in range(-40, 200)]
    new = [r if draw.random() < 0.8 else (r[0], draw.choice(["a", "é", None]), draw.choice([1.5, math.nan, None]), 0) for r in old[9:]]
    new += [(10**12, "new", None, None)]
    # The same values in other columns and rows must not pass for equal.
    old += [(5000, None, None, 1), (5001, None, None, 2), (5002, None, None, None)]
    new += [(5000, None, None, 2), (5001, None, None, 1), (5002, None, 0.0, None)]
    a, b = spark.createDataFrame(new, LAYOUT), spark.createDataFrame(old, LAYOUT).select("n", "id", "value", "name")
    assert as_bag([tuple(r) for r in table_diff(a, b, "id", width).collect()]) == as_bag(list(differences(new, old)))
    assert as_bag([tuple(r) for r in table_diff(b.select(*a.columns), a, "id", width).collect()]) == as_bag(list(differences(old, new)))
    assert table_diff(a, a, "id", width).isEmpty()


def check_groups(sizes, groups, limit):
    totals = defaultdict(int)
    for size, group in zip(sizes, groups, strict=True):
        totals[group] += size
    assert all(t <= limit for t in totals.values())
    smallest = sorted(totals.values())[:2]
    assert len(smallest) < 2 or sum(smallest) > limit
    return totals


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_same_person_finds_every_pair(spark):
    """Made-up names and numbers."""
    draw = random.Random(4)
    people = []
    for i in range(150):
        name = list(draw.choice(["AN LÊ", "BÌNH TRẦN", "AN LY", "B"]))
        for _ in range(draw.randrange(3)):
            name[draw.randrange(len(name))] = draw.choice("ABẦ ")
        people.append((f"{i}a", draw.choice([None, *["".join(name)] * 20]), "".join(draw.choices("01", [9, 1], k=9))))
    known = [p for p in people if p[1] is not None]
    expected = []
    for a, b in itertools.combinations(sorted(known), 2):
        names, phones = edits(a[1], b[1]), sum(x != y for x, y in zip(a[2], b[2]))
        if names <= 2 and phones <= 1:
            expected.append((a[0], b[0], names, phones))
    found = same_person(spark.createDataFrame(people, "id string, NAME string, PHONE string"))
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
