"""Bursts of words against trying every choice of months, on messages made up for the test."""

import math
import random
from datetime import date, datetime
from itertools import product

from faultline.operators.bursts import tag_bursts
from tests.conftest import frame

MONTHS = [date(2023, m, 1) for m in (1, 2, 3, 5, 6, 7, 9, 10, 11, 12)]
USE = {"migrate": [0, 0, 9, 8, 7, 0, 0, 0, 1, 0], "steady": [3] * 10, "twice": [9, 0, 0, 0, 0, 1, 0, 8, 9, 8], "rare": [0, 0, 5, 5, 0, 0, 0, 0, 0, 0]}


def test_bursts_are_the_cheapest_choice(spark):
    dice = random.Random(2)
    size = [dice.randint(40, 60) for _ in MONTHS]
    rows = []
    for i, month in enumerate(MONTHS):
        words = [w for w, use in USE.items() for _ in range(use[i])] + ["the"] * size[i]
        words += [dice.choice(["alpha", "beta"]) for _ in range(20)]
        for word in words:
            rows.append(("org/a", "h", "a@x", "c@x", "", f"{word} 1", datetime(month.year, month.month, dice.randint(1, 28))))
    rows.append(("org/a", "h", "a@x", "c@x", "", None, datetime(2023, 4, 1)))
    use = {w: [sum(r[5] == f"{w} 1" and r[6].month == m.month for r in rows) for m in MONTHS] for w in [*USE, "alpha", "beta"]}
    total = [sum(r[5] is not None and r[6].month == m.month for r in rows) for m in MONTHS]
    want = set()
    for word, counts in use.items():
        if sum(counts) <= 10:
            continue
        rate = sum(counts) / sum(total)

        def cost(choice):
            starts = sum(b and not a for a, b in zip((False, *choice), choice))
            rates = [2 * rate if burst else rate for burst in choice]
            own = sum(-k * math.log(p) - (n - k) * math.log(1 - p) for k, n, p in zip(counts, total, rates))
            return own + starts * math.log(len(MONTHS))

        best = min(product([False, True], repeat=len(MONTHS)), key=lambda choice: (round(cost(choice), 9), sum(choice)))
        first = None
        for i, burst in enumerate((*best, False)):
            if burst and first is None:
                first = i
            elif not burst and first is not None:
                want.add(("org/a", word, MONTHS[first], MONTHS[i - 1], sum(counts[first:i])))
                first = None
    assert {tuple(r) for r in tag_bursts(frame(spark, rows, "commits")).collect()} == want
    assert {(w[1], w[2].month, w[3].month) for w in want} >= {("migrate", 3, 6), ("twice", 10, 12)}
    assert not {"steady", "rare"} & {w[1] for w in want}


def test_no_commits_no_bursts(spark):
    assert tag_bursts(frame(spark, [], "commits")).count() == 0
