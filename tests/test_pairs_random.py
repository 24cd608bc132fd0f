"""The similar-pairs report on random invented price rows against a direct Python computation."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from tickerlens.plans.pairs import similar_pairs
from tickerlens.schemas import PRICES


def expected_pairs(prices, tolerance, inclusive, both):
    months = defaultdict(list)
    for t, _, c, _, _, _, _, d in prices:
        if t is not None and d is not None and c is not None and d.year == 2017:
            months[(t, d.month)].append((d, c))
    profiles = defaultdict(dict)
    for (t, m), rows in months.items():
        fd, ld = min(r[0] for r in rows), max(r[0] for r in rows)
        first = min(r[1] for r in rows if r[0] == fd)
        last = max(r[1] for r in rows if r[0] == ld)
        if first != 0:
            profiles[t][m] = (last - first) / first * 100
    complete = {t: [p[m] for m in range(1, 13)] for t, p in profiles.items() if len(p) == 12}
    out = set()
    for a, b in itertools.product(complete, repeat=2):
        if a == b or (not both and a > b):
            continue
        diffs = [abs(x - y) for x, y in zip(complete[a], complete[b])]
        if all(d <= tolerance if inclusive else d < tolerance for d in diffs):
            out.add((a, b))
    return out


@pytest.mark.parametrize("tolerance, inclusive, both", [(0.5, True, False), (0.6, False, True), (2.0, True, False)])
def test_similar_pairs_match_direct_computation(spark, tolerance, inclusive, both):
    rng = random.Random(int(tolerance * 10) + both)
    prices = []
    for i in range(40):
        ticker = f"T{i:02d}"
        drift = rng.choice([0.0, 0.2, 1.0])
        jitter = rng.choice([[0.0, 0.1], [0.0, 0.1], [0.0, 0.1, 0.25, 0.5, -0.3]])
        for month in range(1, 13):
            if rng.random() < 0.03:
                continue
            base = rng.choice([100.0, 100.0, 0.0]) if rng.random() < 0.02 else 100.0
            last = round(base + drift + rng.choice(jitter), 2)
            prices.append((ticker, base, base, base, base, base, 1, dt.date(2017, month, 2)))
            prices.append((ticker, last, last, last, last, last, 1, dt.date(2017, month, 27)))
            if rng.random() < 0.2:
                prices.append((ticker, last + 1, last + 1, last, last, last, 1, dt.date(2017, month, 27)))
    df = spark.createDataFrame(prices, PRICES)
    rows = similar_pairs(df, tolerance=tolerance, inclusive=inclusive, both_directions=both).collect()
    got = {(r.ticker_a, r.ticker_b) for r in rows}
    expected = expected_pairs(prices, tolerance, inclusive, both)
    assert expected, "the generated prices should hold some pairs"
    assert got == expected
    assert len(rows) == 12 * len(got)
