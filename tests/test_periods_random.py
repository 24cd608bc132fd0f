"""Per-period statistics on random invented rows against a brute-force pandas computation."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd

from support import assert_rows_match
from tickerlens.plans.summary import ticker_month_change, ticker_year_summary
from tickerlens.schemas import PRICES


def random_rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    start = dt.date(2016, 12, 20)
    rows = []
    for _ in range(n):
        ticker = rng.choice(["AAA", "BBB", "aaa", "AAA ", "ZER"])
        day = start + dt.timedelta(days=rng.randint(0, 40))
        close = rng.choice([None, 0.0, round(rng.uniform(1, 50), 2), 10.0, 10.0])
        volume = rng.choice([None, rng.randint(0, 10**10)])
        rows.append((ticker, close, close, close, close, close, volume, rng.choice([day, day, None])))
    return rows


def brute_force(rows, by_month: bool):
    df = pd.DataFrame(rows, columns=list(PRICES.fieldNames()))
    df = df[df.ticker.notna() & df.date.notna() & df.close.notna()].copy()
    df["year"] = [d.year for d in df.date]
    df["month"] = [d.month for d in df.date]
    keys = ["ticker", "year", "month"] if by_month else ["ticker", "year"]
    out = []
    for key, g in df.groupby(keys):
        first_date, last_date = g.date.min(), g.date.max()
        first = g[g.date == first_date].close.min()
        last = g[g.date == last_date].close.max()
        pct = None if first == 0 else (last - first) / first * 100
        if by_month:
            out.append((*key, first_date, last_date, first, last, pct))
        else:
            rounded = None if pct is None else math.copysign(math.floor(abs(pct * 100) + 0.5), pct) / 100 + 0.0
            vol = g.volume.dropna()
            out.append((*key, first_date, last_date, first, last, rounded, int(vol.sum()) if len(vol) else None))
    return out


def test_year_and_month_statistics_match_brute_force(spark):
    for seed in (1, 2, 3):
        rows = random_rows(seed)
        prices = spark.createDataFrame(rows, PRICES).repartition(4)
        assert_rows_match(ticker_year_summary(prices).collect(), brute_force(rows, by_month=False))
        assert_rows_match(ticker_month_change(prices).collect(), brute_force(rows, by_month=True))
