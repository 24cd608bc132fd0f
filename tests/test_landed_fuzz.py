"""Random landed lines against plain-Python statements of the parsing rules.

All lines are generated for the test; many are deliberately malformed.
"""

from __future__ import annotations

import ast
import datetime as dt
import random
import re

from tickerlens.sources.landed import classify_price_lines, parse_company_lines
from tickerlens.sources.tuple_dump import parse_tuple_lines

TOKENS = [
    "", "1", "12.5", "-3.25", "0", "-0", "007.10", "1.", ".5", "1.2.3", "N/A", "-", "null", "1e5", " 4", "+2",
    "9223372036854775807", "9223372036854775808", "-9223372036854775808", "2019-07-01", "2019-02-29",
    "2020-02-29", "2019-13-01", "07/01/2019", "2019-7-1", "AAA", "aaa ", "QZQ", "ticker",
]


def reference(line: str):
    text = line.strip(" \t\n\x0b\f\r")
    if text == "":
        return "blank", None
    fields = text.split(",")
    if fields[0] == "ticker":
        return "header", None
    if len(fields) != 8:
        return "field_count", None

    def decimal(s):
        return float(s) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) else None

    def integer(s):
        if not re.fullmatch(r"-?[0-9]+", s):
            return None
        v = int(s)
        return v if -(2**63) <= v < 2**63 else None

    def date(s):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return None
        try:
            return dt.date.fromisoformat(s)
        except ValueError:
            return None

    parsed = [fields[0] or None, *[decimal(s) for s in fields[1:6]], integer(fields[6]), date(fields[7])]
    bad = parsed[0] is None or any(fields[i] != "" and parsed[i] is None for i in range(1, 8))
    return ("bad_value" if bad else "ok"), parsed


def random_line(rng: random.Random) -> str:
    n = rng.choice([0, 1, 7, 8, 8, 8, 8, 9])
    fields = [rng.choice(TOKENS) for _ in range(n)]
    line = ",".join(fields)
    return rng.choice(["", " ", "\t", "  "]) + line + rng.choice(["", " ", "\t", "\r"])


def test_parser_matches_the_rules(spark):
    rng = random.Random(2024)
    lines = [random_line(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)], "seq bigint, file_name string, line_no bigint, line string")
    got = {r.seq: r for r in classify_price_lines(df).collect()}
    for i, line in enumerate(lines):
        kind, parsed = reference(line)
        row = got[i]
        assert row.kind == kind, (line, row.kind, kind)
        if parsed is not None:
            actual = [row.ticker, row.open, row.close, row.adj_close, row.low, row.high, row.volume, row.date]
            assert actual == parsed, (line, actual, parsed)


COMPANY_TOKENS = [
    "AAA", "BBB.B", "ticker", "", "N/A", "FINANCE", "HEALTH CARE", " spaced ", "Émile", '"A, B"', '"He said ""hi"""',
    '""', '"ticker"', '"unbalanced', 'a"b', '"x"y', '""""', "a,b",
]


def reference_company(line: str):
    """Fields of a company line under the quoting rule, or None when the line is dropped."""
    if line.strip() == "":
        return None
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j])
            i = j
        if i == n:
            break
        if line[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append("")
            break
    if len(fields) != 5:
        return None
    values = [f if f != "" else None for f in fields]
    return None if values[0] == "ticker" else values


def test_company_parser_matches_the_rule(spark):
    rng = random.Random(7)
    lines = [",".join(rng.choice(COMPANY_TOKENS) for _ in range(rng.choice([1, 4, 5, 5, 5, 6]))) for _ in range(2000)]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: [r.ticker, r.exchange, r.name, r.sector, r.industry] for r in parse_company_lines(df).collect()}
    expected = {i: v for i, line in enumerate(lines) if (v := reference_company(line)) is not None}
    assert got == expected


def test_tuple_records_match_python_literals(spark):
    rng = random.Random(11)
    words = ["HEALTH CARE", "FINANCE", " PADDED ", "CONSUMER  GOODS", "ÉNERGIE", "a b c"]
    lines = []
    for _ in range(500):
        if rng.random() < 0.1:
            lines.append(rng.choice(["", "   ", "\t"]))
            continue
        ticker = rng.choice(["'AAA'", "'BB.B'", "'x y'", "None"])
        close = rng.choice(["None", repr(round(rng.uniform(0, 500), 4)), "20.0", "7"])
        volume = rng.choice(["None", repr(float(rng.randint(0, 10**9)))])
        date = rng.choice(["None", f"'{dt.date(2009, 1, 1) + dt.timedelta(days=rng.randint(0, 3650))}'"])
        sector = rng.choice(["None", *[f"'{w}'" for w in words]])
        sep = rng.choice([", ", ",", " , "])
        lines.append("(" + sep.join([ticker, close, volume, date, sector]) + ")" + rng.choice(["", "  "]))
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.ticker, r.close, r.volume, r.date, r.sector) for r in parse_tuple_lines(df).collect()}
    expected = {}
    for i, line in enumerate(lines):
        if not line.strip():
            continue
        t, c, v, d, s = ast.literal_eval(line.strip())
        expected[i] = (t, None if c is None else float(c), v, None if d is None else dt.date.fromisoformat(d), s)
    assert got == expected
