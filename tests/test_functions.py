"""Column functions against Python's own arithmetic and parsing on generated values."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import (
    financial_year,
    fiscal_month,
    fiscal_quarter,
    parse_month_label,
    parse_news_date,
    parse_number,
    parse_sheet_month,
    round_exact,
    round_half_even,
)
from ledgerlens.functions.text import absolute_url


def _one(spark, col_fn, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(col_fn("x")).collect()]


def test_round_exact_equals_python_round(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 10**7) / 1000 for _ in range(3000)] + [rng.uniform(-1e5, 1e5) for _ in range(3000)]
    values += [2.675, 1.235, 0.125, -0.005, 0.0, 1e-9]
    got = _one(spark, round_exact, values, "double")
    assert got == [round(v, 2) for v in values]


def test_round_half_even_equals_scaled_rint(spark):
    import numpy as np

    values = [0.125, 0.135, 2.5, -1.005, 1234.5678]
    got = _one(spark, round_half_even, values, "double")
    assert got == [float(np.round(v, 2)) for v in values]


def _group(digits: str, indian: bool) -> str:
    head, tail = digits[:-3], digits[-3:]
    parts = []
    step = 2 if indian else 3
    while head:
        parts.insert(0, head[-step:])
        head = head[:-step]
    return ",".join(parts + [tail]) if parts else tail


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=1000, max_value=10**12), st.integers(min_value=0, max_value=99))
def test_grouping_positions_do_not_matter(spark, whole, cents):
    digits = str(whole)
    texts = [f"{_group(digits, True)}.{cents:02d}", f"{_group(digits, False)}.{cents:02d}", f"₹ {digits}.{cents:02d}\t"]
    got = _one(spark, parse_number, texts, "string")
    assert got == [float(f"{digits}.{cents:02d}")] * 3


def test_number_rejects_non_literals(spark):
    texts = ["-", "n/a", "12.5*", "nan", "inf", "1_000", "0x1p3", "1d", "", "e5"]
    assert _one(spark, parse_number, texts, "string") == [None] * len(texts)


def test_month_parsers(spark):
    assert _one(spark, parse_month_label, [" march-2024 ", "Mar-2024", "March 2024", None], "string") == [
        dt.date(2024, 3, 1), None, None, None]
    assert _one(spark, parse_sheet_month, ["AUGUST 2024", " August 2024", "August-2024"], "string") == [
        dt.date(2024, 8, 1), None, None]
    assert _one(spark, parse_news_date, ["Feb 29, 2024", "Feb 30, 2024", "5 march 2024", "2024-03-05", "05/03/2024"],
                "string") == [dt.date(2024, 2, 1), None, dt.date(2024, 3, 1), dt.date(2024, 3, 1), None]


def test_fiscal_calendar(spark):
    days = [dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 12, 1), dt.date(2099, 6, 1)]
    assert _one(spark, financial_year, days, "date") == ["FY2023-24", "FY2024-25", "FY2024-25", "FY2099-00"]
    assert _one(spark, fiscal_month, days, "date") == [12, 1, 9, 3]
    assert _one(spark, fiscal_quarter, days, "date") == [4, 1, 3, 1]


def test_links_are_resolved_as_the_standard_lists_them(spark):
    """The examples of RFC 3986, sections 5.4.1 and 5.4.2."""
    base = "http://a/b/c/d;p?q"
    expected = {
        "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
        "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s",
        "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x", "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/",
        "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g",
        "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "..g": "http://a/b/c/..g",
        "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
        "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x", "g#s/../x": "http://a/b/c/g#s/../x",
    }
    assert dict(zip(expected, _one(spark, lambda c: absolute_url(c, F.lit(base)), list(expected), "string"))) == expected
    assert _one(spark, lambda c: absolute_url(c, F.lit("http://a")), ["g", "//b/x/../y", None], "string") == ["http://a/g", "http://b/y", None]
    assert _one(spark, lambda c: absolute_url(c, F.lit("no page")), ["g", "/g"], "string") == ["g", "/g"]
