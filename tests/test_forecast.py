"""Volume forecasts: steady series, series with gaps and short ones, and their quality on held-out months."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerlens.plans.forecast import build_volume_forecast, volume_forecast

SCHEMA = "entity_code string, report_month date, volume_mn double"


def _month(n: int) -> date:
    return date(2020 + n // 12, n % 12 + 1, 1)


def test_steady_growth_goes_on(spark):
    rows = [("A", _month(n), 100 * 1.02**n) for n in range(30) if n != 12] + [("A", _month(30), 0.0), ("A", _month(31), None)]
    found = build_volume_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.kind, r.report_month) for r in found) == [("backtest", _month(n)) for n in range(24, 30)] + [("forecast", _month(n)) for n in range(30, 36)]
    for r in found:
        n = (r.report_month.year - 2020) * 12 + r.report_month.month - 1
        assert r.forecast_mn == pytest.approx(100 * 1.02**n)
        assert r.lower_mn < r.forecast_mn < r.upper_mn
        assert (r.actual_mn is None) == (r.kind == "forecast")


def test_backtest_does_not_see_the_months_it_forecasts(spark):
    start = [(n, 50.0 + n % 3) for n in range(20)]
    series = lambda code, factor: [(code, _month(n), v * (factor if n >= 14 else 1)) for n, v in start]
    found = build_volume_forecast(spark.createDataFrame(series("A", 1) + series("B", 9), SCHEMA)).where("kind = 'backtest'").collect()
    by_entity = {code: sorted((r.report_month, r.forecast_mn, r.lower_mn, r.upper_mn) for r in found if r.entity_code == code) for code in "AB"}
    assert by_entity["A"] == by_entity["B"] and len(by_entity["A"]) == 6


def test_short_and_unknown_series(spark):
    rows = [("one", _month(3), 7.0), ("none", _month(3), None), ("none", _month(4), 0.0), ("apart", _month(0), 5.0), ("apart", _month(40), 6.0)]
    found = build_volume_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    kinds = sorted((r.entity_code, r.kind) for r in found)
    assert kinds == [("apart", "backtest")] + [("apart", "forecast")] * 6 + [("one", "forecast")] * 6
    assert all(0 < r.lower_mn <= r.forecast_mn <= r.upper_mn for r in found)


def test_beats_repeating_the_last_volume(spark, data_root):
    from ledgerlens.plans.masters import upi_monthly_master

    folder = f"{data_root}/sf0.1"
    known = upi_monthly_master(spark, folder).where("volume_mn > 0").select("entity_code", "report_month", "volume_mn").toPandas()
    tried = volume_forecast(spark, folder).where("kind = 'backtest'").toPandas()
    errors, naive, held = [], [], []
    for code, rows in tried.groupby("entity_code"):
        series = known[known.entity_code == code].sort_values("report_month")
        before = series[~series.report_month.isin(rows.report_month)]
        if len(before) >= 24:
            errors += list(abs(rows.forecast_mn / rows.actual_mn - 1))
            naive += list(abs(before.volume_mn.iloc[-1] / rows.actual_mn - 1))
            held += list((rows.lower_mn <= rows.actual_mn) & (rows.actual_mn <= rows.upper_mn))
    middle = lambda values: sorted(values)[len(values) // 2]
    assert len(errors) >= 100
    assert middle(errors) <= 0.75 * middle(naive)
    assert 0.65 <= sum(held) / len(held) <= 0.95
