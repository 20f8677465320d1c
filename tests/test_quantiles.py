"""Approximate growth quantiles stay within the allowed rank error of the exact ones."""

from __future__ import annotations

from collections import defaultdict

from ledgerlens.plans import masters


def test_quantile_rank_error_is_bounded(spark, sf01):
    values = defaultdict(list)
    for r in masters.upi_monthly_master(spark, sf01).select("financial_year", "volume_mom_pct").collect():
        if r.volume_mom_pct is not None:
            values[r.financial_year].append(r.volume_mom_pct)
    rows = masters.approx_growth_quantiles(spark, sf01).collect()
    assert {r.financial_year for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.financial_year])
        n = len(xs)
        assert r.n_values == n
        assert r.p15 <= r.p50 <= r.p85
        for q, v in ((0.15, r.p15), (0.50, r.p50), (0.85, r.p85)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, "quantile must be a value of the data"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
