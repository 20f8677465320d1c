"""The binned percentile equals NumPy's linear interpolation, ties and small inputs included."""

from __future__ import annotations

import numpy as np

from ledgerlens.operators.quantiles import exact_percentile


def test_exact_percentile_matches_numpy(spark):
    rng = np.random.default_rng(5)
    for n in (1, 2, 7, 1000, 5000):
        x = rng.normal(size=n)
        if n > 10:
            x[: n // 3] = 0.25  # a third of the values tied
        df = spark.createDataFrame([(float(v),) for v in x], "s double")
        for q in (0.0, 0.15, 0.5, 0.85, 1.0):
            got = exact_percentile(df, "s", q, bins=10)
            assert abs(got - float(np.percentile(x, 100 * q))) < 1e-12, (n, q)
