"""Isolation forest: score properties, planted outliers, and independence from partitioning."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.isolation_forest import (
    c_factor,
    isolation_forest_by_key,
    pooled_isolation_forest,
)
from ledgerlens.plans import anomaly


def test_c_factor_values():
    assert list(c_factor([1, 2])) == [0.0, 1.0]
    m = 256.0
    assert math.isclose(c_factor([m])[0], 2 * (math.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m)


def _series(spark, n_keys=3, n=40, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(n_keys):
        for i in range(n):
            x = rng.normal(size=5).tolist()
            if i == 17:
                x = [12.0, -11.0, 9.0, 14.0, -10.0]
            rows.append((f"E{k}", i, x))
    return spark.createDataFrame(rows, "entity_code string, m int, features array<double>")


def test_per_key_forest_flags_the_expected_count_and_the_planted_outlier(spark):
    out = isolation_forest_by_key(_series(spark), ["entity_code"], "m").toPandas()
    for key, g in out.groupby("entity_code"):
        n = len(g)
        assert (g.anomaly_flag == "ANOMALY").sum() == math.ceil(0.15 * (n - 1))
        assert g.sort_values("anomaly_raw").m.iloc[0] == 17
        assert abs(np.percentile(g.anomaly_raw, 15)) < 1e-12
        assert set(g.anomaly_score) <= {-1, 1}


def test_pooled_forest_is_independent_of_partitioning(spark):
    df = _series(spark, n_keys=4, n=90)
    a = pooled_isolation_forest(df.repartition(1), ["entity_code", "m"]).toPandas()
    b = pooled_isolation_forest(df.repartition(7, "m").orderBy(F.rand(3)), ["entity_code", "m"]).toPandas()
    a = a.sort_values(["entity_code", "m"]).reset_index(drop=True)
    b = b.sort_values(["entity_code", "m"]).reset_index(drop=True)
    assert np.allclose(a.anomaly_raw, b.anomaly_raw, rtol=0, atol=1e-12)
    assert (a.anomaly_flag == b.anomaly_flag).all()
    n = len(a)
    assert (a.anomaly_flag == "ANOMALY").sum() == math.ceil(0.15 * (n - 1))
    worst = a.sort_values("anomaly_raw").head(4)
    assert set(worst.m) == {17}


def test_feature_scaling_laws(spark, sf01):
    scaled = anomaly.feature_scaling(spark, sf01).toPandas()
    for _, g in scaled.groupby("entity_code"):
        x = np.array(g.features.tolist())
        assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
        sd = x.std(axis=0)
        assert np.all(np.isclose(sd, 1, atol=1e-9) | np.isclose(sd, 0, atol=1e-12))


def test_features_drop_at_least_first_two_months(spark, sf01):
    from ledgerlens.plans import masters

    feats = anomaly.anomaly_features(spark, sf01)
    master = masters.upi_monthly_master(spark, sf01)
    first_two = master.withColumn(
        "rn", F.row_number().over(Window.partitionBy("entity_code").orderBy("report_month"))
    ).filter(F.col("rn") <= 2)
    assert feats.join(first_two, ["entity_code", "report_month"]).count() == 0
    nulls = feats.filter(" OR ".join(f"{c} IS NULL" for c in feats.columns)).count()
    assert nulls == 0
