"""The anomaly run stores its results and a report of the flagged months; pooled scaling spans all entities."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import anomaly


def test_the_run_stores_results_and_report(spark, odd_dir):
    results = anomaly.anomaly_detection_run(spark, odd_dir)
    folder = os.path.dirname(os.path.dirname(results.inputFiles()[0]))
    flagged = results.where("anomaly_flag = 'ANOMALY'").select("entity_code", "report_month")
    report = spark.read.parquet(f"{folder}/anomaly_report").select("entity_code", "report_month")
    assert flagged.count() == report.count() > 0
    assert flagged.exceptAll(report).count() == 0
    assert spark.read.option("header", True).csv(f"{folder}/anomaly_results_csv").count() == results.count()


def test_pooled_features_have_mean_0_and_deviation_1(spark):
    rows = [(float(i), 2.0, float(-i), float(i % 3), i % 12) for i in range(50)]
    features = spark.createDataFrame(rows, anomaly.FEATURES).selectExpr("*", "date'2024-01-01' AS report_month")
    scaled = anomaly.pooled_scaled_features(features)
    assert "Cartesian" not in scaled._jdf.queryExecution().toString()
    columns = list(zip(*(r.features for r in scaled.collect()), strict=True))
    for nth, column in enumerate(columns):
        assert sum(column) == pytest.approx(0, abs=1e-9)
        assert sum(x * x for x in column) / 50 == pytest.approx(0 if nth == 1 else 1)
