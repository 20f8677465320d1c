"""The anomaly outputs agree with each other: one forest, one z-score, one set of features."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.plans import anomaly


def test_report_chart_and_summary_share_the_forest(spark, sf01):
    flags = anomaly.isolation_forest_flags(spark, sf01)
    flagged = {(r.entity_code, r.report_month) for r in flags.filter(F.col("anomaly_flag") == "ANOMALY").collect()}
    report = anomaly.anomaly_report(spark, sf01).collect()
    assert {(r.entity_code, r.report_month) for r in report} == flagged
    z = {(r.entity_code, r.report_month): r.z_score for r in anomaly.scored_month_zscore(spark, sf01).collect()}
    assert all(r.z_score == z[(r.entity_code, r.report_month)] for r in report)
    chart = anomaly.anomaly_chart_series(spark, sf01).collect()
    assert {(r.entity_code, r.report_month) for r in chart if r.bar_class == "anomaly"} == flagged
    summary = {r.entity_code: r for r in anomaly.detection_summary(spark, sf01).collect()}
    per_entity = {}
    for e, _ in flagged:
        per_entity[e] = per_entity.get(e, 0) + 1
    assert all(summary[e].anomalous == per_entity.get(e, 0) for e in summary)
    n_feat = anomaly.anomaly_features(spark, sf01).count()
    assert sum(r.total_months for r in summary.values()) == n_feat == len(chart)
