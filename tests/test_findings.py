"""Headline findings and monthly news on small inputs worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from ledgerlens.plans import findings


def test_key_findings(spark):
    jan, feb, mar = (date(2024, m, 1) for m in (1, 2, 3))
    monthly = spark.createDataFrame(
        [("A", feb, D("12.50")), ("A", jan, None), ("A", mar, D("11.00")), ("B", jan, D("9.00"))], "entity_code string, report_month date, avg_txn_value_rs decimal(10,2)"
    )
    systems = spark.createDataFrame(
        [("A", jan, "UPI", D("1"), D("80.00")), ("A", feb, "UPI", D("1"), D("80.01")), ("A", mar, "UPI", D("1"), None), ("A", jan, "NEFT", None, D("1.00")), ("A", jan, "RTGS", D("2"), None)],
        "entity_code string, report_month date, system_name string, volume_mn decimal(12,2), share_of_volume_pct decimal(6,2)",
    )
    report = spark.createDataFrame([("A", jan), ("A", feb)], "entity_code string, report_month date")
    events = spark.createDataFrame([(feb, "festival"), (mar, "year end")], "report_month date, context string")
    found = {r.entity_code: tuple(r)[1:] for r in findings.build_key_findings(monthly, systems, report, events).collect()}
    # The mean of 80.00 and 80.01 is 80.005, which is rounded up.
    assert found == {"A": (jan, mar, 3, None, D("11.00"), 2, D("80.01"), 2, 1), "B": (jan, jan, 1, D("9.00"), D("9.00"), 0, None, 0, 0)}


def test_monthly_news(spark):
    keywords = spark.createDataFrame([("phishing", 2, "phish"), ("loan", 1, "loan app"), ("card", 2, "skim")], "fraud_type string, priority int, keyword string")
    said = [("2024-05-03", "phishing")] * 2 + [("2024-05-04", "card")] * 2 + [("2024-05-05", "loan"), ("2024-05-06", "not_fraud"), ("2024-06-01", "not_fraud"), ("no date", "loan")]
    articles = spark.createDataFrame(said, "date string, fraud_type string")
    found = {r.report_month: tuple(r)[1:] for r in findings.monthly_news(articles, keywords).collect()}
    assert found == {date(2024, 5, 1): (6, 5, "card"), date(2024, 6, 1): (1, 0, None)}


def test_news_anomaly_correlation(spark):
    months = [date(2024, m, 1) for m in range(1, 6)]
    keywords = spark.createDataFrame([("loan", 1, "loan app"), ("card", 2, "skim"), ("not_fraud", 3, "award")], "fraud_type string, priority int, keyword string")
    # January has 2 loan and 1 card headlines, February 1 card, March only other news, April 1 loan and 1 card; May has no news at all.
    said = [(1, "loan"), (1, "loan"), (1, "card"), (2, "card"), (3, "not_fraud"), (4, "loan"), (4, "card")]
    articles = spark.createDataFrame([(f"2024-0{m}-05", kind) for m, kind in said] + [("no date", "loan")], "date string, fraud_type string")
    flags = [("A", months[0], "ANOMALY"), ("A", months[1], "NORMAL"), ("A", months[2], "NORMAL"), ("A", months[4], "ANOMALY"), ("B", months[4], "ANOMALY"), ("C", months[0], "ANOMALY"), ("C", months[1], "NORMAL"), ("C", months[2], "ANOMALY"), ("C", months[3], "NORMAL")]
    found = findings.build_news_anomaly_correlation(spark.createDataFrame(flags, "entity_code string, report_month date, anomaly_flag string"), articles, keywords).collect()
    rows = {(r.entity_code, r.fraud_type): tuple(r)[2:] for r in found}
    assert len(found) == len(rows) == 9
    assert rows["A", "loan"] == (3, 1, 2.0, 0.0, pytest.approx(1.0))
    assert rows["A", "card"] == (3, 1, 1.0, 0.5, pytest.approx(0.5))
    assert rows["A", None] == (3, 1, 3.0, 0.5, pytest.approx(5 / 28**0.5))
    assert rows["B", "loan"] == rows["B", None] == (0, 0, None, None, None)
    assert rows["C", "card"] == (4, 2, 0.5, 1.0, pytest.approx(-1 / 3**0.5))
    assert rows["C", None] == (4, 2, 1.5, 1.5, 0.0)


def test_report_figure_check(spark):
    jan = date(2024, 1, 1)
    printed = spark.createDataFrame(
        [
            ("a.pdf", 1, {"Month": "January-2024", "Volume (Mn)": "1,10.0", "Value (Cr)": "n/a"}),
            ("a.pdf", 2, {"Month": " january-2024 ", "Value (Cr)": "₹ 40"}),
            ("a.pdf", 3, {"Month": "Total", "Volume (Mn)": "5"}),
            ("a.pdf", 4, {"Month": "January-2024", "volume (mn)": "5"}),
            ("a.pdf", 5, {"Month": "March-2024", "Volume (Mn)": "5"}),
            ("b.pdf", 1, {"Month": "January-2024", "Volume (Mn)": None}),
        ],
        "path string, row_number int, record map<string,string>",
    ).selectExpr("path", "1 page_number", "0 table_index", "row_number", "record")
    listed = spark.createDataFrame([("a.pdf", "A")], "path string, entity_code string")
    master = spark.createDataFrame([("A", jan, 100.0, 0.0)], "entity_code string, report_month date, volume_mn double, value_cr double")
    found = {(r.path, r.row_number): tuple(r)[4:] for r in findings.build_report_figure_check(printed, listed, master).collect()}
    assert found == {
        ("a.pdf", 1): ("A", jan, 110.0, None, 100.0, 0.0, 10.0, None),
        ("a.pdf", 2): ("A", jan, None, 40.0, 100.0, 0.0, None, None),
        ("a.pdf", 5): ("A", date(2024, 3, 1), 5.0, None, None, None, None, None),
        ("b.pdf", 1): (None, jan, None, None, None, None, None, None),
    }
