"""Inputs that once broke a job or changed its result: odd texts, huge cells, large rule tables, partitioned tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_news_date, parse_sheet_month
from ledgerlens.operators.html_cards import parse_html
from ledgerlens.plans import masters, news
from ledgerlens.plans.runs import read_csv, write_csv
from ledgerlens.sources.tables import Tables
from ledgerlens.streaming import fraud_counts, monthly_upsert


def test_csv_keeps_quotes_commas_breaks_and_spaces(spark, tmp_path):
    # The headlines are made up for the test.
    rows = spark.createDataFrame([('Scam ""UPI"", "hits"', 1), (" padded \t", 2), ("two\nlines, one field", 3), (None, 4)], "headline string, n int")
    write_csv(rows, str(tmp_path / "out"))
    assert sorted(read_csv(spark, str(tmp_path / "out"), rows.schema).collect(), key=lambda r: r.n) == rows.collect()
    (tmp_path / "in.csv").write_text('headline,n\n"Scam ""UPI"", hits",2\n')
    assert read_csv(spark, str(tmp_path / "in.csv"), rows.schema).collect() == [('Scam "UPI", hits', 2)]


def test_only_the_listed_date_forms_are_read(spark):
    texts = spark.createDataFrame([("August 2024\n",), ("2024-3-05",), ("March  5,  2024",), ("March 5, 2024",)], "t string")
    found = texts.select(parse_sheet_month("t").isNotNull().alias("sheet"), parse_news_date("t").isNotNull().alias("news")).collect()
    assert [tuple(r) for r in found] == [(False, False), (False, False), (False, False), (False, True)]


def test_a_comment_parts_two_texts():
    assert parse_html("<h2>foo <!-- c --> bar</h2>").children[0].children == ["foo ", " bar"]


def test_a_large_keyword_table_is_used_whole_and_as_written(spark):
    rules = spark.range(12_000).select(
        F.concat(F.lit("kind"), "id").alias("fraud_type"), F.col("id").cast("int").alias("priority"), F.concat(F.lit("word"), "id", F.lit(".")).alias("keyword")
    ).unionByName(spark.createDataFrame([("capital", -1, "UPI")], "fraud_type string, priority int, keyword string"))
    text = spark.createDataFrame([("A WORD11999. and UPI",), ("none",), (None,)], "t string")
    assert [r[0] for r in text.select(news.fraud_classifier(rules)(F.col("t"))).collect()] == ["kind11999", "not_fraud", "not_fraud"]


def test_one_huge_cell_leaves_other_entities_as_they_are(spark, sf001):
    t = Tables(spark, sf001)
    before = masters.build_payment_systems_master(t.workbook_cells, t.system_labels).checkpoint()
    entity = before.where("volume_mn is not null").first().entity_code
    huge = F.transform("cells", lambda c, i: F.when((i == 5) & (F.col("entity_code") == entity), F.lit("1" + "0" * 40)).otherwise(c))
    after = masters.build_payment_systems_master(t.workbook_cells.withColumn("cells", huge), t.system_labels)
    others = F.col("entity_code") != entity
    assert sorted(map(str, after.where(others).collect())) == sorted(map(str, before.where(others).collect()))


@pytest.mark.parametrize("table, job, batch", [
    ("news_pages", fraud_counts.streaming_fraud_counts, news.monthly_fraud_counts),
    ("workbook_cells", monthly_upsert.incremental_monthly_upsert, masters.upi_monthly_master),
])
def test_streams_read_tables_of_several_files(spark, sf001, tmp_path, table, job, batch):
    for name in (table, "fraud_keywords"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = batch(spark, sf001)
    found = job(spark, str(tmp_path)).select(expected.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
