"""Batch runs that write files for other tools: masters, workbook archive, articles and spreadsheets."""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import file_name, glob_match
from ledgerlens.plans import anomaly, masters, news
from ledgerlens.session import new_run_dir
from ledgerlens.sources.csv_files import read_csv, write_csv
from ledgerlens.sources.landing import PANEL_PATTERNS
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.workbook import decode_workbooks

log = logging.getLogger(__name__)

MONTHLY_MASTER_SCHEMA = T.StructType([
    T.StructField("entity_code", T.StringType()),
    T.StructField("report_month", T.DateType()),
    T.StructField("banks_live", T.IntegerType()),
    T.StructField("volume_mn", T.DoubleType()),
    T.StructField("value_cr", T.DoubleType()),
    T.StructField("volume_mom_pct", T.DoubleType()),
    T.StructField("value_mom_pct", T.DoubleType()),
    T.StructField("avg_txn_value_rs", T.DoubleType()),
    T.StructField("volume_yoy_pct", T.DoubleType()),
    T.StructField("financial_year", T.StringType()),
])

PANEL_MASTER_SCHEMA = T.StructType([
    T.StructField("entity_code", T.StringType()),
    T.StructField("report_month", T.DateType()),
    T.StructField("month_label", T.StringType()),
    T.StructField("payment_system", T.StringType()),
    T.StructField("volume_mn", T.DoubleType()),
    T.StructField("value_cr", T.DoubleType()),
    T.StructField("share_of_volume_pct", T.DoubleType()),
    T.StructField("share_of_value_pct", T.DoubleType()),
])

ARTICLE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("card_no", T.IntegerType()),
    T.StructField("headline", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])


def read_monthly_master(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, MONTHLY_MASTER_SCHEMA)


def read_panel_master(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, PANEL_MASTER_SCHEMA)


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read articles written by ``run_news_scrape`` (CSV) with their declared schema."""
    return read_csv(spark, path, ARTICLE_SCHEMA)


def write_monthly_master(cells: DataFrame, out_dir: str) -> None:
    """Write the monthly master and the data rows whose month text does not parse, and log how many those are."""
    write_csv(masters.build_upi_monthly_master(cells), f"{out_dir}/monthly_master")
    dropped = write_csv(masters.build_unparsed_month_rows(cells), f"{out_dir}/unparsed_month_rows")
    log.info("monthly master: %d data rows dropped for an unparseable month", dropped)


def write_panel_master(cells: DataFrame, labels: DataFrame, out_dir: str) -> None:
    """Write the payment-system master and the files whose first sheet's name is not a month, and log each of those."""
    write_csv(masters.build_payment_systems_master(cells, labels), f"{out_dir}/panel_master")
    undated = masters.panel_files(cells).where("report_month is null").select("path", "entity_code", "month_label")
    write_csv(undated, f"{out_dir}/unparsed_sheet_months")
    for r in read_csv(cells.sparkSession, f"{out_dir}/unparsed_sheet_months", undated.schema).toLocalIterator():
        log.warning("%s: sheet name %r is not a month", r["path"], r["month_label"])


def run_clean(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write both masters as CSV and quarantine what could not be read.

    Writes ``monthly_master``, ``panel_master``, ``unparsed_month_rows`` (monthly data rows whose
    month text does not parse) and ``unparsed_sheet_months`` (payment-system files whose first
    sheet's name is not a month) under ``out_dir``; of those without rows nothing.
    """
    t = Tables(spark, tables_dir)
    write_monthly_master(t.workbook_cells, out_dir)
    write_panel_master(t.workbook_cells, t.system_labels, out_dir)


def monthly_master_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the monthly series and write it as CSV; returns what the files hold."""
    out_dir = new_run_dir(spark, "monthly_master")
    write_monthly_master(Tables(spark, tables_dir).workbook_cells, out_dir)
    return read_monthly_master(spark, f"{out_dir}/monthly_master")


def panel_master_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the payment-system panel and write it as CSV; returns what the files hold."""
    t, out_dir = Tables(spark, tables_dir), new_run_dir(spark, "panel_master")
    write_panel_master(t.workbook_cells, t.system_labels, out_dir)
    return read_panel_master(spark, f"{out_dir}/panel_master")


def run_news_scrape(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Scrape every stored page and write the articles (CSV and JSON lines); nothing when empty."""
    t = Tables(spark, tables_dir)
    return news.write_articles(news.build_headline_scrape(t.news_pages, t.fraud_keywords), out_dir)


def article_csv_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrape the articles and write them for other tools; returns what the files hold, empty texts as NULL."""
    out_dir = new_run_dir(spark, "article_handover")
    run_news_scrape(spark, tables_dir, out_dir)
    return read_articles(spark, f"{out_dir}/articles_csv")


def spreadsheet_csv_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both masters and the scored months for spreadsheet programs, with control totals read back from the files.

    Each dataset has one row per entity: records, first and last month, and total volume and value.
    """
    t, out_dir = Tables(spark, tables_dir), new_run_dir(spark, "spreadsheets")
    datasets = {
        "clean_upi_monthly": masters.build_upi_monthly_master(t.workbook_cells),
        "clean_payment_systems": masters.build_payment_systems_master(t.workbook_cells, t.system_labels),
        "anomaly_results": anomaly.build_detection_results(anomaly.anomaly_features(spark, tables_dir)),
    }
    totals = None
    for name, rows in datasets.items():
        write_csv(rows, f"{out_dir}/{name}")
        found = read_csv(spark, f"{out_dir}/{name}", rows.schema).groupBy("entity_code").agg(
            F.count("*").alias("row_count"), F.min("report_month").alias("first_month"), F.max("report_month").alias("last_month"),
            masters.exact_sum(F.col("volume_mn")).alias("total_volume_mn"), masters.exact_sum(F.col("value_cr")).alias("total_value_cr"),
        ).select(F.lit(name).alias("dataset"), "*")
        totals = found if totals is None else totals.unionByName(found)
    return totals


def load_workbook_archive(files: DataFrame, labels: DataFrame, out_dir: str) -> None:
    """Write the payment-system master of archived workbooks, given as rows (path, content).

    Files are decoded once. Those that are not complete workbooks are listed with the reason in
    ``unreadable_workbooks`` and take no part; the rest is treated as landed worksheet rows are.
    """
    spark = files.sparkSession
    rows = decode_workbooks(files, max_row=masters.PANEL_MAX_ROW)
    in_panel = reduce(or_, (glob_match(file_name("path"), p) for p in PANEL_PATTERNS))
    rows.where(in_panel | F.col("error").isNotNull()).write.parquet(f"{out_dir}/worksheet_rows")
    decoded = spark.read.schema(rows.schema).parquet(f"{out_dir}/worksheet_rows")
    unreadable = decoded.where("error is not null").select("path", F.col("error").alias("reason"))
    log.info("workbook archive: %d files can't be read", write_csv(unreadable, f"{out_dir}/unreadable_workbooks"))
    cells = decoded.where("error is null").withColumns({"entity_code": F.split_part("path", F.lit("/"), F.lit(2)), "landed_at": F.lit(None).cast("timestamp_ntz")})
    write_panel_master(cells, labels, out_dir)


def workbook_archive_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment-system master straight from archived workbook files, as written to CSV."""
    t, out_dir = Tables(spark, tables_dir), new_run_dir(spark, "workbook_archive")
    load_workbook_archive(t.workbook_files, t.system_labels, out_dir)
    return read_panel_master(spark, f"{out_dir}/panel_master")
