"""Headline findings per entity, fraud news set beside payment growth, and printed figures checked against the series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_month_label, parse_news_date
from ledgerlens.functions.text import parse_number
from ledgerlens.plans import analytics, anomaly, documents, masters, news
from ledgerlens.sources.tables import Tables


def build_key_findings(monthly: DataFrame, systems: DataFrame, report: DataFrame, events: DataFrame) -> DataFrame:
    """One row per entity of the monthly fact; the other inputs are the payment-system fact, the flagged months and known events."""
    covered = monthly.groupBy("entity_code").agg(
        F.min("report_month").alias("first_month"), F.max("report_month").alias("last_month"), F.count("*").alias("months_covered"),
        F.min_by("avg_txn_value_rs", "report_month").alias("first_ticket_rs"), F.max_by("avg_txn_value_rs", "report_month").alias("last_ticket_rs"),
    )
    share = F.when(F.col("system_name") == "UPI", F.col("share_of_volume_pct"))
    tracked = systems.groupBy("entity_code").agg(
        F.count_distinct(F.when(F.col("volume_mn").isNotNull(), F.col("system_name"))).alias("systems"),
        F.sum((share * 100).cast("long")).alias("hundredths"), F.count(share).alias("shares"),
    )
    known = F.broadcast(events.select("report_month").distinct().withColumn("known", F.lit(True)))  # a fixed table of events
    flagged = report.join(known, "report_month", "left").groupBy("entity_code").agg(F.count("*").alias("flagged"), F.count("known").alias("explained"))
    # Whole hundredths keep the mean exact: half a hundredth is rounded up.
    mean = F.expr("(2 * hundredths + shares) div (2 * shares)").cast("decimal(18,0)") / 100
    number = lambda c: F.coalesce(c, F.lit(0))
    return covered.join(tracked, "entity_code", "left").join(flagged, "entity_code", "left").select(
        *covered.columns, number("systems").alias("systems_tracked"), F.when(F.col("shares") > 0, mean).cast("decimal(6,2)").alias("upi_volume_share_pct"),
        number("flagged").alias("anomalies"), number("explained").alias("explained_anomalies"),
    )


def key_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: coverage, first and last ticket, UPI's mean share, and anomalies with and without a known cause."""
    return build_key_findings(
        analytics.monthly_facts(spark, tables_dir), analytics.system_facts(spark, tables_dir),
        anomaly.anomaly_report(spark, tables_dir), Tables(spark, tables_dir).known_events,
    )


def monthly_news(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per month of the article date: headlines, those about fraud, and the most frequent kind of fraud.

    Of equally frequent kinds the one with the smallest keyword priority comes first, then the first by name.
    """
    ranks = F.broadcast(keywords.groupBy("fraud_type").agg(F.min("priority").alias("priority")))
    kinds = (
        articles.withColumn("report_month", parse_news_date("date")).where("report_month is not null")
        .groupBy("report_month", "fraud_type").agg(F.count("*").alias("headlines")).join(ranks, "fraud_type", "left")
    )
    fraud = F.col("fraud_type") != news.NOT_FRAUD
    first = F.struct(-F.col("headlines"), "priority", "fraud_type")
    return kinds.groupBy("report_month").agg(
        F.sum("headlines").alias("headlines"), F.sum(F.when(fraud, F.col("headlines")).otherwise(0)).alias("fraud_headlines"),
        F.min(F.when(fraud, first))["fraud_type"].alias("top_fraud_type"),
    )


def fraud_news_vs_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and month, payment volume and growth beside that month's headlines on fraud."""
    t = Tables(spark, tables_dir)
    # One row for each month of the calendar.
    per_month = F.broadcast(monthly_news(news.build_headline_scrape(t.news_pages, t.fraud_keywords), t.fraud_keywords))
    return analytics.monthly_facts(spark, tables_dir).join(per_month, "report_month", "left").select(
        "entity_code", "report_month", "volume_mn", "volume_mom_pct",
        F.coalesce("headlines", F.lit(0)).alias("headlines"), F.coalesce("fraud_headlines", F.lit(0)).alias("fraud_headlines"), "top_fraud_type",
    )


def build_news_anomaly_correlation(flags: DataFrame, articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per entity and kind of fraud (NULL: all kinds), headlines in months of anomalous growth against other months.

    Months without any dated headline are left out, as their news is unknown. Sums are whole numbers, so equal
    averages give a correlation of exactly 0; it is NULL unless both flags and headlines vary.
    """
    kind = F.col("fraud_type")
    kinds = keywords.agg(F.concat(F.collect_set(F.when(kind != news.NOT_FRAUD, kind)), F.array(F.lit(None).cast("string")))).scalar()
    dated = articles.withColumn("report_month", parse_news_date("date")).where("report_month is not null")
    # One row for each month of the calendar.
    per_month = F.broadcast(
        dated.groupBy("report_month", "fraud_type").agg(F.count("*").alias("n")).groupBy("report_month").agg(
            F.map_from_entries(F.collect_list(F.struct("fraud_type", "n"))).alias("by_kind"),
            F.sum(F.when(kind != news.NOT_FRAUD, F.col("n")).otherwise(0)).alias("all_kinds"),
        )
    )
    found = F.when(kind.isNull(), F.col("all_kinds")).otherwise(F.coalesce(F.col("by_kind")[kind], F.lit(0)))
    rows = (
        flags.select("entity_code", "report_month", (F.col("anomaly_flag") == "ANOMALY").alias("flagged")).join(per_month, "report_month", "left")
        .withColumn("kinds", kinds).withColumn("fraud_type", F.explode("kinds"))
        .withColumn("h", F.when(F.col("by_kind").isNotNull(), found).cast("decimal(18,0)"))
    )
    h, flagged = F.col("h"), F.col("flagged")
    sums = rows.groupBy("entity_code", "fraud_type").agg(
        F.count("h").alias("months"), F.count(F.when(flagged, h)).alias("anomaly_months"),
        F.coalesce(F.sum("h"), F.lit(0)).alias("all"), F.coalesce(F.sum(F.when(flagged, h)), F.lit(0)).alias("in_anomalies"), F.sum(h * h).alias("squares"),
    )
    n, k = F.col("months"), F.col("anomaly_months")
    spread = n * F.col("squares") - F.col("all") * F.col("all")
    together = n * F.col("in_anomalies") - k * F.col("all")
    mean = lambda total, count: F.when(count > 0, total.cast("double") / count)
    r = together.cast("double") / F.sqrt((k * (n - k)).cast("double")) / F.sqrt(spread.cast("double"))
    return sums.select(
        "entity_code", "fraud_type", "months", "anomaly_months",
        mean(F.col("in_anomalies"), k).alias("anomaly_avg"), mean(F.col("all") - F.col("in_anomalies"), n - k).alias("normal_avg"),
        F.when((k > 0) & (k < n) & (spread > 0), r).alias("correlation"),
    )


def news_anomaly_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and fraud type, whether months with anomalous growth carry more fraud headlines than others."""
    keywords = Tables(spark, tables_dir).fraud_keywords
    return build_news_anomaly_correlation(analytics.zscore_growth_flags(spark, tables_dir), news.news_headline_scrape(spark, tables_dir), keywords)


def build_report_figure_check(printed: DataFrame, landed_files: DataFrame, master: DataFrame) -> DataFrame:
    """Rows of extracted PDF tables that state a month's volume or value, beside the entity's own figures.

    ``printed`` has a ``record`` map by column header. A file that is not listed has no entity and thus no figures of
    its own. Differences are percentages of the series' figure, NULL where either is missing or the latter is 0.
    """
    record = F.col("record")
    stated = printed.withColumn("report_month", parse_month_label(record["Month"])).where(
        F.col("report_month").isNotNull() & (F.map_contains_key(record, "Volume (Mn)") | F.map_contains_key(record, "Value (Cr)"))
    )
    figures = stated.select(
        "path", "page_number", "table_index", "row_number", "report_month",
        parse_number(record["Volume (Mn)"]).alias("report_volume_mn"), parse_number(record["Value (Cr)"]).alias("report_value_cr"),
    )
    series = master.select("entity_code", "report_month", F.col("volume_mn").alias("series_volume_mn"), F.col("value_cr").alias("series_value_cr"))
    off = lambda said, own: F.when(F.col(own) != 0, 100 * (F.col(said) - F.col(own)) / F.col(own))
    return figures.join(landed_files.select("path", "entity_code"), "path", "left").join(series, ["entity_code", "report_month"], "left").select(
        "path", "page_number", "table_index", "row_number", "entity_code", "report_month",
        "report_volume_mn", "report_value_cr", "series_volume_mn", "series_value_cr",
        off("report_volume_mn", "series_volume_mn").alias("volume_diff_pct"), off("report_value_cr", "series_value_cr").alias("value_diff_pct"),
    )


def report_figure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures printed in PDF reports set beside the entity's own monthly series."""
    t = Tables(spark, tables_dir)
    return build_report_figure_check(documents.build_pdf_table_extract(t.doc_table_rows), t.landed_files, masters.build_upi_monthly_master(t.workbook_cells))
