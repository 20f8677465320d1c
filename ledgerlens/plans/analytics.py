"""Analytic queries over the star schema: growth timeline, market share, z-scores, fiscal-year
summaries, dominance, ticket trend and category shares.

Each analysis is a function of the facts with their calendar columns (``build_*``), which come from
the landed rows or from a stored warehouse. Windows are partitioned by entity, so a partition holds
at most one entity's months.
Decimal measures stay decimal until the last step, so sums and means are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.ranking import with_position
from ledgerlens.plans import masters, warehouse
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import Tables

# Months whose absolute growth z-score exceeds this are flagged.
Z_THRESHOLD = 1.5

# Context given to a flagged month that is not in the known-events calendar.
NO_KNOWN_CAUSE = "Investigate — no known cause"


def monthly_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the monthly fact with their calendar columns, straight from the landed rows."""
    master = masters.build_upi_monthly_master(Tables(spark, tables_dir).workbook_cells)
    month = F.col("report_month")
    return master.select("entity_code", "report_month", *warehouse.calendar_columns(month), *warehouse.monthly_measures())


def system_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the payment-system fact with their calendar and system columns, straight from the landed rows."""
    t = Tables(spark, tables_dir)
    month = F.col("report_month")
    panel = masters.build_payment_systems_master(t.workbook_cells, t.system_labels).where(month.isNotNull())
    measured = panel.select(
        "entity_code", "report_month", F.col("payment_system").alias("system_name"),
        *warehouse.calendar_columns(month), *warehouse.system_measures(),
    )
    return measured.join(warehouse.build_payment_system_dimension(t.system_labels), "system_name")


def _dated(spark: SparkSession, root: str, table: str, version: str | None, years: Sequence[str] | None) -> DataFrame:
    """A stored fact with its calendar columns; date ids ascend with the months, so years are a few ranges of the files."""
    fact, dates = (warehouse.read_warehouse_table(spark, root, t, version) for t in (table, "dim_date"))
    if years is not None:
        dates = dates.where(F.col("financial_year").isin(*years))
        first, last = dates.agg(F.min("date_id"), F.max("date_id")).first()
        fact = fact.where(F.col("date_id").between(F.lit(first), F.lit(last)))
    return fact.join(F.broadcast(dates), "date_id")


def stored_monthly_facts(spark: SparkSession, root: str, version: str | None = None, years: Sequence[str] | None = None) -> DataFrame:
    """:func:`monthly_facts` from a stored warehouse, of all fiscal years or those named (such as 'FY2023-24')."""
    return _dated(spark, root, "fact_upi_monthly", version, years)


def stored_system_facts(spark: SparkSession, root: str, version: str | None = None, years: Sequence[str] | None = None) -> DataFrame:
    """:func:`system_facts` from a stored warehouse, of all fiscal years or those named."""
    return _dated(spark, root, "fact_payment_systems", version, years).join(warehouse.read_warehouse_table(spark, root, "dim_payment_system", version), "system_id")


def _rank_desc_nulls_first(value: str, partition: list[str]) -> Column:
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_first())
    return F.rank().over(w).cast("int")


def build_growth_timeline(f: DataFrame) -> DataFrame:
    fy = Window.partitionBy("entity_code", "financial_year").orderBy("report_month")
    return f.select(
        "entity_code", "report_month", "month_name", "calendar_year", "financial_year",
        "volume_mn", "value_cr", "banks_live", "volume_mom_pct", "value_mom_pct",
        "avg_txn_value_rs", "volume_yoy_pct",
        F.sum("volume_mn").over(fy.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        .cast(T.DecimalType(22, 2)).alias("fy_cumulative_volume_mn"),
        _rank_desc_nulls_first("volume_mn", ["entity_code", "financial_year"]).alias("volume_rank_in_fy"),
    )


def growth_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and month: measures, calendar and fiscal labels, fiscal-year running volume and rank."""
    return build_growth_timeline(monthly_facts(spark, tables_dir))


def build_market_share_ranking(f: DataFrame) -> DataFrame:
    return f.select(
        "entity_code", "report_month", "month_name", "calendar_year", "system_name", "system_category",
        "volume_mn", "value_cr", "share_of_volume_pct", "share_of_value_pct",
        _rank_desc_nulls_first("volume_mn", ["entity_code", "report_month"]).alias("volume_rank"),
    )


def market_share_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, month and system: measures and shares with the system's volume rank in the month."""
    return build_market_share_ranking(system_facts(spark, tables_dir))


def _with_growth_stats(months: DataFrame) -> DataFrame:
    """Add each entity's mean growth (exact decimal sum over the count) and its sample deviation."""
    g, own = F.col("volume_mom_pct"), Window.partitionBy("entity_code")
    return months.withColumns({
        "avg_growth": F.sum(g).over(own).cast("double") / F.count(g).over(own),
        "stddev_growth": F.stddev_samp(g.cast("double")).over(own),
    })


def _z(value: Column, mean: Column, sd: Column) -> Column:
    return F.when(sd.isNotNull() & (sd != 0), (value.cast("double") - mean) / sd)


def build_zscore_growth_flags(f: DataFrame) -> DataFrame:
    f = f.filter(F.col("volume_mom_pct").isNotNull())
    z = _z(F.col("volume_mom_pct"), F.col("avg_growth"), F.col("stddev_growth"))
    return _with_growth_stats(f).select(
        "entity_code", "report_month", "month_name", "calendar_year", "volume_mn", "volume_mom_pct",
        "avg_growth", "stddev_growth",
        F.round(z, 2).alias("z_score"),
        F.when(F.abs(z) > Z_THRESHOLD, F.lit("ANOMALY")).otherwise(F.lit("NORMAL")).alias("anomaly_flag"),
    )


def zscore_growth_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, months whose growth lies more than 1.5 sample deviations from the mean."""
    return build_zscore_growth_flags(monthly_facts(spark, tables_dir))


def build_window_zscore(f: DataFrame) -> DataFrame:
    z = _z(F.col("volume_mom_pct"), F.col("avg_growth"), F.col("stddev_growth"))
    return _with_growth_stats(f).select(
        "entity_code", "report_month", "volume_mn", "volume_mom_pct", F.round(z, 2).alias("z_score")
    )


def window_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and month, the growth z-score against the whole series, months without growth kept."""
    return build_window_zscore(monthly_facts(spark, tables_dir))


def zscore_flag_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months flagged by the z-score rule, marked spike or dip and explained by known events."""
    flags = zscore_growth_flags(spark, tables_dir).filter(F.col("anomaly_flag") == "ANOMALY")
    events = F.broadcast(Tables(spark, tables_dir).known_events.select("report_month", "context"))
    return flags.join(events, "report_month", "left").select(
        "entity_code", "report_month", "volume_mom_pct", "z_score",
        F.when(F.col("volume_mom_pct") > 0, F.lit("SPIKE")).otherwise(F.lit("DIP")).alias("direction"),
        F.coalesce(F.col("context"), F.lit(NO_KNOWN_CAUSE)).alias("context"),
        F.col("context").isNotNull().alias("is_known"),
    )


def build_fiscal_year_summary(f: DataFrame) -> DataFrame:
    v = F.col("volume_mn")
    agg = f.groupBy("entity_code", "financial_year").agg(
        F.count(F.lit(1)).alias("months_count"),
        F.sum(v).cast(T.DecimalType(22, 2)).alias("total_volume_mn"),
        F.sum("value_cr").cast(T.DecimalType(25, 2)).alias("total_value_cr"),
        (F.sum(v).cast("double") / F.count(v)).alias("avg_monthly_volume"),
        F.max(v).alias("peak_volume_mn"),
        F.min(v).alias("trough_volume_mn"),
        (F.sum("avg_txn_value_rs").cast("double") / F.count("avg_txn_value_rs")).alias("avg_txn_value_rs"),
        F.max("banks_live").alias("max_banks_live"),
    )
    prev = F.lag("total_volume_mn").over(Window.partitionBy("entity_code").orderBy("financial_year"))
    growth = F.when(prev != 0, F.round((F.col("total_volume_mn") - prev) * 100 / prev, 2).cast("double"))
    return agg.select(
        "entity_code", "financial_year", "months_count", "total_volume_mn", "total_value_cr",
        "avg_monthly_volume", "peak_volume_mn", "trough_volume_mn",
        (F.col("peak_volume_mn") - F.col("trough_volume_mn")).cast(T.DecimalType(13, 2)).alias("volume_range_mn"),
        "avg_txn_value_rs", "max_banks_live", growth.alias("fyoy_volume_growth_pct"),
    )


def fiscal_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and fiscal year: totals, mean, peak, trough, range, mean ticket, banks and growth."""
    return build_fiscal_year_summary(monthly_facts(spark, tables_dir))


def build_upi_dominance_trend(f: DataFrame) -> DataFrame:
    s = F.col("system_name")

    def pick(system: str, col: str) -> Column:
        return F.max(F.when(s == system, F.col(col)))

    retail = F.when(F.col("system_category") == "Retail", F.coalesce(F.col("volume_mn"), F.lit(0)))
    return f.groupBy("entity_code", "report_month", "month_name", "calendar_year").agg(
        pick("UPI", "volume_mn").alias("upi_volume_mn"),
        pick("UPI", "share_of_volume_pct").alias("upi_volume_share_pct"),
        pick("UPI", "share_of_value_pct").alias("upi_value_share_pct"),
        pick("NEFT", "volume_mn").alias("neft_volume_mn"),
        pick("IMPS", "volume_mn").alias("imps_volume_mn"),
        pick("RTGS", "value_cr").alias("rtgs_value_cr"),
        F.coalesce(F.sum(retail), F.lit(0)).cast(T.DecimalType(22, 2)).alias("total_retail_volume_mn"),
    )


def upi_dominance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and month, one wide row: UPI volume and shares, NEFT and IMPS volume, RTGS value."""
    return build_upi_dominance_trend(system_facts(spark, tables_dir))


def build_ticket_trend(f: DataFrame) -> DataFrame:
    w = Window.partitionBy("entity_code").orderBy("report_month")
    t = F.col("avg_txn_value_rs")
    rolling = F.round(F.avg(t).over(w.rowsBetween(-2, 0)), 2).cast("double")
    t0 = F.first(t).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    change = F.when(t0 != 0, F.round((t - t0) * 100 / t0, 2).cast("double"))
    return f.select(
        "entity_code", "report_month", "financial_year", "month_name", "avg_txn_value_rs", "volume_mn",
        rolling.alias("rolling_3m_avg_txn_value"), change.alias("pct_change_from_start"),
    )


def ticket_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and month: average ticket, its three-month moving average and change from the start."""
    return build_ticket_trend(monthly_facts(spark, tables_dir))


def build_fiscal_year_entity_rank(f: DataFrame) -> DataFrame:
    agg = f.groupBy("financial_year", "entity_code").agg(
        F.count(F.lit(1)).alias("months_count"),
        F.sum("volume_mn").cast(T.DecimalType(22, 2)).alias("total_volume_mn"),
    )
    # A year has all entities, so the rank is not a plain window over it.
    return with_position(agg, ["financial_year"], [F.col("total_volume_mn").desc_nulls_first()], "volume_rank", ties=True)


def fiscal_year_entity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fiscal year, entities ranked by total volume across their months in that year."""
    return build_fiscal_year_entity_rank(monthly_facts(spark, tables_dir))


def build_category_share_trend(f: DataFrame) -> DataFrame:
    return f.groupBy("entity_code", "report_month", "system_category").agg(
        F.sum("volume_mn").cast(T.DecimalType(22, 2)).alias("volume_mn"),
        F.sum("share_of_volume_pct").cast(T.DecimalType(16, 2)).alias("volume_share_pct"),
        F.sum("share_of_value_pct").cast(T.DecimalType(16, 2)).alias("value_share_pct"),
    )


def category_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, month and system category: summed shares and volume."""
    return build_category_share_trend(system_facts(spark, tables_dir))


ANALYSES = {
    "growth_timeline": (build_growth_timeline, stored_monthly_facts),
    "market_share_ranking": (build_market_share_ranking, stored_system_facts),
    "zscore_growth_flags": (build_zscore_growth_flags, stored_monthly_facts),
    "fiscal_year_summary": (build_fiscal_year_summary, stored_monthly_facts),
    "upi_dominance_trend": (build_upi_dominance_trend, stored_system_facts),
    "ticket_trend": (build_ticket_trend, stored_monthly_facts),
    "window_zscore": (build_window_zscore, stored_monthly_facts),
}


def run_analyses(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run the standard analyses on one version of a stored warehouse and store each result as a table.

    Results replace those of the last run under ``out_dir``. Returns one row per analysis with its
    row count, number of entities, and first and last period.
    """
    version = warehouse.current_version(spark, root)
    summary = None
    for name, (build, facts) in ANALYSES.items():
        path = f"{out_dir}/{name}"
        build(facts(spark, root, version)).write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        period = F.col("report_month" if "report_month" in stored.columns else "financial_year").cast("string")
        row = stored.agg(
            F.count("*").alias("row_count"), F.count_distinct("entity_code").alias("entity_count"),
            F.min(period).alias("first_period"), F.max(period).alias("last_period"),
        ).select(F.lit(name).alias("analysis"), "*")
        summary = row if summary is None else summary.unionByName(row)
    return summary


def warehouse_analytics_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a warehouse of its own, then run and store the standard analyses on it."""
    root = new_run_dir(spark, "warehouse")
    warehouse.run_warehouse_refresh(spark, tables_dir, root)
    return run_analyses(spark, root, f"{root}/analyses")
