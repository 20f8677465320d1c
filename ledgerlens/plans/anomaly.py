"""Anomaly detection on monthly growth: features, scaling, isolation forests, z-scores, reports.

Features come from the stored growth timeline. Per-entity statistics (means, deviations) are
aggregates joined back on the entity; the per-entity forest runs in ``applyInPandas`` on groups
bounded by the calendar, and the pooled forest samples, grows and scores on executors.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import fiscal_month
from ledgerlens.functions.numeric import round_half_even, safe_pct_change
from ledgerlens.operators.isolation_forest import isolation_forest_by_key, pooled_isolation_forest
from ledgerlens.plans import analytics
from ledgerlens.plans.analytics import NO_KNOWN_CAUSE
from ledgerlens.plans.masters import exact_mean
from ledgerlens.plans.warehouse import load_table
from ledgerlens.session import new_run_dir
from ledgerlens.sources.csv_files import write_csv
from ledgerlens.sources.tables import Tables

log = logging.getLogger(__name__)

FEATURES = ["volume_mom_pct", "value_mom_pct", "vol_val_divergence", "avg_txn_delta", "fy_position"]

FEATURE_COLUMNS = [
    "entity_code", "report_month", "month_name", "calendar_year", "financial_year", "fy_month_num",
    "volume_mn", "value_cr", "volume_mom_pct", "value_mom_pct", "avg_txn_value_rs", "banks_live",
    "vol_val_divergence", "avg_txn_delta", "fy_position",
]


def build_anomaly_features(timeline: DataFrame, keys=("entity_code",)) -> DataFrame:
    """Model input months: drop rows without growth, derive three features, drop incomplete rows.

    The ticket change is taken over the rows left after the first drop, so every series loses at
    least its first two months.
    """
    keys = list(keys)
    dbl = ["volume_mn", "value_cr", "volume_mom_pct", "value_mom_pct", "avg_txn_value_rs"]
    base = timeline.select(
        *keys, "report_month", "month_name",
        F.col("calendar_year").cast("int").alias("calendar_year"), "financial_year",
        fiscal_month("report_month").cast("int").alias("fy_month_num"),
        *[F.col(c).cast("double").alias(c) for c in dbl],
        "banks_live",
    ).filter(F.col("volume_mom_pct").isNotNull() & F.col("value_mom_pct").isNotNull())
    w = Window.partitionBy(*keys).orderBy("report_month")
    filled = F.last("avg_txn_value_rs", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    step2 = (
        base.withColumn("__g", filled)
        .withColumn("avg_txn_delta", safe_pct_change(F.col("__g"), F.lag("__g").over(w)))
        .withColumn("vol_val_divergence", F.col("volume_mom_pct") - F.col("value_mom_pct"))
        .withColumn("fy_position", F.col("fy_month_num"))
        .drop("__g")
    )
    cols = keys + [c for c in FEATURE_COLUMNS if c != "entity_code"]
    return step2.select(*cols).na.drop(how="any")


def anomaly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, the model's input months with growth, divergence, ticket change and fiscal position."""
    return build_anomaly_features(analytics.growth_timeline(spark, tables_dir))


def scaled_features_by_entity(features: DataFrame, keys=("entity_code",), carry=()) -> DataFrame:
    """Per-entity standardisation with windows over the entity's months (bounded by the calendar).

    No join back is needed, and the entity partitioning is reused by the per-entity forest.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys)
    scaled = []
    for c in FEATURES:
        x = F.col(c)
        sd = F.stddev_pop(x).over(w)
        constant = F.max(x).over(w) == F.min(x).over(w)
        scaled.append(F.when(constant | (sd == 0), F.lit(0.0)).otherwise((x - F.avg(x).over(w)) / sd))
    return features.select(*keys, *carry, "report_month", F.array(*scaled).alias("features"))


def pooled_scaled_features(features: DataFrame, carry=()) -> DataFrame:
    """Standardisation over all rows together; a constant feature is 0."""
    stats = features.agg(F.struct(*(
        F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd"), (F.max(c) == F.min(c)).alias("constant")).alias(c)
        for c in FEATURES
    ))).scalar()

    def scaled(c: str) -> Column:
        of = F.col("_stats")[c]
        return F.when(of["constant"] | (of["sd"] == 0), F.lit(0.0)).otherwise((F.col(c) - of["mean"]) / of["sd"])

    return features.withColumn("_stats", stats).select(*carry, "report_month", F.array(*map(scaled, FEATURES)).alias("features"))


def feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, the five model features standardised by mean and population deviation."""
    return scaled_features_by_entity(anomaly_features(spark, tables_dir))


def scored_months(features: DataFrame) -> DataFrame:
    """Every model month with its features, the forest's flags and the informational z-score.

    One entity-partitioned pipeline: window scaling, the per-entity forest (carrying the feature
    columns through) and window statistics for the z-score, so the features are computed once.
    """
    carry = [c for c in FEATURE_COLUMNS if c not in ("entity_code", "report_month")]
    scaled = scaled_features_by_entity(features, carry=carry)
    flagged = isolation_forest_by_key(scaled, ["entity_code"], "report_month", carry=carry)
    w = Window.partitionBy("entity_code")
    g = F.col("volume_mom_pct")
    mean = F.sum(g.cast("decimal(38,2)")).over(w).cast("double") / F.count(g).over(w)
    sd = F.stddev_samp(g).over(w)
    z = F.when(sd.isNotNull() & (sd != 0), round_half_even((g - mean) / sd))
    return flagged.withColumn("z_score", z)


def isolation_forest_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, an isolation forest on the scaled features; months below the 15th percentile flagged."""
    return isolation_forest_by_key(feature_scaling(spark, tables_dir), ["entity_code"], "report_month")


def pooled_isolation_forest_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forest over all entities' model months, standardised over all rows together."""
    return _pooled(pooled_scaled_features(anomaly_features(spark, tables_dir), carry=["entity_code"]))


def _pooled(scaled: DataFrame) -> DataFrame:
    out = pooled_isolation_forest(scaled, ["entity_code", "report_month"])
    return out.select("entity_code", "report_month", "anomaly_raw", "anomaly_score", "anomaly_flag")


def build_scored_month_zscore(features: DataFrame) -> DataFrame:
    stats = features.groupBy("entity_code").agg(
        exact_mean(F.col("volume_mom_pct")).alias("__m"), F.stddev_samp("volume_mom_pct").alias("__s")
    )
    z = F.when(
        F.col("__s").isNotNull() & (F.col("__s") != 0),
        round_half_even((F.col("volume_mom_pct") - F.col("__m")) / F.col("__s")),
    )
    return features.join(stats, "entity_code").select("entity_code", "report_month", "volume_mom_pct", z.alias("z_score"))


def scored_month_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, the growth z-score over the model months only (informational, sets no flag)."""
    return build_scored_month_zscore(anomaly_features(spark, tables_dir))


def month_label(name: Column, year: Column) -> Column:
    return F.concat(name, F.lit(" "), year.cast("string"))


def report_from_scored(scored: DataFrame, events: DataFrame) -> DataFrame:
    ev = F.broadcast(events.select("report_month", "context"))
    return (
        scored.filter(F.col("anomaly_flag") == "ANOMALY")
        .join(ev, "report_month", "left")
        .select(
            "entity_code", "report_month",
            month_label(F.col("month_name"), F.col("calendar_year")).alias("month_label"),
            F.when(F.col("volume_mom_pct") > 0, F.lit("SPIKE")).otherwise(F.lit("DIP")).alias("direction"),
            F.coalesce(F.col("context"), F.lit(NO_KNOWN_CAUSE)).alias("context"),
            "volume_mom_pct", "value_mom_pct", "z_score", "vol_val_divergence",
        )
    )


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagged months with direction, known-event context, growth, z-score and divergence."""
    scored = scored_months(anomaly_features(spark, tables_dir))
    return report_from_scored(scored, Tables(spark, tables_dir).known_events)


def build_chart_series(flags: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Chart data from forest flags; ``features`` is joined in unless the flags already carry them."""
    j = flags if features is None else flags.join(features, ["entity_code", "report_month"])
    anomaly = F.col("anomaly_flag") == "ANOMALY"
    mean_growth = F.avg("volume_mom_pct").over(Window.partitionBy("entity_code"))
    return j.select(
        "entity_code", "report_month", "volume_mn", "volume_mom_pct",
        F.when(anomaly, F.lit("anomaly")).when(F.col("volume_mom_pct") >= 0, F.lit("growth"))
        .otherwise(F.lit("dip")).alias("bar_class"),
        F.when(anomaly, month_label(F.col("month_name"), F.col("calendar_year"))).alias("label"),
        mean_growth.alias("mean_growth"),
    )


def anomaly_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, the anomaly chart's data: volume per model month, bar class, labels, mean growth."""
    return build_chart_series(scored_months(anomaly_features(spark, tables_dir)))


def build_detection_summary(flags: DataFrame, features: DataFrame | None = None) -> DataFrame:
    j = flags if features is None else flags.join(features, ["entity_code", "report_month"])
    normal = F.col("anomaly_flag") != "ANOMALY"
    g = F.when(normal, F.col("volume_mom_pct"))
    return j.groupBy("entity_code").agg(
        F.count(F.lit(1)).alias("total_months"),
        F.count_if(~normal).alias("anomalous"),
        F.count_if(normal).alias("normal"),
        F.avg(g).alias("normal_mean_growth"),
        F.max(g).alias("normal_max_growth"),
        F.min(g).alias("normal_min_growth"),
    )


def detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, months analysed, anomalous and normal counts, and growth of the normal months."""
    return build_detection_summary(scored_months(anomaly_features(spark, tables_dir)))


RESULT_COLUMNS = FEATURE_COLUMNS + ["anomaly_score", "anomaly_raw", "anomaly_flag", "z_score"]


def build_detection_results(features: DataFrame) -> DataFrame:
    """The full result table: features, forest flags and informational z-score per model month."""
    return scored_months(features).select(*RESULT_COLUMNS)


def run_anomaly_detection(spark: SparkSession, root: str, events: DataFrame, out_dir: str) -> DataFrame:
    """Score the months of a stored warehouse; write the results and the report of flagged months.

    Both are written under ``out_dir``, a new folder, as Parquet tables and as CSV. The report and
    the CSV files come from the stored results, so the forest runs once.
    """
    timeline = analytics.build_growth_timeline(analytics.stored_monthly_facts(spark, root))
    build_detection_results(build_anomaly_features(timeline)).write.parquet(f"{out_dir}/anomaly_results")
    results = spark.read.parquet(f"{out_dir}/anomaly_results")
    report_from_scored(results, events).write.parquet(f"{out_dir}/anomaly_report")
    report = spark.read.parquet(f"{out_dir}/anomaly_report")
    for name, table in (("anomaly_results", results), ("anomaly_report", report)):
        write_csv(table, f"{out_dir}/{name}_csv")
    log.info("anomaly detection: %d flagged months", report.count())
    return results


def anomaly_detection_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the monthly fact into a warehouse of its own, then score, report and store its months."""
    root = new_run_dir(spark, "warehouse")
    load_table(spark, tables_dir, "fact_upi_monthly", root)
    return run_anomaly_detection(spark, root, Tables(spark, tables_dir).known_events, f"{root}/anomalies")
