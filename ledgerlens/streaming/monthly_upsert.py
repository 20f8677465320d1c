"""The monthly master kept current as workbooks land, merged by entity and month.

What is stored of an entity is the best copy of each of its months, so its size is bounded by the calendar. A late file
that wins a month by file-name priority replaces it and shifts the growth of later months, while a
late copy that loses changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.series import keep_first
from ledgerlens.plans.masters import MONTHLY_MASTER_COLUMNS, derive_monthly_measures, monthly_grid, typed_monthly
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import WORKBOOK_CELLS, table_path
from ledgerlens.streaming.entity_upsert import EntityMaster, read_entity_master, start_entity_upsert
from ledgerlens.streaming.source import parquet_stream

STAGED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("report_month", T.DateType()),
    T.StructField("banks_live", T.IntegerType()),
    T.StructField("volume_mn", T.DoubleType()),
    T.StructField("value_cr", T.DoubleType()),
    T.StructField("entity_code", T.StringType()),
])

MASTER_SCHEMA = T.StructType([
    T.StructField("report_month", T.DateType()),
    T.StructField("banks_live", T.IntegerType()),
    T.StructField("volume_mn", T.DoubleType()),
    T.StructField("value_cr", T.DoubleType()),
    T.StructField("volume_mom_pct", T.DoubleType()),
    T.StructField("value_mom_pct", T.DoubleType()),
    T.StructField("avg_txn_value_rs", T.DoubleType()),
    T.StructField("volume_yoy_pct", T.DoubleType()),
    T.StructField("financial_year", T.StringType()),
    T.StructField("entity_code", T.StringType()),
])


def narrow_monthly_rows(batch: DataFrame) -> DataFrame:
    typed = typed_monthly(monthly_grid(batch, dedup=False)).filter(F.col("report_month").isNotNull())
    return typed.select(*STAGED_SCHEMA.fieldNames())


def best_copies(rows: DataFrame) -> DataFrame:
    return keep_first(
        rows,
        keys=["entity_code", "report_month"],
        priority=["file_name", "path", "row_idx"],
        payload=["banks_live", "volume_mn", "value_cr"],
    )


MONTHLY_MASTER = EntityMaster(narrow_monthly_rows, best_copies, derive_monthly_measures, STAGED_SCHEMA, MASTER_SCHEMA)


def run_monthly_upsert(
    spark: SparkSession,
    source: str,
    state_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge every landed file available now into the stored master; returns the stored master.

    ``source`` is a folder of Parquet files or one file.
    """
    rows = parquet_stream(spark, source, WORKBOOK_CELLS, glob, max_files_per_trigger)
    start_entity_upsert(spark, rows, MONTHLY_MASTER, state_dir).awaitTermination()
    return read_entity_master(spark, state_dir, MASTER_SCHEMA).select(*MONTHLY_MASTER_COLUMNS)


def incremental_monthly_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the worksheet-row table through the incremental merge in a fresh state folder."""
    return run_monthly_upsert(spark, table_path(tables_dir, "workbook_cells"), new_run_dir(spark, "incremental_monthly_upsert"))
