"""The payment-system master built continuously as worksheet rows land.

A file's rows may land in several batches, so what is stored of an entity are its files' label rows and one
row for each other worksheet, which tells the file's month. A late file replaces an entity-month only when its
pattern rank, file name and path give it priority, because the master is computed with the batch
job's keep-first rule; the month's shares are recomputed with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import strip_ws
from ledgerlens.plans.masters import PANEL_MASTER_COLUMNS, PANEL_MAX_ROW, build_payment_systems_master, panel_grid
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import WORKBOOK_CELLS, Tables, table_path
from ledgerlens.streaming.entity_upsert import EntityMaster, read_entity_master, start_entity_upsert
from ledgerlens.streaming.source import parquet_stream

MASTER_SCHEMA = T.StructType([
    T.StructField("report_month", T.DateType()),
    T.StructField("month_label", T.StringType()),
    T.StructField("payment_system", T.StringType()),
    T.StructField("volume_mn", T.DoubleType()),
    T.StructField("value_cr", T.DoubleType()),
    T.StructField("share_of_volume_pct", T.DoubleType()),
    T.StructField("share_of_value_pct", T.DoubleType()),
    T.StructField("entity_code", T.StringType()),
])


def narrow_panel_rows(labels: DataFrame):
    sheet_labels = labels.agg(F.collect_set("sheet_label")).scalar()

    def narrow(batch: DataFrame) -> DataFrame:
        rows = panel_grid(batch)
        needed = (
            F.col("is_active")
            & (F.col("row_idx") <= PANEL_MAX_ROW)
            & F.coalesce(F.array_contains(sheet_labels, strip_ws(F.get(F.col("cells"), 1))), F.lit(False))
        )
        return rows.select(
            *[c for c in WORKBOOK_CELLS.fieldNames() if c != "cells"],
            F.when(needed, F.col("cells")).otherwise(F.array().cast("array<string>")).alias("cells"),
        )

    return narrow


def distinct_label_rows(rows: DataFrame) -> DataFrame:
    """Each label row once, and one of the rows without cells for each worksheet."""
    labelled = F.when(F.size("cells") > 0, F.col("row_idx"))
    return rows.withColumn("_row", labelled).dropDuplicates(["path", "sheet_index", "_row"]).drop("_row")


def run_panel_ingest(
    spark: SparkSession,
    source: str,
    labels: DataFrame,
    state_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every landed file available now, then return the stored master.

    ``source`` is a folder of Parquet files or one file.
    """
    panel = EntityMaster(
        narrow_panel_rows(labels), distinct_label_rows, lambda rows: build_payment_systems_master(rows, labels), WORKBOOK_CELLS, MASTER_SCHEMA
    )
    rows = parquet_stream(spark, source, WORKBOOK_CELLS, glob, max_files_per_trigger)
    start_entity_upsert(spark, rows, panel, state_dir).awaitTermination()
    return read_entity_master(spark, state_dir, MASTER_SCHEMA).select(*PANEL_MASTER_COLUMNS)


def streaming_panel_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the worksheet-row table through the panel ingest in a fresh state folder."""
    labels = Tables(spark, tables_dir).system_labels
    return run_panel_ingest(spark, table_path(tables_dir, "workbook_cells"), labels, new_run_dir(spark, "streaming_panel_ingest"))
