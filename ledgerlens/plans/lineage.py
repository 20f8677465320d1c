"""Where figures come from: every version a month went through, and what became of every landed file."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import file_name, glob_match
from ledgerlens.operators.series import keep_first
from ledgerlens.plans import documents, masters
from ledgerlens.sources.landing import MONTHLY_PATTERNS, PANEL_PATTERNS
from ledgerlens.sources.tables import Tables

PRIORITY = ["file_name", "path", "row_idx"]
FIGURES = ["banks_live", "volume_mn", "value_cr"]


def build_monthly_figure_history(cells: DataFrame) -> DataFrame:
    """The copies of each entity's months that were valid at some time, with their periods of validity.

    A copy becomes valid when it lands, if it has priority over all that landed before. Copies that land together
    are reduced to their best first, so a window holds one row for each time at which a month landed.
    """
    typed = masters.typed_monthly(masters.monthly_grid(cells, dedup=False)).where("report_month is not null")
    landed = keep_first(typed, ["entity_code", "report_month", "landed_at"], PRIORITY, FIGURES)
    in_time = Window.partitionBy("entity_code", "report_month").orderBy("landed_at")
    best_before = F.min(F.struct(*PRIORITY)).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    valid = landed.withColumn("before", best_before).where(F.col("before").isNull() | (F.struct(*PRIORITY) < F.col("before")))
    return valid.select(
        "entity_code", "report_month", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"),
        "path", "row_idx", *FIGURES,
    )


def monthly_figure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of an entity's monthly figures with the time it was valid, to reproduce past reports."""
    return build_monthly_figure_history(Tables(spark, tables_dir).workbook_cells)


def _used_monthly_rows(cells: DataFrame) -> DataFrame:
    """Rows (path) of the monthly workbooks that supply a month of the monthly master, one for each month."""
    typed = masters.typed_monthly(masters.monthly_grid(cells, dedup=False)).where("report_month is not null")
    return keep_first(typed, ["entity_code", "report_month"], PRIORITY, []).select("path")


def _used_panel_rows(cells: DataFrame, labels: DataFrame, found: DataFrame) -> DataFrame:
    """The label rows (path) whose file supplies the payment-system master's row of their entity, month and system."""
    files = masters.panel_files(cells).where("report_month is not null")
    best = keep_first(files, ["entity_code", "report_month"], ["pattern_rank", "file_name", "path"], [])
    # A file gives a row for every system, so the best file of a month supplies all of them.
    return found.join(best.select("path"), "path", "left_semi").select("path")


def landed_file_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file the rows read from it, those that reach a result, and what became of it.

    ``used`` if any row reaches a result, ``superseded`` if rows were read but other files win, ``no_data`` if the
    file is of a known kind without usable rows, else ``ignored``.
    """
    t = Tables(spark, tables_dir)
    monthly = masters.build_monthly_sheet_rows(t.workbook_cells).select("path")
    panel = masters.build_psi_label_metrics(t.workbook_cells, t.system_labels).where("report_month is not null").select("path")
    tables = documents.build_pdf_table_extract(t.doc_table_rows).select("path")
    used = _used_monthly_rows(t.workbook_cells).unionByName(_used_panel_rows(t.workbook_cells, t.system_labels, panel)).unionByName(tables)
    counted = lambda rows, name: rows.groupBy("path").agg(F.count("*").alias(name))
    read = counted(monthly.unionByName(panel).unionByName(tables), "rows_read")
    extracted = t.extract_runs.select("path").distinct().withColumn("extracted", F.lit(True))
    known = reduce(or_, (glob_match(file_name("path"), p) for p in MONTHLY_PATTERNS + PANEL_PATTERNS)) | F.col("extracted").isNotNull()
    files = t.landed_files.join(read, "path", "left").join(counted(used, "rows_used"), "path", "left").join(extracted, "path", "left")
    return files.select(
        "path", "entity_code", "size_bytes", F.coalesce("rows_read", F.lit(0)).alias("rows_read"), F.coalesce("rows_used", F.lit(0)).alias("rows_used"),
        F.when(F.col("rows_used") > 0, "used").when(F.col("rows_read") > 0, "superseded").when(known, "no_data").otherwise("ignored").alias("outcome"),
    )
