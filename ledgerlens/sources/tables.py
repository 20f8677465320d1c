"""Declared schemas of the raw input tables and a reader that never infers.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reading with the declared
schema keeps column types stable across files and lets Spark prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORKBOOK_CELLS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("entity_code", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("landed_at", T.TimestampNTZType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("entity_code", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

NEWS_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

DOC_TABLE_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("extractor", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("table_index", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

EXTRACT_RUNS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("extractor", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("tables_found", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

KNOWN_EVENTS = T.StructType([
    T.StructField("report_month", T.DateType()),
    T.StructField("context", T.StringType()),
])

FRAUD_KEYWORDS = T.StructType([
    T.StructField("fraud_type", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
])

SYSTEM_LABELS = T.StructType([
    T.StructField("system_name", T.StringType()),
    T.StructField("system_category", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("sheet_label", T.StringType()),
    T.StructField("key_order", T.IntegerType()),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "workbook_cells": WORKBOOK_CELLS,
    "landed_files": LANDED_FILES,
    "news_pages": NEWS_PAGES,
    "doc_table_rows": DOC_TABLE_ROWS,
    "extract_runs": EXTRACT_RUNS,
    "known_events": KNOWN_EVENTS,
    "fraud_keywords": FRAUD_KEYWORDS,
    "system_labels": SYSTEM_LABELS,
    "workbook_files": WORKBOOK_FILES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_table_or_empty(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table, or an empty frame with its schema when it was not delivered."""
    if table_exists(spark, tables_dir, name):
        return read_table(spark, tables_dir, name)
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, d).workbook_cells``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
