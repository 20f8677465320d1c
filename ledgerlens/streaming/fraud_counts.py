"""Fraud headline counts by month and type, kept current while listing pages stream in.

Pages are read with Structured Streaming's file source; cards are parsed per micro-batch by
the same ``mapInPandas`` operator as the batch job, and the counts are a streaming aggregation
whose state (one row per month and fraud type) lives in the checkpoint. No watermark is set:
a late page adds to months already counted, and nothing is dropped for lateness. After every
micro-batch the complete, small count table is published as a version of its own, so readers always
find one. The checkpoint records source offsets and state, so a stopped query resumes without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.news import build_headline_scrape, build_monthly_fraud_counts
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import NEWS_PAGES, Tables, table_path
from ledgerlens.sources.versions import publish, published
from ledgerlens.streaming.source import parquet_stream


def read_fraud_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts published last."""
    return spark.read.parquet(f"{output_dir}/{published(spark, output_dir)[0]}")


def start_fraud_counts(
    spark: SparkSession,
    pages: DataFrame,
    keywords: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    available_now: bool = True,
):
    """Start the streaming count; every batch publishes the complete counts to ``output_dir``."""
    counts = build_monthly_fraud_counts(build_headline_scrape(pages, keywords))

    def store(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:09d}"
        batch.write.mode("overwrite").parquet(f"{output_dir}/{version}")
        publish(spark, output_dir, version)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(store)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_fraud_counts(
    spark: SparkSession,
    source: str,
    keywords: DataFrame,
    state_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every page available now, then return the published counts; ``source`` is a folder or one file."""
    pages = parquet_stream(spark, source, NEWS_PAGES, glob, max_files_per_trigger)
    start_fraud_counts(spark, pages, keywords, f"{state_dir}/checkpoint", f"{state_dir}/counts").awaitTermination()
    return read_fraud_counts(spark, f"{state_dir}/counts")


def streaming_fraud_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the news-page table through the count job in a fresh state folder; final counts."""
    keywords = Tables(spark, tables_dir).fraud_keywords
    return run_fraud_counts(spark, table_path(tables_dir, "news_pages"), keywords, new_run_dir(spark, "streaming_fraud_counts"))
