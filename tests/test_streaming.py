"""Streaming and incremental jobs end equal to the batch jobs, whatever the batch boundaries,
and a stop and restart neither loses nor repeats input."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.plans import masters, news
from ledgerlens.sources.tables import WORKBOOK_CELLS, Tables
from ledgerlens.streaming import entity_upsert, fraud_counts, monthly_upsert, panel_ingest
from ledgerlens.streaming.fraud_counts import run_fraud_counts
from ledgerlens.streaming.monthly_upsert import run_monthly_upsert
from ledgerlens.streaming.panel_ingest import run_panel_ingest
from ledgerlens.streaming.source import parquet_stream
from tests.oracle import assert_same_rows


def _split_by_time(df, col: str, parts: int, out_dir: str) -> str:
    """Write the rows as ``parts`` files in increasing ``col`` order (file i lands before i+1)."""
    ranked = df.withColumn("__b", F.ntile(parts).over(Window.orderBy(col)))
    for b in range(1, parts + 1):
        ranked.filter(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(f"{out_dir}/batch_{b:03d}")
    return out_dir


def _files(out_dir: str) -> str:
    """Flatten the batch folders into one folder of files with increasing modification times."""
    flat = out_dir + "_flat"
    os.makedirs(flat)
    names = sorted(d for d in os.listdir(out_dir) if d.startswith("batch_"))
    t = 1_700_000_000
    for i, d in enumerate(names):
        for f in sorted(os.listdir(os.path.join(out_dir, d))):
            if f.endswith(".parquet"):
                dst = os.path.join(flat, f"{d}-{f}")
                os.link(os.path.join(out_dir, d, f), dst)
                os.utime(dst, (t + i, t + i))
    return flat


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def test_monthly_upsert_matches_batch_in_many_batches(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    cells = Tables(spark, odd_dir).workbook_cells
    src = _files(_split_by_time(cells, "landed_at", 5, f"{scratch}/src"))
    got = run_monthly_upsert(spark, src, f"{scratch}/state", max_files_per_trigger=1)
    want = masters.upi_monthly_master(spark, odd_dir)
    cols = masters.MONTHLY_MASTER_COLUMNS
    assert_same_rows(_rows(got, cols), _rows(want, cols), rel=0.0, label="monthly upsert")


def test_monthly_upsert_survives_restart(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="upsert-restart-", dir="/tmp")
    cells = Tables(spark, odd_dir).workbook_cells
    src = _files(_split_by_time(cells, "landed_at", 4, f"{scratch}/src"))
    partial = f"{scratch}/partial"
    os.makedirs(partial)
    files = sorted(os.listdir(src))
    for f in files[:2]:
        os.link(os.path.join(src, f), os.path.join(partial, f))
    run_monthly_upsert(spark, partial, f"{scratch}/state", max_files_per_trigger=1)
    for f in files[2:]:
        os.link(os.path.join(src, f), os.path.join(partial, f))
    got = run_monthly_upsert(spark, partial, f"{scratch}/state", max_files_per_trigger=1)
    want = masters.upi_monthly_master(spark, odd_dir)
    cols = masters.MONTHLY_MASTER_COLUMNS
    assert_same_rows(_rows(got, cols), _rows(want, cols), rel=0.0, label="monthly upsert after restart")


def test_panel_ingest_matches_batch(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="panel-", dir="/tmp")
    t = Tables(spark, odd_dir)
    src = _files(_split_by_time(t.workbook_cells, "landed_at", 4, f"{scratch}/src"))
    got = run_panel_ingest(spark, src, t.system_labels, f"{scratch}/state", max_files_per_trigger=1)
    want = masters.payment_systems_master(spark, odd_dir)
    cols = masters.PANEL_MASTER_COLUMNS
    assert_same_rows(_rows(got, cols), _rows(want, cols), rel=0.0, label="panel ingest")


def test_streaming_fraud_counts_match_batch(spark, sf01):
    scratch = tempfile.mkdtemp(prefix="fraud-", dir="/tmp")
    t = Tables(spark, sf01)
    src = _files(_split_by_time(t.news_pages, "fetched_at", 3, f"{scratch}/src"))
    got = run_fraud_counts(spark, src, t.fraud_keywords, f"{scratch}/state", max_files_per_trigger=1)
    want = news.monthly_fraud_counts(spark, sf01)
    cols = ["report_month", "fraud_type", "headlines"]
    assert_same_rows(_rows(got, cols), _rows(want, cols), rel=0.0, label="streaming fraud counts")


def test_streams_read_single_files(spark, odd_dir):
    # Each table of this folder is one file.
    for job, batch, columns in [
        (monthly_upsert.incremental_monthly_upsert, masters.upi_monthly_master, masters.MONTHLY_MASTER_COLUMNS),
        (panel_ingest.streaming_panel_ingest, masters.payment_systems_master, masters.PANEL_MASTER_COLUMNS),
        (fraud_counts.streaming_fraud_counts, news.monthly_fraud_counts, ["report_month", "fraud_type", "headlines"]),
    ]:
        assert_same_rows(_rows(job(spark, odd_dir), columns), _rows(batch(spark, odd_dir), columns), rel=0.0, label=job.__name__)


def test_a_batch_computes_only_its_own_entities(spark, monkeypatch):
    monkeypatch.setattr(entity_upsert, "FULL_EVERY", 3)
    scratch = tempfile.mkdtemp(prefix="upsert-touched-", dir="/tmp")
    os.makedirs(f"{scratch}/src")
    built = []

    def build(rows):
        built.append({r.entity_code for r in rows.select("entity_code").distinct().collect()})
        return masters.derive_monthly_measures(rows)

    kept = replace(monthly_upsert.MONTHLY_MASTER, build=build)
    landed = []
    for k, entities in enumerate(["AB", "B", "", "C", "A", "A"]):
        landed += [(f"landing/{e}/x_upi_Monthly_{9 - k}.xlsx", e, "S", 0, True, 2, ["April-2024", "1", str(k + 1), "7"], None) for e in entities]
        batch = spark.createDataFrame(landed[len(landed) - len(entities):], WORKBOOK_CELLS).coalesce(1)
        batch.write.parquet(f"{scratch}/one_{k}")
        (name,) = (f for f in os.listdir(f"{scratch}/one_{k}") if f.endswith(".parquet"))
        os.link(f"{scratch}/one_{k}/{name}", f"{scratch}/src/{k}-{name}")
        rows = parquet_stream(spark, f"{scratch}/src", WORKBOOK_CELLS)
        entity_upsert.start_entity_upsert(spark, rows, kept, f"{scratch}/state").awaitTermination()
        got = entity_upsert.read_entity_master(spark, f"{scratch}/state", monthly_upsert.MASTER_SCHEMA)
        want = masters.build_upi_monthly_master(spark.createDataFrame(landed, WORKBOOK_CELLS))
        columns = masters.MONTHLY_MASTER_COLUMNS
        assert_same_rows(_rows(got, columns), _rows(want, columns), rel=0.0, label=f"after batch {k}")
    assert built == [{"A", "B"}, {"B"}, set(), {"C"}, {"A"}, {"A"}]
