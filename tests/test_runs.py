"""The cleaning run writes both masters and their quarantines, and they read back unchanged."""

from __future__ import annotations

import math
import tempfile

import pytest

from ledgerlens.plans import masters, runs
from ledgerlens.sources.csv_files import read_csv
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.workbook import decode_workbooks
from tests.oracle import assert_same_rows


def _same(got, want, label):
    columns = want.columns
    assert_same_rows(*([tuple(r) for r in df.select(*columns).collect()] for df in (got, want)), rel=0.0, label=label)


def test_clean_run_round_trips_through_csv(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="clean-", dir="/tmp")
    runs.run_clean(spark, odd_dir, out)
    _same(runs.read_monthly_master(spark, f"{out}/monthly_master"), masters.upi_monthly_master(spark, odd_dir), "monthly csv")
    _same(runs.read_panel_master(spark, f"{out}/panel_master"), masters.payment_systems_master(spark, odd_dir), "panel csv")
    unparsed = masters.unparsed_month_rows(spark, odd_dir)
    assert read_csv(spark, f"{out}/unparsed_month_rows", unparsed.schema).count() == unparsed.count()


def test_archived_workbooks_give_the_master_of_their_rows(spark, odd_dir, caplog):
    out = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    t = Tables(spark, odd_dir)
    with caplog.at_level("WARNING"):
        runs.load_workbook_archive(t.workbook_files, t.system_labels, out)
    rows = decode_workbooks(t.workbook_files)
    cells = rows.selectExpr("path", "split_part(path, '/', 2) as entity_code", "sheet_name", "sheet_index", "is_active", "row_idx", "cells", "timestamp_ntz'2024-01-01' as landed_at")
    cells = cells.where("sheet_index is not null")
    _same(runs.read_panel_master(spark, f"{out}/panel_master"), masters.build_payment_systems_master(cells, t.system_labels), "archive")
    bad = read_csv(spark, f"{out}/unreadable_workbooks", spark.createDataFrame([], "path string, reason string").schema).collect()
    assert {r.path for r in bad} == {r.path for r in rows.where("error is not null").collect()} and all(r.reason for r in bad)
    undated = {r.path for r in masters.panel_files(cells).where("report_month is null").collect()}
    assert undated == {m.args[0] for m in caplog.records if "not a month" in m.msg}


def test_spreadsheet_totals_follow_from_the_datasets(spark, odd_dir):
    found = {(r.dataset, r.entity_code): r for r in runs.spreadsheet_csv_delivery(spark, odd_dir).collect()}
    want: dict = {}
    for r in masters.upi_monthly_master(spark, odd_dir).collect():
        want.setdefault(r.entity_code, []).append(r)
    assert {e for d, e in found if d == "clean_upi_monthly"} == set(want)
    for entity, rows in want.items():
        r = found["clean_upi_monthly", entity]
        months = [x.report_month for x in rows]
        assert (r.row_count, r.first_month, r.last_month) == (len(rows), min(months), max(months))
        volumes = [x.volume_mn for x in rows if x.volume_mn is not None]
        assert r.total_volume_mn == (pytest.approx(math.fsum(volumes), rel=1e-12) if volumes else None)


def test_news_scrape_run_round_trips(spark, sf01):
    from ledgerlens.plans import news

    out = tempfile.mkdtemp(prefix="news-", dir="/tmp")
    n = runs.run_news_scrape(spark, sf01, out)
    back = runs.read_articles(spark, f"{out}/articles_csv")
    assert back.count() == n == news.news_headline_scrape(spark, sf01).count()
    assert spark.read.json(f"{out}/articles_json").count() == n
