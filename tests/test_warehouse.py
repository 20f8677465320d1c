"""Warehouse load: integrity, orphan accounting, stable keys and an idempotent refresh."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import analytics, masters, warehouse


def test_integrity_checks_are_clean(spark, sf01):
    bad = warehouse.integrity_checks(spark, sf01).filter(F.col("violations") != 0).collect()
    assert bad == []


def test_integrity_checks_count_violations(spark):
    dd = spark.createDataFrame(
        [(1, None, 1, "January", 4, 2024, "FY2023-24", 10)] * 2,
        "date_id int, report_month date, month_num smallint, month_name string, quarter smallint, "
        "calendar_year smallint, financial_year string, fy_month_num smallint",
    )
    tables = {"dim_date": dd}
    rows = {(r.rule, r.column_list): r.violations for r in warehouse.build_integrity_checks(spark, tables).collect()}
    assert rows[("pk", "date_id")] == 2
    assert rows[("not_null", "report_month")] == 2
    assert rows[("unique", "report_month")] == 0


def test_system_fact_plus_orphans_is_the_master(spark, odd_dir):
    master = masters.payment_systems_master(spark, odd_dir).count()
    facts = warehouse.system_fact_load(spark, odd_dir).count()
    orphans = warehouse.panel_orphan_rows(spark, odd_dir).count()
    assert facts + orphans == master


def test_fact_ids_are_stable_and_unique(spark, sf01):
    a = warehouse.monthly_fact_load(spark, sf01).select("entity_code", "date_id", "id")
    b = warehouse.monthly_fact_load(spark, sf01).select("entity_code", "date_id", "id")
    assert a.select("id").distinct().count() == a.count()
    assert a.exceptAll(b).count() == 0


def test_refresh_twice_gives_same_counts_and_rows(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    first = {r.table_name: r.row_count for r in warehouse.run_warehouse_refresh(spark, odd_dir, root).collect()}
    v1 = warehouse.current_version(spark, root)
    t1 = warehouse.read_warehouse_table(spark, root, "fact_upi_monthly").drop("created_at")
    second = {r.table_name: r.row_count for r in warehouse.run_warehouse_refresh(spark, odd_dir, root).collect()}
    v2 = warehouse.current_version(spark, root)
    t2 = warehouse.read_warehouse_table(spark, root, "fact_upi_monthly").drop("created_at")
    assert first == second
    assert set(first) == set(warehouse.WAREHOUSE_TABLES)
    assert v1 != v2
    assert t1.exceptAll(t2).count() == 0 and t2.exceptAll(t1).count() == 0


def test_refresh_without_news_pages_writes_an_empty_news_fact(spark, odd_dir):
    import os

    src = tempfile.mkdtemp(prefix="no-news-", dir="/tmp")
    for name in ("workbook_cells", "system_labels", "fraud_keywords"):
        os.symlink(os.path.join(odd_dir, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    counts = {r.table_name: r.row_count for r in warehouse.run_warehouse_refresh(spark, src, root).collect()}
    assert counts["fact_news_sentiment"] == 0
    assert counts["fact_upi_monthly"] > 0


def test_ids_differ_where_hashes_are_equal(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "entity_code string, n int")
    monkeypatch.setattr(warehouse.F, "xxhash64", lambda *key: F.lit(64).cast("long"))
    assert sorted(r.id for r in warehouse.with_ids(rows, ["entity_code"]).collect()) == [64, 65, 66]


def test_one_table_load_leaves_the_others_and_older_versions_readable(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    warehouse.run_warehouse_refresh(spark, odd_dir, root)
    before = warehouse.current_version(spark, root)
    files = lambda name, version=None: set(warehouse.read_warehouse_table(spark, root, name, version).inputFiles())
    facts, systems = files("fact_upi_monthly"), files("fact_payment_systems")
    warehouse.load_table(spark, odd_dir, "fact_upi_monthly", root)
    assert files("fact_upi_monthly").isdisjoint(facts)
    assert files("fact_upi_monthly", before) == facts
    assert files("fact_payment_systems") == systems


def test_a_rejected_load_changes_nothing(spark, odd_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    warehouse.load_table(spark, odd_dir, "fact_upi_monthly", root)
    before = warehouse.current_version(spark, root)
    twice = warehouse.build_monthly_fact
    monkeypatch.setattr(warehouse, "build_monthly_fact", lambda *a: twice(*a).unionByName(twice(*a)))
    with pytest.raises(ValueError, match="integrity"):
        warehouse.load_table(spark, odd_dir, "fact_upi_monthly", root)
    assert warehouse.current_version(spark, root) == before


def test_stored_analyses_equal_those_from_landed_rows(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    warehouse.run_warehouse_refresh(spark, odd_dir, root)
    summary = {r.analysis: r for r in analytics.run_analyses(spark, root, f"{root}/analyses").collect()}
    assert set(summary) == set(analytics.ANALYSES)
    for name in ("growth_timeline", "market_share_ranking"):
        stored, direct = spark.read.parquet(f"{root}/analyses/{name}"), getattr(analytics, name)(spark, odd_dir)
        assert stored.count() == direct.count() == summary[name].row_count
        assert stored.exceptAll(direct).count() == 0


def test_every_rule_counts_its_violations(spark):
    dates = spark.createDataFrame([(1, "a"), (2, "b")], "date_id int, report_month string")
    news = spark.createDataFrame(
        [(1, 1, "h", "f"), (1, 9, None, "f"), (None, 9, "h", "f"), (4, None, None, None)], "id bigint, date_id int, headline string, fraud_type string"
    )
    facts = spark.createDataFrame([(1, "A", 1), (2, "A", 1), (3, None, 1), (4, None, 1), (5, "B", 7)], "id bigint, entity_code string, date_id int")
    rows = {name: df for name, df in (("dim_date", dates), ("fact_news_sentiment", news), ("fact_upi_monthly", facts))}
    rows["dim_date"] = dates.selectExpr("date_id", "report_month", *(f"1 as {c}" for c in warehouse.RULES["dim_date"].not_null[2:]))
    found = {(r.table_name, r.rule, r.column_list): r.violations for r in warehouse.build_integrity_checks(spark, rows).collect()}
    assert {k: v for k, v in found.items() if v} == {
        ("fact_news_sentiment", "pk", "id"): 3, ("fact_news_sentiment", "fk", "date_id"): 2,
        ("fact_news_sentiment", "not_null", "headline"): 2, ("fact_news_sentiment", "not_null", "fraud_type"): 1,
        ("fact_upi_monthly", "unique", "entity_code,date_id"): 2, ("fact_upi_monthly", "fk", "date_id"): 1, ("fact_upi_monthly", "not_null", "entity_code"): 2,
    }
    none = {k: df.limit(0) for k, df in rows.items()}
    assert {r.violations for r in warehouse.build_integrity_checks(spark, none).collect()} == {0}


def test_dictionary_reads_the_declarations_stored_with_the_tables(spark, odd_dir):
    found = {(r.table_name, r.column_name): r for r in warehouse.warehouse_dictionary(spark, odd_dir).collect()}
    assert {t for t, _ in found} == set(warehouse.WAREHOUSE_TABLES)
    r = found["fact_payment_systems", "system_id"]
    assert (r.position, r.data_type, r.required, r.refers_to, r.null_count) == (4, "int", True, "dim_payment_system.system_id", 0)
    assert found["fact_upi_monthly", "value_cr"].data_type == "decimal(15,2)" and found["fact_news_sentiment", "date_id"].null_count > 0
    assert all(r.table_comment and not (r.required and r.null_count) for r in found.values())


def test_a_dimension_is_replaced_only_if_its_keys_stay(spark):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    systems = lambda *names: spark.createDataFrame([(k, n, "Retail", n, None) for k, n in enumerate(names, 1)], warehouse.RULES["dim_payment_system"].columns)
    warehouse.load_dimension(spark, "dim_payment_system", systems("UPI", "NEFT"), root)
    assert warehouse.load_dimension(spark, "dim_payment_system", systems("UPI", "NEFT", "IMPS"), root).count() == 3
    with pytest.raises(ValueError, match="keys"):
        warehouse.load_dimension(spark, "dim_payment_system", systems("IMPS", "UPI", "NEFT"), root)
    assert warehouse.read_warehouse_table(spark, root, "dim_payment_system").count() == 3


def test_years_are_read_from_their_part_of_the_files(spark):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(48)]
    dates = warehouse.build_date_dimension(spark.createDataFrame([(m,) for m in months], "report_month date"))
    ids = {r.report_month: r.date_id for r in dates.collect()}
    rows = [(n, f"E{n % 500}", ids[months[n // 500]]) for n in range(500 * len(months))]
    fact = spark.createDataFrame(rows, "id long, entity_code string, date_id int").repartition(8)
    columns = [c.rsplit(" ", 1) for c in warehouse.RULES["fact_upi_monthly"].columns.split(", ")]
    fact = fact.select(*(F.col(c) if c in fact.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns))
    warehouse.stage_tables(spark, {"dim_date": dates, "fact_upi_monthly": fact}, f"{root}/version=a")
    warehouse._publish(spark, root, "a")

    found = analytics.stored_monthly_facts(spark, root, years=["FY2021-22"])
    assert {(r.financial_year, r.n) for r in found.groupBy("financial_year").agg(F.count("*").alias("n")).collect()} == {("FY2021-22", 6000)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date_id" in plan and "LessThanOrEqual(date_id" in plan
    assert analytics.stored_monthly_facts(spark, root, years=["FY1999-00"]).count() == 0
    # Every file holds its months in ascending order.
    stored = warehouse.read_warehouse_table(spark, root, "fact_upi_monthly")
    for path in stored.inputFiles():
        inside = [r.date_id for r in spark.read.parquet(path).coalesce(1).select("date_id").collect()]
        assert inside == sorted(inside)
