"""Physical-plan checks: dimensions are broadcast, parsing stays in the JVM, scans are pruned."""

from __future__ import annotations

import tempfile

from ledgerlens.plans import analytics, masters, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_master_is_jvm_only_and_pruned(spark, sf01):
    plan = _plan(masters.upi_monthly_master(spark, sf01))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("sheet_name" not in line and "is_active" not in line for line in scan)
    assert "PushedFilters: [IsNotNull(sheet_index), IsNotNull(row_idx), EqualTo(sheet_index,0)" in plan


def test_stored_growth_timeline_broadcasts_the_date_dimension(spark):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    months = warehouse.build_date_dimension(spark.sql("select date'2024-04-01' as report_month"))
    values = ", ".join(f"cast(1 as {c.rsplit(' ', 1)[1]}) as {c.split()[0]}" for c in warehouse.RULES["fact_upi_monthly"].columns.split(", ")[:-1])
    facts = spark.sql(f"select {values}, localtimestamp() as created_at")
    warehouse.stage_tables(spark, {"dim_date": months, "fact_upi_monthly": facts}, f"{root}/version=a")
    warehouse._publish(spark, root, "a")
    timeline = analytics.build_growth_timeline(analytics.stored_monthly_facts(spark, root))
    plan = _plan(timeline)
    assert "BroadcastHashJoin" in plan and "EvalPython" not in plan
    assert [r.month_name for r in timeline.collect()] == ["April"]


def test_panel_master_broadcasts_the_label_table(spark, sf01):
    plan = _plan(masters.payment_systems_master(spark, sf01))
    assert "BroadcastExchange" in plan
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
