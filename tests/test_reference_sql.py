"""Each query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from ledgerlens.plans import analytics, anomaly, masters, warehouse
from ledgerlens.plans.reference_sql import available, reference_sql
from tests.oracle import compare_with_sql

QUERIES = {
    "monthly_sheet_rows": masters.monthly_sheet_rows,
    "upi_monthly_master": masters.upi_monthly_master,
    "month_label_parse": masters.month_label_parse,
    "indian_number_parse": masters.indian_number_parse,
    "unparsed_month_rows": masters.unparsed_month_rows,
    "revision_audit": masters.revision_audit,
    "landed_file_selection": masters.landed_file_selection,
    "sheet_month_parse": masters.sheet_month_parse,
    "series_gap_report": masters.series_gap_report,
    "calendar_mom_growth": masters.calendar_mom_growth,
    "date_dimension": warehouse.date_dimension,
    "payment_system_dimension": warehouse.payment_system_dimension,
    "growth_timeline": analytics.growth_timeline,
    "zscore_growth_flags": analytics.zscore_growth_flags,
    "window_zscore": analytics.window_zscore,
    "fiscal_year_summary": analytics.fiscal_year_summary,
    "ticket_trend": analytics.ticket_trend,
    "fiscal_year_entity_rank": analytics.fiscal_year_entity_rank,
    "psi_label_metrics": masters.psi_label_metrics,
    "payment_systems_master": masters.payment_systems_master,
    "market_share_ranking": analytics.market_share_ranking,
    "category_share_trend": analytics.category_share_trend,
    "upi_dominance_trend": analytics.upi_dominance_trend,
    "upi_share_summary": masters.upi_share_summary,
    "source_reconciliation": masters.source_reconciliation,
    "panel_orphan_rows": warehouse.panel_orphan_rows,
    "dataset_profile": masters.dataset_profile,
    "zscore_flag_events": analytics.zscore_flag_events,
    "anomaly_features": anomaly.anomaly_features,
    "feature_scaling": anomaly.feature_scaling,
    "scored_month_zscore": anomaly.scored_month_zscore,
    "peer_month_zscore": masters.peer_month_zscore,
    "landing_lag_report": masters.landing_lag_report,
}


@pytest.mark.parametrize("name", [n for n in available() if n in QUERIES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = QUERIES[name](spark, tables_dir)
    compare_with_sql(df, reference_sql(name), tables_dir, label=f"{name}@{folder}")
