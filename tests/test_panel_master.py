"""The payment-system jobs against a row-by-row Python version of the same rules."""

from __future__ import annotations

import os
import re
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ledgerlens.plans import masters
from tests.oracle import assert_same_rows

WS = "[\u0009-\u000d\u0020\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]
RANKS = [r"^PSI.*\.XLSX$", r"^PSI.*\.xlsx$", r"^PAYMENTSYSTEM.*\.XLSX$", r"^PAYMENTSYSTEM.*\.xlsx$"]


def strip(s):
    return None if s is None else re.sub(f"^{WS}+|{WS}+$", "", s)


def number(s):
    if s is None:
        return None
    x = re.sub(f"[,₹]|{WS}", "", s)
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", x):
        return float(x)
    return None


def rank(name):
    for i, p in enumerate(RANKS, start=1):
        if re.match(p, name):
            return i
    return None


def sheet_month(label):
    if label is None:
        return None
    m = re.fullmatch(r"(?i)(" + "|".join(MONTHS) + r") ([0-9]{4})", label)
    if not m or int(m.group(2)) < 1:
        return None
    return pd.Timestamp(int(m.group(2)), MONTHS.index(m.group(1).lower()) + 1, 1).date()


def cell(cells, i):
    return cells[i] if cells is not None and i < len(cells) else None


def brute_metrics(tables_dir):
    cells = pd.read_parquet(os.path.join(tables_dir, "workbook_cells.parquet"))
    labels = pd.read_parquet(os.path.join(tables_dir, "system_labels.parquet"))
    label_sys = dict(zip(labels.sheet_label, labels.system_name))
    ordered = labels[labels.sheet_label.str.endswith("PoS based $")].sort_values("key_order")
    first_sys, later_sys = ordered.system_name.iloc[0], ordered.system_name.iloc[-1]
    cells["file_name"] = cells.path.str.rsplit("/", n=1).str[-1]
    cells["rank"] = cells.file_name.map(rank)
    rows = cells[cells["rank"].notna()].drop_duplicates(["path", "sheet_index", "row_idx"])
    files, metrics = [], []
    for path, g in rows.groupby("path"):
        sheet0 = g[g.sheet_index == 0].sheet_name
        label = sheet0.iloc[0] if len(sheet0) else None
        month = sheet_month(label)
        files.append((path, g.entity_code.iloc[0], g.file_name.iloc[0], int(g["rank"].iloc[0]), label, month))
        active = g[g.is_active & (g.row_idx <= 60)].sort_values(["row_idx", "sheet_index"])
        found, seen_ordered = {}, False
        for r in active.itertuples():
            lab = strip(cell(list(r.cells), 1))
            if lab not in label_sys:
                continue
            sys = label_sys[lab]
            if lab.endswith("PoS based $"):
                sys = first_sys if not seen_ordered else later_sys
                seen_ordered = True
            found[sys] = r
        for sys, r in found.items():
            c = list(r.cells)
            v = number(cell(c, 5))
            val = number(cell(c, 9))
            metrics.append((
                path, g.entity_code.iloc[0], label, month, sys, int(r.row_idx),
                None if v is None else round(v / 10, 2),
                None if val is None else round(val, 2),
            ))
    return files, metrics, list(labels.system_name)


def brute_master(tables_dir):
    files, metrics, systems = brute_metrics(tables_dir)
    m = {(p, s): (v, val) for p, _, _, _, s, _, v, val in metrics}
    best = {}
    for path, entity, fname, rnk, label, month in files:
        for s in systems:
            v, val = m.get((path, s), (None, None))
            key = (entity, month, s)
            cand = ((rnk, fname, path), label, v, val)
            if key not in best or cand[0] < best[key][0]:
                best[key] = cand
    out = []
    totals = {}
    for (entity, month, s), (_, label, v, val) in best.items():
        if month is not None:
            t = totals.setdefault((entity, month), [Decimal(0), Decimal(0), False, False])
            if v is not None:
                t[0] += Decimal(repr(v))
                t[2] = True
            if val is not None:
                t[1] += Decimal(repr(val))
                t[3] = True
    for (entity, month, s), (_, label, v, val) in best.items():
        sv = svl = None
        if month is not None:
            t = totals[(entity, month)]
            if v is not None and t[2] and t[0] != 0:
                sv = float(np.rint(v * 100.0 / float(t[0]) * 100.0) / 100.0)
            if val is not None and t[3] and t[1] != 0:
                svl = float(np.rint(val * 100.0 / float(t[1]) * 100.0) / 100.0)
        out.append((entity, month, label, s, v, val, sv, svl))
    return out, metrics


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_psi_label_metrics_matches_row_by_row_rules(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    _, want, _ = brute_metrics(tables_dir)
    df = masters.psi_label_metrics(spark, tables_dir)
    cols = ["path", "entity_code", "month_label", "report_month", "payment_system", "source_row", "volume_mn", "value_cr"]
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    assert_same_rows(got, want, rel=0.0, label="psi_label_metrics")


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_payment_systems_master_matches_row_by_row_rules(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    want, _ = brute_master(tables_dir)
    df = masters.payment_systems_master(spark, tables_dir)
    got = [tuple(r[c] for c in masters.PANEL_MASTER_COLUMNS) for r in df.collect()]
    assert_same_rows(got, want, rel=0.0, label="payment_systems_master")


def test_shares_add_to_100(spark, sf01):
    from pyspark.sql import functions as F

    df = masters.payment_systems_master(spark, sf01).filter(F.col("report_month").isNotNull())
    sums = df.groupBy("entity_code", "report_month").agg(
        F.sum("share_of_volume_pct").alias("s"), F.count("share_of_volume_pct").alias("n")
    ).filter(F.col("n") > 0)
    bad = sums.filter(F.abs(F.col("s") - 100) > F.col("n") * 0.005 + 1e-9).count()
    assert bad == 0
