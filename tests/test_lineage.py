"""Versions of monthly figures and outcomes of landed files, against row-by-row versions."""

from __future__ import annotations

from ledgerlens.plans import lineage, masters


def test_figure_history_matches_replaying_the_landings(spark, odd_dir):
    copies: dict = {}
    for r in masters.monthly_sheet_rows(spark, odd_dir).collect():
        copies.setdefault((r.entity_code, r.report_month), []).append(r)
    priority = lambda r: (r.path.rpartition("/")[2], r.path, r.row_idx)
    expected = set()
    for key, rows in copies.items():
        valid, shown = None, []
        for at in sorted({r.landed_at for r in rows}):
            best = min((r for r in rows if r.landed_at <= at), key=priority)
            if best != valid:
                valid = best
                shown.append(best)
        ends = [r.landed_at for r in shown[1:]] + [None]
        expected |= {(*key, r.landed_at, end, r.path, r.row_idx, r.banks_live, r.volume_mn, r.value_cr) for r, end in zip(shown, ends, strict=True)}
    found = lineage.monthly_figure_history(spark, odd_dir).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(r.valid_to for r in found)
