"""Workbook families in the landing area, told apart by file name.

A family is an ordered list of case-sensitive file-name globs; a file's pattern rank is the
1-based position of the first glob it matches, and the rank, then the file name, then the path
decide which copy of a month wins when several files supply it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import file_name, glob_match
from ledgerlens.operators.ranking import with_position

# Monthly-series workbooks: one per entity and fiscal year.
MONTHLY_PATTERNS: tuple[str, ...] = ("*upi*Monthly*.xlsx",)

# Payment-system indicator workbooks: one per entity and month, in rank order.
PANEL_PATTERNS: tuple[str, ...] = (
    "PSI*.XLSX",
    "PSI*.xlsx",
    "PAYMENTSYSTEM*.XLSX",
    "PAYMENTSYSTEM*.xlsx",
)

FAMILIES: dict[str, tuple[str, ...]] = {
    "monthly": MONTHLY_PATTERNS,
    "panel": PANEL_PATTERNS,
}


def pattern_rank(name: Column, patterns: Sequence[str]) -> Column:
    """1-based rank of the first glob the file name matches, NULL when none does."""
    expr = None
    for i, pat in enumerate(patterns, start=1):
        cond = glob_match(name, pat)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def in_family(df: DataFrame, patterns: Sequence[str], path_col: str = "path") -> DataFrame:
    """Rows whose file name matches the family, with ``file_name`` and ``pattern_rank`` added."""
    name = file_name(F.col(path_col))
    return (
        df.withColumn("file_name", name)
        .withColumn("pattern_rank", pattern_rank(F.col("file_name"), patterns))
        .filter(F.col("pattern_rank").isNotNull())
    )


def landed_file_selection(landed_files: DataFrame, workbook_cells: DataFrame) -> DataFrame:
    """Every landed file of a known family with its pattern rank and priority.

    ``priority`` is the file's 1-based position within its entity and family, ordered by
    pattern rank, file name and path; ``has_rows`` tells whether any worksheet row landed for it.
    """
    parts = []
    for family, patterns in FAMILIES.items():
        parts.append(in_family(landed_files, patterns).withColumn("family", F.lit(family)))
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    with_rows = workbook_cells.select("path").distinct().withColumn("has_rows", F.lit(True))
    order = [F.col(c) for c in ("pattern_rank", "file_name", "path")]
    return (
        with_position(files, ["entity_code", "family"], order, "priority").join(with_rows, "path", "left")
        .select(
            "path",
            "entity_code",
            "file_name",
            "family",
            "pattern_rank",
            "priority",
            F.coalesce(F.col("has_rows"), F.lit(False)).alias("has_rows"),
        )
    )
