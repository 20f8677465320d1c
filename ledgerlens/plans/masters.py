"""Cleaning jobs: landed worksheet rows to the monthly master and the payment-system panel.

Plan shape. The worksheet-row table is the largest input. Every job here first narrows it with
column pruning and a file-name filter, parses cells with JVM expressions, and only then
shuffles. Keep-first deduplication is a ``min(struct)`` hash aggregate, so a hot entity or a
month revised many times is reduced map-side. Windows run only after the data are at month
grain, partitioned by entity, where a partition is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import financial_year, parse_month_label, parse_sheet_month
from ledgerlens.functions.numeric import round_exact, round_half_even
from ledgerlens.functions.text import parse_number, strip_ws
from ledgerlens.operators.series import calendar_growth, keep_first, with_positional_growth
from ledgerlens.sources import landing
from ledgerlens.sources.landing import MONTHLY_PATTERNS, PANEL_PATTERNS, in_family
from ledgerlens.sources.tables import Tables

GRID_KEY = ["path", "sheet_index", "row_idx"]

# Thousands of rupees per crore divided by a million transactions: value_cr * 1e7 / (volume_mn * 1e6).
TICKET_FACTOR = 10.0

# Lakh (1e5) to million (1e6).
LAKH_PER_MILLION = 10.0

# Systems labelled by order of appearance: the first matching row gets the first of these
# systems (by key order), every later one the last.
ORDERED_LABEL_SUFFIX = "PoS based $"

# Only the first rows of a payment-system sheet are searched for labels.
PANEL_MAX_ROW = 60

# Sums of two-decimal values below this size are exact in DECIMAL(38, 2), whatever their number.
LARGEST_EXACT = 1e24


def cell(i: int) -> Column:
    """Cell text at 0-based position i, NULL past the row's end."""
    return F.get(F.col("cells"), i)


def integral_int(c: Column) -> Column:
    """The number as INT when it is integral and fits, else NULL."""
    return F.when(c == F.floor(c), c.try_cast("int"))


# ---------------------------------------------------------------- monthly series


def landed_file_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed files of each workbook family with the rank and priority that pick a month's copy."""
    t = Tables(spark, tables_dir)
    return landing.landed_file_selection(t.landed_files, t.workbook_cells)


def monthly_grid(cells: DataFrame, dedup: bool = True) -> DataFrame:
    """Data rows of the monthly-series workbooks: first sheet, below the header row.

    Copies of a grid row are identical, so ``dedup=False`` is safe wherever a later
    keep-first aggregate makes copies harmless; it saves a shuffle of the raw rows.
    """
    rows = in_family(
        cells.select("path", "entity_code", "sheet_index", "row_idx", "cells", "landed_at"),
        MONTHLY_PATTERNS,
    ).filter((F.col("sheet_index") == 0) & (F.col("row_idx") > 1))
    return rows.dropDuplicates(GRID_KEY) if dedup else rows


def typed_monthly(grid: DataFrame) -> DataFrame:
    """Positional typing of a monthly grid row: month, banks live, volume, value."""
    return grid.select(
        "path",
        "file_name",
        "entity_code",
        "row_idx",
        parse_month_label(cell(0)).alias("report_month"),
        integral_int(parse_number(cell(1))).alias("banks_live"),
        parse_number(cell(2)).alias("volume_mn"),
        parse_number(cell(3)).alias("value_cr"),
        "landed_at",
        "cells",
    )


def build_monthly_sheet_rows(cells: DataFrame) -> DataFrame:
    return (
        typed_monthly(monthly_grid(cells))
        .filter(F.col("report_month").isNotNull())
        .select("path", "entity_code", "row_idx", "report_month", "banks_live", "volume_mn", "value_cr", "landed_at")
    )


def monthly_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed four-column rows of the monthly workbooks, one per grid row, before deduplication."""
    return build_monthly_sheet_rows(Tables(spark, tables_dir).workbook_cells)


def build_unparsed_month_rows(cells: DataFrame) -> DataFrame:
    blank = F.forall(F.col("cells"), lambda x: x.isNull() | (strip_ws(x) == F.lit("")))
    return (
        typed_monthly(monthly_grid(cells))
        .filter(F.col("report_month").isNull())
        .select("path", "entity_code", "row_idx", cell(0).alias("month_text"), blank.alias("is_blank"))
    )


def unparsed_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: monthly data rows dropped because the month text does not parse."""
    return build_unparsed_month_rows(Tables(spark, tables_dir).workbook_cells)


def month_label_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct month text of the monthly workbooks with the month it reads as."""
    grid = monthly_grid(Tables(spark, tables_dir).workbook_cells, dedup=False)
    texts = grid.select(cell(0).alias("month_text")).filter(F.col("month_text").isNotNull()).distinct()
    return texts.select("month_text", parse_month_label("month_text").alias("report_month"))


def indian_number_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cell text of the landed workbooks read as a number."""
    cells = Tables(spark, tables_dir).workbook_cells.select(F.explode("cells").alias("cell_text"))
    texts = cells.filter(F.col("cell_text").isNotNull()).distinct()
    return texts.select("cell_text", parse_number("cell_text").alias("value"))


MONTHLY_MASTER_COLUMNS = [
    "entity_code", "report_month", "banks_live", "volume_mn", "value_cr", "volume_mom_pct",
    "value_mom_pct", "avg_txn_value_rs", "volume_yoy_pct", "financial_year",
]


def derive_monthly_measures(deduped: DataFrame, keys=("entity_code",)) -> DataFrame:
    """Growth, ticket and fiscal year on a deduplicated series (one row per key and month)."""
    keys = list(keys)
    grown = with_positional_growth(
        deduped,
        {
            "volume_mom_pct": ("volume_mn", 1),
            "value_mom_pct": ("value_cr", 1),
            "volume_yoy_pct": ("volume_mn", 12),
        },
        keys,
    )
    vol = F.col("volume_mn")
    ticket = F.when(vol != 0, F.col("value_cr") * F.lit(TICKET_FACTOR) / vol)
    return grown.select(
        *keys,
        "report_month",
        "banks_live",
        round_half_even("volume_mn").alias("volume_mn"),
        round_half_even("value_cr").alias("value_cr"),
        round_half_even("volume_mom_pct").alias("volume_mom_pct"),
        round_half_even("value_mom_pct").alias("value_mom_pct"),
        round_half_even(ticket).alias("avg_txn_value_rs"),
        round_half_even("volume_yoy_pct").alias("volume_yoy_pct"),
        financial_year("report_month").alias("financial_year"),
    )


def build_upi_monthly_master(cells: DataFrame) -> DataFrame:
    """Monthly master: keep the first copy of each entity-month, then derive growth.

    The winning copy has the smallest file name, then path, then row. Copies of grid rows are
    identical, so they need no separate deduplication before the keep-first aggregate.
    """
    typed = typed_monthly(monthly_grid(cells, dedup=False)).filter(F.col("report_month").isNotNull())
    deduped = keep_first(
        typed,
        keys=["entity_code", "report_month"],
        priority=["file_name", "path", "row_idx"],
        payload=["banks_live", "volume_mn", "value_cr"],
    )
    return derive_monthly_measures(deduped)


def upi_monthly_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, the cleaned monthly series with growth rates, average ticket and fiscal year."""
    return build_upi_monthly_master(Tables(spark, tables_dir).workbook_cells)


def build_revision_audit(cells: DataFrame) -> DataFrame:
    rows = typed_monthly(monthly_grid(cells)).filter(F.col("report_month").isNotNull())
    vals = F.struct("banks_live", "volume_mn", "value_cr")
    agg = rows.groupBy("entity_code", "report_month").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("path").alias("n_files"),
        F.min(F.struct("file_name", "path", "row_idx", "landed_at")).alias("winner"),
        F.min("landed_at").alias("first_landed_at"),
        F.min(vals).alias("lo"),
        F.max(vals).alias("hi"),
    )
    same = (
        F.col("lo.banks_live").eqNullSafe(F.col("hi.banks_live"))
        & F.col("lo.volume_mn").eqNullSafe(F.col("hi.volume_mn"))
        & F.col("lo.value_cr").eqNullSafe(F.col("hi.value_cr"))
    )
    return agg.filter(F.col("n_copies") >= 2).select(
        "entity_code",
        "report_month",
        "n_copies",
        "n_files",
        F.col("winner.path").alias("winner_path"),
        "first_landed_at",
        F.col("winner.landed_at").alias("winner_landed_at"),
        (~same).alias("values_differ"),
    )


def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity-months supplied more than once: the winning copy and whether the copies disagree."""
    return build_revision_audit(Tables(spark, tables_dir).workbook_cells)


# ---------------------------------------------------------------- payment-system panel


def panel_grid(cells: DataFrame) -> DataFrame:
    return in_family(
        cells.select("path", "entity_code", "sheet_name", "sheet_index", "is_active", "row_idx", "cells", "landed_at"),
        PANEL_PATTERNS,
    )


def panel_files(cells: DataFrame) -> DataFrame:
    """One row per payment-system workbook with rows: rank, name, month label and month."""
    grid = panel_grid(cells)
    files = grid.groupBy("path").agg(
        F.min("entity_code").alias("entity_code"),
        F.min("file_name").alias("file_name"),
        F.min("pattern_rank").alias("pattern_rank"),
        F.min(F.when(F.col("sheet_index") == 0, F.col("sheet_name"))).alias("month_label"),
        F.min("landed_at").alias("landed_at"),
    )
    return files.withColumn("report_month", parse_sheet_month("month_label"))


def sheet_month_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month of each payment-system workbook, read from its first sheet's name."""
    files = panel_files(Tables(spark, tables_dir).workbook_cells)
    return files.select(
        "path", "entity_code", "month_label", "report_month",
        F.col("report_month").isNotNull().alias("parsed"),
    )


def label_rows(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Per payment-system workbook and tracked system, the last matching label row's measures.

    The label table is fixed (one row per tracked system), so it is broadcast. Matching rows are
    few per file, so their copies are removed after the join, not before it.
    """
    by_order = F.col("sheet_label").endswith(ORDERED_LABEL_SUFFIX)
    whole = Window.partitionBy()
    ordered_key = F.when(by_order, F.col("key_order"))
    lab = F.broadcast(
        labels.select(
            F.col("sheet_label"),
            F.col("system_name").alias("label_system"),
            by_order.alias("by_order"),
            F.min_by(F.when(by_order, F.col("system_name")), ordered_key).over(whole).alias("first_system"),
            F.max_by(F.when(by_order, F.col("system_name")), ordered_key).over(whole).alias("later_system"),
        )
    )
    grid = panel_grid(cells).filter(F.col("is_active") & (F.col("row_idx") <= PANEL_MAX_ROW))
    matched = (
        grid.withColumn("label", strip_ws(cell(1)))
        .join(lab, F.col("label") == F.col("sheet_label"))
        .dropDuplicates(GRID_KEY)
    )
    w_file = Window.partitionBy("path")
    first_row = F.min(F.when(F.col("by_order"), F.struct("row_idx", "sheet_index"))).over(w_file)
    assigned = (
        matched.withColumn(
            "payment_system",
            F.when(
                F.col("by_order"),
                F.when(F.struct("row_idx", "sheet_index") == first_row, F.col("first_system")).otherwise(
                    F.col("later_system")
                ),
            ).otherwise(F.col("label_system")),
        )
    )
    latest = assigned.groupBy("path", "payment_system").agg(
        F.max(F.struct("row_idx", "sheet_index", "cells")).alias("r")
    )
    return latest.select(
        "path",
        "payment_system",
        F.col("r.row_idx").alias("source_row"),
        round_exact(parse_number(F.get(F.col("r.cells"), 5)) / F.lit(LAKH_PER_MILLION)).alias("volume_mn"),
        round_exact(parse_number(F.get(F.col("r.cells"), 9))).alias("value_cr"),
    )


def build_psi_label_metrics(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Tracked systems found by row label in each payment-system workbook, with the file's month."""
    files = panel_files(cells).select("path", "entity_code", "month_label", "report_month")
    return label_rows(cells, labels).join(files, "path").select(
        "path", "entity_code", "month_label", "report_month", "payment_system", "source_row", "volume_mn", "value_cr"
    )


def psi_label_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment-system workbook, the tracked systems found by label, volume in million, value in crore."""
    t = Tables(spark, tables_dir)
    return build_psi_label_metrics(t.workbook_cells, t.system_labels)


def _sum_of_measures(c: Column, over: WindowSpec | None = None) -> Column:
    total = lambda x: x.over(over) if over else x
    exact = total(F.try_sum(c.try_cast(T.DecimalType(38, 2)))).cast("double")
    return F.when(total(F.max(F.abs(c))) < LARGEST_EXACT, exact).otherwise(total(F.sum(c)))


def exact_sum(c: Column) -> Column:
    """Sum of 2-decimal doubles done in DECIMAL, then the nearest double: independent of row order.

    Where a value is too large for that, as a damaged cell may be, the doubles are summed.
    """
    return _sum_of_measures(c)


def exact_mean(c: Column) -> Column:
    """Mean of 2-decimal doubles with an exact decimal sum, so the result does not depend on row order."""
    return exact_sum(c) / F.count(c)


def share_pct(value: str, partition: list[str], month: str = "report_month") -> Column:
    """100 * value / sum of the month's non-NULL values, half-even to 2 places.

    The measures carry two decimals, so the month total is summed exactly in DECIMAL; a double
    sum would depend on row order and could move a share across a rounding boundary.
    """
    total = _sum_of_measures(F.col(value), Window.partitionBy(*partition))
    return F.when(
        F.col(month).isNotNull() & F.col(value).isNotNull() & (total != 0),
        round_half_even(F.col(value) * F.lit(100.0) / total),
    )


PANEL_MASTER_COLUMNS = [
    "entity_code", "report_month", "month_label", "payment_system", "volume_mn", "value_cr",
    "share_of_volume_pct", "share_of_value_pct",
]


def densify_panel(files: DataFrame, metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Six rows per file, one per tracked system, with NULL measures where it was not found.

    The rule table of tracked systems is read whole as one array and expanded per file, so no join
    is needed to densify.
    """
    systems = labels.agg(F.sort_array(F.collect_list(F.struct("key_order", "system_name")))).scalar()
    grid = files.select("*", F.explode(systems).alias("_system")).withColumn("payment_system", F.col("_system.system_name")).drop("_system")
    m = metrics.select("path", "payment_system", "volume_mn", "value_cr")
    return grid.join(m, ["path", "payment_system"], "left")


def panel_master_from_candidates(cand: DataFrame) -> DataFrame:
    """Keep the best file per entity, month and system, then compute the month's shares."""
    deduped = keep_first(
        cand,
        keys=["entity_code", "report_month", "payment_system"],
        priority=["pattern_rank", "file_name", "path"],
        payload=["month_label", "volume_mn", "value_cr"],
    )
    part = ["entity_code", "report_month"]
    return deduped.select(
        "entity_code",
        "report_month",
        "month_label",
        "payment_system",
        "volume_mn",
        "value_cr",
        share_pct("volume_mn", part).alias("share_of_volume_pct"),
        share_pct("value_cr", part).alias("share_of_value_pct"),
    )


def build_payment_systems_master(cells: DataFrame, labels: DataFrame) -> DataFrame:
    files = panel_files(cells).select("path", "entity_code", "file_name", "pattern_rank", "month_label", "report_month")
    return panel_master_from_candidates(densify_panel(files, label_rows(cells, labels), labels))


def payment_systems_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and month, the six tracked systems, densified, deduplicated, with shares."""
    t = Tables(spark, tables_dir)
    return build_payment_systems_master(t.workbook_cells, t.system_labels)


# ---------------------------------------------------------------- profiles and audits


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, rows, distinct months, systems and date range of each cleaned master."""
    monthly = upi_monthly_master(spark, tables_dir)
    panel = payment_systems_master(spark, tables_dir)

    def profile(df: DataFrame, name: str, systems: Column) -> DataFrame:
        return df.groupBy("entity_code").agg(
            F.lit(name).alias("dataset"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("report_month").alias("distinct_months"),
            F.min("report_month").alias("first_month"),
            F.max("report_month").alias("last_month"),
            systems.alias("systems"),
        )

    return profile(monthly, "monthly", F.lit(None).cast("array<string>")).unionByName(
        profile(panel, "panel", F.sort_array(F.collect_set("payment_system")))
    )


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, the calendar months missing inside its monthly series."""
    m = upi_monthly_master(spark, tables_dir)
    agg = m.groupBy("entity_code").agg(
        F.min("report_month").alias("first_month"),
        F.max("report_month").alias("last_month"),
        F.count(F.lit(1)).alias("months_present"),
        F.collect_list("report_month").alias("present"),
    )
    span = F.sequence(F.col("first_month"), F.col("last_month"), F.expr("INTERVAL 1 MONTH"))
    missing = F.array_except(span, F.col("present"))
    return agg.select(
        "entity_code", "first_month", "last_month", "months_present",
        F.size(missing).cast("int").alias("months_missing"),
        missing.alias("missing_months"),
    )


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPI volume and value of the monthly series against the payment-system panel."""
    m = upi_monthly_master(spark, tables_dir).select(
        "entity_code", "report_month",
        F.col("volume_mn").alias("monthly_volume_mn"), F.col("value_cr").alias("monthly_value_cr"),
    )
    p = payment_systems_master(spark, tables_dir).filter(F.col("payment_system") == "UPI").select(
        "entity_code", "report_month",
        F.col("volume_mn").alias("panel_volume_mn"), F.col("value_cr").alias("panel_value_cr"),
    )

    def diff(panel: str, monthly: str) -> Column:
        return round_half_even(
            F.when(F.col(monthly) != 0, F.lit(100.0) * (F.col(panel) - F.col(monthly)) / F.col(monthly))
        )

    return m.join(p, ["entity_code", "report_month"]).select(
        "entity_code", "report_month", "monthly_volume_mn", "panel_volume_mn",
        "monthly_value_cr", "panel_value_cr",
        diff("panel_volume_mn", "monthly_volume_mn").alias("volume_diff_pct"),
        diff("panel_value_cr", "monthly_value_cr").alias("value_diff_pct"),
    )


def calendar_mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth against the calendar month before, with no forward fill."""
    m = upi_monthly_master(spark, tables_dir)
    keys = ["entity_code"]
    return m.select(
        "entity_code", "report_month", "volume_mn",
        round_half_even(calendar_growth("volume_mn", keys)).alias("volume_mom_cal_pct"),
        round_half_even(calendar_growth("value_cr", keys)).alias("value_mom_cal_pct"),
    )


def landing_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after its month ended each payment-system workbook landed, and whether it revises."""
    files = panel_files(Tables(spark, tables_dir).workbook_cells).filter(F.col("report_month").isNotNull())
    month_end = F.add_months(F.col("report_month"), 1).cast("timestamp_ntz")
    lag_days = F.timestamp_diff("MICROSECOND", month_end, F.col("landed_at")) / F.lit(86400.0 * 1e6)
    w = Window.partitionBy("entity_code", "report_month")
    first = F.min(F.struct("landed_at", "path")).over(w)
    return files.select(
        "path", "entity_code", "report_month", "landed_at",
        lag_days.alias("lag_days"),
        (F.struct("landed_at", "path") != first).alias("is_revision"),
    )


def peer_month_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's growth against all entities' growth in the same month.

    Month statistics are an aggregate (partial, map-side) joined back on the month, so a month
    shared by every entity never lands in one task as a window partition would.
    """
    m = upi_monthly_master(spark, tables_dir).filter(F.col("volume_mom_pct").isNotNull())
    stats = m.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("n_peers"),
        exact_mean(F.col("volume_mom_pct")).alias("peer_mean"),
        F.stddev_samp("volume_mom_pct").alias("peer_sd"),
    )
    z = F.when(
        F.col("peer_sd").isNotNull() & (F.col("peer_sd") != 0),
        round_half_even((F.col("volume_mom_pct") - F.col("peer_mean")) / F.col("peer_sd")),
    )
    # The calendar bounds the number of months.
    return m.join(F.broadcast(stats), "report_month").select(
        "entity_code", "report_month", "volume_mom_pct", "n_peers", "peer_mean", "peer_sd", z.alias("peer_z")
    )


def approx_growth_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per fiscal year, approximate 15th, 50th and 85th percentiles of monthly volume growth."""
    m = upi_monthly_master(spark, tables_dir).filter(F.col("volume_mom_pct").isNotNull())
    q = F.percentile_approx("volume_mom_pct", [0.15, 0.50, 0.85], accuracy)
    return m.groupBy("financial_year").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "financial_year", "n_values",
        F.col("q")[0].alias("p15"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p85"),
    )


def upi_share_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, the plain mean over months of UPI's shares and of RTGS's value share."""
    p = payment_systems_master(spark, tables_dir).filter(F.col("report_month").isNotNull())
    sys = F.col("payment_system")
    return p.groupBy("entity_code").agg(
        F.count_distinct("report_month").alias("months"),
        round_half_even(exact_mean(F.when(sys == "UPI", F.col("share_of_volume_pct")))).alias("mean_upi_volume_share_pct"),
        round_half_even(exact_mean(F.when(sys == "UPI", F.col("share_of_value_pct")))).alias("mean_upi_value_share_pct"),
        round_half_even(exact_mean(F.when(sys == "RTGS", F.col("share_of_value_pct")))).alias("mean_rtgs_value_share_pct"),
    )
