"""Star-schema load: two dimensions, three facts, integrity checks and a versioned refresh.

The date dimension holds one row per observed month, so it is bounded by the calendar and is
joined by broadcast; the system dimension is a rule table. Facts keep the grain of the
masters and have ids made from their natural key, which are the same on every run.
Constraint checks replace database constraints: one pass over each table counts the rows that violate
its rules, and the refresh publishes nothing unless every count is zero.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import calendar_year, financial_year, fiscal_month, fiscal_quarter, month_name
from ledgerlens.plans import masters
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.versions import file_system, publish, published

log = logging.getLogger(__name__)


def _dec(c: str, p: int, s: int) -> Column:
    """Double to DECIMAL(p, s), half away from zero; NaN becomes NULL; overflow fails under ANSI."""
    x = F.col(c)
    return F.when(~F.isnan(x), x).cast(T.DecimalType(p, s)).alias(c)


def with_ids(rows: DataFrame, key: list[str]) -> DataFrame:
    """Add a BIGINT ``id`` made from the key columns, unique also where two keys have equal hashes.

    The hash leaves its last three bits to tell up to eight such keys apart.
    """
    alike = Window.partitionBy("_hash").orderBy(*key)
    return (
        rows.withColumn("_hash", F.xxhash64(*key).bitwiseAND(F.lit(-8)))
        .withColumn("id", F.col("_hash") + F.row_number().over(alike) - 1).drop("_hash")
    )


# ---------------------------------------------------------------- dimensions


def calendar_columns(month: Column) -> list[Column]:
    """The date dimension's columns that follow from the month itself."""
    return [
        F.month(month).cast("smallint").alias("month_num"),
        month_name(month).alias("month_name"),
        fiscal_quarter(month).cast("smallint").alias("quarter"),
        calendar_year(month).cast("smallint").alias("calendar_year"),
        financial_year(month).alias("financial_year"),
        fiscal_month(month).cast("smallint").alias("fy_month_num"),
    ]


def build_date_dimension(*masters_: DataFrame) -> DataFrame:
    """One row per distinct observed month of the masters, keyed 1.. in month order.

    The month list is bounded by the calendar, so numbering it with a single ordered window
    is cheap; the distinct step before it is a partial aggregate over the masters.
    """
    months = None
    for m in masters_:
        part = m.select("report_month").filter(F.col("report_month").isNotNull())
        months = part if months is None else months.unionByName(part)
    months = months.distinct()
    return months.select(
        F.row_number().over(Window.orderBy("report_month")).cast("int").alias("date_id"),
        "report_month",
        *calendar_columns(F.col("report_month")),
    )


def observed_months(cells: DataFrame) -> DataFrame:
    """The months present in either master, read straight from the landed rows.

    The monthly master has a row for every parsed month of a monthly data row, and the panel
    master six rows for every payment-system file with rows, dated by its first sheet's name; so
    their month sets are the parsed months of those rows and files. Reading them from a narrow
    projection avoids building both masters just to list months.
    """
    monthly = masters.typed_monthly(masters.monthly_grid(cells, dedup=False)).select("report_month")
    panel = masters.panel_files(cells).select("report_month")
    return monthly.unionByName(panel)


def date_dimension_from_cells(cells: DataFrame) -> DataFrame:
    return build_date_dimension(observed_months(cells))


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the month dimension, over every month observed in either master, into a warehouse of its own."""
    months = date_dimension_from_cells(Tables(spark, tables_dir).workbook_cells)
    return load_dimension(spark, "dim_date", months, new_run_dir(spark, "warehouse"))


def build_payment_system_dimension(labels: DataFrame) -> DataFrame:
    return labels.select(
        F.col("key_order").cast("int").alias("system_id"),
        "system_name",
        "system_category",
        "full_name",
        "description",
    )


def payment_system_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the payment-system dimension, keyed in the preset order of the tracked systems, into a warehouse of its own."""
    systems = build_payment_system_dimension(Tables(spark, tables_dir).system_labels)
    return load_dimension(spark, "dim_payment_system", systems, new_run_dir(spark, "warehouse"))


# ---------------------------------------------------------------- facts


def monthly_measures() -> list[Column]:
    """The monthly master's measures as the fact stores them."""
    return [
        F.col("banks_live"),
        _dec("volume_mn", 12, 2),
        _dec("value_cr", 15, 2),
        _dec("volume_mom_pct", 8, 2),
        _dec("value_mom_pct", 8, 2),
        _dec("avg_txn_value_rs", 10, 2),
        _dec("volume_yoy_pct", 8, 2),
    ]


def system_measures() -> list[Column]:
    """The payment-system master's measures as the fact stores them."""
    return [
        _dec("volume_mn", 12, 2),
        _dec("value_cr", 15, 2),
        _dec("share_of_volume_pct", 6, 2),
        _dec("share_of_value_pct", 6, 2),
    ]


def build_monthly_fact(master: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly fact: master rows keyed to the date dimension, measures as decimals.

    A master month missing from the dimension fails the load when the plan runs.
    """
    dates = F.broadcast(dim_date.select("report_month", "date_id"))
    joined = master.join(dates, "report_month", "left")
    checked = joined.withColumn(
        "date_id",
        F.when(F.col("date_id").isNull(), F.raise_error(F.lit("monthly fact: month missing from dim_date")))
        .otherwise(F.col("date_id"))
        .cast("int"),
    )
    return with_ids(checked, ["entity_code", "report_month"]).select(
        "id", "entity_code", "date_id", *monthly_measures(), F.localtimestamp().alias("created_at")
    )


def monthly_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the monthly fact table, one row per monthly master row, into a warehouse of its own."""
    return load_table(spark, tables_dir, "fact_upi_monthly", new_run_dir(spark, "warehouse"))


def _system_keys(panel: DataFrame, dim_date: DataFrame, dim_system: DataFrame) -> DataFrame:
    dates = F.broadcast(dim_date.select("report_month", "date_id"))
    systems = dim_system.select(F.col("system_name").alias("payment_system"), "system_id")
    return panel.join(dates, "report_month", "left").join(systems, "payment_system", "left")


def build_system_fact(panel: DataFrame, dim_date: DataFrame, dim_system: DataFrame, observation=None) -> DataFrame:
    """System fact: master rows with both keys. With ``observation``, the rows dropped for a
    missing month or system key are counted as the fact is written (no extra pass)."""
    keyed = _system_keys(panel, dim_date, dim_system)
    if observation is not None:
        keyed = keyed.observe(
            observation,
            F.count_if(F.col("date_id").isNull()).alias("dropped_no_month"),
            F.count_if(F.col("system_id").isNull()).alias("dropped_no_system"),
        )
    keyed = keyed.filter(F.col("date_id").isNotNull() & F.col("system_id").isNotNull())
    return with_ids(keyed, ["entity_code", "report_month", "payment_system"]).select(
        "id",
        "entity_code",
        F.col("date_id").cast("int").alias("date_id"),
        F.col("system_id").cast("int").alias("system_id"),
        *system_measures(),
        F.localtimestamp().alias("created_at"),
    )


def build_panel_orphans(panel: DataFrame, dim_date: DataFrame, dim_system: DataFrame) -> DataFrame:
    keyed = _system_keys(panel, dim_date, dim_system)
    no_month = F.col("date_id").isNull()
    no_system = F.col("system_id").isNull()
    reason = (
        F.when(no_month & no_system, F.lit("no_month,no_system"))
        .when(no_month, F.lit("no_month"))
        .when(no_system, F.lit("no_system"))
    )
    return keyed.filter(no_month | no_system).select(
        "entity_code", "report_month", "month_label", "payment_system", reason.alias("reason")
    )


def _panel_inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    p = masters.build_payment_systems_master(t.workbook_cells, t.system_labels)
    return p, date_dimension_from_cells(t.workbook_cells), build_payment_system_dimension(t.system_labels)


def system_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the payment-system fact, master rows keyed to both dimensions, into a warehouse of its own."""
    return load_table(spark, tables_dir, "fact_payment_systems", new_run_dir(spark, "warehouse"))


def panel_orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows the system fact drops for lack of a month or system key, with the reason."""
    p, dd, ds = _panel_inputs(spark, tables_dir)
    return build_panel_orphans(p, dd, ds)


def build_news_fact(articles: DataFrame, dim_date: DataFrame) -> DataFrame:
    """News fact: every scraped headline; the date key is NULL when the month is unknown."""
    from ledgerlens.functions.dates import parse_news_date

    dates = F.broadcast(dim_date.select(F.col("report_month").alias("__m"), "date_id"))
    keyed = articles.withColumn("__m", parse_news_date("date")).join(dates, "__m", "left")
    return with_ids(keyed, ["page_id", "card_no"]).select(
        "id",
        "page_id",
        "card_no",
        F.col("date_id").cast("int").alias("date_id"),
        "headline",
        "fraud_type",
        "source",
        F.when(F.col("url") != "", F.col("url")).alias("article_url"),
        "scraped_at",
        F.localtimestamp().alias("created_at"),
    )


def news_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the news fact, headlines keyed to the date dimension where possible, into a warehouse of its own."""
    return load_table(spark, tables_dir, "fact_news_sentiment", new_run_dir(spark, "warehouse"))


# ---------------------------------------------------------------- integrity


@dataclass(frozen=True)
class TableRules:
    """What a warehouse table holds and which rules its rows keep."""

    comment: str
    columns: str
    key: str
    unique: tuple[str, ...] | None
    not_null: tuple[str, ...]
    refers_to: dict[str, str] = field(default_factory=dict)

    @property
    def required(self) -> set[str]:
        return {self.key, *self.not_null}


RULES = {
    "dim_date": TableRules(
        "One row per month seen in either master, with its calendar and April-March fiscal attributes.",
        "date_id int, report_month date, month_num smallint, month_name string, quarter smallint, calendar_year smallint, "
        "financial_year string, fy_month_num smallint",
        "date_id", ("report_month",),
        ("date_id", "report_month", "month_num", "month_name", "quarter", "calendar_year", "financial_year", "fy_month_num"),
    ),
    "dim_payment_system": TableRules(
        "One row per tracked payment system, with its category and full name.",
        "system_id int, system_name string, system_category string, full_name string, description string",
        "system_id", ("system_name",), ("system_name", "system_category", "full_name"),
    ),
    "fact_upi_monthly": TableRules(
        "One row per reporting entity and month: UPI volume in million, value in crore rupees, growth and average ticket.",
        "id bigint, entity_code string, date_id int, banks_live int, volume_mn decimal(12,2), value_cr decimal(15,2), "
        "volume_mom_pct decimal(8,2), value_mom_pct decimal(8,2), avg_txn_value_rs decimal(10,2), volume_yoy_pct decimal(8,2), created_at timestamp_ntz",
        "id", ("entity_code", "date_id"), ("entity_code", "date_id"), {"date_id": "dim_date.date_id"},
    ),
    "fact_payment_systems": TableRules(
        "One row per reporting entity, month and payment system: volume in million, value in crore rupees, and shares of the month.",
        "id bigint, entity_code string, date_id int, system_id int, volume_mn decimal(12,2), value_cr decimal(15,2), "
        "share_of_volume_pct decimal(6,2), share_of_value_pct decimal(6,2), created_at timestamp_ntz",
        "id", ("entity_code", "date_id", "system_id"), ("entity_code", "date_id", "system_id"),
        {"date_id": "dim_date.date_id", "system_id": "dim_payment_system.system_id"},
    ),
    "fact_news_sentiment": TableRules(
        "One row per scraped headline with its kind of fraud, dated where its date could be read.",
        "id bigint, page_id bigint, card_no int, date_id int, headline string, fraud_type string, source string, article_url string, "
        "scraped_at timestamp_ntz, created_at timestamp_ntz",
        "id", None, ("headline", "fraud_type"), {"date_id": "dim_date.date_id"},
    ),
}


def declared(name: str, df: DataFrame) -> DataFrame:
    """The rows with the table's declared columns and types; Parquet files keep the declarations with them."""
    rules = RULES[name]
    about = lambda c: {"required": c in rules.required, "refers_to": rules.refers_to.get(c, ""), "table_comment": rules.comment}
    columns = (c.rsplit(" ", 1) for c in rules.columns.split(", "))
    return df.select(*(F.col(c).cast(kind).alias(c, metadata=about(c)) for c, kind in columns))


def _key_checks(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of all rules of one table, from one pass over it.

    The rows are counted by each key at once (grouping sets), and over all rows for the required columns.
    """
    rules, rows = RULES[name], tables[name]
    sets = [("pk", (rules.key,))] + ([("unique", rules.unique)] if rules.unique else [])
    sets += [("fk", (c,)) for c, target in rules.refers_to.items() if target.partition(".")[0] in tables]
    columns = list(dict.fromkeys(c for _, key in sets for c in key))
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in rules.not_null]
    grouped = rows.groupingSets([[], *([F.col(c) for c in key] for _, key in sets)], *columns).agg(
        F.grouping_id(*columns).alias("level"), F.count("*").alias("n"), *nulls
    )
    # A column that a level leaves out has a bit in its number.
    level = lambda key: sum(1 << k for k, c in enumerate(reversed(columns)) if c not in key)
    violated = []
    for rule, key in sets:
        missing = reduce(or_, (F.col(c).isNull() for c in key))
        bad = missing | (F.col("n") > 1) if rule == "pk" else ~missing & (F.col("n") > 1)
        if rule == "fk":
            parent, _, column = rules.refers_to[key[0]].partition(".")
            found = f"_found_{key[0]}"
            known = tables[parent].select(F.col(column).alias(key[0]), F.lit(True).alias(found)).distinct()
            grouped = grouped.join(known, key[0], "left")
            bad = ~missing & F.col(found).isNull()
        violated.append((rule, ",".join(key), F.sum(F.when((F.col("level") == level(key)) & bad, F.col("n")))))
    violated += [("not_null", c, F.sum(F.when(F.col("level") == level(()), F.col(f"null_{c}")))) for c in rules.not_null]
    listed = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(key).alias("column_list"), F.coalesce(n, F.lit(0)).alias("violations")) for rule, key, n in violated))
    return grouped.agg(listed.alias("r")).select(F.lit(name).alias("table_name"), F.inline("r"))


def build_integrity_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule of the given tables with its violation count."""
    return reduce(DataFrame.unionByName, (_key_checks(spark, name, tables) for name in tables))


def build_warehouse(
    spark: SparkSession, tables_dir: str, observation=None, dimensions: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """The five warehouse tables as lazy plans over the same inputs; ``dimensions`` replace those built here."""
    from ledgerlens.plans import news

    t = Tables(spark, tables_dir)
    m = masters.build_upi_monthly_master(t.workbook_cells)
    p = masters.build_payment_systems_master(t.workbook_cells, t.system_labels)
    built = {"dim_date": date_dimension_from_cells(t.workbook_cells), "dim_payment_system": build_payment_system_dimension(t.system_labels)}
    dd, ds = (built | (dimensions or {})).values()
    from ledgerlens.sources.tables import read_table_or_empty

    pages = read_table_or_empty(spark, tables_dir, "news_pages")
    articles = news.build_headline_scrape(pages, t.fraud_keywords)
    return {
        "dim_date": dd,
        "dim_payment_system": ds,
        "fact_upi_monthly": build_monthly_fact(m, dd),
        "fact_payment_systems": build_system_fact(p, dd, ds, observation),
        "fact_news_sentiment": build_news_fact(articles, dd),
    }


def stage_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table once under ``folder`` and return readers of the written copies.

    The facts of a month are stored side by side, so that readers of some years skip the rest. A month of many rows is
    spread over several files.
    """
    staged = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        rows = declared(name, df)
        if name not in DIMENSIONS:
            rows = rows.hint("rebalance", "date_id").sortWithinPartitions("date_id")
        rows.write.mode("overwrite").parquet(path)
        staged[name] = spark.read.parquet(path)
    return staged


def integrity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint checks over the five warehouse tables, with a violation count per rule.

    The rules read every table several times, so the tables are written once first.
    """
    staged = stage_tables(spark, build_warehouse(spark, tables_dir), new_run_dir(spark, "integrity_checks"))
    return build_integrity_checks(spark, staged)


def require_integrity(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Raise if any constraint over the tables is violated."""
    bad = build_integrity_checks(spark, tables).filter(F.col("violations") > 0).collect()
    if bad:
        raise ValueError(f"warehouse load rejected, integrity violations: {[r.asDict() for r in bad]}")


# ---------------------------------------------------------------- refresh


WAREHOUSE_TABLES = ["dim_date", "dim_payment_system", "fact_upi_monthly", "fact_payment_systems", "fact_news_sentiment"]
DIMENSIONS = ["dim_date", "dim_payment_system"]


def _publish(spark: SparkSession, root: str, version: str) -> None:
    """Make a written version the current one."""
    number = int(next(iter(published(spark, root)), "0").partition("-")[0]) + 1
    publish(spark, root, f"{number:09d}-{version}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version, or None in a new warehouse."""
    return next(iter(published(spark, root)), None)


def read_warehouse_table(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Read a warehouse table as of a version from :func:`current_version`, by default the newest.

    A version may replace only some tables; the others are those of the versions before it.
    """
    for marker in published(spark, root):
        fs, folder = file_system(spark, f"{root}/version={marker.partition('-')[2]}/{name}")
        if (version is None or marker <= version) and fs.exists(folder):
            return spark.read.parquet(folder.toString())
    raise FileNotFoundError(f"no published {name} under {root}")


def warehouse_root(spark: SparkSession, root: str | None) -> str:
    if root:
        return root
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerlens_warehouse"


def load_table(spark: SparkSession, tables_dir: str, name: str, root: str | None = None) -> DataFrame:
    """Build, validate and publish one fact table; the others stay as they are. Returns the stored table.

    Rows are keyed to the stored dimensions; a new warehouse gets its dimensions first. Months or
    systems that are new since then need :func:`run_warehouse_refresh`.
    """
    root = warehouse_root(spark, root)
    folder = uuid.uuid4().hex
    stored = {d: read_warehouse_table(spark, root, d) for d in DIMENSIONS} if current_version(spark, root) else {}
    dropped = Observation("system_fact_dropped")
    if not stored:
        built = build_warehouse(spark, tables_dir)
        stored = stage_tables(spark, {d: built[d] for d in DIMENSIONS}, f"{root}/version={folder}")
    fact = build_warehouse(spark, tables_dir, dropped, dimensions=stored)[name]
    staged = stage_tables(spark, {name: fact}, f"{root}/version={folder}")
    if name == "fact_payment_systems":
        log_dropped(dropped)
    require_integrity(spark, stored | staged)
    _publish(spark, root, folder)
    return staged[name]


def load_dimension(spark: SparkSession, name: str, rows: DataFrame, root: str) -> DataFrame:
    """Validate a dimension and publish it in place of the one before. Returns the stored table.

    Stored facts refer to a dimension by its keys, so it is replaced only if all of its old rows stay as they are;
    otherwise :func:`run_warehouse_refresh` has to load all tables together.
    """
    folder = uuid.uuid4().hex
    staged = stage_tables(spark, {name: rows}, f"{root}/version={folder}")
    require_integrity(spark, staged)
    if current_version(spark, root):
        key = [RULES[name].key, *RULES[name].unique]
        if not read_warehouse_table(spark, root, name).select(key).exceptAll(staged[name].select(key)).isEmpty():
            raise ValueError(f"{name}: keys of stored rows would change; refresh the whole warehouse instead")
    _publish(spark, root, folder)
    return staged[name]


def log_dropped(dropped: Observation) -> None:
    d = dropped.get
    log.info("system fact: %d master rows dropped for a missing month key, %d for a missing system key",
             d.get("dropped_no_month", 0), d.get("dropped_no_system", 0))


def run_warehouse_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build all five tables, validate them, then publish them together as one new version.

    The tables are written under ``version=<id>/`` and become visible only when the version is
    published, after all five are written and every integrity count is zero; a failure
    before that leaves the previous version in place. Returns the row count of each table.
    """
    root = warehouse_root(spark, root)
    version = uuid.uuid4().hex
    dropped = Observation("system_fact_dropped")
    staged = stage_tables(spark, build_warehouse(spark, tables_dir, dropped), f"{root}/version={version}")
    log_dropped(dropped)
    require_integrity(spark, staged)
    _publish(spark, root, version)
    counts = None
    for name in WAREHOUSE_TABLES:
        c = staged[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    for r in counts.collect():
        log.info("warehouse table %s: %d rows", r.table_name, r.row_count)
    return counts


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole load into the session's warehouse folder; returns one row count per table."""
    return run_warehouse_refresh(spark, tables_dir)


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One row per table and column of a stored warehouse, from the declarations stored with the tables."""
    found = None
    for name in WAREHOUSE_TABLES:
        rows = read_warehouse_table(spark, root, name)
        columns = F.array(*(
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(position).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.metadata["required"]).alias("required"), F.lit(f.metadata["refers_to"] or None).cast("string").alias("refers_to"),
                F.count_if(F.col(f.name).isNull()).alias("null_count"), F.lit(f.metadata["table_comment"]).alias("table_comment"),
            )
            for position, f in enumerate(rows.schema, 1)
        ))
        part = rows.agg(columns.alias("c")).select(F.lit(name).alias("table_name"), F.inline("c"))
        found = part if found is None else found.unionByName(part)
    return found


def warehouse_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a warehouse of its own and list its tables with types, required columns, keys and comments."""
    root = new_run_dir(spark, "warehouse")
    run_warehouse_refresh(spark, tables_dir, root)
    return data_dictionary(spark, root)
