"""Forecasts of monthly payment volume from each entity's own series.

The trend is the median slope between any two months of the last five years, on a logarithmic scale, and the level
is the median of the last six months about that trend, so single odd months hardly move a forecast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import masters

AHEAD = 6  # months forecast, and months held back to show how well the method does
TREND_MONTHS, SPREAD_MONTHS, LEVEL_MONTHS = 60, 24, 6
# A range of 80% of a normal distribution, in standard deviations to each side.
HALF_RANGE = 1.2816
# Deviation assumed for an entity without a history (on the logarithmic scale), which counts as much as four months.
PRIOR_DEVIATION, PRIOR_MONTHS = 0.1, 4

SERIES_SCHEMA = "entity_code string, kind string, month_no int, actual_mn double, forecast_mn double, lower_mn double, upper_mn double"


def project(months: np.ndarray, volumes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forecast, lower and upper bound for the ``wanted`` months; months are numbered, ascending and distinct.

    With fewer months than a level needs, the trend is taken as flat.
    """
    x, y = months[-TREND_MONTHS:], np.log(volumes)[-TREND_MONTHS:]
    first, second = np.triu_indices(len(x), 1)
    slope = np.median((y[second] - y[first]) / (x[second] - x[first])) if len(x) >= LEVEL_MONTHS else 0.0
    around = y - slope * x
    middle = np.median(around[-LEVEL_MONTHS:]) + slope * wanted
    recent = around[-SPREAD_MONTHS:]
    deviation = 1.4826 * np.median(np.abs(recent - np.median(recent)))  # of a normal distribution with this median deviation
    deviation = (deviation * len(x) + PRIOR_DEVIATION * PRIOR_MONTHS) / (len(x) + PRIOR_MONTHS)
    distance = (wanted - months[-1]) / SPREAD_MONTHS
    half = HALF_RANGE * deviation * np.sqrt(1 + 1 / min(len(x), LEVEL_MONTHS) + distance)
    return np.exp(middle), np.exp(middle - half), np.exp(middle + half)


def _forecast_series(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month_no")
    months, volumes = series["month_no"].to_numpy(), series["volume_mn"].to_numpy()
    last = months[-1]
    earlier = months <= last - AHEAD
    parts = [("forecast", np.arange(last + 1, last + AHEAD + 1), np.full(AHEAD, np.nan), months, volumes)]
    if earlier.any():
        parts.append(("backtest", months[~earlier], volumes[~earlier], months[earlier], volumes[earlier]))
    rows = []
    for kind, wanted, actual, known_months, known_volumes in parts:
        middle, lower, upper = project(known_months, known_volumes, wanted)
        rows.append(pd.DataFrame({"kind": kind, "month_no": wanted, "actual_mn": actual, "forecast_mn": middle, "lower_mn": lower, "upper_mn": upper}))
    return pd.concat(rows).assign(entity_code=series["entity_code"].iloc[0])


def build_volume_forecast(master: DataFrame) -> DataFrame:
    """The next six months of every entity, and the last six as the months before them would have forecast them.

    Missing, zero and negative volumes are unknown; an entity without a known volume has no rows. A group is one
    entity's series, bounded by the calendar.
    """
    month_no = (F.year("report_month") * 12 + F.month("report_month") - 1).cast("int")
    known = master.where("volume_mn > 0").select("entity_code", month_no.alias("month_no"), "volume_mn")
    found = known.groupBy("entity_code").applyInPandas(_forecast_series, SERIES_SCHEMA)
    month = F.make_date(F.floor(F.col("month_no") / 12).cast("int"), F.col("month_no") % 12 + 1, F.lit(1))
    return found.select(
        "entity_code", "kind", month.alias("report_month"), F.when(F.col("kind") == "backtest", F.col("actual_mn")).alias("actual_mn"),
        "forecast_mn", "lower_mn", "upper_mn",
    )


def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, the next six months' volume with a likely range, and the same method tried on the last six."""
    return build_volume_forecast(masters.upi_monthly_master(spark, tables_dir))
