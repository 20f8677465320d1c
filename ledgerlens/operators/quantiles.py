"""Exact linearly interpolated percentile of a column, with a bounded amount of data on the driver.

Spark's exact ``percentile`` keeps every distinct value in one aggregation buffer. Here the range of
the values is cut into even bins, which are counted in one pass; the bin that holds the wanted rank
becomes the next range, until it holds a single value. A few passes do for any number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_percentile(df: DataFrame, column: str, q: float, bins: int = 10_000) -> float | None:
    """The q-quantile of the non-NULL values with linear interpolation between order statistics."""
    v = F.col("v")
    values = df.select(F.col(column).cast("double").alias("v")).where(v.isNotNull())
    n, low, high = values.agg(F.count("*"), F.min("v"), F.max("v")).first()
    if not n:
        return None
    rank = math.floor(q * (n - 1))
    below = 0
    while low < high:
        nth = F.least(F.floor((v - low) / (high - low) * bins), F.lit(bins - 1))
        counted = (
            values.where(v.between(low, high)).groupBy(nth.alias("bin"))
            .agg(F.count("*").alias("rows"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("bin").collect()
        )
        for found in counted:
            if below + found.rows > rank:
                break
            below += found.rows
        low, high = found.low, found.high
    up_to, above = values.agg(F.count_if(v <= low), F.min(F.when(v > low, v))).first()
    following = low if up_to > rank + 1 or above is None else above
    return low + (q * (n - 1) - rank) * (following - low)
