"""Connected components of a link table, by alternating star contractions.

Each round joins every node's links with the node's smallest neighbour, so chains shorten
geometrically and a group of any size is never held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed_job


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


@checkpointed_job
def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to one row (node, component): the smallest node id that can be reached.

    Loops and repeated links are allowed; links with a null end are ignored. Nodes without
    links to others have no row. Every round is checkpointed, which cuts its lineage.
    """
    links = (
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    )
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        if (now := _fingerprint(links)) == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
