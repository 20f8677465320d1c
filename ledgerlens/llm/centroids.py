"""Clusters of vectors around centroids: exact integer k-means with Orchard's nearest-centroid search.

Vectors are turned into whole numbers once, so sums, means and distances are exact and a run gives the
same clusters however the rows are dealt to tasks.

Every centroid has a list of all centroids by their distance from it. The search for a vector walks
the list of the nearest centroid found so far and goes over to the list of a nearer one as soon as it
meets one. A centroid that lies more than twice as far from the current one as the vector does can't be
nearer, and neither can any after it, so the walk ends there. Centroids met before are not measured again.

A round is one pass over the vectors: tasks return sums for each cluster, never vectors, so the size of a
cluster doesn't matter. Only the centroids, whose number is a parameter, are held on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed_job

#: Vectors and centroids compared at once, as their product.
BLOCK = 1 << 20


def whole_steps(vector: Column, dims: int, scale: int) -> Column:
    """The vector as whole numbers floor(scale * x); null unless it has ``dims`` finite components.

    Components so large that a squared distance would leave 64 bits count as the largest that fits.
    """
    most = isqrt((1 << 61) // dims) // 2
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    step = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(most)), F.lit(-most))
    return F.when((F.size(vector) == dims) & finite, F.transform(vector, step))


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid all centroids by ascending distance from it, and these squared distances."""
    gaps = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    order = np.argsort(gaps, axis=1, kind="stable")
    return order, np.take_along_axis(gaps, order, axis=1)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point, the first of equally near ones, and its squared distance."""
    order, gaps = lists
    best = np.zeros(len(points), np.int64)
    distance = ((points - centroids[0]) ** 2).sum(axis=1)
    met = np.zeros((len(points), len(centroids)), bool)
    met[:, 0] = True
    place = np.zeros(len(points), np.int64)
    walking = np.arange(len(points))
    while True:
        walking = walking[place[walking] < len(centroids)]
        # Equally near centroids may still have a smaller number, so only those strictly beyond are left out.
        walking = walking[gaps[best[walking], place[walking]] <= 4 * distance[walking]]
        if not len(walking):
            return best, distance
        other = order[best[walking], place[walking]]
        place[walking] += 1
        new = ~met[walking, other]
        point, other = walking[new], other[new]
        met[point, other] = True
        away = ((points[point] - centroids[other]) ** 2).sum(axis=1)
        nearer = (away < distance[point]) | ((away == distance[point]) & (other < best[point]))
        point, other = point[nearer], other[nearer]
        best[point], distance[point], place[point] = other, away[nearer], 0


def _blocks(points: pa.Array, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Consecutive points with their nearest centroids and distances, a bounded number at a time."""
    lists = neighbour_lists(centroids)
    rows = max(1, BLOCK // centroids.size)
    for at in range(0, len(points), rows):
        part = pc.list_flatten(points[at : at + rows]).to_numpy(zero_copy_only=False).reshape(-1, centroids.shape[1])
        yield part, *nearest_centroids(part, centroids, lists)


def _assigned(centroids: np.ndarray):
    """Column function: point to its cluster and its squared distance from the centroid."""

    @F.arrow_udf("struct<cluster:int, distance:bigint>")
    def of(points: pa.Array) -> pa.Array:
        found = [(best, distance) for _, best, distance in _blocks(points, centroids)]
        best, distance = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else ((), ())))
        return pa.StructArray.from_arrays([pa.array(best.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    return of


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the means of their points, rounded down; those without points stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for part, best, _ in _blocks(batch["point"], centroids):
                np.add.at(total, best, part)
                rows += np.bincount(best, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(used.astype(np.int32)), "rows": pa.array(rows[used]), "total": pa.array(list(total[used]), pa.list_(pa.int64())),
        })

    wide = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    parts = points.select("point").mapInArrow(sums, "cluster int, rows bigint, total array<bigint>")
    found = parts.select("cluster", "rows", F.posexplode("total")).groupBy("cluster", "pos").agg(wide("col").alias("total"), wide("rows").alias("rows"))
    moved = centroids.copy()
    for r in found.collect():  # one row for each centroid and component
        moved[r["cluster"], r["pos"]] = int(r["total"]) // int(r["rows"])
    return moved


@checkpointed_job
def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *,
    clusters: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
) -> DataFrame:
    """Per vector the id, ``cluster``, squared ``distance`` from its centroid, that ``centroid``, and sums of
    the distances over its cluster (``cluster_inertia``) and over all vectors (``inertia``).

    Vectors that are null, of another length than ``dims``, or hold a null, NaN or infinite component have no
    row. The first centroids are the vectors whose ``seed:id`` has the smallest SHA-256; vectors without an id
    are clustered but never start one. Rows that repeat count one by one; with fewer vectors than ``clusters``
    there are fewer clusters, and without any the result is empty. Other columns are ignored. A sum beyond 64
    bits is null.
    """
    points = (
        vectors.select(F.col(id_col).alias("id"), whole_steps(F.col(vector_col), dims, scale).alias("point"))
        .where("point is not null").checkpoint()
    )
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.where("id is not null").select(chance.alias("chance"), "point").orderBy("chance", "point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        return points.limit(0).selectExpr(
            f"id as `{id_col}`", "0 as cluster", "0L as distance", "point as centroid", "0L as cluster_inertia", "0L as inertia"
        )
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    found = points.select("id", _assigned(centroids)("point").alias("a")).select("id", "a.*").checkpoint()
    sums = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    named = [(k, c.tolist(), fits(sums.get(k, 0)), fits(sum(sums.values()))) for k, c in enumerate(centroids)]
    about = vectors.sparkSession.createDataFrame(named, "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "centroid", "cluster_inertia", "inertia"
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, each centroid shown by the SHA-256 of its components."""
    found = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )
