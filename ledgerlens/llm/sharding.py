"""Shards along a Hilbert curve over document metadata, for pruning by several columns at once.

Language, source and size are quantised to 32 steps each. Documents are ordered by their cell's
place on the Hilbert curve through that cube, where neighbours on the curve are neighbours in the
cube, and the order is cut into shards of nearly equal bytes. Each shard so covers a compact range
of every column, which a reader can skip by its minimum and maximum.

Equal texts take the metadata of the smallest document among them and stay in one shard as long as they fit there.
Groups of equal texts with more than a twentieth of a shard's bytes, of which there can't be many, get their shards
first; the curve then fills what room is left. Running sums are computed over distinct texts, within small runs of the
order, and the runs' totals place them. Copies are numbered in runs, too, so no task has to hold more than a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed_job

BITS = 5
#: Documents in one run, about.
RUN_ROWS = 100_000
#: Groups of equal texts above this part of a shard's bytes get their shards first.
LARGE = 0.05


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points given as one row of coordinates per dimension.

    The coordinates become the transposed index by undoing the curve's exchanges and inversions
    from the highest bit down (J. Skilling, "Programming the Hilbert curve", 2004).
    """
    x = axes.astype(np.int64).copy()
    for bit in (1 << np.arange(bits - 1, 0, -1)).tolist():
        for i in range(len(x)):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in (1 << np.arange(bits - 1, 0, -1)).tolist():
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            out = (out << 1) | ((axis >> bit) & 1)
    return out


def _curve():
    @F.arrow_udf("int")
    def of(a: pa.Array, b: pa.Array, c: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([v.to_numpy(zero_copy_only=False) for v in (a, b, c)]), BITS).astype(np.int32))

    return of


def _steps(rows: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column in order, dealt to the steps of one dimension."""
    values = rows.select(F.col(column).alias("value")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("value").asc_nulls_last())) - 1
    return values.select("value", F.floor(rank * (1 << BITS) / F.count("*").over(Window.partitionBy())).cast("int").alias(f"{column}_step"))


def shards_of_groups(sizes: list[int], shards: int, share: float) -> tuple[list[int | None], list[float]]:
    """A shard for each group, the largest first, and the room left in every shard.

    A group goes where most room is; one that doesn't fit there gets None.
    """
    room, found = [share] * shards, [None] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        emptiest = max(range(shards), key=lambda i: room[i])
        if sizes[k] <= room[emptiest]:
            found[k] = emptiest
            room[emptiest] -= sizes[k]
    return found, room


@checkpointed_job
def shard_documents(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 within a shard).

    Null texts count as empty; null languages and sources sort last. Repeated rows each get a slot
    of their own. Input columns named like the added ones are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumns({
        "size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(F.encode(text, "UTF-8")), "_text": F.xxhash64(text),
    })
    same = ["_text", "size", "text_crc32"]
    groups = rows.groupBy(same).agg(
        F.count("*").alias("_copies"), F.min(F.struct(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))).alias("_first")
    ).select(*same, "_copies", "_first.lang", "_first.source").checkpoint()
    for column in ("lang", "source"):
        groups = groups.join(_steps(groups, column), F.col(column).eqNullSafe(F.col("value"))).drop("value")
    size_step = F.least(F.ceil(F.log2("size")), F.lit((1 << BITS) - 1)).cast("int")
    groups = groups.select(*same, "_copies", _curve()("lang_step", "source_step", size_step).alias("_cell")).checkpoint()

    total = groups.agg(F.sum(F.col("size") * F.col("_copies"))).first()[0] or 0
    share = max(1.0, total / shards)
    group_bytes = F.col("size") * F.col("_copies")
    # Fewer than shards / LARGE rows can be this large.
    large = groups.where((group_bytes > LARGE * share) & (group_bytes <= share)).select(*same, group_bytes.alias("bytes")).orderBy("bytes", *same).collect()
    own, room = shards_of_groups([r["bytes"] for r in large], shards, share)
    given = docs.sparkSession.createDataFrame(
        [(*r[:3], k) for r, k in zip(large, own, strict=True) if k is not None], "_text bigint, size bigint, text_crc32 bigint, _own int"
    )
    ends = F.array(*(F.lit(float(x)) for x in np.cumsum(room)[:-1])) if shards > 1 else F.array().cast("array<double>")
    # One row for each cell of the cube at most: 32,768.
    cells = groups.groupBy("_cell").agg(F.ceil(F.sum("_copies") / RUN_ROWS).alias("_runs"))
    dealt = (
        groups.join(F.broadcast(cells), "_cell").join(F.broadcast(given), same, "left")
        .withColumn("_run", F.struct("_cell", F.pmod("_text", "_runs").alias("of_cell")))
        .withColumn("_bytes", F.when(F.col("_own").isNull(), group_bytes).otherwise(0))
    )
    # Each text has one place on the curve, however many copies it has.
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy("_run").agg(F.sum("_bytes").alias("n")).select("_run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    begin = F.col("_before") + F.sum("_bytes").over(Window.partitionBy("_run").orderBy(*same)) - F.col("_bytes")
    along = dealt.join(runs, "_run").select(*same, "_copies", "_run", "_own", begin.alias("_begin"))

    # Copies stay together at the middle of their stretch; those that fit in no shard are spread over it.
    spread = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / (1 << 20)
    at = F.col("_begin") + group_bytes * F.when(group_bytes <= LARGE * share, 0.5).otherwise(spread)
    cut = rows.drop("shard", "slot").join(along, same).withColumns({
        "shard": F.coalesce("_own", F.size(F.filter(ends, lambda end: end <= at))),
        "_run": F.struct("_run", F.pmod(F.xxhash64(id_col), F.ceil(F.col("_copies") / RUN_ROWS)).alias("part")),
    })
    in_shard = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = cut.groupBy("shard", "_run").agg(F.count("*").alias("n")).select("shard", "_run", F.coalesce(F.sum("n").over(in_shard), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(*same, id_col)) - 1
    work = ["_text", "_copies", "_own", "_run", "_begin", "_first", "_place"]
    return cut.withColumn("_place", place).join(firsts, ["shard", "_run"]).withColumn("slot", F.col("_place") + F.col("_first")).drop(*work)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 16 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
