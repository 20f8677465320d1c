"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words, and each of its documents the same expected copies: target over size of the
source. The documents stand in order of size, and the running sum of their expected copies starts at one random offset;
a document is taken once for every whole number that the sum crosses. Neighbours in the order are of like size, so the
words taken come near the target, up to about the longest document of the source.

The running sum is distributed: documents of like size are dealt to small runs by id hash, each run is numbered on
its own, and the runs' totals place them. A source that holds most rows is spread over as
many runs as its size needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed_job

#: Documents in one run of the running sum, about.
RUN_ROWS = 100_000
#: Steps in one expected copy.
STEPS = 1 << 20


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to rows (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again, and share the sum of all
    sizes by weight. No target exceeds ``most`` times its source's size: the excess is shared among
    the others by weight until none is above.
    """
    everything = Window.partitionBy()
    weighed = sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    level = weighed.withColumn("cap", F.col("source_size") * F.lit(most))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    # A source is capped if the level that the rest would share, all smaller caps being used up, is above its own cap.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    capped = level.withColumn("capped", left * F.col("weight") >= F.col("cap") * F.sum("weight").over(onward))
    free = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    shared = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    return capped.select(
        "source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(shared * F.col("weight") / free).alias("target")
    )


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


@checkpointed_job
def mix_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *, seed: int = 0) -> DataFrame:
    """What :func:`mix_sources` adds, with the id and source but without the texts, which are read only once."""
    sizes = docs.select(id_col, source_col, word_count(F.col(text_col)).alias("size")).checkpoint()
    return mix_sources(sizes, id_col, None, source_col, seed=seed)


@checkpointed_job
def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str | None = "text", source_col: str = "source", *, seed: int = 0
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words times copies).

    Without a ``text_col`` the words are taken from a column ``size`` that ``docs`` has.

    ``copies`` says how often the mix takes the document: 0 to 3 times. A null source is a source
    of its own; null and empty texts have size 0. Equal ids and rows are counted one by one. Input
    columns named like the added ones are replaced. The same rows and seed give the same mix.
    """
    rows = docs.drop("source_size", "target", "copies", "taken").withColumns({
        "size": word_count(F.col(text_col)) if text_col else F.col("size"),
        "_source": F.struct(F.col(source_col).alias("name")),
    }).withColumn("_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
    classes = rows.groupBy("_source", "_class").agg(F.count("*").alias("_rows"), F.sum("size").alias("words")).checkpoint()
    totals = classes.groupBy("_source.name").agg(F.sum("words").alias("source_size")).withColumnRenamed("name", "source")
    targets = source_targets(totals).select(F.struct(F.col("source").alias("name")).alias("_source"), "source_size", "target").checkpoint()
    # Expected copies in steps of 1 / STEPS, so the running sum is exact.
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * STEPS)).otherwise(0).cast("long")
    # One row for each source and size class, of which a source has 200 or so.
    given = classes.join(targets, "_source").select("_source", "_class", "_rows", rate.alias("_rate"), "source_size", "target")

    run = ["_source", "_class", "_part"]
    part = F.pmod(F.xxhash64(F.lit(seed), id_col), F.ceil(F.col("_rows") / RUN_ROWS))
    dealt = rows.join(given, ["_source", "_class"]).withColumn("_part", part)
    earlier = Window.partitionBy("_source").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(run).agg(F.count("*").alias("n")).select(*run, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    start = F.pmod(F.xxhash64(F.lit(seed), "_source.name"), F.lit(STEPS))
    crossed = F.expr(f"(_place * _rate + _start) div {STEPS} - ((_place - 1) * _rate + _start) div {STEPS}")
    return (
        dealt.withColumn("_place", F.row_number().over(Window.partitionBy(run).orderBy("size", id_col)))
        .join(offsets, run).withColumns({"_place": F.col("_place") + F.col("_before"), "_start": start})
        .withColumn("copies", crossed).withColumn("taken", F.col("size") * F.col("copies"))
        .drop(*run, "_rows", "_rate", "_before", "_place", "_start")
    )


def mixed_documents(docs: DataFrame, *, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs`` as they are."""
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("_document"))
    taken = mix_sources(rows, text_col=None, seed=seed).where("copies > 0")
    return taken.select("_document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("_document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    return mix_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")
