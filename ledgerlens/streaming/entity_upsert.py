"""Incremental maintenance of a per-entity master table from a stream of landed rows.

The state is a log of entity snapshots. Every micro-batch (``foreachBatch``)

1. narrows the batch to the rows that the master needs and finds the entities in it;
2. adds these rows to the newest stored rows of those entities and reduces them to what can still matter;
3. computes the master of those entities only, and writes both under the batch's own folder.

An entity's newest snapshot counts, so other entities are neither read into the computation nor written again. Every
``FULL_EVERY`` batches all newest snapshots are copied, uncomputed, into one folder, which bounds how many are read.

A master row depends only on its entity's rows, so the result equals the batch job over everything landed so far,
whatever the batch boundaries. Readers see a batch only once it is published, and published folders never change.
The streaming checkpoint records which source files were processed. A batch that is repeated after a stop
replaces only its own folder and starts from the batches before it, so it gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.versions import publish, published

#: Batches from one copy of all snapshots to the next.
FULL_EVERY = 20


@dataclass(frozen=True)
class EntityMaster:
    """What an upsert keeps: rows per entity, and the master computed from them. Both hold ``entity_code``."""

    narrow: Callable[[DataFrame], DataFrame]
    reduce: Callable[[DataFrame], DataFrame]
    build: Callable[[DataFrame], DataFrame]
    row_schema: T.StructType
    master_schema: T.StructType


def _newest(spark: SparkSession, state_dir: str, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest published snapshot of every entity, with its ``batch_id``; of batches earlier than ``before`` if given."""
    batches = [(int(name.partition("-")[0]), name.endswith("-full")) for name in published(spark, state_dir)]
    found: DataFrame | None = None
    for batch_id, full in batches:
        if before is not None and batch_id >= before:
            continue
        part = spark.read.schema(schema).parquet(f"{state_dir}/{table}/{batch_id}").withColumn("batch_id", F.lit(batch_id))
        found = part if found is None else found.unionByName(part)
        if full:
            break
    if found is None:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    last = found.groupBy("entity_code").agg(F.max("batch_id").alias("batch_id"))
    return found.join(last, ["entity_code", "batch_id"], "left_semi")


def read_entity_master(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """The stored master as of the last published batch."""
    return _newest(spark, state_dir, "master", schema).select(schema.fieldNames())


def start_entity_upsert(spark: SparkSession, rows: DataFrame, kept: EntityMaster, state_dir: str, available_now: bool = True):
    """Start the stream that keeps the master under ``state_dir`` current."""

    def process(batch: DataFrame, batch_id: int) -> None:
        full = batch_id % FULL_EVERY == 0
        new = kept.narrow(batch).select(kept.row_schema.fieldNames())
        folder = lambda table: f"{state_dir}/{table}/{batch_id}"
        new.write.mode("overwrite").parquet(folder("landed"))
        new = spark.read.schema(kept.row_schema).parquet(folder("landed"))
        touched = new.select("entity_code").distinct()

        def store(table: str, changed: DataFrame, schema: T.StructType) -> None:
            if full:
                others = _newest(spark, state_dir, table, schema, before=batch_id).join(touched, "entity_code", "left_anti")
                changed = changed.unionByName(others.select(changed.columns))
            changed.write.mode("overwrite").parquet(folder(table))

        known = _newest(spark, state_dir, "rows", kept.row_schema, before=batch_id).join(touched, "entity_code", "left_semi")
        store("rows", kept.reduce(known.select(new.columns).unionByName(new)).select(new.columns), kept.row_schema)
        current = spark.read.schema(kept.row_schema).parquet(folder("rows")).join(touched, "entity_code", "left_semi")
        store("master", kept.build(current).select(kept.master_schema.fieldNames()), kept.master_schema)
        publish(spark, state_dir, f"{batch_id:09d}" + "-full" * full)

    writer = rows.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
