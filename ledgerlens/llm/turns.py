"""Turns of conversations in order, for conversations of any length.

All turns are sorted once over conversation and turn, so a long conversation is spread over many tasks
like any other part of the order. Each row gets its ``place`` in the whole order, and ``piece`` names up to
``PIECE`` neighbouring places: grouped by conversation and piece, no group is larger than that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import prepare_checkpoints

PIECE_BITS = 10
PIECE = 1 << PIECE_BITS


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Rows (conv struct<id>, turn, role, text, place, piece), each conversation's turns ascending, null turns first.

    Turns of equal number are ordered by role and a hash of the text. ``conv`` holds the id in a struct, so that
    rows without an id are a conversation of their own in joins, too.
    """
    prepare_checkpoints(turns.sparkSession)
    rows = turns.select(F.struct(F.col("conv_id").alias("id")).alias("conv"), "turn", "role", "text")
    place = F.monotonically_increasing_id()
    return (
        rows.orderBy("conv", "turn", "role", F.xxhash64("text")).withColumn("place", place)
        .withColumn("piece", F.shiftright("place", PIECE_BITS)).checkpoint()
    )


def before_piece(pieces: DataFrame, value: str, name: str) -> DataFrame:
    """Rows (conv, piece, name): the sum of ``value`` over the conversation's earlier pieces."""
    earlier = Window.partitionBy("conv").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.select("conv", "piece", F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias(name))


def _slices(column: pa.Array, cuts: list[int]) -> Iterator[memoryview]:
    """The UTF-8 bytes of the strings between one cut and the next."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = memoryview(column.buffers()[2] or b"")
    return (data[offsets[a] : offsets[b]] for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def joined_digests(parts: DataFrame, key: str, order: list[str], columns: list[str], separator: str = "") -> DataFrame:
    """Per key the SHA-256 of each column's texts put together in order, as lowercase hex.

    Every text but the last ends with ``separator``, which is left out of the last. A digest has to read its texts
    one after the other, so the texts of one key stay in one task; they are read as they come and never held.
    """
    end = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digests, schema = None, [], None  # the open key, in a tuple as keys may be null
        row = lambda: {key: current[0]} | {c: d.hexdigest() for c, d in zip(columns, digests, strict=True)}
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field(key), *(pa.field(c, pa.string()) for c in columns)])
            runs, done = pc.run_end_encode(batch[key]), []
            cuts = [0, *runs.run_ends.to_pylist()]
            for k, *texts in zip(runs.values.to_pylist(), *(_slices(batch[c], cuts) for c in columns), strict=True):
                if current != (k,):
                    done += [row()] if current else []
                    current, digests = (k,), [hashlib.sha256() for _ in columns]
                else:
                    for d in digests:
                        d.update(end)
                for d, data in zip(digests, texts, strict=True):
                    d.update(data[: len(data) - len(end)])
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([row()], schema)

    schema = ", ".join([f"`{key}` {parts.schema[key].dataType.simpleString()}", *(f"`{c}` string" for c in columns)])
    return parts.select(key, *order, *columns).repartition(key).sortWithinPartitions(key, *order).select(key, *columns).mapInArrow(run, schema)
