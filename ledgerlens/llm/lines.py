"""Near-duplicate lines by a segment-partition edit join.

Lines within ``edits`` edits of each other share at least one of ``edits`` + 1 even segments, at
nearly the same place. So every distinct line is indexed by its segments and probes the substrings
that can stand for a segment of a line of its own length or up to ``edits`` less. Lines that meet
are verified with a banded bit-parallel edit distance.

Lines that meet are taken in two passes, so that a bucket of many alike lines is not expanded into
all of its pairs: first each line with the bucket's smallest, then the pairs that are still in
different groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import BASE, mix, span_hashes
from ledgerlens.session import checkpointed_job, new_run_dir

EDITS = 2
#: Shorter lines, such as closing brackets and short headings, repeat only lines equal to them: a few edits would match unlike ones.
LEAST_CHARS = 20
_ENTRIES = "array<struct<bucket:bigint, indexed:boolean>>"


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and where each text starts and ends."""
    values = texts.to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in values], dtype=np.int64)])
    return np.frombuffer("".join(values).encode("utf-32-le", "surrogatepass"), np.uint32), bounds


def _segments(lengths: np.ndarray, nth: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of a segment when lines of these lengths are cut evenly, longer segments last."""
    short, longer = lengths // parts, lengths % parts
    return nth * short + np.maximum(0, nth - (parts - longer)), short + (nth >= parts - longer)


def line_entries(edits: int):
    """Column function: a line to its own segments and to the substrings that probe others' segments."""

    @F.arrow_udf(_ENTRIES)
    def of(texts: pa.Array) -> pa.Array:
        symbols, bounds = _code_points(texts)
        starts, lengths = bounds[:-1], np.diff(bounds)
        begin, end, places, indexed, fits = [], [], [], [], []
        for less in range(edits + 1):
            for nth in range(edits + 1):
                at, size = _segments(lengths - less, nth, edits + 1)
                # How far the segment may have moved: no more than the edits before it, or those after it, allow.
                for moved in range(max(-nth, less - (edits - nth)), min(nth, less + (edits - nth)) + 1):
                    fits.append((at + moved >= 0) & (at + moved + size <= lengths) & (size > 0))
                    begin.append(starts + at + moved)
                    end.append(begin[-1] + size)
                    places.append((lengths - less) * (edits + 1) + nth)
                    indexed.append(np.full(len(lengths), less == moved == 0))
        fits = np.stack(fits, axis=1)
        begin, end, places, indexed = (np.stack(x, axis=1)[fits] for x in (begin, end, places, indexed))
        content = span_hashes(symbols.astype(np.uint64), begin, end)
        bucket = mix(content ^ (places.astype(np.uint64) * BASE)).view(np.int64)
        ends = np.concatenate([[0], np.cumsum(fits.sum(axis=1))]).astype(np.int32)
        entries = pa.StructArray.from_arrays([pa.array(bucket), pa.array(indexed)], ["bucket", "indexed"])
        return pa.ListArray.from_arrays(pa.array(ends), entries)

    return of.asNondeterministic()


def parities():
    """Column function: a line to two sets of 64 bits, the parities of how often characters, and pairs of them, occur.

    One edit changes at most two bits of the first and four of the second.
    """

    @F.arrow_udf("struct<single:bigint, double:bigint>")
    def of(texts: pa.Array) -> pa.Array:
        symbols, bounds = _code_points(texts)
        symbols = np.append(symbols.astype(np.uint64), np.uint64(0))
        single, double = (np.uint64(1) << (mix(x) >> np.uint64(58)) for x in (symbols * BASE, symbols * BASE + np.roll(symbols, -1)))
        double[bounds[1:] - 1] = 0
        # The character added at the end is a span of its own, which goes.
        bits = [np.bitwise_xor.reduceat(x, bounds)[:-1].view(np.int64) for x in (single, double)]
        return pa.StructArray.from_arrays([pa.array(x) for x in bits], ["single", "double"])

    return of


def within_edits(left: list[np.ndarray], right: list[np.ndarray], edits: int) -> np.ndarray:
    """For pairs of code-point arrays longer than ``edits``: is their edit distance at most ``edits``?

    The band of cells around the diagonal is kept as bits of differences between neighbouring cells,
    and a column is computed with a few word operations (H. Hyyro, "A bit-vector algorithm for
    computing Levenshtein and Damerau edit distances", 2003); here for all pairs at once. The top
    bit is the band's lowest row.
    """
    n = len(left)
    m, width = (np.array([len(x) for x in side], np.int64) for side in (left, right))
    close = np.abs(m - width) <= edits
    columns = int(width.max(initial=0))
    a = np.full((columns + 3 * edits + 1, n), 0xFFFFFFFF, np.uint32)
    b = np.full((columns, n), 0xFFFFFFFE, np.uint32)
    for i in np.flatnonzero(close):
        a[edits : edits + m[i], i] = left[i]
        b[: width[i], i] = right[i]
    one, top = np.uint64(1), np.uint64(63)
    up = np.full(n, ((2 << edits) - 1) << (63 - edits), np.uint64)
    down = np.zeros(n, np.uint64)
    distance = np.full(n, edits, np.int64)
    for j in range(columns):
        equal = np.zeros(n, np.uint64)
        for row in range(2 * edits + 1):
            equal |= (a[j + row] == b[j]).astype(np.uint64) << np.uint64(63 - 2 * edits + row)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | ~(diagonal | up), diagonal & up
        # While the band's lowest row is inside the text, follow it down; then follow the last row to the right.
        last = (j + edits - m + 1).clip(0, 63).astype(np.uint64)
        bit = top - last
        along = ((right_up >> bit) & one).astype(np.int64) - ((right_down >> bit) & one).astype(np.int64)
        step = np.where(last == 0, 1 - ((diagonal >> top) & one).astype(np.int64), along)
        distance += np.where(j < width, step, 0)
        shifted = diagonal >> one
        up, down = right_down | ~(shifted | right_up), shifted & right_up
    return close & (distance <= edits)


def _verified(edits: int):
    """Column function: are two lines within ``edits`` edits? Equal beginnings are passed over."""

    @F.arrow_udf("boolean")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = []
        for texts in (left, right):
            symbols, bounds = _code_points(texts)
            sides.append([symbols[x:y] for x, y in zip(bounds[:-1], bounds[1:], strict=True)])
        found = np.zeros(len(left), bool)
        order = np.argsort([len(x) for x in sides[1]], kind="stable")
        at = 0
        while at < len(order):  # a few million cells at a time
            rows = order[at : at + 2048]
            rows = rows[: max(1, 4_000_000 // (len(sides[1][rows[-1]]) + 1))]
            found[rows] = within_edits([sides[0][i] for i in rows], [sides[1][i] for i in rows], edits)
            at += len(rows)
        return pa.array(found)

    return of


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """From distinct lines (id, line) of more than ``edits`` characters to rows (node, component).

    Lines are linked by an edit distance of at most ``edits``; the component is the smallest id that
    can be reached. Lines without links have no row.
    """
    entries = lines.select("id", F.explode(line_entries(edits)("line")).alias("e")).select("id", "e.*")
    bucket = Window.partitionBy("bucket")
    indexed_id = F.when(F.col("indexed"), F.col("id"))
    met = (
        entries.withColumns({"first": F.min(indexed_id).over(bucket), "low": F.min("id").over(bucket), "high": F.max("id").over(bucket)})
        .where("first is not null and low < high").drop("low", "high").distinct().checkpoint()
    )
    # Most lines meet no other; from here on, only the texts of those that do are moved.
    known = lines.join(met.select("id").distinct(), "id").select("id", "line").checkpoint()
    shared = met.join(known.select("id", parities()("line").alias("parity")), "id").checkpoint()

    def verified(pairs: DataFrame) -> DataFrame:
        side = lambda name: known.select(F.col("id").alias(name), F.col("line").alias(f"{name}_line"))
        return pairs.join(side("b"), "b").join(side("a"), "a").where(_verified(edits)("a_line", "b_line")).select("a", "b").checkpoint()

    changed = lambda x, y, bits: F.bit_count(F.col(x)[bits].bitwiseXOR(F.col(y)[bits]))
    alike = lambda x, y: (changed(x, y, "single") <= 2 * edits) & (changed(x, y, "double") <= 4 * edits)
    first = shared.where("id = first").select("bucket", F.col("parity").alias("first_parity")).distinct()
    led = shared.where("id <> first").join(first, "bucket").where(alike("parity", "first_parity")).select(
        F.least("first", "id").alias("a"), F.greatest("first", "id").alias("b")
    ).distinct()
    links = verified(led)
    found = connected_components(links).withColumnRenamed("node", "id")

    placed = shared.join(found, "id", "left").select("bucket", "id", "parity", "indexed", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("bucket")
    rest = placed.join(split, "bucket").checkpoint()
    left = rest.where("indexed").select("bucket", F.col("id").alias("a"), F.col("parity").alias("a_parity"), F.col("component").alias("a_component"))
    right = rest.select("bucket", F.col("id").alias("b"), F.col("parity").alias("b_parity"), F.col("component").alias("b_component"))
    across = left.join(right, "bucket").where((F.col("a_component") != F.col("b_component")) & alike("a_parity", "b_parity"))
    more = verified(across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return connected_components(links.unionByName(more))


def _digest(line: str) -> Column:
    return F.unhex(F.md5(line)).alias("digest")


@checkpointed_job
def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Per document with lines that are not empty: the lines that repeat an earlier one.

    Returns (id, lines, repeated): the number of such lines and the numbers, from 0, of those that
    are equal to a line that stands earlier, by document id and line, or within ``edits`` edits of
    it if both have at least ``least_chars`` characters. Likeness carries over: a line close to a
    repeated line repeats as well. Null and empty texts have no row. Rows with equal ids count as
    one document; rows without an id come first.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("nth", "line")).where("line <> ''")
    # Ids are given once and kept in a table, as they depend on how rows are dealt to tasks.
    folder = new_run_dir(spark, "distinct_lines")
    distinct = own.groupBy("line").agg(F.count("*").alias("copies"))
    distinct.select(_digest("line"), "line", "copies", F.monotonically_increasing_id().alias("id")).write.parquet(folder)
    lines = spark.read.schema("digest binary, line string, copies bigint, id bigint").parquet(folder)
    similar = similar_lines(lines.where(F.length("line") >= least_chars).select("id", "line"), edits)
    groups = lines.select("digest", "copies", "id").join(similar.withColumnRenamed("node", "id"), "id", "left")
    # A line that stands once and is like no other repeats nothing.
    groups = groups.where("copies > 1 or component is not null").select("digest", F.coalesce("component", "id").alias("component")).checkpoint()
    # No digest is null; the inner join below would add this filter, and with it here both joins share one shuffle.
    placed = own.select(F.struct("doc", "nth").alias("at"), _digest("line")).where("digest is not null")
    firsts = placed.join(groups, "digest").groupBy("component").agg(F.min("at").alias("first"))
    return (
        placed.join(groups.join(firsts, "component"), "digest", "left").groupBy("at.doc")
        .agg(F.count("*").alias("lines"), F.sort_array(F.collect_list(F.when(F.col("at") > F.col("first"), F.col("at.nth")))).alias("repeated"))
        .withColumnRenamed("doc", id_col)
    )


def without_repeated_lines(docs: DataFrame, *, edits: int = EDITS) -> DataFrame:
    """The documents, all columns as they are, with repeated lines taken out of ``text``.

    Lines under ``LEAST_CHARS`` characters stay, as closing brackets and the like belong to the text around them.
    """
    repeated = repeated_lines(docs, edits=edits).select(F.col("doc_id").alias("_doc"), F.col("repeated").alias("_repeated"))
    kept = F.filter(F.split("text", "\n"), lambda line, nth: (F.length(line) < LEAST_CHARS) | ~F.array_contains("_repeated", nth))
    joined = docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    return joined.withColumn("text", F.when(F.size("_repeated") > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))).select(docs.columns)


def document_line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of every document repeat an earlier line of the corpus."""
    return repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
