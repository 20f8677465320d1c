"""Near-duplicate documents by banded MinHash with sequential Bayesian verification.

1. Every text becomes its set of word shingles, a MinHash signature and a 128-bit digest of the
   set. Texts with equal sets form one class; only its smallest document goes on.
2. Signatures are cut into bands. Documents with an equal band share a bucket and are candidates.
3. A candidate pair's signatures are compared batch by batch. A pair is dropped as soon as the
   posterior probability that its similarity reaches the threshold falls below the chosen miss
   probability.
4. Pairs that survive are verified on their full shingle sets.

Candidates are taken in two passes. The first pairs each member of a bucket with the bucket's
smallest document, which joins most groups at a cost linear in their size. The second takes the
pairs of a bucket that are still in different components, so no link between groups is lost and
the inside of a large group is never expanded into pairs.
"""

from __future__ import annotations

from functools import reduce
from math import comb
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import BASE, mix, shingle_hashes, shingle_sets, text_slices, word_hashes
from ledgerlens.session import checkpointed_job

BANDS, ROWS = 24, 5
BATCHES = (24, 48, 72, 96, 120)
#: Buckets of more documents are compared in blocks of so many, each pair of blocks in a task of its own.
BLOCK = 512
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * BASE) | np.uint64(1)
_PROFILE = "struct<n_shingles:bigint, digest:binary, signature:array<int>>"


def _signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of MinHash values for each text; all ones where a text has no words."""
    out = np.full((len(bounds) - 1, len(_SEEDS)), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        for k, seed in enumerate(_SEEDS):
            out[filled, k] = np.minimum.reduceat(values * seed, bounds[filled]) >> np.uint64(32)
    return out


def profile(shingle_words: int):
    """Column function: text to its shingle count, set digest and MinHash signature."""

    @F.arrow_udf(_PROFILE)
    def of(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures = [], [], []
        for data, offsets in text_slices(texts):
            values, bounds = shingle_hashes(*word_hashes(data, offsets), shingle_words)
            signatures.append(_signatures(values, bounds))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                distinct = np.unique(values[a:b])
                sizes.append(len(distinct))
                digests.append(np.array([distinct.sum(), mix(distinct ^ BASE).sum()], np.uint64).tobytes())
        hashes = np.concatenate(signatures or [np.empty((0, len(_SEEDS)), np.uint32)]).view(np.int32)
        ends = pa.array(np.arange(len(hashes) + 1, dtype=np.int32) * hashes.shape[1])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, hashes.ravel())],
            ["n_shingles", "digest", "signature"],
        )

    return of.asNondeterministic()


def least_matches(compared: int, percent: int, miss: float) -> int:
    """The fewest matches among ``compared`` hashes that keep a pair.

    With a uniform prior the posterior probability of a similarity of at least t after m matches
    is that of at most m successes in ``compared`` + 1 trials of chance t.
    """
    t, below = percent / 100, 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


def _plausible(left: Column, right: Column, percent: int, miss: float) -> Column:
    """Do two signatures leave the threshold plausible? Later batches are read only if earlier ones do."""

    def matches(n: int) -> Column:
        equal = F.zip_with(F.slice(left, 1, n), F.slice(right, 1, n), lambda x, y: (x == y).cast("int"))
        return F.aggregate(equal, F.lit(0), lambda total, x: total + x)

    return reduce(and_, (matches(n) >= least_matches(n, percent, miss) for n in BATCHES))


def _shingle_bytes(shingle_words: int):
    """Column function: text to its sorted distinct shingle hashes, as bytes."""

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(texts, shingle_words)], pa.binary())

    return of.asNondeterministic()


def _similar(percent: int):
    """Column function: is the exact Jaccard similarity of two shingle sets high enough?"""

    @F.arrow_udf("boolean")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            shared = int((b[at] == a).sum())
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    return of


def _verified(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar by their full shingle sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = texts.join(wanted, "id", "left_semi").select("id", _shingle_bytes(shingle_words)("text").alias("shingles")).checkpoint()
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    return (
        pairs.join(side("b"), "b").join(side("a"), "a")
        .where(_similar(percent)("a_shingles", "b_shingles")).select("a", "b").checkpoint()
    )


def _block_links(percent: int, miss: float):
    """Group function: links between different components inside one pair of blocks of a bucket.

    Of several links between two components one is returned, as the two count as joined from then
    on. A pair that already met in an earlier band is left to that band's bucket.
    """
    needed = [(n, least_matches(n, percent, miss)) for n in BATCHES]

    def of(block: pa.Table) -> pa.Table:
        ids, sizes, component, own = (block[c].to_numpy() for c in ("id", "n_shingles", "component", "own"))
        component, band = component.copy(), block["band"][0].as_py()
        signatures = np.array(block["signature"].to_pylist(), np.int32)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]]
        across = block["low"][0].as_py() != block["high"][0].as_py()
        links = []
        for i in range(len(ids)):
            js = np.arange(i + 1, len(ids))
            js = js[component[js] != component[i]]
            js = js[np.minimum(sizes[js], sizes[i]) * 100 >= np.maximum(sizes[js], sizes[i]) * percent]
            js = js[own[js] != own[i]] if across else js
            for n, least in needed:
                js = js[(signatures[js, :n] == signatures[i, :n]).sum(axis=1) >= least]
            same = (signatures[js, : band * ROWS] == signatures[i, : band * ROWS]).reshape(len(js), band, ROWS)
            js = js[~same.all(axis=2).any(axis=1)]
            if not len(js):
                continue
            values = np.concatenate([sets[j] for j in js])
            equal = sets[i][np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)] == values
            shared = np.add.reduceat(equal, np.concatenate([[0], np.cumsum(sizes[js])[:-1]]), dtype=np.int64)
            for j in js[100 * shared >= percent * (sizes[i] + sizes[js] - shared)]:
                if component[j] != component[i]:
                    links.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return of


@checkpointed_job
def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 5, percent: int = 80, miss: float = 1e-4
) -> DataFrame:
    """Groups of documents linked by a shingle-set similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (smallest id that can
    be reached over links) and ``kept`` (true for that smallest id). A text of fewer words than a
    shingle counts as one shingle; null, empty and blank texts link with nothing. Rows without an
    id are never linked: their component is null and they are kept. Repeated rows get equal
    answers. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = (
        rows.select("id", profile(shingle_words)("text").alias("p")).select("id", "p.*").checkpoint()
    )
    known = profiles.where("id is not null and n_shingles > 0")
    classes = (
        known.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "signature")).alias("c")).select("digest", "c.*").checkpoint()
    )
    band = lambda k: F.xxhash64(F.lit(k), F.slice("signature", ROWS * k + 1, ROWS))
    bands = classes.select("id", "n_shingles", F.posexplode(F.array(*map(band, range(BANDS)))).alias("band", "bucket"))
    shared = bands.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = bands.join(shared, "bucket").select("band", "bucket", "id", "n_shingles", "first").checkpoint()

    signature = lambda side: classes.select(F.col("id").alias(side), F.col("signature").alias(f"{side}_signature"))
    led = members.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    plausible = (
        led.join(signature("b"), "b").join(signature("a"), "a")
        .where(_plausible(F.col("a_signature"), F.col("b_signature"), percent, miss)).select("a", "b").checkpoint()
    )
    links = _verified(plausible, rows, shingle_words, percent)
    found = connected_components(links)

    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
    split = (
        placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("members"))
        .where("x < y").select("bucket", "members")
    )
    rest = placed.join(split, "bucket").join(classes.select("id", "signature"), "id").checkpoint()

    small = rest.where(F.col("members") <= BLOCK // 8)
    left, right = (small.select("bucket", F.struct("id", "n_shingles", "component", "signature").alias(s)) for s in ("l", "r"))
    sizes = F.col("l.n_shingles"), F.col("r.n_shingles")
    across = left.join(
        right,
        (left["bucket"] == right["bucket"])
        & (F.col("l.component") < F.col("r.component"))
        & (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
        & _plausible(F.col("l.signature"), F.col("r.signature"), percent, miss),
    ).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    links = links.unionByName(_verified(across.distinct().checkpoint(), rows, shingle_words, percent))

    large = rest.where(F.col("members") > BLOCK // 8)
    sets = rows.join(large.select("id").distinct(), "id", "left_semi").select("id", _shingle_bytes(shingle_words)("text").alias("shingles"))
    blocks = F.ceil(F.col("members") / BLOCK)
    dealt = (
        large.withColumn("own", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .join(sets.checkpoint(), "id")
    )
    links = links.unionByName(
        dealt.groupBy("bucket", "low", "high").applyInArrow(_block_links(percent, miss), "a bigint, b bigint").checkpoint()
    )
    found = connected_components(links)

    labels = classes.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")
    )
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        profiles.join(labels, "digest", "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), own).alias("component_id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Add ``_id``: the ``doc_id``, but for texts that share one with a different text all but one get an id of their own.

    Ids made here are above 2**62, so that a group's smallest id is a document's where it can be.
    """
    text_hash = F.xxhash64("text")
    shared = (
        docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text_hash).alias("_first"), F.max(text_hash).alias("_last"))
        .where("_first < _last").drop("_last").checkpoint()
    )
    if shared.isEmpty():
        return docs.withColumn("_id", F.col("doc_id"))
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    return docs.join(shared, "doc_id", "left").withColumn("_id", F.when(text_hash != F.col("_first"), own).otherwise(F.col("doc_id"))).drop("_first")


@checkpointed_job
def without_near_duplicates(docs: DataFrame, *, shingle_words: int = 2, percent: int = 80) -> DataFrame:
    """The documents, all columns as they are, that :func:`near_duplicates` keeps: one of each group.

    Different texts that share an id are judged apart. Of rows that repeat both id and text one stays.
    """
    rows = with_own_ids(docs)
    dropped = near_duplicates(rows, "_id", shingle_words=shingle_words, percent=percent).where("not kept").select("_id").distinct()
    return rows.join(dropped, "_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles and a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2)
