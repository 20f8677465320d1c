"""Text quality by compression: which of two Zstandard dictionaries, of good or of bad text, fits better?

A text is cut into pieces, and every piece is compressed with either dictionary. The difference of
the two total sizes per byte of text, and the smaller size per byte, which tells empty repetition,
are turned into the chance of good quality by a logistic fit on labelled texts that the
dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most labelled rows of either kind that the dictionaries, and that the calibration, are fitted on.
TRAINING_ROWS = 1000
#: Most characters that a dictionary takes from one text, in pieces from evenly spaced places.
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 32_768
PIECE = 1000


@dataclass(frozen=True)
class QualityModel:
    bad: bytes
    good: bytes
    #: Weights of the size difference, the logarithm of the smaller size, and 1.
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)


def spread_sample(text: Column) -> Column:
    """The text, or if it is longer than ``SAMPLE_CHARS``, so many characters in pieces from its beginning to its end."""
    last = SAMPLE_CHARS // PIECE - 1
    start = lambda nth: F.floor(nth * (F.length(text) - PIECE) / last).cast("int") + 1
    pieces = F.transform(F.sequence(F.lit(0), F.lit(last)), lambda nth: F.substring(text, start(nth), F.lit(PIECE)))
    return F.when(F.length(text) <= SAMPLE_CHARS, text).otherwise(F.array_join(pieces, ""))


def build_dictionary(texts: list[bytes]) -> bytes:
    """A Zstandard dictionary for such texts; with too few to train on, their own beginnings."""
    pieces = [t[i : i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False, write_dict_id=False
    )


def size_features(texts: pa.Array, bad: bytes, good: bytes) -> np.ndarray:
    """Two columns: size difference per byte, and log of the smaller size per byte; null counts as empty."""
    compressors = [_compressor(bad), _compressor(good)]
    out = np.zeros((len(texts), 2))
    for row, text in enumerate(texts):
        data = memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b"")
        sizes = [sum(len(c.compress(data[i : i + PIECE])) for i in range(0, len(data), PIECE)) for c in compressors]
        out[row] = (sizes[0] - sizes[1]) / (len(data) + 50), np.log((min(sizes) + 50) / (len(data) + 50))
    return out


def quality_score(model: QualityModel):
    """Column function: text to the chance, from 0 to 1, that it is of good quality."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        z = np.column_stack([size_features(texts, model.bad, model.good), np.ones(len(texts))]) @ np.array(model.weights)
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return of


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic fit by Newton's method, with a slight penalty on standardised inputs."""
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    inputs = np.column_stack([(x - middle) / spread, np.ones(len(x))])
    w = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        slope = inputs.T @ (p - y) + 1e-2 * w
        w -= np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(len(w)), slope)
    scaled = w[:-1] / spread
    return np.append(scaled, w[-1] - scaled @ middle)


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most 2 x ``rows_per_label`` good and as many bad rows, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in either are left out. One
    half makes the dictionaries and the other calibrates. With labels of one kind only, every text
    scores that kind's share; without any, 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = [known.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * rows_per_label) for k in (0, 1)]
    # At most 4 x rows_per_label short rows are broadcast, so the documents are read without a shuffle.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").withColumn(
        "half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    )
    texts = sample.where("half = 0 and text <> ''").select("quality", spread_sample(F.col("text")).alias("text")).orderBy("doc_id").collect()
    bad, good = (build_dictionary([t.text.encode() for t in texts if t.quality == k]) for k in (0, 1))

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array(list(size_features(column, bad, good)), pa.list_(pa.float64()))

    found = sample.where("half = 1").select("quality", features("text").alias("x")).toArrow()
    y = found["quality"].to_numpy()
    if not len(y):
        return QualityModel(bad, good)
    weights = _logistic(np.array(found["x"].to_pylist()), y)
    # The sample may hold one kind more often than the labels do; the scores follow the labels.
    share = known.agg(F.avg("quality")).first()[0]
    if 0 < share < 1 and 0 < y.mean() < 1:
        weights[-1] += np.log(share / (1 - share) * (1 - y.mean()) / y.mean())
    return QualityModel(bad, good, tuple(weights.tolist()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the labels of a third of them, chosen by id.

    Returns doc_id, held_out (is it of that third?), score and predicted (1 from a score of 0.5 on).
    """
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train_quality(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
