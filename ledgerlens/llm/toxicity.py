"""Severity of toxic language by cumulative-link ordinal regression on sparse word features.

P(grade > k) = logistic(w . x - threshold[k]): all thresholds share the weights w. A feature is
log(1 + count) of a word or of a word's beginning, which inflected forms share, hashed into
2**``BUCKET_BITS`` places. The expected severity is the sum of the threshold probabilities, from 0
to the number of grades.

Training labels say only toxic or not. Toxic rows are graded 1 to 3 by how often they use the
words that mark toxic rows (see :func:`severity_grades`).

A quarter of the labelled rows is kept out of the fit. The chance from which a document counts as toxic is
the one that best parts toxic from other rows among these.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import span_hashes, text_slices, word_spans

BUCKET_BITS = 20
GRADES = 3
#: Lengths in bytes of the word beginnings used as features.
STEMS = (4, 5, 6, 7)
#: Most labelled rows of either kind that training reads.
TRAINING_ROWS = 2000

#: Losing a share of the clean rows is as bad as missing so many times that share of the toxic ones.
CLEAN_WEIGHT = 5


@dataclass(frozen=True)
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray
    #: The chance of toxicity from which a document counts as toxic.
    cut: float = 0.5


def _features(texts: pa.Array):
    """For each slice: the number of texts, and (text, bucket) of every word and word beginning."""
    for data, offsets in text_slices(texts):
        symbols, starts, ends, bounds = word_spans(data, offsets, letters=True)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        longer = [ends - starts > n for n in STEMS]
        hashes = span_hashes(
            symbols,
            np.concatenate([starts, *(starts[x] for x in longer)]),
            np.concatenate([ends, *(starts[x] + n for x, n in zip(longer, STEMS, strict=True))]),
        )
        yield len(bounds) - 1, np.concatenate([text, *(text[x] for x in longer)]), (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _counted(text: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, bucket) in order, and how often each occurs."""
    pairs, count = np.unique((text << BUCKET_BITS) | bucket, return_counts=True)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1), count


def _feature_counts():
    """Column function: text to its distinct buckets and their counts."""
    lists = pa.list_(pa.int32())

    @F.arrow_udf("struct<bucket:array<int>, count:array<int>>")
    def of(texts: pa.Array) -> pa.Array:
        buckets: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        for n, text, bucket in _features(texts):
            text, bucket, count = _counted(text, bucket)
            cuts = np.searchsorted(text, np.arange(1, n))
            buckets += np.split(bucket, cuts)
            counts += np.split(count, cuts)
        return pa.StructArray.from_arrays([pa.array(buckets, lists), pa.array(counts, lists)], ["bucket", "count"])

    return of.asNondeterministic()


def severity_grades(toxic: np.ndarray, row: np.ndarray, feature: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Grades 0 (not toxic) to ``GRADES``.

    A feature marks toxicity if at least 1 in 20 toxic rows has it, 20 times the share of other
    rows. Toxic rows are cut into equal parts by how often they use such features.
    """
    size = feature.max(initial=0) + 1
    share = lambda rows: np.bincount(feature[rows[row]], minlength=size) / max(1, rows.sum())
    marks = (share(toxic) >= 0.05) & (share(toxic) >= 20 * share(~toxic))
    used = np.bincount(row, weights=count * marks[feature], minlength=len(toxic))
    cuts = np.quantile(used[toxic], np.arange(1, GRADES) / GRADES) if toxic.any() else np.zeros(GRADES - 1)
    return np.where(toxic, 1 + np.searchsorted(cuts, used, side="left"), 0)


def fit_ordinal(
    grade: np.ndarray, row: np.ndarray, feature: np.ndarray, value: np.ndarray, penalty: float = 3e-3, rounds: int = 400
) -> SeverityModel:
    """Weights and ordered thresholds of greatest likelihood under an L1 penalty, by proximal Adagrad."""
    n, size = len(grade), 1 << BUCKET_BITS
    common = np.flatnonzero(np.bincount(feature, minlength=size) >= 5)
    place = np.full(size, -1)
    place[common] = np.arange(len(common))
    used = place[feature] >= 0
    row, feature, value = row[used], place[feature[used]], value[used]
    weights, pace = np.zeros(len(common)), np.full(len(common), 1e-6)
    above = np.array([((grade > k).sum() + 1) / (n + 2) for k in range(GRADES)])
    thresholds, pace_t = -np.log(above / (1 - above)), np.full(GRADES, 1e-6)
    thresholds += np.arange(GRADES) * 1e-3
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for _ in range(rounds):
        z = np.bincount(row, weights=value * weights[feature], minlength=n)
        reach = np.column_stack([np.ones(n), *(chance(z - t) for t in thresholds), np.zeros(n)])
        a, b = reach[np.arange(n), grade], reach[np.arange(n), grade + 1]
        p = np.maximum(a - b, 1e-9)
        slope = np.bincount(feature, weights=value * (a + b - 1)[row], minlength=len(common)) / n
        pace += slope**2
        step = 0.3 / np.sqrt(pace)
        moved = weights - step * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        slope_t = np.array([(a * (1 - a) / p)[grade == k + 1].sum() - (b * (1 - b) / p)[grade == k].sum() for k in range(GRADES)]) / n
        pace_t += slope_t**2
        thresholds = np.maximum.accumulate(thresholds - 0.1 / np.sqrt(pace_t) * slope_t + np.arange(GRADES) * 1e-6)
    full = np.zeros(size, np.float32)
    full[common] = weights
    return SeverityModel(full, thresholds)


def _above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Per row the chances that its grade lies above each threshold."""
    return 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))


def best_cut(chance: np.ndarray, toxic: np.ndarray) -> float:
    """The chance that best parts toxic rows from others, halfway to the next lower row."""
    if not toxic.any() or toxic.all():
        return 0.5
    cuts = np.unique(chance)
    below = lambda rows: np.searchsorted(np.sort(chance[rows]), cuts) / rows.sum()
    best = int((CLEAN_WEIGHT * below(~toxic) - below(toxic)).argmax())
    return float(cuts[max(0, best - 1) : best + 1].mean())


def train_severity(docs: DataFrame, labels: DataFrame, rows_per_label: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on at most ``rows_per_label`` toxic and as many other rows, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are left out.
    Without usable rows every document scores 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label) for k in (0, 1)]
    # At most 2 x rows_per_label short rows are broadcast, so the documents are read without a shuffle.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    kept_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    found = sample.select("toxic", kept_out.alias("test"), _feature_counts()("text").alias("f")).select("toxic", "test", "f.*").toArrow()
    toxic, test = found["toxic"].to_numpy() == 1, found["test"].to_numpy()
    fit = ~test if 0 < toxic[~test].sum() < (~test).sum() else np.ones(len(test), bool)
    if not toxic[fit].any() or toxic[fit].all():
        return SeverityModel(np.zeros(1 << BUCKET_BITS, np.float32), np.full(GRADES, 30.0))
    row = np.repeat(np.arange(len(toxic)), pc.list_value_length(found["bucket"]).to_numpy())
    feature, count = (pc.list_flatten(found[c]).to_numpy() for c in ("bucket", "count"))
    learnt, place = fit[row], np.cumsum(fit) - 1
    rows = place[row[learnt]], feature[learnt]
    model = fit_ordinal(severity_grades(toxic[fit], *rows, count[learnt]), *rows, np.log1p(count[learnt]))
    # The sample holds more toxic rows than the labels do; the thresholds move by the log of the odds between them.
    share, sampled = known.agg(F.avg("toxic")).first()[0], toxic[fit].mean()
    thresholds = model.thresholds + np.log((1 - share) / share * sampled / (1 - sampled))
    chance = _above(np.bincount(row, weights=np.log1p(count) * model.weights[feature], minlength=len(toxic)), thresholds)[:, 0]
    return SeverityModel(model.weights, thresholds, best_cut(chance[test], toxic[test]))


def severity(model: SeverityModel):
    """Column function: text to (expected severity, chance of any toxicity); null counts as empty."""
    places = np.flatnonzero(model.weights)
    kept = model.weights[places]

    @F.arrow_udf("struct<severity:double, toxic_chance:double>")
    def of(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << BUCKET_BITS)
        weights[places] = kept
        scores = [np.empty(0)]
        for n, text, bucket in _features(texts):
            used = weights[bucket] != 0
            text, bucket, count = _counted(text[used], bucket[used])
            scores.append(np.bincount(text, weights=np.log1p(count) * weights[bucket], minlength=n))
        above = _above(np.concatenate(scores), model.thresholds)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0])], ["severity", "toxic_chance"])

    return of.asNondeterministic()


def toxic_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per input row: doc_id, severity (0 to 3), toxic_chance (0 to 1) and toxic (at least the model's cut)."""
    return docs.select("doc_id", severity(model)("text").alias("s")).select("doc_id", "s.*", (F.col("s.toxic_chance") >= model.cut).alias("toxic"))


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents, all columns as they are, whose chance of toxicity is below the model's cut.

    Null and empty texts stay, and repeated rows are judged alike.
    """
    return docs.where(severity(model)("text")["toxic_chance"] < model.cut)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxic severity of every document, by a model fitted on the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return toxic_severity(docs, train_severity(docs, labels))
