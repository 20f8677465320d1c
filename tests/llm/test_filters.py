"""Benchmark containment, toxic severity and quality: planted cases and held-out accuracy."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import contained_items, without_contained_items
from ledgerlens.llm.quality import PIECE, SAMPLE_CHARS, document_quality, quality_score, spread_sample, train_quality
from ledgerlens.llm.toxicity import GRADES, best_cut, fit_ordinal, toxic_severity, train_severity, without_toxic
from tests.llm.conftest import prose


def test_short_items_are_found_inside_long_documents(spark):
    items = [(i, prose(1000 + i, n)) for i, n in enumerate((6, 9, 20, 45, 130))] + [(98, None), (99, ""), (None, "some words that have no id here")]
    held = prose(5, 4000).split()
    planted = held[:1234] + items[1][1].upper().split() + held[1234:] + items[4][1].split()
    docs = spark.createDataFrame([(1, " ".join(planted)), (2, " ".join(held)), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(contained_items(docs, items).collect()) == [(1, 1, 1.0), (1, 4, 1.0)]
    assert sorted(r.doc_id for r in without_contained_items(docs, items).collect()) == [2, 3, 4]
    assert contained_items(docs, items.limit(0)).count() == 0


def test_items_of_a_few_words_are_found_as_runs(spark):
    docs = [(1, "so it was  The Red fox, again"), (2, "the red"), (3, "red the fox, the"), (4, "the red fox,"), (5, "a the red")]
    items = [(10, "the red fox,"), (11, "The Red"), (12, "again"), (13, "the red"), (14, "fox, again so it")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in contained_items(docs, items).collect())
    assert found == [(1, 10), (1, 11), (1, 12), (1, 13), (2, 11), (2, 13), (4, 10), (4, 11), (4, 13), (5, 11), (5, 13)]
    assert sorted(r.doc_id for r in without_contained_items(docs, items).collect()) == [1, 3, 5]


def test_partly_copied_items_match_the_exact_share(spark):
    item = prose(7, 100).split()
    docs = [(k, " ".join(prose(50 + k, 300).split() + item[: 100 - k])) for k in range(0, 40, 4)]
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: r.containment for r in found.collect()} == {k: (96 - k) / 96 for k in range(0, 40, 4) if (96 - k) / 96 >= 0.8}


def test_ordinal_fit_orders_grades():
    grade = np.repeat(np.arange(GRADES + 1), 50)
    row, feature = np.arange(len(grade)), np.full(len(grade), 3)
    model = fit_ordinal(grade, row, feature, grade.astype(float))
    assert model.weights[3] > 0 and list(model.thresholds) == sorted(model.thresholds)


def test_severity_on_labelled_documents(spark, data_root, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    model = train_severity(docs, labels.where("doc_id % 2 = 0"))
    actual = labels.where("doc_id % 2 = 1").selectExpr("doc_id", "toxic = 1 as labelled")
    held = toxic_severity(docs, model).join(actual, "doc_id").toPandas()
    assert (held.toxic == held.labelled).mean() > 0.97 and held.toxic[held.labelled].mean() > 0.9
    assert toxic_severity(odd_docs, model).count() == odd_docs.count() == without_toxic(odd_docs, model).count()
    assert toxic_severity(no_docs, model).count() == 0
    empty = train_severity(docs, labels.limit(0))
    assert toxic_severity(odd_docs, empty).where("toxic").count() == 0


def test_quality_learns_from_whole_long_texts(spark):
    long, short = "".join(f"{i:07d} " for i in range(10_000)), prose(1, 50)
    found = [r.t for r in spark.createDataFrame([(1, long), (2, short)], "doc_id long, text string").select(spread_sample(F.col("text")).alias("t")).collect()]
    pieces = [found[0][i : i + PIECE] for i in range(0, SAMPLE_CHARS, PIECE)]
    places = [long.index(p) for p in pieces]
    assert found[1] == short and len(found[0]) == SAMPLE_CHARS
    assert places[0] == 0 and places[-1] == len(long) - PIECE and np.ptp(np.diff(places)) <= 1


def test_quality_on_labels_that_training_has_not_seen(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = document_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (found.predicted == found.quality).mean() > 0.97
    pairs = itertools.product(found.score[found.quality == 1], found.score[found.quality == 0])
    assert np.mean([good > bad for good, bad in pairs]) > 0.97
    unfitted = train_quality(no_docs, labels.limit(0))
    scores = odd_docs.select(quality_score(unfitted)("text").alias("s")).collect()
    assert [r.s for r in scores] == [0.5] * odd_docs.count()


def test_best_cut():
    chance, toxic = np.array([0.01, 0.02, 0.3, 0.1, 0.2, 0.9]), np.array([0, 0, 0, 1, 1, 1], bool)
    assert best_cut(chance, toxic) == pytest.approx(0.6)
    assert best_cut(chance[:3], toxic[:3]) == 0.5
