"""Mixing and sharding: totals, limits and complete coverage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import mix_sources, mixed_documents, source_targets
from ledgerlens.llm.sharding import hilbert_index, shard_documents, shards_of_groups
from tests.llm.conftest import prose


def test_targets_share_the_excess_of_capped_sources(spark):
    sizes = [("a", 10), ("b", 100), ("c", 1000), (None, 90)]
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    assert found == {"a": 30, "b": 300, "c": 652.5, None: 217.5}


def test_taken_words_come_near_the_targets(spark):
    docs = spark.createDataFrame([(i, prose(i, 5 + i * i % 400), "abc"[min(2, i % 9)]) for i in range(900)], "doc_id long, text string, source string")
    found = mix_sources(docs).checkpoint()
    assert found.where("taken > 3 * size or taken <> size * copies").count() == 0
    for r in found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken / r.target - 1) < 0.02
    assert sorted(found.collect()) == sorted(mix_sources(docs.repartition(3)).collect())
    assert mixed_documents(docs).count() == found.agg(F.sum("copies")).first()[0]


def test_a_running_sum_over_each_source_gives_the_copies(spark):
    words = lambda i: 1 + i * i % 97
    rows = [(i, "w " * words(i), "ab"[i % 5 == 0]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    never = set(range(400))
    for seed in range(8):
        found = {r.doc_id: r for r in mix_sources(docs, seed=seed).collect()}
        never -= {i for i, r in found.items() if r.copies}
        for source in "ab":
            own = sorted((words(i), i) for i, _, s in rows if s == source)
            rate = found[own[0][1]].target / sum(n for n, _ in own)
            # The first document taken tells where the sum begins, up to one document.
            taken = np.cumsum([found[i].copies for _, i in own])
            off = taken - rate * np.arange(1, len(own) + 1)
            assert off.max() - off.min() <= 1 + 1e-3 and abs(off).max() <= 1 + 1e-3
            assert abs(sum(found[i].taken for _, i in own) - found[own[0][1]].target) <= 2 * 97
    assert len(never) < 20


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mix_sources(odd_docs).count() == odd_docs.count()
    assert set(mixed_documents(odd_docs).collect()) <= set(odd_docs.collect())
    assert mix_sources(no_docs).count() == 0


def test_the_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    order = np.argsort(hilbert_index(cells, 3))
    assert sorted(hilbert_index(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(cells[:, order], axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_and_gapless(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, prose(i // 2, 40), "en", "a") for i in range(2000)], "doc_id long, text string, lang string, source string")
    found = shard_documents(docs).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert (found.groupby("text").shard.nunique() == 1).all()
    odd = shard_documents(odd_docs).toPandas()
    assert len(odd) == odd_docs.count() and all(sorted(s) == list(range(len(s))) for _, s in odd.groupby("shard").slot)
    assert shard_documents(no_docs).count() == 0


def test_equal_texts_stay_together_while_they_fit(spark):
    # 4 shards of 25,000 bytes: groups of a half, a third and a tenth of a shard, one of more than a shard, and single texts.
    copies = {"half": 125, "third": 80, "tenth": 25, "more": 300}
    texts = [name.ljust(99, "x") for name, n in copies.items() for _ in range(n)] + [prose(i, 30)[:99].ljust(99) for i in range(470)]
    docs = spark.createDataFrame([(i, t, "en", "abc"[i % 3]) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = shard_documents(docs, shards=4).toPandas()
    found["kind"] = found.text.str.rstrip("x ")
    assert found[found.kind.isin(["half", "third", "tenth"])].groupby("kind").shard.nunique().max() == 1
    assert found[found.kind == "more"].shard.nunique() > 1
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)


def test_large_groups_get_the_emptiest_shards():
    assert shards_of_groups([6, 9, 5, 4, 10], 2, 12) == ([None, 1, None, None, 0], [2, 3])
