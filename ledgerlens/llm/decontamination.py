"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item is a tiny part of a long document, so the similarity of the two whole sets says
nothing. Items are therefore partitioned by size. For each size class a document is cut into
stretches as long as the class's largest item, and two neighbouring stretches form a window, so
every passage of that length lies whole in some window. A window that shares a MinHash value with
an item makes the document a candidate, which is verified by the exact share of the item's
shingles found anywhere in the document. Items of fewer words than a shingle are looked up as word runs of
their own length.

The items are the query set: they are sent to the tasks in blocks of bounded size, and each block
is one pass over the documents without any shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import BASE, mix, shingle_hashes, shingle_sets, text_slices, word_hashes

HASHES = 48
#: Characters of item text in one block; a longer item is a block of its own.
BLOCK_CHARS = 20_000_000
_SEEDS = mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64) * BASE) | np.uint64(1)


class ItemIndex:
    """Shingle sets of a block of items, and the MinHash values of each size class.

    With ``runs``, items of fewer words than a shingle are kept apart by their length, as hashes of all their words.
    """

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, runs: bool = True):
        texts = pa.array([t for _, t in items], pa.string())
        words = np.concatenate([np.empty(0, int), *(np.diff(word_hashes(*s)[1]) for s in text_slices(texts))])
        self.runs: dict[int, tuple[np.ndarray, list[int]]] = {}
        filled = []
        for (i, _), s, n in zip(items, shingle_sets(texts, shingle_words), words, strict=True):
            if runs and 0 < n < shingle_words:
                hashes, ids = self.runs.get(int(n), (np.empty(0, np.uint64), []))
                self.runs[int(n)] = np.append(hashes, s), [*ids, i]
            elif n:
                filled.append((i, s))
        self.ids, self.sets = [i for i, _ in filled], [s for _, s in filled]
        self.classes = []
        size_class = np.array([int(len(s) - 1).bit_length() for s in self.sets], int)
        for c in np.unique(size_class):
            members = np.flatnonzero(size_class == c)
            tables = []
            for seed in _SEEDS:
                least = np.array([(self.sets[m] * seed).min() for m in members], np.uint64)
                order = np.argsort(least, kind="stable")
                tables.append((least[order], members[order]))
            self.classes.append((1 << int(c), tables))

    def candidates(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct pairs (text, item) that share a MinHash value in some window."""
        found = [np.empty((0, 2), int)]
        lengths = np.diff(bounds)
        for stretch, tables in self.classes:
            pieces = -(-lengths // stretch)
            text = np.repeat(np.arange(len(lengths)), pieces)
            if not len(text):
                continue
            nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = bounds[text] + nth * stretch
            joined = text[1:] == text[:-1]
            for seed, (least, members) in zip(_SEEDS, tables, strict=True):
                window = np.minimum.reduceat(values * seed, starts)
                window[:-1] = np.where(joined, np.minimum(window[:-1], window[1:]), window[:-1])
                first = np.searchsorted(least, window)
                hit = np.flatnonzero(least[np.minimum(first, len(least) - 1)] == window)
                repeats = np.searchsorted(least, window[hit], side="right") - first[hit]
                at = np.repeat(first[hit] - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
                found.append(np.column_stack([np.repeat(text[hit], repeats), members[at]]))
        return np.unique(np.concatenate(found), axis=0)


    def run_hits(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Distinct pairs (text, item id) of texts that hold all words of a short item in a row."""
        for length, (hashes, ids) in self.runs.items():
            values, bounds = shingle_hashes(words, offsets, length)
            places = np.flatnonzero(np.isin(values, hashes))
            text = np.searchsorted(bounds, places, side="right") - 1
            for t, value in sorted(set(zip(text.tolist(), values[places].tolist(), strict=True))):
                yield from ((t, ids[k]) for k in np.flatnonzero(hashes == np.uint64(value)))


def _item_hits(index: ItemIndex, shingle_words: int, percent: int):
    """Column function: text to the items it contains, each with its share of shingles found."""

    @F.arrow_udf("array<struct<item_id:bigint, containment:double>>")
    def of(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for data, offsets in text_slices(texts):
            words = word_hashes(data, offsets)
            values, bounds = shingle_hashes(*words, shingle_words)
            hits: list[list[dict]] = [[] for _ in offsets[1:]]
            for text, item_id in index.run_hits(*words):
                hits[text].append({"item_id": item_id, "containment": 1.0})
            before, own = -1, values[:0]
            for text, item in index.candidates(values, bounds):
                if text != before:
                    before, own = text, np.unique(values[bounds[text] : bounds[text + 1]])
                wanted = index.sets[item]
                shared = int((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).sum())
                if 100 * shared >= percent * len(wanted):
                    hits[text].append({"item_id": index.ids[item], "containment": shared / len(wanted)})
            out += hits
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return of.asNondeterministic()


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for row in items.toLocalIterator():
        if block and chars + len(row.text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((row.item_id, row.text))
        chars += len(row.text)
    yield block


def contained_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Rows (id, item_id, containment): items with at least ``percent`` / 100 of their shingles in a document.

    ``items`` has ``item_id`` and ``text``. Items or documents without words match nothing; an item
    of fewer words than a shingle matches documents that hold all its words in a row. Items
    without an id are left out. Repeated documents and repeated items give repeated rows.
    """
    found = None
    for block in _blocks(items.where("item_id is not null and text is not null").select("item_id", "text")):
        hits = _item_hits(ItemIndex(block, shingle_words), shingle_words, percent)
        one = docs.select(F.col(id_col).alias("id"), hits(text_col).alias("hits")).select("id", F.inline("hits"))
        found = one if found is None else found.unionByName(one)
    return found.withColumnRenamed("id", id_col)


def without_contained_items(docs: DataFrame, items: DataFrame, text_col: str = "text", *, percent: int = 80) -> DataFrame:
    """The documents, all columns as they are, that contain no item; null and empty texts stay.

    A few words in a row say little, so an item of fewer than five words only removes documents that consist of it.
    """
    for block in _blocks(items.where("item_id is not null and text is not null").select("item_id", "text")):
        docs = docs.where(F.size(_item_hits(ItemIndex(block, 5, runs=False), 5, percent)(text_col)) == 0)
    return docs


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contained_items(docs, items)
