"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlens.llm.near_duplicates import least_matches, near_duplicates, without_near_duplicates
from tests.llm.conftest import prose


def shingles(text: str, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(texts: dict[int, str], size: int) -> dict[int, int]:
    sets, group = {i: shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_all_pairs(spark, size):
    rng, texts = random.Random(size), {}
    for i in range(240):
        words = prose(i % 40, 80).split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(("new", "other", "words"))
        texts[i] = " ".join(words)
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shingle_words=size).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(texts, size)
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[r.doc_id], size)) for r in found)


def test_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs, shingle_words=2).collect()
    assert len(found) == odd_docs.count()
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9}
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 8, 9]
    assert near_duplicates(no_docs).count() == 0


def test_pairs_are_dropped_only_when_the_threshold_is_implausible():
    assert 0 < least_matches(24, 80, 1e-4) < least_matches(120, 80, 1e-4) < 96


def test_a_different_text_with_a_repeated_id_stays(spark):
    rows = [(1, prose(1, 50)), (2, prose(1, 50) + " end"), (2, prose(2, 50)), (3, None), (3, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([rows[0], rows[2], (3, "")])
