"""Line repeats, fingerprints, licence notices and web archives."""

from __future__ import annotations

import base64
import hashlib
import random
import struct
import textwrap

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints as fp
from ledgerlens.llm.licenses import NOTICES, licence_notices
from ledgerlens.llm.lines import parities, repeated_lines, similar_lines, within_edits, without_repeated_lines
from ledgerlens.llm.warc import DICTIONARY_MAGIC, read_warc, write_archive, write_warc
from tests.llm.conftest import prose


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def edited(text: str, edits: int, rng: random.Random) -> str:
    out = list(text)
    for _ in range(edits):
        at, change = rng.randrange(len(out)), rng.choice(("replace", "delete", "insert"))
        out[at : at + (change != "insert")] = "" if change == "delete" else rng.choice("abcé")
    return "".join(out)


@pytest.mark.parametrize("edits", [1, 2, 4])
def test_banded_distance_matches_the_full_table(edits):
    rng = random.Random(edits)
    lefts = ["".join(rng.choice("abc") for _ in range(rng.randrange(8, 20))) for _ in range(500)]
    rights = [edited(x, rng.randrange(6), rng) for x in lefts]
    points = lambda texts: [np.array([ord(c) for c in t], np.uint32) for t in texts]
    expected = [edit_distance(a, b) <= edits for a, b in zip(lefts, rights, strict=True)]
    assert within_edits(points(lefts), points(rights), edits).tolist() == expected


def test_similar_lines_match_all_pairs(spark):
    rng = random.Random(0)
    lines = ["".join(rng.choice("abcd ") for _ in range(25)) for _ in range(30)]
    lines = sorted({edited(x, rng.randrange(4), rng) for x in lines for _ in range(5)})
    group = list(range(len(lines)))
    for b, y in enumerate(lines):
        for a, x in enumerate(lines[:b]):
            if edit_distance(x, y) <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.node: r.component for r in similar_lines(spark.createDataFrame(list(enumerate(lines)), "id long, line string")).collect()}
    assert [found.get(i, i) for i in range(len(lines))] == group


def test_parities_do_not_depend_on_the_place_in_a_batch(spark):
    lines = spark.createDataFrame([("one line of text",), ("another one",), ("one line of text",)], "line string").coalesce(1)
    first, _, last = (r.parity for r in lines.select(parities()("line").alias("parity")).collect())
    assert first == last


def test_repeated_lines_go_and_the_first_stays(spark, odd_docs, no_docs):
    common = "a line that many of the documents share"
    docs = spark.createDataFrame([(2, f"{common}\nown words\n}}"), (1, f"first\n{common}!\n}}"), (3, f"{common}\n{common}"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: (r.lines, r.repeated) for r in repeated_lines(docs).collect()}
    assert found == {1: (3, []), 2: (3, [0, 2]), 3: (2, [0, 1])}
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {1: f"first\n{common}!\n}}", 2: "own words\n}", 3: "", 4: None}
    assert without_repeated_lines(odd_docs).count() == odd_docs.count()
    assert repeated_lines(no_docs).count() == 0


def test_short_lines_repeat_only_equal_ones(spark):
    docs = spark.createDataFrame([(1, "yes\n\nno\nyes"), (2, "yet\nno"), (3, "\n")], "doc_id long, text string")
    assert {r.doc_id: (r.lines, r.repeated) for r in repeated_lines(docs).collect()} == {1: (3, [3]), 2: (2, [1])}


def test_sketches_estimate_likeness_containment_and_counts(spark, odd_docs):
    a, b = prose(1, 3000).split(), prose(2, 3000).split()
    row = spark.createDataFrame([(" ".join(a), " ".join(a[:1500] + b[:1500]), " ".join(a[:1000]))], "a string, b string, part string")
    row = row.select(*(fp.sketch(F.col(c)).alias(c) for c in row.columns))
    columns = F.col("a"), F.col("b"), F.col("part")
    found = row.select(fp.resemblance(columns[0], columns[1]), fp.containment(columns[2], columns[0]), fp.distinct_shingles(columns[0])).first()
    assert abs(found[0] - 1 / 3) < 0.13 and found[1] > 0.7 and abs(found[2] / 2996 - 1) < 0.3
    parts = spark.createDataFrame([(" ".join(a[i : i + 504]),) for i in range(0, 3000, 500)], "text string").select(F.lit(1).alias("k"), fp.sketch(F.col("text")).alias("sketch"))
    assert fp.merge_groups(parts, ["k"], fan_in=2).first().sketch == row.first().a
    odd = odd_docs.select("doc_id", fp.sketch(F.col("text")).alias("s")).collect()
    assert {r.doc_id: len(r.s) for r in odd if r.doc_id in (3, 4, 5, 6, 7)} == {3: 0, 4: 0, 5: 0, 6: 1, 7: 1}


def test_licence_families(spark, odd_docs):
    # The notices are made up for the test.
    texts = {
        "MIT": "This tool is released under the MIT license, see the file", "GPL": "licensed under the GNU General Public License, version 2",
        "CC-BY-NC": "words\nLicensed under CC BY-NC 4.0.", "CC-BY-SA": "Text licensed under CC BY-SA 4.0", "unknown": "Licensed under the Example Company terms",
    }
    rows = spark.createDataFrame([*texts.items(), ("none", "nothing of the kind"), ("null", None)], "doc_id string, text string")
    found = licence_notices(rows).collect()
    assert {r.doc_id: r.family for r in found} == {k: k for k in texts}
    assert [r.paragraph for r in found if r.doc_id == "CC-BY-NC"] == [1]
    assert licence_notices(odd_docs).count() == 0


def test_licence_titles_and_short_declarations(spark):
    titles = {
        "MIT License": "MIT", "License: MIT": "MIT", "BSD 3-Clause License": "BSD", "GNU GENERAL PUBLIC LICENSE": "GPL", "GNU LESSER GENERAL PUBLIC LICENSE": "LGPL",
        "GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL", "Mozilla Public License Version 2.0": "MPL-2.0", "Apache License": "Apache-2.0", "License: CC BY-SA 4.0": "CC-BY-SA",
        "CC0 1.0 Universal": "CC0", "A license for the boat that MIT owns": "unknown", "All rights reserved.": "unknown",
    }
    assert {r.doc_id: r.family for r in licence_notices(spark.createDataFrame([(t, t) for t in titles], "doc_id string, text string")).collect()} == titles


@pytest.mark.parametrize("width", [30, 50, 72])
def test_wrapped_licence_notices(spark, width):
    # Made-up surroundings; each notice is wrapped into lines and follows a line of prose in its paragraph.
    texts = [(f, f"{prose(1, 9)}\n{textwrap.fill(t, width)}\n\n{prose(2, 9)}") for f, notices in NOTICES.items() if f != "unknown" for t in notices]
    rows = licence_notices(spark.createDataFrame([(f"{i} {f}", t) for i, (f, t) in enumerate(texts)], "doc_id string, text string")).collect()
    named = {(r.doc_id, r.family) for r in rows}
    assert named == {(f"{i} {f}", f) for i, (f, _) in enumerate(texts)}


def test_neighbouring_licences_stay_apart(spark):
    text = "License: MIT\nLicensed under CC BY 4.0.\nAll rights reserved.\n\nGNU General Public License"
    found = licence_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {r.paragraph: r.family for r in found} == {0: "MIT", 1: "CC-BY", 2: "unknown", 4: "GPL"}


def test_archives_give_back_what_was_written(spark, tmp_path):
    # Made-up pages; one URL holds a line break on purpose.
    pages = [(i, f"http://example.org/{i}\r\nX: 1", f"<p>{prose(i % 300, 50)} é</p>") for i in range(400)] + [(900, None, None), (901, "u", ""), (None, "v", "w")]
    archives = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), str(tmp_path))
    found = {r.page_id: r for r in read_warc(archives).collect()}
    assert len(found) == len(pages) and archives.agg(F.sum("records")).first()[0] == len(pages)
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        payload, row = (html or "").encode(), found[page_id]
        original = first.setdefault(payload, page_id)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if original == page_id else ("revisit", original))
        assert row.payload == (payload if original == page_id else None)
    empty = write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert read_warc(empty).count() == 0


def test_an_archive_starts_with_its_dictionary_and_has_a_frame_for_each_record(tmp_path):
    records = [f"WARC/1.1\r\nrecord {i}\r\n{prose(i, 200)}".encode() for i in range(300)]
    path = str(tmp_path / "pages.warc.zst")
    assert write_archive(path, iter(records)) == len(records)
    with open(path, "rb") as f:
        data = f.read()
    magic, length = struct.unpack("<II", data[:8])
    assert magic == DICTIONARY_MAGIC
    dictionary, rest = zstandard.ZstdCompressionDict(data[8 : 8 + length]), data[8 + length :]
    for record in records:
        frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        assert frame.decompress(rest) == record
        rest = frame.unused_data
    assert rest == b""
