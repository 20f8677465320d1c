"""Find licence notices and name their family.

A softmax regression on word n-grams, trained on the notices below, gives each line that uses
licence wording the chance of every family and of none that is known. Its chances are calibrated on
variants that training has not seen. A family counts only if the line also holds most of the word
n-grams of one of the family's notices. A line that holds no notice whole is read again together with
the lines around it, as notices are often wrapped; if that names no family either, the licence is
``unknown``.

Training takes place on the few notices alone; documents are scored by column expressions.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Usual wordings of licence notices, titles and short declarations, by family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
        "MIT License",
        "License: MIT",
        "Licensed under MIT",
        "MIT licensed",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0",
        "License: Apache-2.0",
        "Apache License",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Licensed under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD License",
        "License: BSD",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "GNU General Public License",
        "License: GPL",
        "License: GPLv3",
        "Licensed under the GPL",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU LGPL v3.",
        "GNU Lesser General Public License",
        "License: LGPL",
        "License: LGPLv3",
        "Licensed under the LGPL",
    ],
    "AGPL": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Licensed under the GNU AGPL v3.",
        "GNU Affero General Public License",
        "License: AGPL",
        "License: AGPLv3",
        "Licensed under the AGPL",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License",
        "License: MPL-2.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 4.0 International",
        "License: CC BY 4.0",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-ShareAlike 4.0 International",
        "License: CC BY-SA 4.0",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 4.0 International",
        "License: CC BY-NC 4.0",
    ],
    "CC0": [
        "Released under CC0 1.0 Universal.",
        "To the extent possible under law, the author has dedicated this work to the public domain.",
        "CC0 1.0 Universal",
        "License: CC0",
    ],
    UNKNOWN: [
        "All rights reserved.",
        "Licensed under the terms of the license agreement that came with this product.",
        "Released under a license of our own.",
        "Use of this site is subject to our terms of service.",
        "No part of this work may be copied without written permission of the publisher.",
        "See the license file for the terms under which this work may be used.",
        "This software is provided as is, without warranty of any kind.",
        "The driver lost a license and had no permission to use the public road.",
    ],
}
#: Lines without any of these words are no licence notices.
WORDING = r"(?i)licen[sc]|copyright|permission|redistribut|warrant|public domain|rights reserved|creative commons|\b(?:[al]?gpl|mpl|bsd|cc0|spdx)\b|\bcc[ -]by"
#: The same for terms of two words that a line break parts.
WRAPPED_WORDING = r"(?i)\b(?:public\W*\n\W*domain|rights\W*\n\W*reserved|creative\W*\n\W*commons)\b"
#: Share of a notice's n-grams that a text must hold to confirm the family.
CONFIRMED = 0.6
#: Notices of so few n-grams (four words) must be held whole.
SHORT_GRAMS = 7


def _grams(text: str) -> list[str]:
    words = re.findall("[a-z0-9]+", text.lower())
    return list(dict.fromkeys([*words, *map(" ".join, zip(words, words[1:]))]))


def _variants(text: str, count: int, rng: np.random.Generator) -> list[str]:
    """The text, then copies that lack some words at the ends or in between."""
    words, out = text.split(), [text]
    for _ in range(count - 1):
        cut = rng.integers(0, 1 + len(words) // 5, 2)
        kept = words[cut[0] : len(words) - cut[1]]
        out.append(" ".join(w for w in kept if rng.random() > 0.08))
    return out


def train_families(notices: dict[str, list[str]] = NOTICES, variants: int = 24, penalty: float = 1e-3, steps: int = 300) -> dict:
    """The classifier: ``families``, ``bias`` and ``weights`` by n-gram, one number for each family.

    Half of the variants train the weights. The others set the temperature that makes the chances
    most likely.
    """
    rng = np.random.default_rng(0)
    families = list(notices)
    rows = [(k, _grams(v), i % 2) for k, f in enumerate(families) for text in notices[f] for i, v in enumerate(_variants(text, variants, rng))]
    place = {g: i for i, g in enumerate(dict.fromkeys(g for _, grams, _ in rows for g in grams))}
    x, y, held = np.zeros((len(rows), len(place) + 1)), np.zeros((len(rows), len(families))), np.array([h for *_, h in rows], bool)
    x[:, -1] = 1
    for r, (k, grams, _) in enumerate(rows):
        x[r, [place[g] for g in grams]] = 1
        y[r, k] = 1

    def chances(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    weights, balance = np.zeros((x.shape[1], len(families))), 1 / y.sum(axis=0)
    weight = (y * balance).sum(axis=1) / len(families)
    weight[held] = 0
    for _ in range(steps):
        weights -= 2.0 * (x.T @ ((chances(x @ weights) - y) * weight[:, None]) + penalty * weights)
    likelihood = lambda t: np.log((chances(x[held] @ weights / t) * y[held]).sum(axis=1)).sum()
    weights /= max((0.1, 0.2, 0.3, 0.5, 0.7, 1.0, 1.5, 2.0), key=likelihood)
    return {"families": families, "bias": weights[-1].tolist(), "weights": {g: weights[i].tolist() for g, i in place.items()}}


def _constant(value: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps({"v": value})), f"v {kind}")["v"]


def _pairs_and_words(words: Column) -> Column:
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.array_compact(pairs))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Rows (id, paragraph, notice, family, chance, overlap), one for each line with licence wording.

    ``paragraph`` is the line's number, from 0. A line that is part of a wrapped notice has that
    notice's family: the one found for the line and the words around it, up to the next line without
    words, if the line adds to what they hold of the notice and they hold more than the line alone. ``chance`` is the classifier's
    for the family it finds likeliest, ``overlap`` the largest share of one of that family's notices
    that the text holds. ``family`` is ``unknown`` where the likeliest is, or where no notice
    confirms it. Null and empty texts have no rows; repeated documents have repeated rows.
    """
    model = train_families(notices)
    vocabulary, weights = _constant(list(model["weights"]), "array<string>"), _constant(model["weights"], "map<string,array<double>>")
    wordings = _constant({f: [_grams(t) for t in texts] for f, texts in notices.items()}, "map<string,array<array<string>>>")
    # A notice that a line is part of lies within this many words, and so within as many lines, on either side.
    reach = max(len(re.findall("[a-z0-9]+", t.lower())) for texts in notices.values() for t in texts)
    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))
    break_ = r"\n[^A-Za-z0-9\n]*\n"

    def place(line: Column, nth: Column) -> Column:
        before = F.slice("_lines", F.greatest(nth - reach + 1, F.lit(1)), F.least(nth, F.lit(reach)))
        after = F.slice("_lines", nth + 2, F.lit(reach))
        parted = F.rlike(F.concat(line, F.lit("\n"), F.coalesce(F.get("_lines", nth + 1), F.lit(""))), F.lit(WRAPPED_WORDING))
        row = F.struct(nth.alias("paragraph"), line.alias("notice"), F.array_join(before, "\n").alias("_before"), F.array_join(after, "\n").alias("_after"))
        return F.when(F.rlike(line, F.lit(WORDING)) | parted, row)

    def judged(rows: DataFrame, grams: str, without: Column, name: str) -> DataFrame:
        """Adds a struct: likeliest family, its chance, largest overlap, and whether a notice that needs more than ``without`` names it."""
        add = lambda total, gram: F.zip_with(total, weights[gram], lambda a, b: a + b)
        rows = rows.withColumn("_scores", F.aggregate(grams, _constant(model["bias"], "array<double>"), add)).withColumn("_best", F.array_max("_scores"))
        chance = 1 / F.aggregate("_scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("_best")))
        likeliest = F.element_at(_constant(model["families"], "array<string>"), F.array_position("_scores", F.col("_best")).cast("int"))
        rows = rows.withColumn("_family", likeliest).withColumn("_wordings", wordings[F.col("_family")])
        held = lambda t, by: F.size(F.array_intersect(t, by))
        least = lambda t: F.when(F.size(t) <= SHORT_GRAMS, 1.0).otherwise(CONFIRMED)
        rows = rows.withColumn("_wordings", F.transform("_wordings", lambda t: F.struct(
            F.when(held(t, F.col(grams)) > held(t, without), held(t, F.col(grams)) / F.size(t)).otherwise(0.0).alias("share"), least(t).alias("least")
        )))
        named = F.exists("_wordings", lambda t: t["share"] >= t["least"])
        overlap = F.array_max("_wordings.share")
        return rows.withColumn(name, F.struct(
            F.col("_family").alias("family"), chance.alias("chance"), overlap.alias("overlap"), ((F.col("_family") != UNKNOWN) & named).alias("named")
        ))

    found = docs.select(F.col(id_col), F.split(text_col, "\n").alias("_lines"))
    found = found.select(id_col, F.inline(F.array_compact(F.transform("_lines", place))))
    found = found.withColumn("_words", words(F.col("notice"))).where(F.size("_words") > 0)
    found = found.withColumn("_grams", F.array_intersect(_pairs_and_words(F.col("_words")), vocabulary))
    found = judged(found, "_grams", F.array().cast("array<string>"), "_own")

    before = words(F.element_at(F.split(F.concat("_before", F.lit("\n")), break_), -1))
    after = words(F.split(F.concat(F.lit("\n"), "_after"), break_)[0])
    found = found.withColumns({"_before": F.reverse(F.slice(F.reverse(before), 1, reach)), "_after": F.slice(after, 1, reach)})
    found = found.withColumn("_all", F.when(~F.col("_own.named") | (F.col("_own.overlap") < 1), F.concat("_before", "_words", "_after")).otherwise(F.array()))
    around = F.concat(_pairs_and_words(F.col("_before")), _pairs_and_words(F.col("_after")))
    found = found.withColumns({"_grams": F.array_intersect(_pairs_and_words(F.col("_all")), vocabulary), "_around": F.array_intersect(around, vocabulary)})
    found = judged(found, "_grams", F.col("_around"), "_wrapped")
    found = found.withColumn("_found", F.when(F.col("_wrapped.named") & (~F.col("_own.named") | (F.col("_wrapped.overlap") > F.col("_own.overlap"))), F.col("_wrapped")).otherwise(F.col("_own")))
    family = F.when(F.col("_found.named"), F.col("_found.family")).otherwise(UNKNOWN)
    return found.select(id_col, "paragraph", "notice", family.alias("family"), "_found.chance", "_found.overlap")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return licence_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
