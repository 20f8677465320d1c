"""Document fingerprints: the smallest hashes of a text's word shingles (a bottom-k sketch).

Two sketches estimate how alike two texts are, how much of one is in the other, and how many
distinct shingles a text has. Sketches of parts merge into the sketch of the whole. Everything is a
column expression, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Hashes in a sketch. The standard error of a likeness is at most 0.5 / sqrt(HASHES), or 0.044.
HASHES = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, hashes: int = HASHES) -> Column:
    """The smallest distinct shingle hashes in ascending order.

    Words are lower-cased and parted by white space. A text of fewer words than a shingle counts as
    one shingle; a null text, like one without words, has an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")

    def shingles(hashed: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(hashed) - shingle_words, F.lit(0)))
        # Places after the end are null, which the hash passes over.
        each = F.transform(places, lambda i: F.xxhash64(*(F.get(hashed, i + k) for k in range(shingle_words))))
        return F.when(F.size(hashed) > 0, each).otherwise(F.array().cast("array<bigint>"))

    return F.slice(F.sort_array(F.array_distinct(_once(F.transform(words, lambda w: F.xxhash64(w)), shingles))), 1, hashes)


def merge(left: Column, right: Column, hashes: int = HASHES) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, hashes)


def merge_groups(parts: DataFrame, keys: list[str], sketch_col: str = "sketch", hashes: int = HASHES, fan_in: int = 256) -> DataFrame:
    """One sketch for each group of ``keys``, merged in levels of ``fan_in`` so that no task holds a large group.

    Null sketches count as empty.
    """
    largest = parts.groupBy(keys).count().agg(F.max("count")).first()[0] or 0
    levels = 1
    while fan_in**levels < largest:
        levels += 1
    merged = parts.select(*keys, F.coalesce(sketch_col, F.array().cast("array<bigint>")).alias(sketch_col), F.monotonically_increasing_id().alias("_part"))
    for level in range(levels - 1, -1, -1):
        merged = merged.withColumn("_part", F.pmod("_part", F.lit(fan_in**level))).groupBy(*keys, "_part").agg(
            F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list(sketch_col)))), 1, hashes).alias(sketch_col)
        )
    return merged.drop("_part")


def resemblance(left: Column, right: Column, hashes: int = HASHES) -> Column:
    """Estimated share of common shingles among all of two texts, 0 to 1; two texts without words are alike."""
    common = lambda both: F.size(F.array_intersect(F.array_intersect(both, left), right)) / F.size(both)
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(_once(merge(left, right, hashes), common))


def distinct_shingles(hashes: Column, most: int = HASHES) -> Column:
    """Estimated number of distinct shingles; exact for texts whose sketch is not full."""
    place = (F.element_at(hashes, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(hashes) < most, F.size(hashes).cast("double")).otherwise((most - 1) / place)


def containment(part: Column, whole: Column, hashes: int = HASHES) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has, 0 to 1; an empty part is contained."""
    common = resemblance(part, whole, hashes) * distinct_shingles(merge(part, whole, hashes), hashes)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(part, hashes)))


def as_text(hashes: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
