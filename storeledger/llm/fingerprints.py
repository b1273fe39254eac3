"""Document fingerprints: bottom-k sketches of word shingles.

A text is the set of its shingles of five words, each hashed evenly over 64 bits.
The fingerprint keeps the ``SIZE`` smallest hashes. The smallest hashes of a union
are among the smallest of its parts, so fingerprints of parts merge into that of
the whole without the texts. As the kept hashes are a fair sample of the shingles,
comparing two fingerprints estimates how much of the two texts is shared, and the
largest kept hash tells how many different shingles there are. Sets with fewer
shingles than ``SIZE`` are kept and compared exactly.

Everything is column expressions over one row at a time; only merging shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes in a fingerprint. An estimated resemblance is off by 0.044 at most in one standard deviation.
SIZE = 128
SHINGLE = 5


def with_sketches(docs: DataFrame, columns: dict[str, str], size: int = SIZE, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with the sketch of each text column under a new name.

    ``columns`` maps names of text columns to those of their sketches, arrays of
    longs in ascending order. Words are runs of characters between ASCII blanks,
    in their own letter case. A text with fewer words than a shingle is one
    shingle; a null text or one without words has an empty sketch.
    """
    words = {name: F.array_remove(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), r"[ \t-\r]+"), "") for text, name in columns.items()}
    # A projection of its own, so that the words are split once for all shingles.
    parts = docs.select("*", *(found.alias(f"_words_of_{name}") for name, found in words.items()))

    def sketch(name: str) -> Column:
        all_words = F.col(f"`_words_of_{name}`")
        # Places past the end of a short text are null, which the hash leaves out.
        hashes = F.transform(F.slice(all_words, 1, F.greatest(F.size(all_words) - (shingle - 1), F.lit(1))),
                             lambda first, i: F.xxhash64(first, *(F.get(all_words, i + k) for k in range(1, shingle))))
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)

    return parts.select(*(F.col(f"`{c}`") for c in docs.columns), *(sketch(name).alias(name) for name in words))


def _smallest_of_both(a: Column, b: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Shared shingles as a part of all shingles of two texts, from 0 to 1.

    Two texts without words are alike (1); null for a null sketch.
    """
    both = _smallest_of_both(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(a.isNotNull() & b.isNotNull(), F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The part of the first text's shingles that the second one has too, from 0 to 1.

    Null where the sample holds no shingle of the first text: it is empty, or
    tiny beside the second one.
    """
    own = F.array_intersect(a, _smallest_of_both(a, b, size))
    return F.when(F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """How many different shingles were sketched; exact below ``size``."""
    largest = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / largest)


def merge_sketches(sketches: DataFrame, keys: list[str], sketch: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch for all rows with the same keys: ``(*keys, sketch)``.

    Repeated hashes go first and each task passes on at most ``size`` of a group,
    so a group may hold any part of the rows. Null keys are a group. A group of
    empty or null sketches only has an empty one.
    """
    columns = [F.col(f"`{key}`") for key in keys]
    hashes = sketches.select(*columns, F.explode_outer(F.col(f"`{sketch}`")).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*columns).orderBy(F.asc_nulls_last("_hash")))
    smallest = hashes.withColumn("_place", place).where(F.col("_place") <= size)
    return smallest.groupBy(*columns).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))


def as_text(sketch: Column) -> Column:
    """A sketch as a string, equal for equal sketches: its hashes in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
