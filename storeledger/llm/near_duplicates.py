"""Near-duplicate documents by banded MinHash with odd-sketch verification.

Every text becomes its set of word shingles. ``SAMPLES`` MinHash values of the
set serve twice: groups of them form the band keys that bring similar sets
together, and all of them are folded into a parity bitmap (an odd sketch). The
number of ones in the XOR of two bitmaps estimates how many samples differ, and
does so most precisely for similar sets, so it discards nearly all chance
meetings before any full set is read. The set itself is folded in the same way.
That XOR never has more ones than the sets have different shingles, so it rules
out pairs just below the threshold for certain; it is sharp for all but very long
texts. What passes is confirmed on the full sets.

Texts with equal sets are one class from the start and only the class's
smallest id goes on, so thousands of copies cost one row. Sets that share a
band key are first compared with one set of that bucket; only buckets whose
members are still in different components afterwards are compared in full, in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.words import Piece, mix, pieces
from storeledger.operators.components import connected_components
from storeledger.session import new_run_dir

SAMPLES = 128
BANDS, BAND_ROWS = 25, 5
SKETCH_BITS = 512
PARITY_BITS = 1024
BLOCK_ROWS = 256
#: Rows of a class from which on they are spread over this many parts.
LARGE_CLASS, SPREAD = 1000, 64

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))
_MULTIPLIERS = (_SEEDS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_PLACES = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(piece: Piece, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text of a piece, sorted per text and
    end to end, and how many each text has.

    A text with fewer words than ``size`` has one shingle, all its words; a
    text without words has none.
    """
    words, counts = piece.hashes(), piece.counts
    begin = np.cumsum(counts) - counts
    found = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for i in range(size):
        found += words[i:len(found) + i] * _PLACES[i]
    found = mix(found)
    sets = []
    for at, n in zip(begin.tolist(), counts.tolist(), strict=True):
        if n >= size:
            part = np.sort(found[at:at + n - size + 1])
            keep = np.ones(len(part), dtype=bool)
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            sets.append(part[keep])
        elif n:
            whole = (words[at:at + n] * _PLACES[:n]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(whole + np.uint64(n)))
        else:
            sets.append(found[:0])
    return (np.concatenate(sets) if sets else found[:0]), np.array([len(s) for s in sets], dtype=np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                shingles, counts = shingle_sets(piece, size)
                ids = batch.column(0).slice(piece.first, len(counts))
                full = np.flatnonzero(counts)
                begin = (np.cumsum(counts) - counts)[full]
                columns = [np.zeros(len(counts), dtype=np.uint64) for _ in range(2)]
                marks = np.zeros((len(counts), (SKETCH_BITS + PARITY_BITS) // 64), dtype=np.uint64)
                keys = np.zeros((len(full), BANDS), dtype=np.uint64)
                if len(full):
                    columns[0][full] = np.add.reduceat(shingles * _PLACES[8], begin)
                    columns[1][full] = np.add.reduceat(mix(shingles + _PLACES[9]), begin)
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    lowest = np.empty((len(full), SAMPLES), dtype=np.uint32)
                    for i, m in enumerate(_MULTIPLIERS):
                        lowest[:, i] = np.minimum.reduceat(short * m, begin)
                    values = mix(lowest.astype(np.uint64) + _SEEDS)
                    for b in range(BANDS):
                        rows = values[:, b * BAND_ROWS:(b + 1) * BAND_ROWS]
                        keys[:, b] = mix((rows * _PLACES[10:10 + BAND_ROWS]).sum(axis=1, dtype=np.uint64) + _SEEDS[b])
                    texts = np.repeat(np.arange(len(full)), counts[full])
                    folded = [_fold(values.ravel(), np.repeat(np.arange(len(full)), SAMPLES), len(full), SKETCH_BITS),
                              _fold(shingles, texts, len(full), PARITY_BITS)]
                    marks[full] = np.concatenate(folded, axis=1)
                bounds = np.concatenate(([0], np.cumsum(np.where(counts > 0, BANDS, 0)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts), *(pa.array(c.view(np.int64)) for c in columns),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * marks.shape[1]), pa.array(marks.ravel().view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel().view(np.int64)))],
                    names=["id", "n", "set_a", "set_b", "marks", "bands"])
    return run


def _fold(values: np.ndarray, owner: np.ndarray, owners: int, bits: int) -> np.ndarray:
    """Odd sketches: every value flips one bit of its owner's bitmap."""
    at = ((values >> np.uint64(20)) % np.uint64(bits)).astype(np.int64) + owner * bits
    odd = np.bincount(at, minlength=owners * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(owners, bits), axis=1).view(np.uint64)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                shingles, counts = shingle_sets(piece, size)
                bounds = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(counts)),
                     pa.ListArray.from_arrays(bounds, pa.array(shingles.view(np.int64)))],
                    names=["id", "shingles"])
    return run


def most_different_bits(similarity: float) -> int:
    """XOR ones that a pair of at least this similarity stays within, but for
    about one pair in ten thousand."""
    low = max(0.0, similarity - 4 * sqrt(similarity * (1 - similarity) / SAMPLES))
    return int(SKETCH_BITS / 2 * (1 - exp(-4 * SAMPLES * (1 - low) / SKETCH_BITS))) + 4


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` / 100, directly or through others.

    Returns ``(doc_id, n_shingles, component_id, kept)``, a row for each id:
    the size of its set, the smallest id reachable through links, and whether
    that is the document itself. ``size`` is the number of words in a shingle.

    A null or blank text has an empty set and is linked with nothing. Rows
    without an id are left out. Rows that share an id are one document with
    the links of all its texts. Other columns are ignored; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-duplicates")
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    source.mapInArrow(_signatures(size), "id long, n long, set_a long, set_b long, marks array<long>, bands array<long>").write.parquet(f"{run}/signatures")
    signed = spark.read.parquet(f"{run}/signatures")

    same = ["n", "set_a", "set_b"]
    signed.where("n > 0").groupBy(same).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).write.parquet(f"{run}/classes")
    classes = spark.read.parquet(f"{run}/classes")
    firsts = signed.join(classes.select(F.col("first_id").alias("id"), *same), ["id", *same])
    buckets = firsts.select("id", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("hub")).where("members > 1")
    buckets.join(shared, "key").write.parquet(f"{run}/buckets")
    buckets = spark.read.parquet(f"{run}/buckets")
    # Written so that Spark knows their size and broadcasts them only if small.
    buckets.select("id").distinct().write.parquet(f"{run}/met")
    met = spark.read.parquet(f"{run}/met")
    source.join(met, "id", "left_semi").mapInArrow(_sets(size), "id long, shingles array<long>").write.parquet(f"{run}/sets")
    sets = spark.read.parquet(f"{run}/sets")
    sketches = firsts.join(met, "id", "left_semi").select("id", "n", "marks")

    def confirmed(pairs: DataFrame, sketched: bool, name: str) -> DataFrame:
        """The pairs ``(a, b)`` that are links, by sketch and then by set."""
        a, b = (lambda df, x: df.select([F.col(c).alias(x if c == "id" else f"{x}_{c}") for c in df.columns])), "b"
        if not sketched:
            pairs = pairs.join(a(sketches, "a"), "a").join(a(sketches, b), b).where(_alike(percent)).select("a", "b")
        common = F.size(F.array_intersect("a_shingles", "b_shingles"))
        (pairs.join(a(sets, "a"), "a").join(a(sets, b), b)
         .select("a", "b", (F.size("a_shingles") + F.size("b_shingles")).alias("both"), common.alias("common"))
         .where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent)
         .select("a", "b").write.parquet(f"{run}/{name}"))
        return spark.read.parquet(f"{run}/{name}")

    def undecided(links: DataFrame, smallest: int) -> DataFrame:
        """Members of the buckets of at least ``smallest`` sets that still hold
        several components, each bucket with one member to compare with."""
        parts = connected_components(links)
        named = buckets.where(F.col("members") >= smallest).join(parts, buckets.id == parts.node, "left").select(
            "key", "id", "members", F.coalesce("component", "id").alias("component"))
        one = F.min_by(F.struct("id", "component"), F.xxhash64("key", "id"))
        mixed = named.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), one.alias("hub")).where("x != y")
        return named.join(mixed.select("key", "hub"), "key")

    # Each set with the smallest id it meets; then with one member of each of its
    # buckets, another in every band, unless they are already connected.
    links = confirmed(buckets.where("id != hub").groupBy("id").agg(F.min("hub").alias("b")).withColumnRenamed("id", "a"), False, "first")
    rest = undecided(links, 2).where("component != hub.component")
    links = links.union(confirmed(
        rest.select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b")).distinct(), False, "second"))
    rest = undecided(links, 3).join(sketches, "id")
    links = links.union(confirmed(_across(rest, percent), True, "third"))

    parts = connected_components(links)
    grouped = _with_class(signed.select("id", *same), classes, same).join(parts, F.col("first_id") == F.col("node"), "left")
    rows = grouped.select("id", "n", F.coalesce("component", "first_id", "id").alias("component"))
    return (rows.groupBy("id").agg(F.max("n").alias("n_shingles"), F.min("component").alias("component_id"))
            .select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))


def _with_class(rows: DataFrame, classes: DataFrame, same: list[str]) -> DataFrame:
    """``rows`` with the ``first_id`` of their class, null without one.

    The rows of large classes are spread by id, and their class is repeated for each part.
    """
    large = classes.where(F.col("copies") >= LARGE_CLASS).select(*same, "first_id", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    spread = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")).join(large, [*same, "part"], "left").drop("part")
    small = classes.where(F.col("copies") < LARGE_CLASS).select(*same, "first_id")
    return spread.where("first_id is not null").unionByName(spread.where("first_id is null").drop("first_id").join(small, same, "left"))


def _alike(percent: int) -> Column:
    """Whether the sets of ``a`` and ``b`` may be similar enough, by their bitmaps."""
    ones = lambda places: sum((F.bit_count(F.get("a_marks", F.lit(i)).bitwiseXOR(F.get("b_marks", F.lit(i)))) for i in places), F.lit(0))
    sketch, parity = range(SKETCH_BITS // 64), range(SKETCH_BITS // 64, (SKETCH_BITS + PARITY_BITS) // 64)
    different = (F.col("a_n") + F.col("b_n")) * (100 - percent)
    return (ones(sketch) <= most_different_bits(percent / 100)) & (ones(parity) * (100 + percent) <= different)


def _across(rest: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket but different components with similar sketches.

    A bucket is dealt into blocks of about ``BLOCK_ROWS`` members, and blocks
    meet in pairs, so no task holds a large bucket.
    """
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    dealt = rest.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    sides = []
    for x, first, last in (("a", F.col("block"), F.col("blocks") - 1), ("b", F.lit(0), F.col("block"))):
        side = dealt.withColumn("other", F.explode(F.sequence(first, last)))
        low, high = ("block", "other") if x == "a" else ("other", "block")
        sides.append(side.select("key", F.col(low).alias("low"), F.col(high).alias("high"), F.col("id").alias(x),
                                 F.col("component").alias(f"{x}_component"), F.col("n").alias(f"{x}_n"), F.col("marks").alias(f"{x}_marks")))
    a, b = sides
    met = a.join(b, ["key", "low", "high"]).where("a_component != b_component").where("low != high or a < b").where(_alike(percent))
    return met.select("a", "b").distinct()


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one
    with the smallest ``doc_id``, and one row of each repeated id.

    Rows without an id stay. The columns are those of ``docs``.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "dropped-duplicates")
    near_duplicates(docs, size, percent).where("not kept").select("doc_id").write.parquet(f"{run}/dropped")
    docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id").write.parquet(f"{run}/repeated")
    dropped, repeated = (spark.read.parquet(f"{run}/{x}") for x in ("dropped", "repeated"))
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
