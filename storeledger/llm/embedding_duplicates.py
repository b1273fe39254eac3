"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Unit vectors are projected on ``PROJECTIONS`` random directions. Two of them
collide in a projection if one lies within a window centred on the other. Close
vectors collide almost everywhere, so a pair is checked by its exact cosine only
if it collides often enough; that count is set so that a pair just at the
threshold passes with the wanted probability.

The vectors are sorted by the first projection and cut into blocks of bounded
size. Blocks too far apart to collide there never meet; the others are compared
in pairs, and each comparison returns a row for each linked vector, however many
links it has. The number of comparisons grows with the square of the table.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.components import connected_components
from storeledger.session import new_run_dir

PROJECTIONS = 24
#: Half a window, in standard deviations of the gap of a pair at the threshold.
WINDOW = 2.0
#: The same for the projection that sorts, where a miss can't be made up for.
SORT_WINDOW = 4.5
RECALL = 0.9999
BLOCK_ROWS = 4000
_STRIP = 256


def needed_collisions(recall: float = RECALL) -> int:
    """The most collisions that a pair at the threshold still has with this probability."""
    p, chance = erf(WINDOW / sqrt(2)), 0.0
    for count in range(PROJECTIONS, 0, -1):
        chance += comb(PROJECTIONS, count) * p**count * (1 - p) ** (PROJECTIONS - count)
        if chance >= recall:
            return count
    return 0


def directions(size: int) -> np.ndarray:
    """The same random directions in every run; the first one sorts."""
    return np.random.default_rng(20).standard_normal((size, PROJECTIONS))


def links_between(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of two tables of unit vectors that are at least so close."""
    gap = sqrt(2 - 2 * cosine) * WINDOW
    along = directions(a.shape[1])
    pa_, pb = (a @ along).astype(np.float32), np.ascontiguousarray((b @ along).astype(np.float32).T)
    least, rows, others = needed_collisions(), [], []
    for lo in range(0, len(a), _STRIP):
        count = np.zeros((len(pa_[lo:lo + _STRIP]), len(b)), dtype=np.uint8)
        for p in range(PROJECTIONS):
            count += np.abs(pa_[lo:lo + _STRIP, p, None] - pb[p]) <= gap
        i, j = np.nonzero(count >= least)
        for at in range(0, len(i), 1 << 16):
            x, y = i[at:at + (1 << 16)] + lo, j[at:at + (1 << 16)]
            close = np.einsum("ij,ij->i", a[x], b[y]) >= cosine
            rows.append(x[close])
            others.append(y[close])
    return (np.concatenate(rows), np.concatenate(others)) if rows else (np.zeros(0, int), np.zeros(0, int))


def _compare(cosine: float):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        block, ids, copies = (np.asarray(table.column(c)) for c in ("block", "id", "copies"))
        vectors = np.stack(table.column("vector").to_numpy()).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        here, there = np.flatnonzero(block == low), np.flatnonzero(block == high)
        i, j = links_between(vectors[here], vectors[there], cosine)
        i, j = here[i], there[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        # The smallest vector that each reaches within these two blocks.
        lowest, before = ids.copy(), None
        while before is None or not np.array_equal(before, lowest):
            before = lowest.copy()
            np.minimum.at(lowest, i, before[j])
            np.minimum.at(lowest, j, before[i])
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "lowest": lowest[linked]})
    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns ``(vec_id, n_links, component_id, kept)`` for every row with an id:
    how many others it is linked with, the smallest id reachable, and whether
    that is its own. Equal vectors are one until the end, so a group of copies
    of any size costs one row. Vectors that are null, all zeros, or hold a null
    or a value that isn't finite are linked with nothing, nor are vectors of
    different lengths with each other. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "near-vectors")
    parts = F.col("vector")
    sound = parts.isNotNull() & F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(parts, lambda x: x != 0)
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{embedding}`").cast("array<double>").alias("vector")).where("id is not null")
    rows.withColumn("vector", F.when(sound, parts)).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    classes.write.parquet(f"{run}/classes")
    classes = spark.read.parquet(f"{run}/classes")

    found = []
    for size, count in classes.groupBy(F.size("vector")).count().collect():
        weights = F.array(*(F.lit(float(x)) for x in directions(size)[:, 0]))
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
        along = F.aggregate(F.zip_with("vector", weights, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x) / length
        placed = classes.where(F.size("vector") == size).withColumn("along", along)
        blocks = -(-count // BLOCK_ROWS)
        cuts = placed.approxQuantile("along", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
        gap = sqrt(2 - 2 * cosine) * SORT_WINDOW
        begins, ends = [float("-inf"), *cuts], [*cuts, float("inf")]
        meet = [(i, i, j) for i in range(len(begins)) for j in range(i, len(begins)) if j == i or begins[j] - ends[i] <= gap]
        meet += [(j, i, j) for i, _, j in meet if i != j]
        # A few numbers for each pair of blocks.
        pairs = spark.createDataFrame(meet, "block int, low int, high int")
        block = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("along"))) if cuts else F.lit(0)
        dealt = placed.select(F.col("first_id").alias("id"), "copies", "vector", block.alias("block")).join(F.broadcast(pairs), "block")
        found.append(dealt.groupBy("low", "high").applyInArrow(_compare(cosine), "id long, links long, lowest long"))
    if not found:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links.write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    reached = connected_components(links.select("id", "lowest"))
    summed = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.join(summed, classes.first_id == summed.id, "left").join(reached, F.col("first_id") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component")))
    component = F.coalesce("component", "id")
    return rows.join(named, "vector", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
