"""Fingerprints against exact shingle sets of texts made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from storeledger.llm import fingerprints

WORDS = [f"w{i}" for i in range(300)]


def text(seed: int, length: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length))


def shingles(t: str | None) -> set[tuple[str, ...]]:
    words = (t or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


LONG = text(1, 3000)
PAIRS = [(LONG, LONG), (LONG, " ".join(LONG.split()[:1500]) + " " + text(2, 1500)), (LONG, " ".join(LONG.split()[:600])), (LONG, text(3, 50)),
         (text(4, 60), text(4, 60) + " more"), ("one two", "one two"), ("one two", "one  two\n"), ("one", "two"), (None, ""), (" ", "one"), (None, LONG)]


def test_estimates_against_whole_sets(spark):
    rows = spark.createDataFrame([(i, a, b, 1) for i, (a, b) in enumerate(PAIRS)], "id long, text string, other string, words int")
    a, b = F.col("a"), F.col("b")
    got = fingerprints.with_sketches(rows, {"text": "a", "other": "b"}).select(
        "id", "words", fingerprints.resemblance(a, b).alias("alike"), fingerprints.containment(b, a).alias("part"), fingerprints.distinct_shingles(a).alias("n"),
        fingerprints.as_text(a).alias("x"), fingerprints.as_text(b).alias("y")).orderBy("id").collect()
    for r, (one, two) in zip(got, PAIRS, strict=True):
        s, t = shingles(one), shingles(two)
        true = len(s & t) / len(s | t) if s | t else 1.0
        exact = len(s | t) < fingerprints.SIZE
        assert abs(r.alike - true) <= (1e-12 if exact else 0.15)
        assert abs(r.n - len(s)) <= (0 if len(s) < fingerprints.SIZE else 0.3 * len(s))
        if r.part is not None:
            assert abs(r.part - len(s & t) / len(t)) <= (1e-12 if exact else 0.3)
        assert (r.x == r.y) == (s == t)


def test_parts_merge_into_the_whole(spark):
    parts = [("a", text(i, 200)) for i in range(30)] * 2 + [("b", "one"), ("b", None), (None, "two"), ("c", "")]
    rows = fingerprints.with_sketches(spark.createDataFrame(parts, "source string, text string"), {"text": "sketch"})
    got = {r.source: r.sketch for r in fingerprints.merge_sketches(rows, ["source"]).collect()}
    every = sorted({h for r in rows.where("source = 'a'").collect() for h in r.sketch})
    assert got["a"] == every[:fingerprints.SIZE] and len(got["b"]) == len(got[None]) == 1 and got["c"] == []
    assert fingerprints.merge_sketches(rows.limit(0), ["source"]).count() == 0
