"""Ranked search against scores of all documents."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log
from pathlib import Path

import duckdb
import numpy as np
import pytest

from storeledger.llm import ranked_search

WORDS = [f"w{i}" for i in range(200)]


def terms(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, queries, most):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, often = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 75 + 25 * c.total() * len(counts) // total
            score = sum(floor(1000 * log((2 * len(counts) + 2) / (2 * often[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scored.append((-score, i is None, i))
        rows += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:most]) if score]
    return rows


@pytest.mark.parametrize("shard", [500, 1 << 20])
def test_same_ranks_as_scoring_everything(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 2000)
    rng = np.random.default_rng(3)
    often = 1 / np.arange(1, 201)
    text = lambda n: " ".join(rng.choice(WORDS, n, p=often / often.sum()))
    docs = [(i, text(int(rng.integers(1, 120)))) for i in range(1500)]
    # Copies, a very long text, texts without terms, words with capitals and other letters.
    docs += [(i, docs[7][1]) for i in range(2000, 2400)] + [(3000, text(50_000)), (3001, None), (3002, ""), (3003, "!? --"), (None, "W1 É w3"), (3004, "É-é")]
    queries = [(i, text(30)) for i in range(30)] + [(50, docs[7][1]), (51, None), (52, "nowhere"), (53, "É W3, w3"), (None, "w5")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(r) for r in ranked_search.rank_documents(table, asked, 20).collect()]
    assert Counter(got) == Counter(expected(docs, queries, 20))


def test_agrees_with_sql(spark, small_dir):
    got = ranked_search.rank_documents(spark.read.parquet(f"{small_dir}/documents.parquet"), spark.read.parquet(f"{small_dir}/benchmark.parquet"))
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    sql = Path(ranked_search.__file__).with_suffix(".sql").read_text()
    assert Counter(tuple(r) for r in got.collect()) == Counter(con.execute(sql).fetchall())


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(none, queries).count() == ranked_search.rank_documents(none, queries.limit(0)).count() == 0
