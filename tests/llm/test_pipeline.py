"""The corpus pipeline on a small table made up for this test."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from storeledger.session import new_run_dir

WORDS = [f"{a}{b}{c}" for a in ("ba", "ke", "li", "mo") for b in ("na", "re", "si", "tu", "vo") for c in ("l", "m", "n", "r", "s")]


def text(seed: int, length: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length)) + "."


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """600 clean documents, and of each fault 40: an insult (the made-up word
    "grumph"), three words only, and exact or near copies of clean documents."""
    rows = [(i, text(i)) for i in range(600)]
    rows += [(i, f"{text(i, 40)} you grumph! {text(i + 5000, 40)}") for i in range(1000, 1040)]
    rows += [(i, "only three words") for i in range(2000, 2040)]
    rows += [(i, text(i - 3000) + (" more" if i % 2 else "")) for i in range(3000, 3040)]
    rows += [(4000, None), (4001, "")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(1000 <= i < 2000)) for i, _ in rows if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_removes_its_own_fault(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, kept = docs.columns, {}
    folder = new_run_dir(spark, "stages")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, source).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        kept[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
    clean, copies = set(range(600)), set(range(3000, 3040))
    assert not kept["toxicity"].keys() & set(range(1000, 1040)) and len(kept["toxicity"].keys() & clean) >= 590
    assert kept["quality rules"].keys() == kept["toxicity"].keys() & (clean | copies)
    assert kept["near duplicates"].keys() == kept["quality rules"].keys() - copies
    assert kept["mixing"].keys() <= kept["near duplicates"].keys() and max(kept["mixing"].values()) <= 3


def test_sequences_hold_the_kept_texts(spark, source):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    pieces = corpus_pipeline.run(spark, source).toPandas()
    assert set(pieces.doc_id) <= set(range(600)) and len(set(pieces.doc_id)) > 250
    whole = pieces[pieces.groupby("doc_id").doc_id.transform("size") == 1]
    assert len(whole)
    for row in whole.itertuples():
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert known.decode(ids[:-1]) == text(row.doc_id)
