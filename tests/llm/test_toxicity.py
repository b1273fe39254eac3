"""Toxicity scores at different sizes and class ratios of the labels.

The texts are made up for the tests; the made-up words "grumph" and "blarg" stand
for insults.
"""

from __future__ import annotations

import numpy as np
import pytest

from storeledger.llm import toxicity

WORDS = [f"w{i}" for i in range(300)]


def texts(count: int, toxic_every: int) -> list[tuple[int, str, int]]:
    rng, rows = np.random.default_rng(8), []
    for i in range(count):
        words = rng.choice(WORDS, int(rng.integers(20, 300))).tolist()
        toxic = int(i % toxic_every == 0)
        for _ in range(toxic * (1 + len(words) // 80)):
            words.insert(int(rng.integers(len(words))), str(rng.choice(["grumph!", "Blarg"])))
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.mark.parametrize(("toxic_every", "most"), [(2, 5000), (10, 5000), (10, 60)])
def test_held_out_texts_at_any_class_ratio(spark, toxic_every, most):
    rows = texts(1500, toxic_every)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 1000], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, most)
    got = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(spark, model)).collect()}
    found = np.array([got[i] >= 0.5 for i in range(1000, 1500)])
    truth = np.array([toxic == 1 for _, _, toxic in rows[1000:]])
    assert found[truth].mean() > 0.9 and found[~truth].mean() < 0.02


def test_labels_without_meaning_flag_no_text(spark):
    rows = texts(400, 1000)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert docs.where(toxicity.toxicity(spark, model) >= 0.5).count() == 0
