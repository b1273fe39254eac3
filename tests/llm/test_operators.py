"""The text operators on small tables made up for these tests, odd rows included."""

from __future__ import annotations

import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeledger.llm import embedding_duplicates, maxent_lm, mixing, near_duplicates, packing, quality_rules, revisits, toxicity, url_filter

WORDS = [f"w{i}" for i in range(300)]


def text(seed: int, length: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length))


def documents(spark, rows):
    """Documents with a clashing extra column; an empty list gives an empty table."""
    return spark.createDataFrame([(i, t, s, 1) for i, t, s in rows], "doc_id long, text string, source string, size int")


BASE = text(1, 200)
ODD = [(1, BASE, "a"), (2, BASE, "a"), (3, BASE + " end", "b"), (4, None, None), (5, "", "b"), (6, "one", "b"), (7, "one", "c"),
       (8, text(2, 5000), "c"), (9, text(3), "c"), (9, text(3), "c"), (None, text(3), None), (10, " \n ", "a")]


def test_near_duplicates_agree_with_brute_force(spark):
    rng, rows = np.random.default_rng(4), list(ODD)
    for i in range(100, 160):  # a chain of edits and a group of copies with one change each
        words = BASE.split()
        words[int(rng.integers(200))] = f"x{i}"
        rows.append((i, " ".join(words), "a"))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, rows), 3, 85).collect()}
    sets = {}
    for i, t, _ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(len(w) - 2, 1))} if w else set()
    del sets[None]
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if all(component[component[a]] == component[a] for a in sets):
            break
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), component[i]) for i in sets}


def test_one_document_of_each_group_stays(spark):
    kept = near_duplicates.drop_near_duplicates(documents(spark, ODD))
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, 8, 9, 10, None])
    assert kept.columns == ["doc_id", "text", "source", "size"]


def test_quality_measures_and_ablation(spark):
    rows = [*ODD, (20, "a b c d e f a b c d e f\nx\nx\n\n $$ |", "a"), (21, "BUY NOW " * 10, "a")]
    found = quality_rules.ledger(documents(spark, rows))
    for r, (_, t, _) in zip(sorted(found.collect(), key=lambda r: (r.doc_id or 0, r.n_words)), sorted(rows, key=lambda r: (r[0] or 0)), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(repeated), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)))
    report = {r.rule: r for r in quality_rules.ablation(found, quality_rules.STANDARD).collect()}
    assert report["few_words"].failed == 5 and report["repeated_passages"].failed >= 1
    assert quality_rules.keep_passing(documents(spark, rows)).columns == ["doc_id", "text", "source", "size"]


def test_urls(spark):
    pages = spark.createDataFrame([(1, "http://A.Example.com/en/x?y"), (2, None), (3, "nothing"), (4, "https://cheap-pills.org/"), (5, "http://cheapest.org/essex")],
                                  "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.url_verdicts(pages, [("allow", "com/"), ("block", "example.com/en/")]).collect()}
    assert got == {1: ("a.example.com", "/en/x", "example.com/en/", "block"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("cheap-pills.org", "/", None, "block"), 5: ("cheapest.org", "/essex", None, "allow")}


@pytest.mark.parametrize(("url", "blocked"), [
    ("https://oak-farm.example/free-range-eggs", False), ("https://race-track.example/results", False), ("https://school.example/sex-education", False),
    ("https://library.example/essex/analysis", False), ("https://news.example/a?topic=%63asino", True), ("https://cheap-pills.example/", True),
    ("https://pills-pills.example/pills", False), ("https://ads.example/click?id=4", True), ("casino", True), ("", False), (None, False)])
def test_vocabulary(url, blocked):
    assert url_filter.judge()(url) == blocked


def test_mixture_meets_targets_and_runs_agree(spark):
    rows = [(i, text(i, 20 + i % 90), "abc"[i % 7 % 3]) for i in range(600)] + ODD
    first = mixing.mix_sources(documents(spark, rows))
    taken = {r.source: (r.t, r.w) for r in first.groupBy("source").agg(F.max("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("w")).collect()}
    assert all(abs(w - t) <= 60 for t, w in taken.values()) and first.agg(F.max("copies")).first()[0] <= 3
    assert Counter(first.collect()) == Counter(mixing.mix_sources(documents(spark, rows)).collect())
    assert mixing.share_out({"a": 10, "b": 100}, (5, 1), 3) == {"a": 30.0, "b": 80.0}


def test_very_long_documents_leave_their_share_to_others(spark):
    # Word counts made up for the test: one document has more than its source shall give.
    sizes = [(0, "a", 200_000), *((i, "a", 40) for i in range(1, 3000)), *((i, "b", 3000) for i in range(3000, 3030)), (3030, "c", 190_000), (3031, "c", 10_000)]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, n int").withColumn("text", F.repeat(F.lit("w "), F.col("n")))
    rows = mixing.mix_sources(docs, (1, 1, 1)).collect()
    for source, near in (("a", 0.001), ("b", 0.02)):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) / own[0].target - 1) < near
    short = Counter(r.copies for r in rows if r.source == "a" and r.size == 40)
    assert len(short) <= 2


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; the made-up word "grumph" stands for an insult.
    rows = [(i, text(i) + (" grumph! " + text(i + 1000, 5) if i % 4 == 0 else ""), "a") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, toxic int")
    docs = documents(spark, rows + [(900, None, "a"), (901, "", "a")])
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(spark, toxicity.train(docs, labels))).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]) > 0.95 and scores[900] == scores[901] < 0.5
    assert toxicity.train(docs, labels.limit(0)) is None


def test_language_model_is_a_better_guess_than_frequencies(spark):
    order = [" ".join(WORDS[(i * 7 + k) % 50] for k in range(100)) for i in range(200)]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(order)] + [(900, None, "a"), (901, "never seen", "a")])
    model, counts = maxent_lm.train(docs.where("doc_id < 150"))
    got = {r.doc_id: r for r in maxent_lm.score_texts(docs, model, counts).collect()}
    assert all(got[i].score > got[i].base_score for i in range(150, 200))
    assert got[900].n_tokens == got[900].n_known == 1 and got[901].n_known == 1 and got[901].score < 0


def test_frequency_score_agrees_with_brute_force(spark):
    rows = [*ODD[:-3], (20, "A b\u00a0c B\tb\x0bd", "a"), (21, "é É 漢字 🙂 b", "a")]
    learnt = [t for i, t, _ in rows if i % 2]
    def tokens(t):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]
    counts = Counter(w for t in learnt for w in tokens(t))
    total, types = sum(counts.values()), len(counts)
    docs = documents(spark, rows)
    model, found = maxent_lm.train(docs.where("doc_id % 2 = 1"))
    got = {r.doc_id: r for r in maxent_lm.score_texts(docs, model, found).collect()}
    for i, t, _ in rows:
        own = tokens(t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + types + 1)) for w in own), rel=1e-9)


def test_packing_is_an_exact_round_trip(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = Path(os.environ["TOKENIZER_DIR"])
    known = tokenizers.Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    rows = [r for r in ODD if r[0] != 9] + [(30, "<|endoftext|> é　漢字 🙂 a<|endoftext|><|endoftext|>b", "a")]
    pieces = packing.pack_documents(documents(spark, rows), folder / "byte_bpe_50k.tiktoken", 64).toPandas()
    for i, t, _ in rows:
        own = pieces[pieces.doc_id == i] if i else pieces[pieces.doc_id.isna()]
        ids = np.frombuffer(b"".join(own.sort_values("start").ids), dtype="<u4").tolist()
        assert ids == [*known.encode(t or "", add_special_tokens=False).ids, packing.END]
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        sizes = s.ids.map(len) // 4
        assert sizes.sum() <= 64 and (s.offset == sizes.cumsum() - sizes).all()


def test_packing_takes_few_texts_at_once(spark, monkeypatch):
    tokenize = packing._tokenize

    def watched(ranks, window):
        run = tokenize(ranks, window)

        def each(batches):
            for batch in batches:
                assert len(batch) <= 500
                yield batch
        return lambda batches: run(each(batches))

    monkeypatch.setattr(packing, "_tokenize", watched)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    pieces = packing.pack_documents(docs, Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")
    assert pieces.select("doc_id").distinct().count() == 3000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_related_documents_meet_in_large_tables(spark):
    # Made up for the test: 1,500 pairs that share words of their own.
    rows = [(i, " ".join(f"{w} {i % 1500}" for w in text(i % 1500, 12).split()), "a") for i in range(3000)]
    pieces = packing.pack_documents(documents(spark, rows), Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken", 256).toPandas()
    assert pieces.ids.map(len).sum() == 4 * pieces.drop_duplicates("doc_id").doc_tokens.sum()
    assert (pieces.groupby("sequence_id").ids.agg(lambda ids: ids.map(len).sum()) < 4 * 256).sum() == 1
    places = pieces.groupby("doc_id").sequence_id.agg(set)
    assert np.mean([bool(places[i] & places[i + 1500]) for i in range(1500)]) > 0.8


def test_vectors_agree_with_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((300, 16))
    rows[100:200] = rows[0] + 0.2 * rng.standard_normal((100, 16))
    rows[200:220] = rows[1]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    odd = [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [1.0])]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    component = np.arange(300)
    for _ in range(300):  # the smallest id reachable by links
        component = np.where(unit @ unit.T >= 0.9, component, 300).min(axis=1)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.near_vectors(table).collect()}
    assert got == {i: (n, c) for i, (n, c) in enumerate(zip(links.tolist(), component.tolist(), strict=True))} | {i: (0, i) for i, _ in odd}


def test_revisits(spark):
    rows = [(1, "http://www.A.org/x#1", 1, "response", {"ETag": "e", "Date": "old", "Content-Type": "t"}, "one"), (2, "https://a.org/x", 2, "revisit", {"etag": "e", "date": "new", "content-type": "no"}, None),
            (3, "https://a.org/x", 1, "revisit", {}, None), (4, "https://a.org/x", 3, "revisit", {"ETag": "other"}, None), (5, None, 3, "revisit", None, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, time int, type string, headers map<string,string>, payload string")
    got = {r.record_id: (r.response_id, r.status, r.headers, r.payload) for r in revisits.resolve_revisits(records).collect()}
    assert got == {2: (1, "resolved", {"etag": "e", "date": "new", "content-type": "t"}, "one"), 3: (None, "missing", None, None),
                   4: (1, "changed", None, None), 5: (None, "missing", None, None)}


def test_revisits_of_one_address_over_many_ranges(spark):
    rng = np.random.default_rng(6)
    rows = [(i, f"http://{'hot' if i % 3 else i % 5}.org/", int(rng.integers(400)), "response" if rng.random() < 0.1 else "revisit", {}, str(i)) for i in range(3000)]
    before = {}
    for i, url, time, kind, _, _ in rows:
        if kind == "revisit":
            earlier = [(t, k) for k, u, t, other, _, _ in rows if u == url and other == "response" and t < time]
            before[i] = max(earlier)[1] if earlier else None
    previous = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all ranges apart
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        records = spark.createDataFrame(rows, "record_id long, url string, time int, type string, headers map<string,string>, payload string")
        assert {r.record_id: r.response_id for r in revisits.resolve_revisits(records).collect()} == before
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_duplicates.drop_near_duplicates(none).count() == mixing.take_copies(none).count() == quality_rules.keep_passing(none).count() == 0
    assert packing.pack_documents(none, Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").count() == 0
    model, counts = maxent_lm.train(none)
    assert maxent_lm.score_texts(none, model, counts).count() == 0
    assert embedding_duplicates.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
