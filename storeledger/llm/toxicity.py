"""Toxic texts by two Kneser-Ney language models.

One model learns from labelled toxic texts, one from labelled ordinary texts. A
text's evidence is the difference of its two log-likelihoods per word. Both
models count contexts instead of occurrences, in the Kneser-Ney way: a word
counts once for each different word before it, a pair of words once for each
different word before the pair, and only where a text first uses it. So neither a
text copied a thousand times nor one that repeats itself says more than once.

Each class lowers its counts by a discount and adds its share of ``BACKOFF``
contexts that both classes have in common, so an expression seen a few times says
a little and one seen by hundreds of toxic texts alone says much. Pairs fall back
to their last word in the same way. Ratios up to ``APART`` count as equal
likelihoods: topics and languages differ by as much between the classes, and clean
words around an insult don't excuse it. A logistic curve fitted on labelled texts that
the counts left out turns the evidence into a probability; it weighs them by how
common their class is among all labels, whatever part of them was learnt from.

Labels are learnt from a bounded sample, ``max_texts`` of each class, so the
model has a bounded size and is broadcast. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.words import Piece, mix, pieces
from storeledger.session import new_run_dir

DISCOUNT = 0.75
#: Labelled texts of each class that a model learns from.
MAX_TEXTS = 5000
#: Contexts of every expression that the classes share by their sizes.
BACKOFF = 5.0
#: Times that an expression must be likelier in toxic texts to speak for them.
APART = 4.5
_START = np.uint64(1)
_PAIR = np.uint64(0xA24BAED4963EE407)


def _shifted(piece: Piece, words: np.ndarray, by: int) -> np.ndarray:
    """The word hash ``by`` places earlier in the same text, or a start mark."""
    earlier = np.full_like(words, _START)
    earlier[by:] = words[:-by]
    begin, ends = np.cumsum(piece.counts) - piece.counts, np.cumsum(piece.counts)
    for i in range(by):
        at = begin + i
        earlier[at[at < ends]] = _START
    return earlier


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.asarray(batch.column(0))
        for piece in pieces(batch.column(1), bare=True):
            words = piece.hashes()
            classes = np.repeat(toxic[piece.first:piece.first + len(piece.counts)], piece.counts)
            columns = [_shifted(piece, words, 2), _shifted(piece, words, 1), words] if len(words) else [words] * 3
            _, once = np.unique(mix(words + piece.text_index().astype(np.uint64) * _PAIR), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(classes[once]), *(pa.array(c[once].view(np.int64)) for c in columns)],
                                             names=["toxic", "earlier", "before", "word"])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is in sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ToxicityModel:
    """Expressions that toxic texts use more, by sorted hash, with the log of
    their toxic over their ordinary likelihood. All others have the same
    likelihood in both classes, but for pairs that their last word alone would
    put among the first."""

    words: np.ndarray
    word_ratios: np.ndarray
    pairs: np.ndarray
    pair_ratios: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    def evidence(self, piece: Piece) -> np.ndarray:
        """Log-likelihood of each text as toxic less that as ordinary, per word."""
        words = piece.hashes()
        if not len(words):
            return np.zeros(len(piece.counts))
        at, there = _find(self.words, words)
        ratios = np.where(there, self.word_ratios[at], 0.0) if len(self.words) else np.zeros(len(words))
        if len(self.pairs):
            at, there = _find(self.pairs, mix(_shifted(piece, words, 1) * _PAIR + words))
            ratios = np.where(there, self.pair_ratios[at], ratios)
        sums = np.concatenate(([0.0], np.cumsum(ratios)))
        ends = np.cumsum(piece.counts)
        return (sums[ends] - sums[ends - piece.counts]) / np.maximum(piece.counts, 1)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (_scale(evidence) - self.middle), -50, 50)))


def _scale(evidence: np.ndarray) -> np.ndarray:
    """Evidence on a scale of orders of magnitude; long texts have little per word."""
    return np.arcsinh(evidence * 1000)


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicityModel | None:
    """Learn from documents with labels; None if a class has none.

    ``labels`` says by ``doc_id`` whether a document is ``toxic``, 1 or 0; other
    rows are ignored. Up to about ``max_texts`` labels of each class are used,
    chosen by a hash of the id; one in four of them sets the curve, the others
    are counted.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "toxicity")
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = dict(known.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return None
    share = F.when(F.col("toxic") == 1, min(1, max_texts / sizes[1])).otherwise(min(1, max_texts / sizes[0]))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) / share
    # About 2 * max_texts short rows, however many labels there are.
    chosen = F.broadcast(known.withColumn("part", part).where("part < 1"))
    docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("toxic", "text", "part").write.parquet(f"{run}/labelled")
    labelled = spark.read.parquet(f"{run}/labelled")
    counted, rest = labelled.where("part < 0.75"), labelled.where("part >= 0.75")

    triples = (counted.select("toxic", "text").mapInArrow(_contexts, "toxic int, earlier long, before long, word long")
               .groupBy("earlier", "before", "word").agg(F.max(1 - F.col("toxic")).alias("n0"), F.max("toxic").alias("n1")))
    triples.groupBy("before", "word").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).write.parquet(f"{run}/pairs")
    model = _model(spark.read.parquet(f"{run}/pairs"))
    shared = spark.sparkContext.broadcast(model)
    marks = rest.select("toxic", "text").mapInArrow(_evidence(shared), "toxic int, evidence double").toPandas()
    toxic = marks["toxic"].to_numpy()
    weight = np.array([max(1.0, sizes[c] / max_texts) for c in (0, 1)])[toxic] if len(toxic) else np.zeros(0)
    model.slope, model.middle = _curve(marks["evidence"].to_numpy(), toxic, weight)
    return model


def _log_ratio(n0: np.ndarray, n1: np.ndarray, odds: np.ndarray | float, share: float) -> np.ndarray:
    """Log of the toxic over the ordinary likelihood of expressions with these
    counts, where ``odds`` is that ratio for what they fall back to."""
    toxic = np.maximum(n1 - DISCOUNT, 0) / share + BACKOFF * odds
    ordinary = np.maximum(n0 - DISCOUNT, 0) / (1 - share) + BACKOFF
    return np.log(toxic / ordinary)


def _model(pairs: DataFrame) -> ToxicityModel:
    """Turn the contexts of word pairs in each class into a model."""
    words = pairs.groupBy("word").agg(F.count_if(F.col("n0") > 0).alias("n0"), F.count_if(F.col("n1") > 0).alias("n1")).toArrow()
    # One pair in a few is seen more than once; the others add nothing to their words.
    often = pairs.where(F.col("n0") + F.col("n1") > 1).toArrow()
    keys = words.column("word").to_numpy().view(np.uint64)
    n0, n1 = (words.column(c).to_numpy().astype(float) for c in ("n0", "n1"))
    order = np.argsort(keys)
    keys, ratios = keys[order], _log_ratio(n0, n1, 1.0, _share(n0, n1))[order]

    before, last = (often.column(c).to_numpy().view(np.uint64) for c in ("before", "word"))
    p0, p1 = (often.column(c).to_numpy().astype(float) for c in ("n0", "n1"))
    of_word = ratios[_find(keys, last)[0]] if len(last) else np.zeros(0)
    of_pair = _log_ratio(p0, p1, np.exp(of_word), _share(n0, n1))
    ratios, of_word, of_pair = (np.where(x > np.log(APART), x, 0.0) for x in (ratios, of_word, of_pair))
    told, changed = np.flatnonzero(ratios), np.flatnonzero(of_pair != of_word)
    hashes = mix(before * _PAIR + last)[changed]
    order = np.argsort(hashes)
    return ToxicityModel(keys[told], ratios[told], hashes[order], of_pair[changed][order])


def _share(n0: np.ndarray, n1: np.ndarray) -> float:
    """The toxic part of all contexts, away from 0 and 1."""
    return (n1.sum() + 1) / (n0.sum() + n1.sum() + 2)


def _evidence(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1), bare=True):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(piece.counts)), pa.array(shared.value.evidence(piece))], names=["toxic", "evidence"])
    return run


def _curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve through labelled evidence.

    A weak pull towards a flat curve keeps classes that don't overlap finite.
    Where the evidence doesn't rise with the label, no text reaches a half.
    """
    evidence = _scale(evidence)
    nothing = 1.0, float(evidence.max(initial=0.0)) + 10.0
    if not 0 < toxic.sum() < len(toxic) or evidence.std() < 1e-9:
        return nothing
    centre, spread = evidence.mean(), evidence.std()
    x = np.stack([(evidence - centre) / spread, np.ones(len(evidence))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-6])
        step = np.linalg.solve(hessian, x.T @ (weight * (toxic - p)) - np.array([1e-2, 1e-6]) * w)
        w += np.clip(step, -2, 2)
    return (float(w[0] / spread), float(centre - w[1] / w[0] * spread)) if w[0] > 1e-3 else nothing


def toxicity(spark: SparkSession, model: ToxicityModel | None, text: str = "text") -> Column:
    """The toxicity of a text column, from 0 to 1.

    A null or blank text has no evidence either way. Without a model every text
    scores 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.evidence(piece) for piece in pieces(texts, bare=True)]
        return pa.array(shared.value.probability(np.concatenate(found) if found else np.zeros(0)))

    return score(F.col(f"`{text}`"))
