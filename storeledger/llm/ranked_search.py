"""Ranked lexical search by best-first intervals of documents.

Every query is searched for in all documents, and the best few are returned with
exact scores. The documents' counts of the queries' terms are stored first, and
global counts of documents and terms come from there. Tasks then take shards of
them and hold a posting list per term, sorted by document, with the impact of the
term in each document.

A range-maximum table over each list gives the largest impact within any interval
of documents at once. The sum of these maxima bounds every score in the interval.
The search starts with the interval of all documents and always opens those with
the highest bounds. Opening one scores the document where the term that matters
most has its largest impact, and leaves the intervals to the left and right of it.
Short intervals are scored in full. What can't reach the best few is never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.words import pieces
from storeledger.session import new_run_dir

#: Characters of queries that are searched for at once.
BLOCK_CHARS = 1 << 24
#: Postings of one shard.
SHARD_POSTINGS = 1 << 20
#: Intervals of so many documents are scored in full, and so many are opened at once.
SHORT, OPENED = 64, 64


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the queries, in blocks of bounded size."""
    ids, texts, held = [], [], 0
    for query, text in queries.toLocalIterator():
        ids.append(query)
        texts.append(text or "")
        held += len(texts[-1])
        if held > BLOCK_CHARS:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def _count(shared):
    """``(doc_id, n, terms, times)``: how often each known term is in each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for piece in pieces(batch.column(1), bare=True):
                words, texts = piece.hashes(), len(piece.counts)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                there = known[at] == words
                found, times = np.unique(piece.text_index()[there] * len(known) + at[there], return_counts=True)
                owner, terms = np.divmod(found, len(known))
                bounds = pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, texts), pa.array(piece.counts.astype(np.int64)),
                     pa.ListArray.from_arrays(bounds, pa.array(terms.astype(np.int32))), pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int64)))],
                    names=["doc_id", "n", "terms", "times"])
    return run


class Shard:
    """Posting lists of some documents, end to end by term, with range maxima.

    ``maxima[j][i]`` is the place of the largest impact among the ``2**j`` postings
    from ``i`` on. Equal impacts are told apart by chance, so that intervals are
    split near the middle as often as not.
    """

    def __init__(self, count: int, owner: np.ndarray, terms: np.ndarray, impact: np.ndarray) -> None:
        self.count = count
        keys = terms.astype(np.int64) * count + owner
        order = np.argsort(keys, kind="stable")
        self.keys, self.docs, self.impact = np.append(keys[order], np.iinfo(np.int64).max), owner[order], np.append(impact[order], 0)
        height = (self.impact[:-1] << 20) + np.random.default_rng(len(keys)).integers(1 << 20, size=len(keys))
        self.maxima = [np.arange(len(keys), dtype=np.int32)]
        while 2 << (len(self.maxima) - 1) <= min(count, len(keys)):
            below, step = self.maxima[-1], 1 << (len(self.maxima) - 1)
            left, right = below[:-step], below[step:]
            self.maxima.append(np.where(height[left] >= height[right], left, right))
        # One table; the missing ends of higher rows are never asked for.
        table = np.zeros((len(self.maxima), len(keys)), dtype=np.int32)
        for row, places in zip(table, self.maxima, strict=True):
            row[:len(places)] = places
        self.maxima, self.height = table, height

    def _largest(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the largest impact in each range of a list, and whether the range has any."""
        some = end > begin
        begin, size = np.where(some, begin, 0), np.where(some, end - begin, 1)
        row = np.frexp(size.astype(float))[1] - 1
        left, right = self.maxima[row, begin], self.maxima[row, begin + size - (1 << row)]
        return np.where(self.height[left] >= self.height[right], left, right), some

    def search(self, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` best documents for weighted terms and their scores above 0, equal ones in order."""
        docs, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        base = terms.astype(np.int64) * self.count
        begin, end = (np.searchsorted(self.keys, base + x)[None, :] for x in (0, self.count))
        if not len(self.docs) or not len(terms):
            return docs, scores
        # Waiting intervals: their bounds, first and last documents + 1, the document to split at, and ranges of the lists.
        waiting = self._bounded(np.array([0]), np.array([self.count]), begin, end, weights)
        while True:
            bound, low = waiting[0], waiting[1]
            open_ = bound > 0
            if len(docs) == most:
                open_ &= (bound > scores[-1]) | (bound == scores[-1]) & (low < docs[-1])
            if not open_.any():
                return docs, scores
            waiting = [x[open_] for x in waiting]
            best = np.argsort(-waiting[0], kind="stable")
            now, later = ([x[part] for x in waiting] for part in (best[:OPENED], best[OPENED:]))
            short = now[2] - now[1] <= SHORT
            _, low, high, split, begin, end = now
            found = [self._score_all(low[short], begin[short], end[short], weights)]
            low, high, split, begin, end = (x[~short] for x in (low, high, split, begin, end))
            if len(low):
                at = np.searchsorted(self.keys, base + split[:, None])
                there = self.keys[at] == base + split[:, None]
                found.append((split, (self.impact[at] * there) @ weights))
                parts = self._bounded(np.concatenate([low, split + 1]), np.concatenate([split, high]),
                                      np.concatenate([begin, at + there]), np.concatenate([at, end]), weights)
                later = [np.concatenate(pair) for pair in zip(later, parts, strict=True)]
            waiting = later
            docs, scores = (np.concatenate([old, *new]) for old, new in zip((docs, scores), zip(*found, strict=True), strict=True))
            first = np.lexsort((docs, -scores))[:most]
            first = first[scores[first] > 0]
            docs, scores = docs[first], scores[first]

    def _bounded(self, low: np.ndarray, high: np.ndarray, begin: np.ndarray, end: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        places, some = self._largest(begin, end)
        part = np.where(some, self.impact[places] * weights, 0)
        split = self.docs[places[np.arange(len(low)), np.argmax(part, axis=1)]]
        return [part.sum(axis=1), low, high, split, begin, end]

    def _score_all(self, low: np.ndarray, begin: np.ndarray, end: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every document with a term in short intervals, and its score."""
        sizes = (end - begin).ravel()
        places = np.repeat(begin.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        interval, term = (np.repeat(x.ravel(), sizes) for x in np.indices(begin.shape))
        slot = interval * SHORT + self.docs[places] - low[interval]
        # Sums stay far below 2**53 and so are exact.
        total = np.bincount(slot, self.impact[places] * weights[term], minlength=len(low) * SHORT).astype(np.int64)
        slots = np.flatnonzero(total)
        return low[slots // SHORT] + slots % SHORT, total[slots]


def _search(shared, documents: int, length: int, most: int, shard_postings: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        held, postings = [], 0

        def out() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()  # nulls come last
            terms, times = (table[c].combine_chunks() for c in ("terms", "times"))
            owner = np.repeat(np.arange(len(table)), np.diff(terms.offsets.to_numpy()))
            times, n = times.flatten().to_numpy(), table["n"].to_numpy()[owner]
            impact = 1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * n * documents // length))
            shard = Shard(len(table), owner, terms.flatten().to_numpy(), impact)
            found = [shard.search(terms, weights, most) for terms, weights in queries]
            number = np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found])
            docs, scores = (np.concatenate(x) for x in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(number), ids.take(pa.array(number)), table["doc_id"].combine_chunks().take(pa.array(docs)), pa.array(scores)],
                                              names=["number", "item_id", "doc_id", "score"])

        for batch in batches:
            for lo in range(0, len(batch), 1000):
                held.append(batch.slice(lo, 1000))
                postings += len(held[-1].column("terms").flatten())
                if postings >= shard_postings:
                    yield out()
                    held, postings = [], 0
        if held:
            yield out()
    return run


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each query: ``(item_id, rank, doc_id, score)``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    Terms are runs of ASCII letters, digits and other characters beyond ASCII, with
    A-Z lower-cased. A term's weight grows with its rarity among documents, its
    impact with its part in a document; scores are sums of whole numbers over the
    query's terms, repeats included, and equal scores rank by ascending ``doc_id``.

    Documents that share no term with a query aren't ranked for it. Null texts have
    no terms. Repeated rows are documents and queries of their own; a document
    without an id ranks behind equals. Other columns are ignored.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "ranked-search")
    kinds = dict(docs.dtypes)["doc_id"], dict(queries.dtypes)["item_id"]
    results = []
    for block, (ids, texts) in enumerate(_query_blocks(queries.select("item_id", "text"))):
        split = [piece.hashes()[piece.text_index() == i] for piece in pieces(pa.array(texts, pa.string()), bare=True) for i in range(len(piece.counts))]
        known = np.unique(np.concatenate(split))
        if not len(known):
            continue
        (docs.select("doc_id", "text").mapInArrow(_count(spark.sparkContext.broadcast(known)), f"doc_id {kinds[0]}, n long, terms array<int>, times array<long>")
         .write.parquet(f"{run}/counts-{block}"))
        counts = spark.read.parquet(f"{run}/counts-{block}")
        documents, length = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
        # One row for each term of the queries.
        seen = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        often = np.zeros(len(known), dtype=np.int64)
        often[seen["term"].to_numpy()] = seen["count"].to_numpy()
        rarity = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in often.tolist()], dtype=np.int64)
        wanted = []
        for words in split:
            terms, times = np.unique(np.searchsorted(known, words), return_counts=True)
            wanted.append((terms, rarity[terms] * times))
        item_ids = pa.array(ids, spark.createDataFrame([], f"item_id {kinds[1]}").toArrow().schema.field(0).type)
        shared = spark.sparkContext.broadcast((item_ids, wanted))
        results.append(counts.where(F.size("terms") > 0).mapInArrow(
            _search(shared, documents, length, most, SHARD_POSTINGS), f"number long, item_id {kinds[1]}, doc_id {kinds[0]}, score long").withColumn("block", F.lit(block)))
    if not results:
        return spark.createDataFrame([], f"item_id {kinds[1]}, rank int, doc_id {kinds[0]}, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    place = F.row_number().over(Window.partitionBy("block", "number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
