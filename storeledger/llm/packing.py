"""Training sequences filled with lexically related documents.

Documents become token ids with an end mark. Every full window of a long document
is a sequence by itself; what is left at its end is packed with the ends of others.

Ends are first brought in order of their rarest terms that others have as well, so
that those with a rare term in common are stored side by side, and tasks get ranges
of that order. A task holds a shard of the inverted index: the ``POOL`` ends next in
order, with BM25 weights whose document frequencies are counted over all ends. The
next end opens a sequence, the index returns the unused ends nearest to it by its
``SEED_TERMS`` rarest terms, and they fill the window from the best one on. The last
one is cut to fit, and its rest opens the next sequence. When most of a shard is
used, further ends take the places of the used ones.

So the work grows with the number of documents, and no task or driver holds more
than one shard. What remains at the end of each task is packed once more together.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import new_run_dir, rows_at_once

END = 0
#: Ends in one shard of the index, and how many of them may be left when it is filled up.
POOL, LEFT = 8192, 2048
#: Whole texts that a task takes at once.
TEXTS = 500
#: Terms that a seed is looked up by, and terms that order the ends.
SEED_TERMS, ORDER_TERMS = 32, 3
#: Neighbours that are sorted at once; a window seldom needs more.
NEAR = 64
#: Windows of remaining ends that one task packs at the end.
LAST_WINDOWS = 1000
K1, B = 1.2, 0.75
#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's mark between texts has the id after the last rank, also inside a text.
BETWEEN = "<|endoftext|>"
_PIECE = "doc_id {id}, doc_tokens long, start long, ids binary"
_COLUMNS = ["doc_id", "doc_tokens", "start", "ids"]


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("documents", pat_str=SPLIT, special_tokens={BETWEEN: len(known)}, mergeable_ranks=known)


def _tokenize(ranks, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            rows, sizes, starts, ids, held = [], [], [], [], 0
            texts = batch.column(1)
            for i in range(len(texts)):
                tokens = np.append(encoder.encode_to_numpy(texts[i].as_py() or "", allowed_special="all"), np.uint32(END)).astype("<u4")
                for start in range(0, len(tokens), window):
                    rows.append(i)
                    sizes.append(len(tokens))
                    starts.append(start)
                    ids.append(tokens[start:start + window].tobytes())
                held += len(tokens)
                if held > 1 << 21 or i == len(texts) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(sizes, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], names=_COLUMNS)
                    rows, sizes, starts, ids, held = [], [], [], [], 0
    return run


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids in batch.column(0):
            terms = np.unique(np.frombuffer(ids.as_buffer(), dtype="<u4"))
            if len(terms) and terms[-1] >= len(seen):
                seen = np.concatenate([seen, np.zeros(int(terms[-1]) + 1 - len(seen), dtype=np.int64)])
            seen[terms] += 1
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(seen[found])], names=["term", "documents"])


def _with_order(often):
    """Each end with its rarest terms that other ends have too, the rarest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.zeros((len(batch), ORDER_TERMS), dtype=np.int32)
            for i, ids in enumerate(batch.column(3)):
                terms = np.unique(np.frombuffer(ids.as_buffer(), dtype="<u4"))
                count = often.value[terms]
                terms, count = terms[count > 1], count[count > 1]
                best = terms[np.argsort(count, kind="stable")[:ORDER_TERMS]]
                order[i, :len(best)] = best
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(order[:, k]) for k in range(ORDER_TERMS))],
                                             names=[*_COLUMNS, *(f"term_{k}" for k in range(ORDER_TERMS))])
    return run


class Index:
    """A shard of the inverted index: BM25 weights of its texts by term."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean_length: float) -> None:
        self.count = len(texts)
        lengths = np.array([len(text) for text in texts])
        found, times = np.unique(np.repeat(np.arange(len(texts)), lengths) << 32 | np.concatenate(texts), return_counts=True)
        owner, terms = found >> 32, found & 0xFFFFFFFF
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        self.seeds = [part[np.argsort(-rarity[part], kind="stable")[:SEED_TERMS]]
                      for part in (terms[bounds[i]:bounds[i + 1]] for i in range(len(texts)))]
        weight = rarity[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[owner] / mean_length))
        order = np.argsort(terms, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.known, first = np.unique(terms[order], return_index=True)
        self.first = np.append(first, len(terms))

    def scores(self, text: int) -> np.ndarray:
        """The BM25 score of every text for the rarest terms of one."""
        at = np.searchsorted(self.known, self.seeds[text])
        begin, sizes = self.first[at], self.first[at + 1] - self.first[at]
        places = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.owner[places], self.weight[places], minlength=self.count)


def _nearest(scores: np.ndarray, unused: np.ndarray) -> Iterator[int]:
    """Unused texts, the best first."""
    rest = np.flatnonzero(unused)
    while len(rest):
        values = scores[rest]
        best = np.argpartition(-values, NEAR)[:NEAR] if len(rest) > NEAR else np.arange(len(rest))
        yield from rest[best[np.argsort(-values[best], kind="stable")]].tolist()
        rest = np.delete(rest, best)


def fill(texts: list[np.ndarray], begin: np.ndarray, index: Index, window: int, keep: int = 0) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of ``(text, from, to)`` until at most ``keep`` texts are unused.

    ``begin`` says how much of each text is used and is brought up to date. With
    ``keep`` 0 the sequences hold every token once, and only the last may be short.
    """
    left = np.array([len(text) for text in texts]) - begin
    count, first, seed = int(np.count_nonzero(left)), 0, None
    while count > keep:
        if seed is None:
            first += int(np.argmax(left[first:] > 0))
            seed = first
        sequence, room, text = [], window, seed
        near = None
        while True:
            take = min(room, int(left[text]))
            sequence.append((text, int(begin[text]), int(begin[text]) + take))
            begin[text] += take
            left[text] -= take
            room -= take
            count -= not left[text]
            if not room or not count:
                break
            near = near or _nearest(index.scores(seed), left > 0)
            text = next(near)
        yield sequence
        # The rest of a text that was cut comes next.
        seed = text if left[text] else None


def _pack(rarity, mean_length: float, window: int, last: bool):
    """Fill sequences from a stream of ends in order.

    A short last sequence of a task has no number unless this is the ``last`` time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, begin = None, np.zeros(0, dtype=np.int64)

        def out(keep: int) -> Iterator[pa.RecordBatch]:
            nonlocal held, begin, number
            texts = [np.frombuffer(x.as_buffer(), dtype="<u4") for x in held.column("ids")]
            starts = np.asarray(held.column("start"))
            pieces = []
            for sequence in fill(texts, begin, Index(texts, rarity.value, mean_length), window, keep):
                offset, whole = 0, sum(end - start for _, start, end in sequence) == window
                for text, start, end in sequence:
                    pieces.append((text, starts[text] + start, texts[text][start:end].tobytes(), number * 4 + 1 + last if whole or last else None, offset))
                    offset += end - start
                number += 1
            for lo in range(0, len(pieces), 4096):
                rows, firsts, ids, numbers, offsets = zip(*pieces[lo:lo + 4096], strict=True)
                part = held.select(_COLUMNS[:2]).take(pa.array(rows)).combine_chunks()
                columns = [c.chunk(0) for c in part.columns]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(firsts, pa.int64()), pa.array(ids, pa.binary()), pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())],
                                                 names=[*_COLUMNS, "sequence_id", "offset"])
            unused = np.flatnonzero(begin < [len(text) for text in texts])
            held, begin = held.take(pa.array(unused)), begin[unused]

        for batch in batches:
            for lo in range(0, len(batch), POOL - LEFT):
                more = pa.Table.from_batches([batch.slice(lo, POOL - LEFT)]).select(_COLUMNS)
                held = more if held is None else pa.concat_tables([held, more])
                begin = np.concatenate([begin, np.zeros(len(more), dtype=np.int64)])
                if len(held) >= POOL:
                    yield from out(LEFT)
        if held is not None and len(held):
            yield from out(0)
    return run


def pack_documents(docs: DataFrame, ranks_file: str | Path, window: int = 1024) -> DataFrame:
    """Pack ``(doc_id, text)`` into sequences of at most ``window`` tokens.

    ``ranks_file`` is a byte-pair vocabulary, a line with a token in base64 and
    its rank for each id. Returns a row for each piece of a document:
    ``(doc_id, doc_tokens, start, ids, sequence_id, offset)``. ``ids`` holds
    the piece's ids as little-endian unsigned 32-bit numbers, ``start`` and
    ``offset`` are its places in the document and in the sequence, and
    ``doc_tokens`` counts the document's ids with the end mark.

    A null or empty text is only an end mark. Repeated rows are packed each,
    rows without an id as well. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "packing")
    ranks = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())
    piece = _PIECE.format(id=dict(docs.dtypes)["doc_id"])
    packed = f"{piece}, sequence_id long, offset long"
    with rows_at_once(spark, TEXTS):
        docs.select("doc_id", "text").mapInArrow(_tokenize(ranks, window), piece).write.parquet(f"{run}/windows")
    windows = spark.read.parquet(f"{run}/windows")
    short = F.length("ids") < 4 * window
    full = windows.where(~short).withColumn("sequence_id", F.monotonically_increasing_id() * 4).withColumn("offset", F.lit(0).cast("long"))
    rest = windows.where(short)
    count, tokens = rest.agg(F.count(F.lit(1)), F.sum(F.length("ids") / 4)).first()
    if not count:
        return full
    # One row for each id of the vocabulary that occurs.
    known = rest.select("ids").mapInArrow(_frequencies, "term int, documents long").groupBy("term").agg(F.sum("documents").alias("n")).toPandas()
    often = np.zeros(int(known["term"].max()) + 1)
    often[known["term"]] = known["n"]
    rarity = spark.sparkContext.broadcast(np.log(1 + (count - often + 0.5) / (often + 0.5)))

    order = [f"term_{k}" for k in range(ORDER_TERMS)]
    # The hash divides copies of one text among tasks.
    order.append(F.xxhash64("doc_id", "start"))
    ordered = (rest.mapInArrow(_with_order(spark.sparkContext.broadcast(often)), f"{piece}, {', '.join(f'{term} int' for term in order[:-1])}")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    ordered.mapInArrow(_pack(rarity, tokens / count, window, False), packed).write.parquet(f"{run}/first")
    first = spark.read.parquet(f"{run}/first")
    left = first.where("sequence_id is null")
    tasks = -(-int(left.agg(F.coalesce(F.sum(F.length("ids") / 4), F.lit(0))).first()[0]) // (LAST_WINDOWS * window))
    left.select(_COLUMNS).coalesce(max(tasks, 1)).mapInArrow(_pack(rarity, tokens / count, window, True), packed).write.parquet(f"{run}/last")
    return full.unionByName(first.where("sequence_id is not null")).unionByName(spark.read.parquet(f"{run}/last"))
