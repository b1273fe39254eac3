"""A hashed maximum-entropy language model of words.

The next word is predicted in two steps, its class and then its place in the
class, each by a softmax over a few numbers. What speaks for each outcome is the
sum of weights of the context's features: the last word, the last two together, and
the one before the last without it. Single words count by their outcome, which rare
words share; the last word and the last two also count as they are, hashed into a
table that grows with the number of types.

The most frequent words and the end of a text are outcomes of their own. All
other words are grouped by their last letter, which tells much about language and
word form, and share their group's chance by how often they occur. Those counts
cover every word of the training texts, however many there are.

Weights start from plain word frequencies. Every task then follows the gradient
over its own training texts. The changes of each feature are averaged, by number of
words, over the tasks that saw it. Until it settles, a weight moves with the root of
its steps, so the average counts by the root of the number of tasks that it would have
taken to settle; a weight that has settled in every task counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.words import Piece, mix, pieces
from storeledger.session import new_run_dir

CLASSES = MEMBERS = 32
_OUTCOMES = CLASSES * MEMBERS
_GROUPS = 32                      # the last class: words by their last letter
_HEAD = _OUTCOMES - _GROUPS - 1   # frequent words; outcome 0 is the end of a text
_START = _OUTCOMES
MEMBER_ROWS = 1 << 16
#: The classes' table has a row for about eight types of the corpus, as powers of two
#: within these bounds. Beyond the upper one, which keeps a task's copy at 8 MB, rare
#: features share rows.
LEAST_ROWS, MOST_ROWS = 1 << 12, 1 << 16
#: Words whose counts every task has at hand; the counts of others are joined.
AT_HAND = 1 << 18
BATCH = 8192
RATE, CALM = 0.5, 10.0
#: Squared gradients of a feature, summed over its steps, at which it has settled.
SETTLED = 30.0
_LOG = np.log(10)
_ONES = np.ones(MEMBERS, dtype=np.float32)


def word_keys(piece: Piece) -> np.ndarray:
    """A hash for each word, its lowest five bits telling the last letter."""
    last = piece.data[piece.ends - 1] if len(piece.ends) else piece.data[:0]
    before = piece.data[np.maximum(piece.ends - 2, piece.starts)] if len(piece.ends) else last
    mark = (last < 48) | ((last > 57) & (last < 97))
    letter = np.where(mark, before, last) & np.uint8(_GROUPS - 1)
    return (piece.hashes() & ~np.uint64(_GROUPS - 1)) | letter.astype(np.uint64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    def out():
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["word", "n"])
    for batch in batches:
        for piece in pieces(batch.column(0)):
            held.append(word_keys(piece))
            size += len(held[-1])
            if size > 1 << 21:
                yield out()
                held, size = [], 0
    if held:
        yield out()


@dataclass
class MaxentModel:
    """Weights and counts, all of bounded size whatever the corpus."""

    tokens: int                # of the training texts, ends included
    types: int
    texts: int
    words: np.ndarray          # sorted keys of the words at hand
    counts: np.ndarray
    outcomes: np.ndarray       # of the words at hand
    group_sizes: np.ndarray    # tokens and types + 1 of each group
    by_class: np.ndarray
    by_member: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The outcome of each word, and its count or -1 if that is not at hand."""
        group = (_OUTCOMES - _GROUPS) + (keys & np.uint64(_GROUPS - 1)).astype(np.int64)
        if not len(self.words):
            return group, np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        there = self.words[at] == keys
        return np.where(there, self.outcomes[at], group), np.where(there, self.counts[at], -1)


def _with_ends(values: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """A value for each word and ``end`` after each text."""
    out = np.full(len(values) + len(counts), end, dtype=np.int64)
    out[np.arange(len(values)) + np.repeat(np.arange(len(counts)), counts)] = values
    return out


def _features(outcomes: np.ndarray, keys: np.ndarray, counts: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each outcome's context: those for classes (as rows of
    their table), and those for members (to be combined with a class).

    ``keys`` are the words' hashes, ``rows`` the length of the classes' table."""
    begin = np.cumsum(counts + 1) - counts - 1

    def before(values: np.ndarray, back: int) -> np.ndarray:
        x = np.full(len(values), _START, dtype=np.int64)
        x[back:] = values[:-back]
        for i in range(back):
            at = begin + i
            x[at[at < begin + counts + 1]] = _START
        return x

    one, two = before(outcomes, 1), before(outcomes, 2)
    last, other = before(keys, 1).view(np.uint64), before(keys, 2).view(np.uint64)
    wide = _START + 1
    first = 2 * wide + 1
    word = mix(last) % np.uint64(rows - first) + np.uint64(first)
    pair = mix(mix(last) + other) % np.uint64(rows - first) + np.uint64(first)
    return (np.stack([np.zeros_like(one), one + 1, two + wide + 1, word.astype(np.int64), pair.astype(np.int64)], axis=1),
            np.stack([one + 1, two + wide + 1], axis=1))


def _member_rows(features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Rows of the members' table: the class's own one, and hashed ones."""
    hashed = mix((features * CLASSES + classes[:, None]).astype(np.uint64)) % np.uint64(MEMBER_ROWS - CLASSES)
    return np.concatenate([classes[:, None], hashed.astype(np.int64) + CLASSES], axis=1)


def _log_softmax(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = table[rows[:, 0]]
    for i in range(1, rows.shape[1]):
        total += table[rows[:, i]]
    # The sums start from log frequencies and stay far from overflow.
    total -= np.log(np.exp(total) @ _ONES)[:, None]
    return total


def _follow(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, right: np.ndarray) -> None:
    """One step along the gradient of a batch, with a rate for each weight."""
    slope = -np.exp(_log_softmax(table, rows))
    slope[np.arange(len(right)), right] += 1
    flat = rows[:, 1:].ravel()  # the first row holds plain frequencies and stays
    order = np.argsort(flat.astype(np.uint16), kind="stable")
    places = flat[order]
    first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    sums = np.add.reduceat(slope[order // (rows.shape[1] - 1)], first, axis=0)
    places = places[first]
    squares[places] += sums * sums
    table[places] += RATE * sums / np.sqrt(squares[places] + CALM)


def _train(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = shared.value, 0
        tables = [model.by_class.copy(), model.by_member.copy()]
        squares = [np.zeros_like(t) for t in tables]
        for batch in batches:
            for piece in pieces(batch.column(0)):
                keys = word_keys(piece)
                outcomes = _with_ends(model.look_up(keys)[0], piece.counts, 0)
                for_class, for_member = _features(outcomes, _with_ends(keys.view(np.int64), piece.counts, 0), piece.counts, len(model.by_class))
                for lo in range(0, len(outcomes), BATCH):
                    part = slice(lo, lo + BATCH)
                    classes, members = np.divmod(outcomes[part], MEMBERS)
                    _follow(tables[0], squares[0], for_class[part], classes)
                    _follow(tables[1], squares[1], _member_rows(for_member[part], classes), members)
                seen += len(outcomes)
        if seen:
            change = np.concatenate([tables[0] - model.by_class, tables[1] - model.by_member])
            seen_rows = np.concatenate([s.mean(axis=1) for s in squares])
            strips = range(0, len(change), 1024)
            yield pa.RecordBatch.from_arrays(
                [pa.array(strips, pa.int32()), pa.array([seen] * len(strips), pa.int64()),
                 pa.array([change[i:i + 1024].astype(np.float16).tobytes() for i in strips], pa.binary()),
                 pa.array([seen_rows[i:i + 1024].tobytes() for i in strips], pa.binary())], names=["strip", "tokens", "change", "rows"])
    return run


def _average(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, tokens, tasks, squares = 0.0, 0.0, 0, 0.0
    for batch in batches:
        for n, change, rows in zip(batch.column("tokens").to_pylist(), batch.column("change"), batch.column("rows"), strict=True):
            rows = np.frombuffer(rows.as_buffer(), dtype=np.float32)[:, None]
            total = total + np.frombuffer(change.as_buffer(), dtype=np.float16).astype(np.float64).reshape(len(rows), -1) * n
            tokens = tokens + (rows > 0) * float(n)
            tasks = tasks + (rows > 0)
            squares = squares + rows
    mean = squares / np.maximum(tasks, 1)
    total *= np.sqrt(np.clip(1 + SETTLED / np.maximum(mean, 1e-9), 1, np.maximum(tasks, 1)))
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([(total / np.maximum(tokens, 1)).astype(np.float32).tobytes()], pa.binary())],
                                     names=["strip", "change"])


def _start(counts: DataFrame, texts: int) -> MaxentModel:
    """The model that knows word frequencies but no context."""
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # The lowest count at which the words still fit; few different counts are high.
    least, room = 1, AT_HAND
    for n, words in sorted(counts.groupBy("n").count().where("n > 1").collect(), reverse=True):
        room -= words
        if room < 0:
            break
        least = n
    at_hand = counts.where(F.col("n") >= max(least, 2)).toArrow()
    words, n = at_hand.column("word").to_numpy().view(np.uint64), at_hand.column("n").to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    outcomes = (_OUTCOMES - _GROUPS) + (words & np.uint64(_GROUPS - 1)).astype(np.int64)
    head = np.lexsort((words, -n))[:_HEAD]
    outcomes[head] = np.arange(1, len(head) + 1)
    sizes = np.zeros((_GROUPS, 2), dtype=np.int64)
    for group, total, distinct in counts.groupBy(F.col("word").bitwiseAND(_GROUPS - 1)).agg(F.sum("n"), F.count(F.lit(1))).collect():
        sizes[group] = total, distinct
    np.subtract.at(sizes, (words[head] & np.uint64(_GROUPS - 1)).astype(np.int64), np.stack([n[head], np.ones_like(n[head])], axis=1))
    seen = np.zeros(_OUTCOMES)
    seen[0], seen[1:len(head) + 1], seen[-_GROUPS:] = texts + 1, n[head], sizes[:, 0] + 1
    seen = seen.reshape(CLASSES, MEMBERS)
    rows = min(max(1 << (types // 8).bit_length(), LEAST_ROWS), MOST_ROWS)
    by_class, by_member = np.zeros((rows, CLASSES), np.float32), np.zeros((MEMBER_ROWS, MEMBERS), np.float32)
    with np.errstate(divide="ignore"):
        by_class[0] = np.maximum(np.log(seen.sum(axis=1) / seen.sum()), -1e4)
        by_member[:CLASSES] = np.maximum(np.log(seen), -1e4)
    return MaxentModel(tokens + texts, types + (texts > 0), texts, words, n, outcomes, sizes + [0, 1], by_class, by_member)


def train(texts: DataFrame, rounds: int = 1) -> tuple[MaxentModel, DataFrame]:
    """Learn from the column ``text``; a null is an empty text.

    Returns the model and the count of every word, ``(word, n)``.
    """
    spark = texts.sparkSession
    run = new_run_dir(spark, "maxent")
    texts = texts.select("text")
    texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{run}/counts")
    counts = spark.read.parquet(f"{run}/counts")
    model = _start(counts, texts.count())
    for _ in range(rounds):
        changes = texts.mapInArrow(_train(spark.sparkContext.broadcast(model)), "strip int, tokens long, change binary, rows binary")
        strips = changes.groupBy("strip").applyInArrow(_average, "strip int, change binary").toArrow().sort_by("strip")
        if strips.num_rows:
            change = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.float32) for x in strips.column("change")]).reshape(-1, CLASSES)
            model = replace(model, by_class=model.by_class + change[:len(model.by_class)], by_member=model.by_member + change[len(model.by_class):])
    return model, counts


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = shared.value, TaskContext.get().partitionId() << 33
        whole = log10(model.tokens + model.types + 1)
        of_group = np.log10(model.group_sizes.sum(axis=1))
        for batch in batches:
            for piece in pieces(batch.column(1)):
                keys, texts = word_keys(piece), len(piece.counts)
                found, counts = model.look_up(keys)
                outcomes = _with_ends(found, piece.counts, 0)
                for_class, for_member = _features(outcomes, _with_ends(keys.view(np.int64), piece.counts, 0), piece.counts, len(model.by_class))
                chance = np.empty(len(outcomes))
                for lo in range(0, len(outcomes), BATCH):
                    part = slice(lo, lo + BATCH)
                    classes, members = np.divmod(outcomes[part], MEMBERS)
                    at = np.arange(len(classes))
                    chance[part] = _log_softmax(model.by_class, for_class[part])[at, classes]
                    chance[part] += _log_softmax(model.by_member, _member_rows(for_member[part], classes))[at, members]
                # Counts that aren't at hand are added later, as log10(count + 1).
                size = np.log10(np.maximum(counts, 0) + 1.0)
                rare = found >= _OUTCOMES - _GROUPS
                within = np.where(rare, size - of_group[np.where(rare, found - (_OUTCOMES - _GROUPS), 0)], 0.0)
                owner, tokens = piece.text_index(), piece.counts + 1
                score = np.bincount(np.repeat(np.arange(texts), tokens), chance / _LOG, texts) + np.bincount(owner, within, texts)
                base = np.bincount(owner, size, texts) + log10(model.texts + 1) - tokens * whole
                known = np.bincount(owner, counts > 0, texts).astype(np.int64) + (model.texts > 0)
                missing = counts < 0
                bounds = np.concatenate(([0], np.cumsum(np.bincount(owner[missing], minlength=texts)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + texts)), batch.column(0).slice(piece.first, texts), pa.array(tokens.astype(np.int64)),
                     pa.array(known), pa.array(base), pa.array(score), pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[missing].view(np.int64)))],
                    names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "missing"])
                row += texts
    return run


def score_texts(docs: DataFrame, model: MaxentModel, counts: DataFrame) -> DataFrame:
    """The log10 probability of every text, with its end, under the model.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``, a
    row for each row of ``docs``: its words and end, those that occur in the
    training texts, the tokens of those, the probability by word frequency
    alone, and that by the model. A null text is an empty one: just an end.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "maxent-scores")
    (docs.select("doc_id", "text").mapInArrow(
        _score(spark.sparkContext.broadcast(model)),
        f"row long, doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_known long, base_score double, score double, missing array<long>")
     .write.parquet(f"{run}/parts"))
    parts = spark.read.parquet(f"{run}/parts")
    rare = (parts.select("row", F.explode("missing").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("_size"), F.count(F.lit(1)).alias("_known")))
    size = F.coalesce("_size", F.lit(0.0))
    return parts.drop("missing").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + size).alias("base_score"), (F.col("score") + size).alias("score"))
