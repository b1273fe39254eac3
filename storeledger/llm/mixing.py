"""Document rates that mix sources to target shares of tokens.

Each source shall contribute a given number of tokens. Of all rates that do so,
entropy balancing picks those closest to taking every document once: the rates
are exponentials of a multiplier for each constraint. The multipliers solve a
convex problem by Newton's method; its gradient and its matrix of second
derivatives are summed by Spark over the documents, grouped beforehand by the
constraints they fall under. Only sums per constraint reach the driver.

Rates then become whole numbers of copies. Within groups of one source, from the
longest document to the shortest, a document gets its extra copy as soon as half of
it is owed. What one very long document leaves open or takes too much changes the
rate of all shorter ones, so what a group takes misses its due by no more than a
short document.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import new_run_dir

GROUP_ROWS = 20_000


def share_out(sizes: Mapping[str | None, int], weights: Sequence[float], most: float) -> dict[str | None, float]:
    """Targets that divide the total size among sources by weight.

    Sources in code point order, a null one last, take the weights in turn. No
    target exceeds ``most`` times its source's size; what is cut off goes to
    the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, open_ = float(sum(sizes.values())), {}, list(order)
    while open_:
        whole = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / whole > most * sizes[s]]
        if not full:
            targets |= {s: left * weight[s] / whole for s in open_}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return targets


def balance(sized: DataFrame, targets: Mapping[str, Mapping[str | None, float]], most: float,
            rounds: int = 60, tolerance: float = 1e-9) -> dict[str, dict[str | None, float]]:
    """The multiplier of every constraint, by column and value.

    ``sized`` has a column ``size``; ``targets`` gives, for one or more of its
    other columns, the tokens to take from the rows with each value. A row's
    rate is the exponential of the sum of its multipliers. Values with no
    tokens or a target of zero get minus infinity, a rate of zero.
    """
    columns = list(targets)
    cells = sized.groupBy(*columns).agg(F.sum("size").cast("double").alias("tokens")).checkpoint()
    there = {c: {r[0] for r in cells.where("tokens > 0").select(c).distinct().collect()} for c in columns}
    places = [(c, v) for c in columns for v, t in targets[c].items() if t > 0 and v in there[c]]
    spark = sized.sparkSession
    at = np.zeros(len(places))
    want = np.array([targets[c][v] for c, v in places])
    for _ in range(rounds if places else 0):
        rated = cells
        for c in columns:
            rows = [(v, i, float(at[i])) for i, (column, v) in enumerate(places) if column == c]
            known = spark.createDataFrame(rows, f"_v {dict(cells.dtypes)[c]}, _i_{c} int, _at_{c} double")
            rated = rated.join(known, F.col(c).eqNullSafe(F.col("_v"))).drop("_v")
        mass = F.col("tokens") * F.exp(sum((F.col(f"_at_{c}") for c in columns), F.lit(0.0)))
        if len(columns) == 1:  # constraints that share no row: the matrix is diagonal
            reached = np.zeros(len(places))
            for i, value in rated.groupBy(f"_i_{columns[0]}").agg(F.sum(mass)).collect():
                reached[i] = value
            missing = want - reached
            step = missing / reached
        else:
            places_of = F.array(*(F.col(f"_i_{c}") for c in columns))
            pairs = (rated.select(mass.alias("mass"), places_of.alias("all")).select("mass", "all", F.explode("all").alias("i"))
                     .select("mass", "i", F.explode("all").alias("j")).groupBy("i", "j").agg(F.sum("mass").alias("mass")))
            matrix = np.zeros((len(places), len(places)))
            for i, j, value in pairs.collect():
                matrix[i, j] = value
            missing = want - np.diag(matrix)
            step = np.linalg.lstsq(matrix, missing, rcond=None)[0]
        if np.all(np.abs(missing) <= tolerance * want):
            break
        at += np.clip(step, -2, 2)
    found = {c: dict.fromkeys(targets[c], float("-inf")) for c in columns}
    for (c, v), value in zip(places, at, strict=True):
        found[c][v] = min(float(value), float(np.log(most))) if len(columns) == 1 else float(value)
    return found


def _copies(most: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # ``due`` and ``left`` are the tokens that the rest of a group shall give and has.
        group, owed, due, left = None, 0.0, 0.0, 0
        for frame in frames:
            copies = []
            for key, size, rate, total in zip(zip(frame["_source"], frame["_group"], strict=True), frame["size"], frame["rate"], frame["total"], strict=True):
                if key != group:
                    group, owed, due, left = key, 0.0, rate * total, total
                if not size:
                    copies.append(min(round(rate), most))
                    continue
                now = min(max(due / left, 0.0), most)
                whole = floor(now + 1e-9)
                left -= size
                # What one document more than this owes is in the rate already.
                owed = min(max(owed, -size), size) + max(now - whole, 0.0) * size
                others_do = (whole + 1) * size > due and due - whole * size <= most * left
                extra = owed >= size / 2 and whole < most and not others_do
                owed -= size * extra
                due -= size * (whole + extra)
                copies.append(whole + extra)
            yield frame.assign(copies=copies)[["doc_id", "source", "size", "copies"]]
    return run


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How often to take each document so that sources meet their targets.

    Targets come from :func:`share_out` over the sources' words. Returns
    ``(doc_id, source, size, source_size, target, copies)``, a row for each row
    of ``docs``: its number of words, those of its source, the source's target
    and a number of copies from 0 to ``most``. Runs over the same rows agree.

    A null source is a source. A null or blank text has size 0 and no effect. An
    empty table gives an empty result. Repeated rows are decided one by one.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "mixing")
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), "")).cast("long")
    docs.select("doc_id", "source", words.alias("size")).write.parquet(f"{run}/sizes")
    sized = spark.read.parquet(f"{run}/sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("tokens"), F.count(F.lit(1)).alias("rows")).collect()
    targets = share_out({r.source: r.tokens for r in sources}, weights, most)
    multipliers = balance(sized, {"source": targets}, most)["source"] if sources else {}
    rows = [(r.source, r.tokens, float(targets[r.source]), min(float(np.exp(multipliers[r.source])), float(most)),
             -(-r.rows // GROUP_ROWS)) for r in sources]
    # One row for each source, and one for each group.
    rates = spark.createDataFrame(rows, "_source string, source_size long, target double, rate double, groups int")
    rated = sized.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    dealt = rated.select("doc_id", "source", "size", "rate", F.coalesce(F.xxhash64("_source"), F.lit(0)).alias("_source"),
                         F.pmod(F.xxhash64("doc_id", "size"), F.col("groups")).alias("_group"))
    totals = dealt.groupBy("_source", "_group").agg(F.sum("size").alias("total"))
    dealt = (dealt.join(totals, ["_source", "_group"]).repartition("_source", "_group")
             .sortWithinPartitions("_source", "_group", F.desc("size"), "doc_id"))
    kinds = dict(sized.dtypes)
    decided = dealt.mapInPandas(_copies(most), f"doc_id {kinds['doc_id']}, source {kinds['source']}, size long, copies int")
    return (decided.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def take_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``docs`` with each row repeated as :func:`mix_sources` decides.

    Rows that share a ``doc_id`` get the most copies that one of them does.
    """
    copies = mix_sources(docs, weights, most).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    copies = copies.where("_copies > 0").select(F.col("doc_id").alias("_id"), "_copies")
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.expr("sequence(1, _copies)"))).select(docs.columns))
