"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps what was
measured and one bit per failed rule; a policy is a named, versioned choice of
rules, applied later by masking those bits. What a rule costs under a policy
(how many documents it alone rejects) then comes from the counts of equal
masks, without reading a text again.

All of it is column expressions over one row at a time, so nothing is
shuffled but the counts of an ablation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.session import new_run_dir

WINDOW = 5
_BLANKS = r"[ \t-\r]"
_NOT_BLANK = r"[^ \t-\r]"


@dataclass(frozen=True)
class Rule:
    """``fails`` is a condition over the measurements."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails none of these rules."""

    version: str
    rules: tuple[str, ...]


#: A rule's place is its bit: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("shouting", "2 * n_capitals > word_chars"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)
BASE = Policy("base", ("few_words", "repeated_passages"))
STANDARD = Policy("standard-1", tuple(rule.name for rule in RULES))


def mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of a policy's rules."""
    places = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(places[name] for name in policy.rules)


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each document and its measurements, as longs.

    ``n_words`` words between blanks, ``word_chars`` their characters,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_capitals`` letters A-Z,
    ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier
    one, ``n_repeat_words`` words inside five-word windows that occur more
    than once in the text (compared by 64-bit hashes). A null text measures
    as an empty one: all zeros.
    """
    kept = [F.col(f"`{c}`") for c in keep]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    # The steps below are separate projections on purpose: each array is made
    # once and used several times by the next one.
    parts = docs.select(
        F.struct(*kept).alias("_kept"), whole.alias("_text"),
        F.array_remove(F.split(whole, f"{_BLANKS}+"), "").alias("_words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(_NOT_BLANK)).alias("_lines"))
    word = lambda i: F.get("_words", i)
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(word(i + k) for k in range(1, WINDOW))))
    counted = parts.select(
        "_kept", F.size("_words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("_text", r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"))
    numbers = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines"]
    # Only texts with a repeated window are sorted; the others get a null.
    ordered = counted.select("_kept", *numbers, F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("_sorted"))
    near = lambda i, step: F.get("_sorted", i + step)["hash"]
    repeated = F.filter("_sorted", lambda x, i: F.coalesce(x["hash"] == near(i, -1), F.lit(False))
                        | F.coalesce(x["hash"] == near(i, 1), F.lit(False)))
    placed = ordered.select("_kept", *numbers, F.sort_array(F.transform(repeated, lambda x: x["at"])).alias("_at"))
    # A window adds its words up to where the next repeated window begins.
    added = F.transform("_at", lambda at, i: F.least(F.lit(WINDOW), F.get("_at", i + 1) - at))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    return placed.select("_kept.*", *numbers, F.coalesce(total, F.lit(0)).alias("n_repeat_words"))


def ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
           keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """:func:`measure` with ``failures``, a long with a bit for each failed rule.

    The entries are stored in the session's shared folder and read from there.
    A policy's filter then looks at stored bits; on the bare expressions it would
    be pushed below the measuring and repeat it.
    """
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    path = f"{new_run_dir(docs.sparkSession, 'ledger')}/entries"
    measure(docs, text, keep).withColumn("failures", failures).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row of a ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy, rules))) == 0


def keep_passing(docs: DataFrame, policy: Policy = STANDARD, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, unchanged, that a policy keeps."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "text")
    return ledger(whole, rules, keep=("document",)).where(passes(policy, rules)).select("document.*")


def ablation(entries: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy does: ``(version, rule, failed, only)``.

    ``failed`` documents break the rule; ``only`` of them break no other rule
    of the policy and would be kept without it. An empty ledger gives zeros.
    """
    masks = entries.groupBy("failures").agg(F.count(F.lit(1)).alias("documents"))
    chosen = mask(policy, rules)
    sums = []
    for i, rule in enumerate(rules):
        if rule.name in policy.rules:
            bit, hit = F.lit(1 << i), F.col("failures").bitwiseAND(F.lit(chosen))
            sums.append(F.struct(
                F.lit(policy.version).alias("version"), F.lit(rule.name).alias("rule"),
                F.coalesce(F.sum(F.when(hit.bitwiseAND(bit) != 0, F.col("documents"))), F.lit(0)).alias("failed"),
                F.coalesce(F.sum(F.when(hit == bit, F.col("documents"))), F.lit(0)).alias("only")))
    return masks.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
