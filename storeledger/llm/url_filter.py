"""URL verdicts from explicit rules and a weighted vocabulary.

An explicit rule names a host, all its subdomains with it, and the beginning of
a path; the longest fitting rule decides. Every other URL is judged by its
words: one automaton finds all strict and soft terms in one pass, a hit counts
only where no letter or digit touches it, and a URL is blocked for one strict
term or for several different soft ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these is enough: sexual content, gambling, medicines sold by spam, piracy, fraud.
STRICT_TERMS = (
    "adult", "bdsm", "blowjob", "camgirl", "camgirls", "escort", "escorts", "fetish", "hentai", "milf", "nude", "nudes", "porn", "porno", "pornstar", "sexcam",
    "sexcams", "sextape", "swingers", "upskirt", "xxx",
    "baccarat", "bets", "betting", "bookmaker", "bookmakers", "casino", "casinos", "jackpot", "jackpots", "roulette", "sportsbook",
    "cialis", "levitra", "tramadol", "viagra", "xanax",
    "cracked", "keygen", "keygens", "nulled", "warez",
    "carding", "clickbait", "malware", "phishing", "spam", "spyware")
#: Two different ones are needed, since each also has harmless uses.
SOFT_TERMS = (
    "babes", "cams", "dating", "erotic", "hookup", "hookups", "hot", "naked", "sex", "sexy", "singles", "strip", "teens", "webcam",
    "bet", "blackjack", "bonus", "bonuses", "gamble", "gambling", "lottery", "odds", "poker", "slot", "slots", "spins", "wager", "win", "winner", "winners",
    "diet", "drugstore", "enlargement", "meds", "pharmacy", "pill", "pills", "prescription", "steroids", "weightloss",
    "activator", "crack", "download", "downloads", "hack", "hacks", "serial", "torrent", "torrents", "unlock",
    "bitcoin", "cash", "cheap", "cheapest", "crypto", "debt", "earn", "forex", "free", "giveaway", "loan", "loans", "payday", "prize", "prizes", "replica",
    "ads", "adserver", "affiliate", "banner", "banners", "click", "clicks", "popup", "popups", "promo", "track", "tracker", "tracking")
SOFT_HITS = 2


def judge(strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
          soft_hits: int = SOFT_HITS) -> Callable[[str | None], bool]:
    """A function that tells whether the vocabulary blocks a URL."""
    terms = {term.lower(): 1 for term in soft} | {term.lower(): soft_hits for term in strict}
    automaton = ahocorasick.Automaton()
    for term, weight in terms.items():
        automaton.add_word(term, (term, weight))
    if terms:
        automaton.make_automaton()

    def blocks(url: str | None) -> bool:
        if not url or not terms:
            return False
        url = unquote(url).lower()
        found = set()
        for last, (term, weight) in automaton.iter(url):
            first = last - len(term) + 1
            if (first == 0 or not url[first - 1].isalnum()) and not url[last + 1:last + 2].isalnum():
                found.add((term, weight))
        return sum(weight for _, weight in found) >= soft_hits
    return blocks


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), strict: Iterable[str] = STRICT_TERMS,
                 soft: Iterable[str] = SOFT_TERMS, soft_hits: int = SOFT_HITS,
                 page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL: ``(page_id, host, path, rule, verdict)``.

    ``rules`` are pairs such as ``("block", "example.com/en/")``. ``rule`` is
    the fitting one or null, ``verdict`` is ``allow`` or ``block``. The host
    runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; the path from there to ``?``, ``#`` or the end. A null URL
    or one without ``://`` has neither, fits no rule and is judged by its words
    (a null one is allowed). Repeated rows are judged each.
    """
    address = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    after = F.when(F.instr(address, "://") > 0, F.expr("substring(address, instr(address, '://') + 3)")).otherwise("")
    parts = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), address.alias("address"))
    parts = parts.select("page_id", "url", after.alias("after")).select(
        "page_id", "url", _lower(F.regexp_extract("after", r"^([^/?#]*)", 1)).alias("host"),
        F.regexp_extract("after", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for action, place in sorted(rules, key=lambda r: len(r[1])):
        site, slash, rest = place.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith(f".{site.lower()}")) & F.col("path").startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(place)).otherwise(rule), F.when(fits, F.lit(action)).otherwise(verdict)

    blocks = judge(strict, soft, soft_hits)

    @F.pandas_udf("boolean")
    def blocked(urls: pd.Series) -> pd.Series:
        return urls.map(blocks).astype(bool)

    words = F.when(blocked("url"), "block").otherwise("allow")
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, words).alias("verdict"))
