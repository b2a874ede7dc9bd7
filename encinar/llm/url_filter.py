"""URL filter: host rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass. A
term counts only where no letter touches it, so "essex" does not hold "sex",
and only once. A URL is rejected when the weights of its terms reach 1: a
strict term weighs 1, and of soft terms it takes several.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One of these rejects a URL.
STRICT_TERMS = ("adult", "casino", "escort", "gambling", "hentai", "malware", "phishing", "porn", "sex", "spam",
                "viagra", "warez", "xxx")
# It takes several different ones of these.
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "cheap", "click", "crack", "dating", "deal", "farm", "free", "hack",
              "loan", "lottery", "pills", "poker", "promo", "slots", "torrent", "track", "win")

SOFT_WEIGHT = 0.5
DEFAULT_VOCABULARY = {**dict.fromkeys(SOFT_TERMS, SOFT_WEIGHT), **dict.fromkeys(STRICT_TERMS, 1.0)}
# Largest vocabulary, in terms, that is sent to every task.
MAX_TERMS = 1_000_000

_PARTS = re.compile("://([^/?#]*)([^?#]*)")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for what has no ``://``."""
    found = _PARTS.search(url or "")
    if not found:
        return "", ""
    return found[1].encode().lower().decode(), found[2]


class HostRules:
    """Rules such as ``("block", "example.org/ads/")``; they hold for subdomains too."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def longest(self, host: str, path: str) -> tuple[str, str] | tuple[None, None]:
        """The longest rule that fits, with its verdict."""
        fitting = []
        while host:
            fitting += [r for r in self.by_host.get(host, ()) if path.startswith(r[0])]
            host = host.partition(".")[2]
        return max(fitting, key=lambda r: len(r[1]))[1:] if fitting else (None, None)


class UrlVocabulary:
    """Weighted terms in one automaton."""

    def __init__(self, weights: Mapping[str, float]):
        self.automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.automaton.add_word(term, (term, weight))
        self.automaton.make_automaton()

    def rejects(self, url: str | None) -> bool:
        url, found = (url or "").lower(), {}
        if not len(self.automaton):
            return False
        for end, (term, weight) in self.automaton.iter(url):
            start = end - len(term)
            if start >= 0 and url[start].isalpha() or url[end + 1:end + 2].isalpha():
                continue
            found[term] = weight
            if weight >= 1:
                return True
        # Ten terms of 0.1 make 1, whatever the rounding.
        return math.fsum(found.values()) >= 1 - 1e-9


def read_vocabulary(table: DataFrame, term: str = "term", weight: str = "weight",
                    max_terms: int = MAX_TERMS) -> dict[str, float]:
    """Vocabulary from a table of terms and weights, in lower case.

    Of a repeated term the largest weight counts. Empty terms and those without a
    positive weight are left out. Every task gets the whole vocabulary, so one
    of more than ``max_terms`` terms is refused.
    """
    terms = table.select(F.lower(F.trim(term)).alias("term"), F.col(weight).cast("double").alias("weight"))
    terms = terms.filter("term != '' AND weight > 0 AND NOT isnan(weight)").groupBy("term").agg(F.max("weight").alias("weight"))
    rows = terms.limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"the vocabulary has more than {max_terms} terms")
    return {r.term: r.weight for r in rows}


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = (), url: str = "url",
               vocabulary: Mapping[str, float] | DataFrame = DEFAULT_VOCABULARY) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The longest rule that fits decides. Where none fits, a URL is blocked if
    the weights of its different terms add up to 1 or more. ``vocabulary`` maps
    lower-case terms to weights, or is a table as ``read_vocabulary`` takes it. A NULL URL is
    allowed. Input columns with these names are replaced.
    """
    rules = list(rules)
    weights = read_vocabulary(vocabulary) if isinstance(vocabulary, DataFrame) else dict(vocabulary)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hosts, terms = HostRules(rules), UrlVocabulary(weights)
        for urls in batches:
            rows = []
            for text in urls:
                host, path = split_url(text)
                rule, verdict = hosts.longest(host, path)
                rows.append((host, path, rule, verdict or ("block" if terms.rejects(text) else "allow")))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    names = ["host", "path", "rule", "verdict"]
    judged = pages.withColumn("_judged", judge(F.col(url)))
    return judged.select(*[c for c in pages.columns if c not in names], *[f"_judged.{n}" for n in names])
