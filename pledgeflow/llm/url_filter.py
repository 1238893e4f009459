"""URL filtering: explicit host and path rules first, a weighted vocabulary for the rest.

A URL is judged before its page is fetched or parsed. Rules name a host (with all
its subdomains) and the beginning of a path. Where no rule fits, an Aho-Corasick
automaton finds every listed term in the URL in one pass. A term counts only where no
letter or digit touches it, so ``essex.example`` is not caught by ``sex``. One strict
term, or several different soft terms, block the URL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.sources.tables import read_table

#: Terms that block a URL on their own.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "escort", "escorts", "camgirl", "camgirls", "milf", "bdsm")
#: Terms that are harmless alone and telling together.
SOFT_TERMS = (
    "sex", "sexy", "nude", "naked", "adult", "hot", "girls", "dating", "casino", "poker", "bet", "betting",
    "slots", "jackpot", "bonus", "viagra", "cialis", "pills", "pharmacy", "torrent", "warez", "crack", "keygen",
    "loan", "loans", "payday", "replica",
)
#: Different soft terms that together block a URL.
SOFT_LIMIT = 2

#: (verdict, host, path prefix)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z) text between the first ``://`` and the path; empty without ``://`` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host up to a query or fragment; empty without ``://`` or for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def is_offensive(url: str, strict: tuple[str, ...], soft: tuple[str, ...], soft_limit: int) -> bool:
    """Whether the terms in ``url`` that stand between boundaries are enough to block it."""
    text, seen = url.lower(), set()
    for last, (term, alone) in _automaton(strict, soft).iter(text):
        before, after = last - len(term), last + 1
        if before >= 0 and text[before].isalnum() or after < len(text) and text[after].isalnum():
            continue
        if alone:
            return True
        seen.add(term)
    return len(seen) >= soft_limit


def judge_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    rules: Sequence[tuple[str, str, str]] = RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """One row per page: id, host, path, the longest fitting rule (or null) and the verdict.

    A null or relative URL has an empty host and path, fits no rule, and is allowed
    unless its text holds blocked terms. Repeated rows stay repeated; other columns of
    ``pages`` are ignored.
    """
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("boolean")
    def offensive(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series([url is not None and is_offensive(url, strict, soft, soft_limit) for url in urls], dtype=bool)

    parts = pages.select(
        F.col(id_column).alias(id_column), F.col(url_column).alias("_url"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path")
    )
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    judged = parts.withColumns({"rule": rule, "_ruled": verdict, "_offensive": offensive("_url")})
    return judged.select(
        id_column, "host", "path", "rule", F.coalesce("_ruled", F.when(F.col("_offensive"), "block").otherwise("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
