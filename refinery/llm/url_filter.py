"""URL filter: host rules first, then a vocabulary of strict and soft terms found by an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these as a whole word rejects a URL.
STRICT_TERMS = ("casino", "escort", "gambling", "hentai", "jackpot", "porn", "porno", "sex", "torrent", "viagra", "warez", "xxx")
#: This many different ones of these do.
SOFT_TERMS = ("adult", "bet", "cheap", "crack", "dating", "deal", "discount", "farm", "free", "loan", "pill", "pills", "replica", "spam", "win")
SOFT_LIMIT = 2


class Vocabulary:
    """Counts terms that stand between characters other than letters and digits."""

    def __init__(self, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> None:
        self.limit, self.automaton = soft_limit, ahocorasick.Automaton()
        for term in (*soft, *strict):
            self.automaton.add_word(term, (term, soft_limit if term in strict else 1))
        self.automaton.make_automaton()

    def rejects(self, url: str | None) -> bool:
        """Whether the distinct terms of a URL weigh enough; a strict one does alone."""
        text = (url or "").lower()
        found = {}
        for end, (term, weight) in self.automaton.iter(text):
            before, after = text[end - len(term) : end - len(term) + 1] if end >= len(term) else "", text[end + 1 : end + 2]
            if not before.isalnum() and not after.isalnum():
                found[term] = weight
        return sum(found.values()) >= self.limit


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge(pages: DataFrame, rules: dict[str, str], vocabulary: Vocabulary | None = None) -> DataFrame:
    """Per page: page_id, host, path, rule and verdict (`allow` or `block`).

    `rules` maps a host and start of path, such as `example.com/en/`, to a verdict. It covers all subdomains, and the
    longest fitting rule wins; without one (rule is null) the vocabulary decides. Null and malformed URLs have an empty
    host and path. Repeated rows each get a row; other columns are ignored.
    """
    words = vocabulary or Vocabulary()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            verdicts = ["block" if words.rejects(url) else "allow" for url in batch.pop("_url")]
            yield batch.assign(page_id=batch["page_id"].astype("Int64"), verdict=verdicts)

    host, path = host_and_path(F.col("_url"))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("_url")).select("page_id", "_url", host.alias("host"), path.alias("path"))
    judged = parts.mapInPandas(read, "page_id long, host string, path string, verdict string")
    rule = verdict = None
    for name in sorted(rules, key=len, reverse=True):
        site, _, start = name.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{site}") & F.col("path").startswith(f"/{start}")
        rule = F.when(fits, name) if rule is None else rule.when(fits, name)
        verdict = F.when(fits, rules[name]) if verdict is None else verdict.when(fits, rules[name])
    rule = F.lit(None).cast("string") if rule is None else rule
    verdict = F.col("verdict") if verdict is None else verdict.otherwise(F.col("verdict"))
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
