"""URL filtering with an index of pattern rules.

Host and path rules allow or block sites; pattern rules judge the rest.  Every rule
is compiled to a regular expression and filed under one literal token that a
matching URL must contain: the one that is rarest among the URLs at hand.  A URL's
tokens fetch the few rules that can match, and only their expressions run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text_units import map_batches


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs whose host, line feed and path match ``pattern`` from the start.

    Every token of ``literal`` must occur whole in such a URL.  ``name`` is what results
    report; named rules go before unnamed ones.
    """

    verdict: str
    pattern: str
    literal: str
    name: str | None = None

    @property
    def tokens(self) -> list[str]:
        return url_tokens(self.literal)


def url_tokens(text: str) -> list[str]:
    """Runs of ASCII letters and digits, in lower case."""
    return [token.lower() for token in re.findall("[A-Za-z0-9]+", text)]


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, its subdomains and the paths that start with the rule's path.

    ``example.org/en/1`` fits ``www.example.org/en/12``.  The last token of a path
    without a separator after it may go on in the URL, so it is no literal token.
    """
    host, slash, path = site.partition("/")
    pattern = rf"(?:[^/]*\.)?{re.escape(host.lower())}\n{re.escape(slash + path)}"
    return Rule(verdict, pattern, host + re.sub("[A-Za-z0-9]+$", "", slash + path), site)


def word_rule(verdict: str, words: str) -> Rule:
    """A rule for hosts that contain the given tokens in a row, such as ``free-bets``."""
    between = r"[^a-z0-9\n]+".join(url_tokens(words))
    return Rule(verdict, rf"(?:[^\n]*[^a-z0-9\n])?{between}(?![a-z0-9])[^\n]*\n", words)


#: Hosts whose names announce gambling, adult content or link farms.
BLOCKED_WORDS = [word_rule("block", w) for w in ("casino", "bets", "adult", "porn", "spam", "pills")]


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def token_counts(urls: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many places among the hosts and paths each of the rules' tokens occurs."""
    found = F.regexp_extract_all(F.lower(F.concat_ws("\n", "host", "path")), F.lit("([a-z0-9]+)"), 1)
    counts = (
        urls.select(F.explode(found).alias("token"))
        .where(F.col("token").isin(sorted(tokens)))
        .groupBy("token")
        .count()
    )
    return dict(map(tuple, counts.collect()))


class RuleIndex:
    """Rules filed under their rarest token; those without any are tried on every URL."""

    def __init__(self, rules: list[Rule], counts: dict[str, int]):
        self.rules = rules
        self.compiled = [re.compile(rule.pattern) for rule in rules]
        self.by_token: dict[str, list[int]] = {}
        self.always: list[int] = []
        for k, rule in enumerate(rules):
            if rule.tokens:
                rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), -len(t), t))
                self.by_token.setdefault(rarest, []).append(k)
            else:
                self.always.append(k)

    def match(self, host: str, path: str) -> Rule | None:
        """The fitting rule with the longest name; without a named one, the first that fits."""
        url = f"{host}\n{path}"
        candidates = [*self.always, *(k for t in set(url_tokens(url)) for k in self.by_token.get(t, ()))]
        fitting = [k for k in candidates if self.compiled[k].match(url)]
        best = min(fitting, key=lambda k: (-len(self.rules[k].name or ""), k), default=None)
        return None if best is None else self.rules[best]


def judge_urls(
    pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """Per page: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` names the site rule that decided, the longest that fits; it is null when
    a word rule or the default did.  A null URL, or one without ``://``, has an empty
    host and path.  Repeated rows are judged each; other columns are left behind.
    """
    parts = pages.select(F.col(key), host_of(url).alias("host"), path_of(url).alias("path"))
    counts = token_counts(parts, {t for rule in rules for t in rule.tokens})

    def task():
        index = RuleIndex(rules, counts)

        def batch(rows: pa.RecordBatch) -> dict:
            found = [index.match(h, p) for h, p in zip(*(c.to_pylist() for c in rows.columns[1:]), strict=True)]
            return {
                key: rows.column(0),
                "host": rows.column(1),
                "path": rows.column(2),
                "rule": [rule.name if rule else None for rule in found],
                "verdict": [rule.verdict if rule else default for rule in found],
            }

        return batch

    kind = pages.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, host string, path string, rule string, verdict string"
    return map_batches(parts, [key, "host", "path"], schema, task)
