"""Allow and block lists for URLs, matched with a trie.

A rule names a host and a path prefix.  It fits the host, every subdomain
of it, and each path that starts with its path.  The trie runs over the
host's labels from the right, then over path segments; the deepest match
decides, so a narrow allow entry can open part of a blocked host and the
other way round.
"""

from __future__ import annotations

import pickle
import re
import string
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.llm.common import read_documents

ALLOW, BLOCK = "allow", "block"

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_HOST_END, _PATH_END = re.compile(r"[/?#]"), re.compile(r"[?#]")


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


#: The rules applied to crawled pages.
PAGE_RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty when there is no ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = _HOST_END.search(rest)
    at = end.start() if end else len(rest)
    return rest[:at].translate(_TO_LOWER), _PATH_END.split(rest[at:], maxsplit=1)[0]


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dictionaries: host labels from the right, then whole path segments.

    A node's ``ends`` maps the unfinished last segment of a rule's path to
    the rule.  Of two equal entries with different verdicts, block stays.
    """
    root: dict = {"labels": {}, "paths": None}
    for rule in rules:
        node = root
        for label in reversed(rule.host.translate(_TO_LOWER).split(".")):
            node = node["labels"].setdefault(label, {"labels": {}, "paths": None})
        node["paths"] = place = node["paths"] or {"segments": {}, "ends": {}}
        *whole, last = rule.path.split("/")
        for segment in whole:
            place = place["segments"].setdefault(segment, {"segments": {}, "ends": {}})
        if last not in place["ends"] or rule.verdict == BLOCK:
            place["ends"][last] = (rule.verdict, rule.host + rule.path)
    return root


def _longest_path(place: dict | None, segments: list[str]) -> tuple[str, str] | None:
    found = None
    for segment in segments:
        if place is None:
            break
        fits = [end for end in place["ends"] if segment.startswith(end)]
        if fits:
            found = place["ends"][max(fits, key=len)]
        place = place["segments"].get(segment)
    return found


def judge(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """``(verdict, rule)`` of the longest match: more host labels first, then the longer path."""
    found, node, segments = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node["labels"].get(label)
        if node is None:
            break
        found = _longest_path(node["paths"], segments) or found
    return found


def filter_urls(
    df: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = ALLOW, max_trie_bytes: int = 256 << 20
) -> DataFrame:
    """Add a struct column ``url_verdict`` (host, path, rule, verdict) to ``df``.

    URLs that no rule fits get ``default`` and a null rule; so do null URLs
    and those without ``://``.  An earlier ``url_verdict`` column is
    replaced.  The trie is sent to each executor once; one above
    ``max_trie_bytes`` raises an error instead.
    """
    trie = build_trie(rules)
    size = len(pickle.dumps(trie))
    if size > max_trie_bytes:
        raise ValueError(f"the rules take {size} bytes, more than the {max_trie_bytes} allowed for a broadcast")
    shared = df.sparkSession.sparkContext.broadcast(trie)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def verdicts(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for value in urls:
            host, path = split_url(value)
            verdict, rule = judge(shared.value, host, path) or (default, None)
            rows.append((host, path, rule, verdict))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return df.withColumn("url_verdict", verdicts(F.col(url)))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL lists for every crawled page."""
    pages = read_documents(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, PAGE_RULES).select("page_id", "url_verdict.*")
