"""Allow and block lists for URLs, matched by host and path."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules as (verdict, host and path); a rule holds for its host and all subdomains.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
DEFAULT_VERDICT = "allow"
#: The rules go to every task, so their total size is checked.
MAX_RULE_CHARS = 50_000_000


def rule_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Rules by reversed host labels, then path segments.

    A node is a dict of its children; key 0 leads from a host to its paths,
    and key 1 holds the (verdict, rule) that ends at a node.
    """
    root: dict = {}
    size = 0
    for verdict, rule in rules:
        size += len(rule)
        host, slash, path = rule.partition("/")
        if verdict not in ("allow", "block") or not slash or not path.endswith("/") and path:
            raise ValueError(f"not a rule: {verdict} {rule}")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(0, {})
        for segment in path.split("/")[:-1]:
            node = node.setdefault(segment, {})
        node[1] = (verdict, rule)
    if size > MAX_RULE_CHARS:
        raise ValueError(f"the rules have {size} characters; at most {MAX_RULE_CHARS} can be sent to every task")
    return root


def match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """(verdict, rule) of the longest rule that fits, or (None, None)."""
    best, node = (None, None), trie
    segments = path.split("/")[1:-1] if path.startswith("/") else None
    if segments is None:
        return best
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        place = node.get(0)
        for segment in [None, *segments]:
            place = place if segment is None or place is None else place.get(segment)
            if place is None:
                break
            if 1 in place and len(place[1][1]) > len(best[1] or ""):
                best = place[1]
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The host stands between the first ``://`` and the next ``/``, ``?``, ``#``
    or the end, with A-Z in lower case; the path ends at ``?``, ``#`` or the
    end. A null URL or one without ``://`` has neither and gets the default.
    """
    trie = pages.sparkSession.sparkContext.broadcast(rule_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [match(trie.value, h, p) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame({"rule": [r for _, r in found], "verdict": [v or default for v, _ in found]}, dtype=object)

    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select("page_id", F.translate(host, upper, lower).alias("host"), path.alias("path"))
    return parts.withColumn("judged", judged("host", "path")).select("page_id", "host", "path", "judged.rule", "judged.verdict")


URL_VERDICTS_SQL = r"""
WITH u AS (
  SELECT page_id, regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', ['host', 'path'], 's') AS p FROM pages
), h AS (
  SELECT page_id, translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, p.path AS path FROM u
), r AS (
  SELECT *, CASE
    WHEN (host = 'example.net' OR host LIKE '%.example.net') AND path LIKE '/en/%' THEN 'example.net/en/'
    WHEN (host = 'example.com' OR host LIKE '%.example.com') AND path LIKE '/de/%' THEN 'example.com/de/'
    WHEN (host = 'org' OR host LIKE '%.org') AND path LIKE '/fr/%' THEN 'org/fr/'
    WHEN (host = 'net' OR host LIKE '%.net') AND path LIKE '/%' THEN 'net/' END AS rule
  FROM h
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM r
"""
