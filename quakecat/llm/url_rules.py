"""Allow and block rules for URLs, found through each rule's rarest word.

A rule list can hold many thousands of patterns, and running them all on every URL is slow. Each
rule is therefore filed under the literal word of its pattern that occurs in the fewest URLs. A URL's
own words then fetch the few rules that could match it, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules travel to every task inside the query, so their number is limited.
MAX_RULES = 200_000
_WORD = re.compile(r"[a-z0-9]+")
_SPARK_WORDS = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the URLs whose host and path, written `host/path`, match `pattern`.

    `literals` are words that every matching URL contains as whole runs of letters and digits.
    A rule with a higher `weight` wins over one with a lower; ties go to the rule listed first.
    """

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    weight: int = 0


def path_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for `host`, all its subdomains and the paths that start with `path`; longer rules win.

    The last word of the path may continue in the URL, so it isn't a literal unless a sign ends it.
    """
    whole = _WORD.findall(host.lower()) + _WORD.findall(re.sub(r"[A-Za-z0-9]+$", "", path).lower())
    pattern = rf"(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(path)}"
    return UrlRule(f"{host.lower()}{path}", verdict, pattern, tuple(dict.fromkeys(whole)), 1_000 + len(host) + len(path))


def word_rule(verdict: str, words: str) -> UrlRule:
    """A rule for URLs whose host or path contains `words`, joined by single hyphens, as whole words."""
    joined = re.escape(words.lower())
    return UrlRule(words.lower(), verdict, rf"(?i:.*(?<![a-z0-9]){joined}(?![a-z0-9]))", tuple(_WORD.findall(words.lower())))


def url_host(url: str = "url") -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word_frequency(urls: DataFrame, words: set[str]) -> dict[str, int]:
    """How many rows contain each of the rules' words: at most one row per word comes back."""
    found = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(_SPARK_WORDS), F.lit(0)))
    wanted = urls.sparkSession.createDataFrame([(w,) for w in sorted(words)], "word string")
    counts = urls.select(F.explode(found).alias("word")).join(F.broadcast(wanted), "word", "left_semi").groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.collect()}


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with the columns host, path, rule and verdict added in place of any of those names.

    `rule` names the rule that decided, or is null where none matched and `default` holds. A null URL,
    or one without `://`, has an empty host and path and gets `default`. Repeated rows stay repeated.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can travel with the query")
    if bare := [r.name for r in rules if not r.literals]:
        raise ValueError(f"rules without a literal word: {bare[:5]}")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "_judged")]
    split = pages.withColumns({"_host": url_host(url), "_path": url_path(url)}).select(
        *kept, F.col("_host").alias("host"), F.col("_path").alias("path")
    )
    seen = _word_frequency(split, {w for r in rules for w in r.literals}) if rules else {}
    index: dict[str, list[int]] = defaultdict(list)
    for n, rule in enumerate(rules):
        index[min(rule.literals, key=lambda w: (seen.get(w, 0), w))].append(n)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled: dict[int, re.Pattern] = {}
        for batch in batches:
            names, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                address, best = host + path, None
                words = set(_WORD.findall(address.lower()))
                for n in sorted(n for w in words if w in index for n in index[w]):
                    if best is not None and rules[n].weight <= rules[best].weight:
                        continue
                    if n not in compiled:
                        compiled[n] = re.compile(rules[n].pattern, re.DOTALL)
                    if compiled[n].match(address):
                        best = n
                names.append(None if best is None else rules[best].name)
                verdicts.append(default if best is None else rules[best].verdict)
            added = [pa.array(names, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "rule", "verdict"])

    schema = split.withColumns({"rule": F.lit("").cast("string"), "verdict": F.lit("")}).schema
    for field in schema.fields:
        field.nullable = True
    return split.mapInArrow(judged, schema)
