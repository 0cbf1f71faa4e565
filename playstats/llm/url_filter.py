"""Allow and block rules for URLs, looked up by token.

A rule is indexed under one literal token of its pattern: the one that is rarest in the URLs to
judge. The tokens of a URL fetch the few rules that could fit it, and only those run a regular
expression, so the cost of a URL hardly depends on the number of rules.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules indexed together; longer lists are searched block by block.
BLOCK = 20_000
_TOKEN = r"[A-Za-z0-9%_-]+"
_ROWS = "array<struct<token: string, regex: string, length: int, pattern: string, verdict: string>>"


class Rule(NamedTuple):
    """``pattern`` is a host with a path prefix, such as ``example.org/news/``.

    It fits the host and all its subdomains. ``*`` stands for any characters, also at the start.
    """

    pattern: str
    verdict: str

    @property
    def regex(self) -> str:
        body = ".*".join(re.escape(part) for part in self.pattern.split("*"))
        return r"(?s)^(?:[^/]*\.)?" + body

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that are whole in every URL the rule fits."""
        return re.findall(rf"(?<![A-Za-z0-9%_*-]){_TOKEN}(?=[^A-Za-z0-9%_*-])", self.pattern)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty without ``://`` or for NULL."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        F.translate(host, upper, upper.lower()),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(address, F.lit(f"({_TOKEN})"), F.lit(1)))


def _token_counts(addresses: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """How many URLs hold each token that occurs in a rule: at most one row per rule token."""
    wanted = sorted({t for r in rules for t in r.tokens})
    held = F.array_intersect(_tokens(F.col("__address")), F.split(F.lit(" ".join(wanted)), " "))
    counted = addresses.select(F.explode(held).alias("token")).groupBy("token").count()
    return {r["token"]: r["count"] for r in counted.collect()}


def _candidates(tokens: Column, rules: Sequence[Rule], counts: dict[str, int]) -> Column:
    """The rules that are indexed under one of the tokens, and those without a whole token.

    The index is a constant: a hash table with about one slot per rule.
    """
    slots: list[list[dict]] = [[] for _ in range(len(rules))]
    always = []
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)
        slot = always if token is None else slots[zlib.crc32(token.encode()) % len(slots)]
        slot.append(
            {"token": token, "regex": rule.regex, "length": len(rule.pattern)} | rule._asdict()
        )
    table = F.from_json(F.lit(json.dumps(slots)), f"array<{_ROWS}>")
    fetched = F.transform(
        tokens,
        lambda t: F.filter(
            F.element_at(table, (F.crc32(t) % len(slots) + 1).cast("int")),
            lambda r: r["token"] == t,
        ),
    )
    return F.concat(F.flatten(fetched), F.from_json(F.lit(json.dumps(always)), _ROWS))


def _best(address: Column, rules: Sequence[Rule], counts: dict[str, int]) -> Column:
    """The longest rule that fits, as a struct with ``pattern`` and ``verdict``, or NULL."""
    if not rules:
        return F.lit(None).cast("struct<length: int, pattern: string, verdict: string>")
    found = [
        F.filter(
            _candidates(_tokens(address), rules[i : i + BLOCK], counts),
            lambda r: F.rlike(address, r["regex"]),
        )
        for i in range(0, len(rules), BLOCK)
    ]
    fits = F.transform(F.concat(*found), lambda r: F.struct(r["length"], r["pattern"], r["verdict"]))
    return F.array_max(fits)


def judge_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    fallback: Sequence[Rule] = (),
    *,
    url: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add ``host, path, rule, verdict, fallback_rule`` to every row.

    The longest of the ``rules`` that fit decides. Where none does, ``rule`` is NULL and the
    longest fitting ``fallback`` rule decides, or else the ``default`` verdict. A URL that is
    NULL, empty or without ``://`` has an empty host and path and gets the default verdict.
    Other columns pass through; those named like an added one are replaced.
    """
    plain = df.drop(*({"host", "path", "rule", "verdict", "fallback_rule"} - {url}))
    host, path = host_and_path(F.col(url))
    split = plain.withColumn("__host", host).withColumn("__path", path)
    split = split.withColumn("__address", F.concat("__host", "__path"))
    counts = _token_counts(split.select("__address"), [*rules, *fallback])
    address = F.col("__address")
    return (
        split.withColumn("__rule", _best(address, rules, counts))
        .withColumn("__other", F.when(F.isnull("__rule"), _best(address, fallback, counts)))
        .withColumns(
            {
                "host": F.col("__host"),
                "path": F.col("__path"),
                "rule": F.col("__rule.pattern"),
                "verdict": F.coalesce("__rule.verdict", "__other.verdict", F.lit(default)),
                "fallback_rule": F.col("__other.pattern"),
            }
        )
        .drop("__host", "__path", "__address", "__rule", "__other")
    )
