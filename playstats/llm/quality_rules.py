"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, whatever the order of the rules. So the order is free
to be cheap: on a sample, every rule's time and share of rejections are measured, and the rules
that reject most per second run first. The others never see what those have rejected.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats.llm.staging import WORD

#: Documents on which the rules are measured.
SAMPLE = 2_000
#: Words in a window that counts as a repetition if the text holds it twice.
REPEAT = 8

_WORDS = re.compile(WORD)
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_PUNCTUATION = re.compile(r"[!-/:-@\[-`{-~]")


class Text:
    """A text with the measures that rules share, each worked out once and only if needed."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[str]:
        return _WORDS.findall(self.text)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return len(_SYMBOLS.findall(self.text))

    @cached_property
    def n_punctuation(self) -> int:
        return len(_PUNCTUATION.findall(self.text))

    @cached_property
    def lines(self) -> list[str]:
        """Lines with a word."""
        return [line for line in self.text.split("\n") if _WORDS.search(line)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of ``REPEAT`` words that occur twice or more."""
        size = len(self.words) - REPEAT + 1
        if size < 2:
            return 0
        numbers: dict[str, int] = {}
        runs = np.array([numbers.setdefault(w, len(numbers)) for w in self.words])
        # Numbers for runs of 1, 2, 4 and 8 words: a run is a pair of runs half as long.
        width = 1
        while width < REPEAT:
            pairs = runs[:-width] * len(self.words) + runs[width:]
            runs = np.unique(pairs, return_inverse=True)[1]
            width *= 2
        repeated = np.flatnonzero(np.bincount(runs)[runs] > 1)
        edges = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + REPEAT, -1)
        return int((np.cumsum(edges) > 0).sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


#: Rules for running prose in any language.
RULES = (
    Rule("few words", lambda t: len(t.words) < 20),
    Rule("repeated passages", lambda t: 100 * t.n_repeat_words > 30 * len(t.words)),
    Rule("symbols", lambda t: 10 * t.n_symbols > len(t.words)),
    Rule("repeated lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("stutter", lambda t: 10 * sum(map(str.__eq__, t.words, t.words[1:])) > 3 * len(t.words)),
    Rule("shouting", lambda t: 10 * t.text.count("!") > 3 * len(t.words)),
    Rule("word length", lambda t: not 2 * len(t.words) <= t.word_chars <= 25 * len(t.words)),
    # Code and data without line breaks; prose that lost its line breaks has few such characters.
    Rule("packed code", lambda t: "\n" not in t.text and 4 * t.n_punctuation > t.word_chars),
)


def _measured(rules: Sequence[Rule]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, rule in enumerate(rules):
                # Fresh texts, so that no rule profits from another's measures.
                texts = [Text(t) for t in batch["text"]]
                start = time.perf_counter()
                rejected = sum(map(rule.rejects, texts))
                rows.append((i, time.perf_counter() - start, rejected))
            yield pd.DataFrame(rows, columns=["rule", "seconds", "rejected"])

    return measure


def ordered_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE
) -> list[Rule]:
    """The rules by rejections per second on about ``sample`` documents, most first."""
    share = min(1.0, 2 * sample / max(1, docs.count()))
    texts = docs.select("text").sample(share, seed=3).limit(sample)
    measured = (
        texts.mapInPandas(_measured(rules), "rule int, seconds double, rejected long")
        .groupBy("rule")
        .agg((F.sum("rejected") / (F.sum("seconds") + 1e-9)).alias("worth"))
    )
    worth = {r["rule"]: r["worth"] for r in measured.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0))]


def first_rejection(text: str | None, rules: Sequence[Rule]) -> str | None:
    """The name of the first rule that rejects the text; no later one runs."""
    return _first_rejection(Text(text), rules)


def _first_rejection(text: Text, rules: Sequence[Rule]) -> str | None:
    return next((rule.name for rule in rules if rule.rejects(text)), None)


def _rejected_by(rules: Sequence[Rule], text: str) -> Column:
    @F.pandas_udf("string")
    def rejected_by(texts: pd.Series) -> pd.Series:
        return pd.Series([first_rejection(t, rules) for t in texts], dtype=object)

    return rejected_by(F.col(text))


def with_rejections(docs: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """Add ``rejected_by``: the first rule that rejects a document, NULL if none does.

    Only the measures of the rules that run are worked out. Whole texts are read; NULL counts as an
    empty text. Other columns pass through; one called ``rejected_by`` is replaced.
    """
    return docs.withColumn("rejected_by", _rejected_by(rules, text))


def only_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns; cheap and strict rules run first."""
    rules = ordered_rules(docs.select(F.col(text).alias("text")))
    return docs.where(_rejected_by(rules, text).isNull())


_MEASURES = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_quality(docs: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """Add ``n_words``, four further measures and ``kept`` to every document.

    For reports: all measures are worked out, also of documents that the first rule rejects. To
    filter documents, :func:`only_good` does less. The rules run in the given order until one
    rejects. Whole texts are read; NULL counts as an empty text. Other columns pass through; those
    named like an added one are replaced.
    """
    fields = [T.StructField(n, T.LongType()) for n in ("n_words", *_MEASURES)]

    @F.pandas_udf(T.StructType([*fields, T.StructField("kept", T.BooleanType())]))
    def judged(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            t = Text(content)
            kept = _first_rejection(t, rules) is None
            rows.append((len(t.words), *(getattr(t, m) for m in _MEASURES), kept))
        return pd.DataFrame(rows, columns=["n_words", *_MEASURES, "kept"])

    names = ["n_words", *_MEASURES, "kept"]
    found = docs.drop(*names).withColumn("__judged", judged(F.col(text)))
    return found.withColumns({n: F.col(f"__judged.{n}") for n in names}).drop("__judged")
