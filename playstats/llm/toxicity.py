"""Toxic passages as maximum-scoring segments of word evidence.

Every word weighs the log of its frequency in toxic against clean documents, smoothed by a
Dirichlet prior that a word shares with all words of the same stem, so unseen forms of a known
insult count too. Words without such evidence weigh a little below zero. One linear scan finds
every segment of a text that no extension or cut improves. Extreme-value theory says what weight a
clean text of that length reaches by chance; what the segments weigh beyond that adds up, and a
logistic curve fitted to documents set aside turns the sum into a probability.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats.llm.staging import stored

#: Most labelled documents that a model learns from; which ones depends on their ids only.
TRAINING_DOCUMENTS = 40_000
#: Most words and stems that a model keeps: those with the strongest evidence.
VOCABULARY = 50_000
#: Documents scoring at least this are toxic.
THRESHOLD = 0.3
#: Letters of a word's stem.
STEM = 4
#: Weight that a segment loses for each word without evidence.
COST = 0.1

_WORD = re.compile(r"[^\W\d_]+")
_SCORED = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField(
            "passages",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("start", T.IntegerType()),
                        T.StructField("end", T.IntegerType()),
                        T.StructField("weight", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


class Model(NamedTuple):
    """Evidence by word and by stem (``"idio*"``), and the constants of the calibration."""

    evidence: dict[str, float]
    #: Chance segments per word of clean text.
    rate: float = 1.0
    #: The curve from evidence to the log odds of a toxic text.
    intercept: float = -20.0
    slope: float = 1.0

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """All maximal segments: first word, end and weight (after Ruzzo and Tompa)."""
        evidence = self.evidence
        # Per segment: level before and after it, first word, end, and the last earlier segment
        # that began lower. Segments between those two began higher, so a search skips them.
        found: list[tuple[float, float, int, int, int]] = []
        level = 0.0  # what all words with evidence so far weigh, and what the others cost
        last = 0
        for i, word in enumerate(words):
            gain = evidence.get(word) or evidence.get(word[:STEM] + "*")
            if gain is None:
                continue
            level -= COST * (i - last)
            last = i + 1
            low, high, start = level, level + gain, i
            level = high
            j = len(found) - 1
            while True:
                # Segments that begin higher lie in a dip that this one cannot profit from.
                while j >= 0 and found[j][0] >= low:
                    j = found[j][4]
                if j < 0 or found[j][1] >= high:
                    break
                low, _, start, _, lower = found[j]
                del found[j:]
                j = lower
            found.append((low, high, start, i + 1, j))
        return [(start, end, high - low) for low, high, start, end, _ in found]

    def passages(self, text: str | None) -> tuple[list[tuple[int, int, float]], float]:
        """The segments that are heavier than chance explains, and what they weigh beyond it."""
        words = _WORD.findall((text or "").lower())
        by_chance = math.log(max(1.0, self.rate * len(words)))
        found = [p for p in self.segments(words) if p[2] > by_chance]
        return found, sum(weight - by_chance for _, _, weight in found)

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that the text is toxic, and its significant passages."""
        found, evidence = self.passages(text)
        odds = max(-500.0, min(500.0, self.intercept + self.slope * evidence))
        return 1 / (1 + math.exp(-odds)), found


def _terms(text: str | None) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            for term in _terms(text):
                seen[term][toxic] += 1
        yield pd.DataFrame(
            [(t, clean, toxic) for t, (clean, toxic) in seen.items()],
            columns=["term", "clean", "toxic"],
        )


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from at most ``most`` labelled documents with a text.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows with a NULL in either are ignored.
    Four fifths of the documents give the evidence, the rest its calibration. Without toxic
    documents nothing is learnt and every score is close to 0.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    sample = stored(
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .select("text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias("aside"))
    )
    learnt = sample.where("not aside")
    size = {r["toxic"]: r["count"] for r in learnt.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic:
        return Model({})
    # In several toxic documents, and many times as often as in clean ones.
    seen_enough = F.col("toxic") >= max(3, toxic // 500)
    telling = F.col("toxic") * (clean + 1) > 20 * (F.col("clean") + 0.5) * toxic
    counts = (
        learnt.mapInPandas(_document_counts, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(seen_enough & telling)
        .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "term")
        .limit(VOCABULARY)
    )
    evidence = _evidence({r["term"]: (r["toxic"], r["clean"]) for r in counts.collect()}, toxic, clean)
    return _calibrated(Model(evidence), sample.where("aside"))


def _evidence(
    counts: dict[str, tuple[int, int]], toxic: int, clean: int
) -> dict[str, float]:
    """Log ratio of a term's share in toxic and in clean documents.

    A stem's prior is half a document on either side; a word's prior is one document that
    behaves like its stem.
    """

    def shares(term: str) -> tuple[float, float]:
        in_toxic, in_clean = counts.get(term, (0, 0))
        stem = term[:STEM] + "*"
        if term == stem or stem not in counts:
            return (in_toxic + 0.5) / (toxic + 1), (in_clean + 0.5) / (clean + 1)
        prior = shares(stem)
        return (in_toxic + prior[0]) / (toxic + 1), (in_clean + prior[1]) / (clean + 1)

    return {term: math.log(a / b) for term in counts for a, b in [shares(term)] if a > b}


def _calibrated(model: Model, aside: DataFrame) -> Model:
    """Fit the constants to documents that the evidence was not learnt from.

    Weights are log ratios of likelihoods, so the heaviest segment of a clean text follows an
    extreme-value distribution of scale 1; the most likely rate then has a closed form.
    """

    def exposure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = _WORD.findall(text.lower())
                heaviest = max((weight for _, _, weight in model.segments(words)), default=0.0)
                rows.append(len(words) * math.exp(-heaviest))
            yield pd.DataFrame({"exposure": rows})

    clean = aside.where("toxic = 0").mapInPandas(exposure, "exposure double")
    n, total = clean.agg(F.count("*"), F.sum("exposure")).first()
    model = model._replace(rate=n / total if total else 1.0)

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"toxic": batch["toxic"], "evidence": [model.passages(t)[1] for t in batch["text"]]}
            )

    # One row per document set aside: a fifth of the training documents at most.
    measured = aside.mapInPandas(evidence, "toxic int, evidence double").collect()
    return model._replace(**_curve([r["evidence"] for r in measured], [r["toxic"] for r in measured]))


def _curve(evidence: list[float], toxic: list[int]) -> dict[str, float]:
    """Logistic regression on one variable by Newton's method, with steps that always improve it.

    Two invented documents, a clean one without evidence and a toxic one with plenty, keep the
    slope finite where the classes are few or do not overlap. More evidence never lowers a score.
    """
    x = np.minimum(np.array([*evidence, 0.0, 10.0]), 20.0)
    y = np.array([*toxic, 0, 1], dtype=float)
    inputs = np.stack([np.ones_like(x), x], axis=1)
    prior = np.array([0.01, 0.1])

    def misfit(at: np.ndarray) -> float:
        odds = inputs @ at
        return float(np.logaddexp(0, odds).sum() - y @ odds + prior @ at**2 / 2)

    at = np.array([-3.0, 0.5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -500, 500)))
        curvature = inputs.T @ (inputs * (p * (1 - p))[:, None]) + np.diag(prior)
        step = np.linalg.solve(curvature, inputs.T @ (y - p) - prior * at)
        while misfit(at + step) > misfit(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at + step
    return {"intercept": float(at[0]), "slope": max(0.0, float(at[1]))}


def with_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is more likely toxic) and ``passages`` to every document.

    ``passages`` are the significant word ranges with their weights. Whole texts are read; a NULL
    or empty text has no passages and the score of texts without any. Other columns pass through;
    those named like an added one are replaced.
    """

    @F.pandas_udf(_SCORED)
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["score", "passages"])

    plain = docs.drop("score", "passages").withColumn("__scored", scored(F.col(text)))
    return plain.withColumns(
        {"score": F.col("__scored.score"), "passages": F.col("__scored.passages")}
    ).drop("__scored")
