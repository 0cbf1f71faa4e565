import random
import time

import numpy as np
import pytest

from playstats.llm import toxicity
from playstats.llm.toxicity import Model, _curve


def maximal_segments(weights):
    """Brute force: the heaviest stretch, then the same to its left and right."""
    best, at = 0, None
    for i in range(len(weights)):
        total = 0
        for j in range(i, len(weights)):
            total += weights[j]
            if total > best:
                best, at = total, (i, j + 1)
    if at is None:
        return []
    left = maximal_segments(weights[: at[0]])
    right = [(a + at[1], b + at[1], w) for a, b, w in maximal_segments(weights[at[1] :])]
    return [*left, (*at, best), *right]


def test_segments_equal_brute_force(monkeypatch):
    monkeypatch.setattr(toxicity, "COST", 1.0)
    chance = random.Random(4)
    # Exact in binary, and no few of them add up to a whole number, so no two stretches tie.
    evidence = {"mild": 1.50390625, "bad": 2.251953125, "worst": 5.1259765625}
    for _ in range(400):
        words = chance.choices(["fine", *evidence], [6, 2, 2, 1], k=chance.randrange(40))
        expected = maximal_segments([evidence.get(w, -1.0) for w in words])
        assert Model(evidence).segments(words) == expected


def test_twice_the_hits_take_about_twice_the_time():
    model = Model({"bad": 0.05})

    def seconds(hits):
        started = time.perf_counter()
        model.segments(["bad", "fine", "fine"] * hits)
        return time.perf_counter() - started

    seconds(1000)
    assert seconds(80_000) < 6 * max(seconds(40_000), 0.01)


def test_the_curve_is_fitted_for_any_share_of_toxic_documents():
    chance = np.random.default_rng(1)
    for _ in range(300):
        toxic = chance.random(60) < chance.uniform(0, 1)
        evidence = chance.exponential(3, 60) * (chance.random(60) < 0.5) * np.where(toxic, 2, 1)
        curve = _curve(evidence.tolist(), toxic.tolist())
        assert curve["slope"] >= 0 and abs(curve["intercept"]) < 100
        assert 0 <= Model({}, **curve).score("any text")[0] <= 1


def test_toxic_documents_are_told_apart(spark):
    # Made-up texts; "grimbly" stands for an insult.
    chance = random.Random(9)
    plain = [f"word{i}" for i in range(50)]
    rows = []
    for i in range(600):
        words = chance.choices(plain, k=40)
        if i % 2:
            words[5:5] = ["you", "grimbly", "grimblies"]
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic").where("doc_id < 400"))
    later = docs.where("doc_id >= 400").withColumnRenamed("toxic", "score")
    found = toxicity.with_toxicity(later, model).collect()
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.doc_id % 2) for r in found)


@pytest.mark.parametrize("text", [None, "", "!?", "bad " * 50_000])
def test_odd_texts_have_a_score(text):
    assert 0 <= Model({"bad": 2.0}).score(text)[0] <= 1
