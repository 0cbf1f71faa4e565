import math
import re
import zlib
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

from playstats.llm import importance

SCHEMA = "doc_id long, text string, rank string"


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [*words, *(f"{a} {b}" for a, b in pairwise(words))]


def brute_force(docs, target, share):
    """``weight, score, rank`` by document id."""

    def counts(texts):
        found = [zlib.crc32(f.encode()) % 10_000 for t in texts for f in features(t)[1]]
        return np.bincount(np.array(found, int), minlength=10_000).tolist()

    s, t = counts(text for _, text in docs), counts(target)
    ratios = [(b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)) for a, b in zip(s, t, strict=True)]
    gain = [math.floor(1000 * math.log(r)) for r in ratios]
    result, drawable = {}, []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in found) // max(1, len(found))
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        result[doc_id] = (len(found), weight, score, None)
        if words >= 20:
            drawable.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(drawable)[: share * len(drawable) // 100], 1):
        result[doc_id] = (*result[doc_id][:3], rank)
    return result


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(2)
    words = ["Alpha", "beta", "ÄRGER", "x1", "don't", "東京", "_", "a--b"]
    lines = [" ".join(random.choice(words, n)) for n in random.integers(0, 12, 40)]
    texts = ["\n".join(random.choice(lines, n)) for n in random.integers(0, 9, 150)]
    texts += [None, "", "\n \r\n", "one", "tail\n\n", "word " * 30_000]
    return list(enumerate(texts))


def test_ranks_equal_brute_force(spark, rows):
    target = ["alpha beta\nbeta x1", None, "Ärger"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], SCHEMA)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.with_ranks(docs, items, share=40).collect()
    expected = brute_force(rows, target, 40)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == expected
    drawn = importance.resampled(docs, items, share=40)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {i for i, row in expected.items() if row[3]}


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance.with_ranks(none, none).count() == 0
    docs = spark.createDataFrame([(None, "a " * 25, None), (None, "a " * 25, None), (3, None, None)], SCHEMA)
    found = importance.with_ranks(docs, none, share=50).collect()
    assert sorted(r.rank or 0 for r in found) == [0, 0, 1]
