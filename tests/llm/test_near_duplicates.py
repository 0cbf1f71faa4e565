"""Signatures agree as often as the weighted similarity says; classes equal brute force."""

import random

import numpy as np
import pytest

from playstats.llm import near_duplicates as nd
from playstats.llm.dart_minhash import signatures

DOCS = "doc_id long, text string"


@pytest.mark.parametrize("weights", [(1.0, 1.0), (0.5, 2.25), (3.0, 1.0)])
def test_coordinates_agree_with_weighted_similarity(weights):
    rng = np.random.default_rng(5)
    codes = rng.integers(1, 2**63, 90).astype(np.uint64)
    first, second = codes[:60], codes[30:]
    a = np.r_[np.full(30, weights[0]), np.full(30, 1.5)]
    b = np.r_[np.full(30, 1.0), np.full(30, weights[1])]
    drawn = signatures(np.r_[first, second], np.r_[a, b], np.repeat([0, 1], 60), 2, 20_000)
    common = 30 * min(1.0, 1.5)
    expected = common / (a.sum() + b.sum() - common)
    assert (drawn[0] == drawn[1]).mean() == pytest.approx(expected, abs=0.015)


def test_one_element_fills_every_coordinate_and_no_element_none():
    drawn = signatures(np.array([7], np.uint64), np.ones(1), np.array([1]), 2, 180)
    assert (drawn[1] > 0).all() and (drawn[0] == 0).all()


def classes_by_brute_force(rows):
    sets = []
    for _, text in rows:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            union = len(sets[i] | sets[j])
            if not union or len(sets[i] & sets[j]) >= 0.8 * union:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return {rows[i][0]: ids[g] for i, g in enumerate(group)}


def test_block_links_connect_what_brute_force_connects():
    """Edited copies of one text, most pairs just under the threshold: parts equal brute force."""
    rng = np.random.default_rng(11)
    base = np.arange(100, dtype=np.int32)
    sets = []
    for i in range(150):
        own = base.copy()
        places = rng.choice(100, rng.integers(4, 16), replace=False)
        own[places] = 1000 * (i + 1) + places
        sets.append(own)
    sizes = np.full(150, 100)
    part = np.r_[np.zeros(20, int), np.arange(1, 131)]
    a, b = nd.links_between(part, sizes, np.zeros((150, 4), np.uint64), np.concatenate(sets))
    common = np.array([[len(np.intersect1d(x, y)) for y in sets] for x in sets])
    similar = common * 180 >= 80 * 200

    def joined(pairs):
        names = part.copy()
        for i, j in pairs:
            names[names == names[j]] = names[i]
        return len(set(names)), {frozenset(np.flatnonzero(names == n)) for n in names}

    n, groups = joined(zip(a, b, strict=True))
    assert groups == joined(np.argwhere(similar))[1] and 1 < n < 131
    assert similar[a, b].all() and len(a) == 131 - n


def made_up_texts():
    """Random words: groups of edited copies, a common passage, chains, empty and short texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(40)]
    texts = [" ".join(passage + [word() for _ in range(rng.randint(20, 60))]) for _ in range(60)]
    for _ in range(8):
        base = [word() for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 30)):
            copy = base[:]
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    chain = [word() for _ in range(150)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 50, 5)]
    texts += [None, "", " \n", "one", "one", "one two", "x " * 500, "x " * 700]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("block", [nd.BLOCK_TEXTS, 3])
def test_classes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", block)
    rows = made_up_texts()
    found = nd.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["class_id"] for r in found} == classes_by_brute_force(rows)


def test_one_document_of_each_class_stays_whole(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    docs = spark.createDataFrame(
        [(3, text, 1), (2, text, 2), (2, text, 2), (4, "other words", None), (None, "no id", 5), (None, None, 6)],
        DOCS + ", key int",
    )
    kept = nd.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(
        map(str, [(2, text, 2), (4, "other words", None), (None, "no id", 5), (None, None, 6)])
    )
    assert nd.without_near_duplicates(docs.where("false")).count() == 0
