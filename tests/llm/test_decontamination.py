"""The automaton against a search by every window; odd rows; items in several blocks."""

import random

import pytest
from pyspark.sql import functions as F

from playstats.llm import decontamination
from playstats.llm.decontamination import Automaton, cut, find_items, occurring_items, without_spans, words


def by_windows(text, items, window):
    hit, found = set(), set()
    for name, item in items:
        size = min(window, len(item))
        pieces = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(text) - size + 1):
            if item and tuple(text[i : i + size]) in pieces:
                hit.update(range(i, i + size))
                found.add(name)
    return hit, found


@pytest.mark.parametrize("seed", range(60))
def test_search_equals_comparing_every_window(seed):
    rng = random.Random(seed)
    letters = [b"a", b"b", b"c", b"d"][: 2 + seed % 3]
    items = [(str(i), rng.choices(letters, k=rng.randint(1, 9))) for i in range(6)]
    automaton = Automaton(items, window=4)
    for _ in range(20):
        text = rng.choices(letters + [b"x"], k=rng.randint(0, 40))
        spans, found = automaton.search(text)
        hit, expected = by_windows(text, items, 4)
        assert {i for a, b in spans for i in range(a, b)} == hit
        assert found == expected


def test_words_are_lower_cased_ascii_only():
    assert words("The Él-éphant, x_9\n".encode()) == "the|Él|éphant|x|9".encode().split(b"|")


@pytest.mark.parametrize("block", [decontamination.BLOCK_WORDS, 5])
def test_documents_and_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    passage = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame(
        [(1, passage), (1, passage), (12, "short item"), (3, None), (4, " "), (None, "nameless one")],
        "item_id long, text string",
    )
    docs = spark.createDataFrame(
        [
            (1, f"Before. {passage.upper()} after", "kept"),
            (2, "a Short, item here", "kept"),
            (3, None, "kept"),
            (None, "", "kept"),
            (5, "word " * 400 + "short item", "kept"),
            (5, "w1 w2 w3", None),
        ],
        "doc_id long, text string, items string",
    )
    rows = find_items(docs, items).select(
        "doc_id", "n_words", "n_hit", "items", "contaminated"
    ).collect()
    assert [tuple(r) for r in rows] == [
        (1, 22, 20, ["1"], True),
        (2, 4, 2, ["12"], True),
        (3, 0, 0, [], False),
        (None, 0, 0, [], False),
        (5, 402, 2, ["12"], False),
        (5, 3, 0, [], False),
    ]
    assert find_items(docs, items.where(F.lit(False))).where("n_hit > 0").count() == 0
    assert find_items(docs.where(F.lit(False)), items).count() == 0


def test_only_occurring_items_are_searched(spark):
    rng = random.Random(5)
    item = {i: rng.choices("abcdefgh", k=rng.randint(0, 9)) for i in range(200)}
    text = [rng.choices("abcdefghx", k=rng.randint(0, 60)) for _ in range(20)]
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in item.items()], "item_id int, text string")
    docs = spark.createDataFrame([(" ".join(w),) for w in text] + [(None,)], "text string")

    def occurs(words):
        runs = [words[i : i + min(4, len(words))] for i in range(max(1, len(words) - 3))]
        return any(run == t[j : j + len(run)] for run in runs for t in text for j in range(len(t) - len(run) + 1))

    expected = {i for i, w in item.items() if w and occurs(w)}
    assert 20 < len(expected) < 180
    assert {r["item_id"] for r in occurring_items(docs, items, window=4).collect()} == expected
    assert occurring_items(docs, items.where("false")).count() == 0


def test_found_items_are_cut_out(spark):
    assert cut("Él, one two; three four!", [(1, 3), (2, 4)]) == "Él,  four!"
    item = " ".join(f"Word{i}," for i in range(20))
    docs = spark.createDataFrame([(f"Före. {item} After.",), ("Clean text.",), (None,)], "text string")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    left = [r["text"] for r in without_spans(find_items(docs, items)).collect()]
    assert left == ["Före. , After.", "Clean text.", None]
