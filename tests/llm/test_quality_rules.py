"""Measures against plain counting; the order of the rules; odd rows."""

import random
import re

import pytest

from playstats.llm.quality_rules import (
    RULES,
    Rule,
    Text,
    first_rejection,
    only_good,
    ordered_rules,
    with_quality,
    with_rejections,
)


@pytest.mark.parametrize("seed", range(40))
def test_repeated_words_equal_counting_every_window(seed):
    rng = random.Random(seed)
    words = rng.choices("abc"[: 1 + seed % 3], k=rng.randint(0, 60)) + rng.choices("xyzuvw", k=20)
    text = " ".join(words + words[5 : 5 + seed])
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    assert Text(text).n_repeat_words == len(inside)


def test_measures_and_odd_rows(spark):
    prose = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame(
        [
            (1, prose, 5),
            (2, None, 5),
            (3, " \n\n ", 5),
            (4, f"same\nsame\n\n\nsame \n{prose}", None),
            (None, "a# b| c", 5),
            (6, prose + " " + prose, 5),
        ],
        "doc_id long, text string, kept int",
    )
    rows = [tuple(r)[2:] for r in with_quality(docs.select("doc_id", "text", "kept"), RULES).collect()]
    n = len(prose.replace(" ", ""))
    assert [(r[-6:]) for r in with_quality(docs, RULES).toPandas().values.tolist()] == [
        [30, n, 0, 0, 0, True],
        [0, 0, 0, 0, 0, False],
        [0, 0, 0, 0, 0, False],
        [33, n + 12, 0, 1, 0, True],
        [3, 5, 2, 0, 0, False],
        [60, 2 * n, 0, 0, 60, False],
    ]
    assert len(rows) == 6
    assert with_quality(docs.where("false"), RULES).count() == 0


@pytest.mark.parametrize("size", [300, 30_000])
def test_texts_without_line_breaks_are_judged_by_content(size):
    prose = " ".join(f"word{i}," if i % 9 == 0 else f"word{i}" for i in range(size))
    code = " ".join(f"f{i}(a[{i}], {{b:{i}}});" for i in range(size))
    assert [r.name for r in RULES if r.rejects(Text(prose))] == []
    assert [r.name for r in RULES if r.rejects(Text(code))] == ["packed code"]


def test_rules_that_reject_most_per_second_come_first(spark):
    def slow(text):
        return sum(range(20_000)) < 0

    rules = [Rule("slow, never", slow), Rule("cheap, always", lambda t: True)]
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    assert [r.name for r in ordered_rules(docs, rules)] == ["cheap, always", "slow, never"]
    assert len(ordered_rules(docs.where("false"), rules)) == 2


def test_no_rule_runs_after_a_rejection(spark):
    def costly(text):
        if "short" in text.text:
            raise AssertionError("the first rule has rejected this text")
        return "bad" in text.text

    rules = [Rule("cheap", lambda t: "short" in t.text), Rule("costly", costly)]
    assert first_rejection("short and bad", rules) == "cheap"
    docs = spark.createDataFrame([("short",), ("bad",), ("fine",), (None,)], "text string")
    found = with_rejections(docs, rules).collect()
    assert [r["rejected_by"] for r in found] == ["cheap", "costly", None, None]


def test_measures_are_worked_out_only_for_rules_that_run():
    text = Text("few words")
    assert RULES[0].rejects(text)
    assert set(vars(text)) == {"text", "words"}


def test_good_documents_equal_the_reported_verdict(spark):
    prose = " ".join(f"word{i}" for i in range(30))
    rows = [(1, prose), (2, "short"), (3, None), (4, prose + " " + prose), (None, prose), (1, prose)]
    docs = spark.createDataFrame(rows, "rejected_by long, text string")
    kept = with_quality(docs, RULES).where("kept").select("rejected_by", "text")
    assert only_good(docs).columns == ["rejected_by", "text"]
    assert sorted(only_good(docs).collect(), key=str) == sorted(kept.collect(), key=str)
    assert only_good(docs.where("false")).count() == 0
