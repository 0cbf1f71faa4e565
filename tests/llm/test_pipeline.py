"""The whole pipeline on a small corpus. All texts are made up for the test."""

import random

import pytest

from corpus_pipeline import STAGES, run, without_benchmark_items

WORDS = [f"w{i}" for i in range(3_000)]


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """200 plain and 60 toxic documents, with copies of plain ones and passages of a benchmark item."""
    root = str(tmp_path_factory.mktemp("corpus"))
    item = prose("item", 40)
    near = prose(0, 100).split()
    near[50] = "changed"
    texts = {i: prose(i, 100) for i in range(200)}
    texts |= {i: f"{prose(i)} vile scum {prose(-i, 30)} vile scum" for i in range(300, 360)}
    texts |= {400: texts[1], 401: " ".join(near), 402: f"{prose(402, 20)} {item}", 403: f"{prose(403, 3_000)} {item}"}
    texts |= {404: None, 405: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(300 <= i < 360)) for i in texts if i < 400], "doc_id long, quality int, toxic int"),
        "benchmark": ([("a", item)], "item_id string, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root, texts, item


def test_stages_reject_what_they_should_and_keep_the_rest(spark, corpus):
    root, texts, item = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs
    for name, stage in STAGES[:3]:
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns, name
    found = {r["doc_id"]: r for r in kept.collect()}
    # Of the two texts without words, one stays.
    assert set(found) == {*range(200), 403, 404}
    assert item.split()[5] + " " + item.split()[6] not in found[403]["text"]
    assert found[403]["text"].split() == texts[403].split()[:3_000]
    assert found[403]["n_chars"] == len(found[403]["text"])
    assert all(found[i]["text"] == texts[i] for i in range(200))


def test_run_places_every_copy_on_a_shard(spark, corpus):
    placed = run(spark, corpus[0]).collect()
    assert {r["doc_id"] for r in placed} <= {*range(200), 403, 404}
    # The first source has a third of all words and is to have five eighths, so it is taken whole.
    assert set(range(0, 200, 3)) <= {r["doc_id"] for r in placed}
    assert all(r["shard"] is not None for r in placed)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_a_task_runs_one_python_process_at_most(spark, corpus, capsys, name, stage):
    """Executors keep those processes, so several of them in a task take memory from all stages."""
    stage(spark, spark.read.parquet(f"{corpus[0]}/documents.parquet"), corpus[0]).explain()
    assert capsys.readouterr().out.count("EvalPython") <= 1


def test_no_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").where("false")
    assert without_benchmark_items(spark, docs, corpus[0]).count() == 0
