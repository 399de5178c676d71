"""The stages of the corpus pipeline on made-up documents with odd rows and clashing columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import simhash

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("ban", "dor", "fil", "gum", "nes", "pit", "var")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(1, 60)
    rows = [
        (2, prose(2, 90), "xx"), (3, prose(2, 90), "xx"), (3, prose(2, 90), "xx"), (5, f"{prose(3, 20)}\n{shared}", "xx"),
        (6, f"{shared}\n\n{prose(4, 20)} end", "xx"), (7, shared, "xx"), (8, "12 34 !", None), (9, "", None), (10, None, None), (None, prose(5, 30), "xx"),
    ]
    columns = "doc_id long, text string, lang string, n_chars int, language string, kept string, fp int, near string, row int"
    return spark.createDataFrame([(*r, len(r[1] or ""), "own", "own", 4, "own", i) for i, r in enumerate(rows)], columns)


def test_documents_without_letters_go_and_columns_stay(spark, docs):
    found = corpus_pipeline.with_known_language(spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert sorted(r["row"] for r in rows) == [0, 1, 2, 3, 4, 5, 9]
    assert {(r["language"], r["kept"], r["near"]) for r in rows} == {("own", "own", "own")}


def test_one_of_each_group_stays(spark, docs):
    found = corpus_pipeline.without_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    # Texts without words are copies of each other.
    assert sorted(r["doc_id"] or 0 for r in found.collect()) == [0, 2, 5, 6, 7, 8, 9]


def test_groups_keep_other_columns(spark, docs):
    rows = {r["row"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert len(rows) == 10 and {r["fp"] for r in rows.values()} == {4}
    assert [rows[i]["near"]["component_id"] for i in (0, 1, 2, 3)] == [2, 2, 2, 5]


def test_repeated_passages_are_cut_and_counted(spark, docs):
    found = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    rows = {r["row"]: r for r in found.collect()}
    assert sorted(rows) == [0, 3, 4, 6, 7, 8, 9]
    assert rows[4]["text"] == f"{prose(4, 20)} end" and rows[4]["n_chars"] == len(rows[4]["text"])
    assert rows[3]["text"].endswith(prose(1, 60)) and rows[3]["kept"] == "own"


def test_documents_with_benchmark_questions_go(spark, docs, scratch):
    spark.createDataFrame([(1, prose(3, 20)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.without_benchmark(spark, docs, scratch)
    assert found.columns == docs.columns
    assert sorted(r["row"] for r in found.collect()) == [0, 1, 2, 4, 5, 6, 7, 8, 9]


def test_near_copies_are_found_without_a_broadcast_of_grid_cells(spark):
    fps = spark.range(50).select(F.col("id").alias("fp"))
    cells = fps.select("fp", F.explode(simhash._grid_cells("fp")).alias("key"))
    plan = simhash._links_through(cells)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_every_text_is_cut_once(spark, docs):
    # The stage filters by what is left of a text, which must not cut it a second time.
    found = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
