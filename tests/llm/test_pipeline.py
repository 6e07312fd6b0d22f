"""Stages of the corpus pipeline on small tables, all made up for the test."""

import random

import pytest

import corpus_pipeline
from revlens.session import fresh_work_path

SCHEMA = "doc_id long, text string, id string"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """Labels without rows, so that only the base rules judge, and one benchmark item."""
    path = fresh_work_path(spark, "test", "corpus")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("item", prose("item", 20))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


GOOD = [prose(i) for i in range(3)]
CASES = {
    # Rows in, and which of them stay: null and repeated ids, and a column named like an inner one.
    corpus_pipeline.keep_good_documents: (
        [(1, GOOD[0]), (1, "junk " * 50), (None, "junk " * 50), (None, GOOD[1]), (2, None), (3, ""), (4, "too short")], [0, 3]),
    corpus_pipeline.keep_one_of_each_group: (
        [(1, GOOD[0]), (2, GOOD[0]), (3, GOOD[1]), (4, GOOD[0] + " end"), (None, GOOD[0]), (5, None), (6, "")], [0, 2, 4, 5, 6]),
    corpus_pipeline.drop_contaminated: (
        [(1, GOOD[0]), (1, GOOD[0] + " " + prose("item", 20)), (None, prose("item", 20)), (None, GOOD[1]), (2, None)], [0, 3, 4]),
}


@pytest.mark.parametrize("stage", CASES, ids=lambda stage: stage.__name__)
def test_which_rows_stay(spark, folder, stage):
    rows, stay = CASES[stage]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).coalesce(1)
    got = [(r.doc_id, r.text) for r in stage(spark, docs, folder).collect()]
    assert sorted(got, key=str) == sorted((rows[i] for i in stay), key=str)
    assert stage(spark, docs, folder).columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_texts_are_neither_copied_nor_shuffled_to_judge_quality(spark, folder, capsys):
    path = fresh_work_path(spark, "test", "judged")
    spark.createDataFrame([(1, GOOD[0], "x"), (2, "too short", "x")], SCHEMA).write.parquet(path)
    good = corpus_pipeline.keep_good_documents(spark, spark.read.parquet(path), folder)
    good.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Join" not in plan
    assert {file.rsplit("/", 2)[-2] for file in good.inputFiles()} == {path.rsplit("/", 1)[-1]}


def test_texts_are_not_shuffled_to_drop_near_copies(spark, folder, capsys):
    path = fresh_work_path(spark, "test", "near-copies")
    spark.createDataFrame([(1, GOOD[0], "x"), (2, GOOD[0], "x"), (3, GOOD[1], "x")], SCHEMA).write.parquet(path)
    corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(path), folder).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_shared_lines_go_and_lengths_follow(spark, folder):
    line = "a line that three documents share"
    docs = spark.createDataFrame([(i, f"{line}\nown {i}", 40) for i in range(3)] + [(None, line, 33)], "doc_id long, text string, n_chars int")
    got = {(r.doc_id, r.text, r.n_chars) for r in corpus_pipeline.drop_shared_lines(spark, docs, folder).collect()}
    assert got == {(0, "own 0", 5), (1, "own 1", 5), (2, f"{line}\nown 2", 40), (None, line, 33)}
