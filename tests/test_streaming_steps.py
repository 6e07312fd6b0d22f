"""Steps of the streams and the refresh: few micro-batches for many files, and no shuffle of new texts.

All payloads are made up for the test.
"""

import datetime as dt

import pytest

from revlens.session import fresh_work_path
from revlens.sources.files import read_files
from revlens.sources.tables import STORE_REVIEWS, read_table
from revlens.streaming.alert_stream import AlertStream
from revlens.streaming.clean_stream import CleanStream
from revlens.streaming.incremental import IncrementalCleaner

NOON = dt.datetime(2025, 3, 1, 12)


def payload(seq, review_id, text="good app", score=5):
    return (seq, review_id, "app.a", text, score, NOON, NOON, "Google Play")


@pytest.fixture
def landing(spark):
    """A folder with eight files of one payload each, and the tables that the streams look up."""
    root = fresh_work_path(spark, "test", "steps")
    rows = [payload(seq, review_id) for seq, review_id in enumerate(["a", "b", "c", "d", "a", None, None, "e"])]
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), STORE_REVIEWS).write.parquet(f"{root}/landing/b0")
    banks = spark.createDataFrame([(7, "Bank A", "app.a", None)], "bank_id long, bank_name string, app_id string, short_name string")
    return root, banks, spark.createDataFrame([], "source_text string, translated_text string")


def test_alert_stream_takes_small_files_together(spark, data_root, landing):
    root, *tables = landing
    stream = AlertStream(spark, f"{root}/landing", f"{root}/job", *tables, read_table(spark, f"{data_root}/sf0.001", "sentiment_lexicon"))
    stream.run_available()
    assert stream._epochs("daily") == [0]
    assert [(r.bank, r.reviews) for r in stream.current().collect()] == [("Bank A", 6)]


def test_incremental_cleaner_takes_small_files_together_and_once(spark, landing):
    root, *tables = landing
    for _ in range(2):
        cleaner = IncrementalCleaner(spark, f"{root}/landing", f"{root}/job", *tables)
        cleaner.run()
        assert cleaner.stream.committed() == [1]
        assert sorted(r.ingest_seq for r in cleaner.clean().collect()) == [0, 1, 2, 3, 5, 7]


@pytest.fixture
def corrected(spark, landing):
    """The cleaning stream after a second batch whose payloads landed earlier than known ones."""
    root, *tables = landing
    CleanStream(spark, f"{root}/landing", f"{root}/job", *tables).run_available()
    rows = [payload(-1, "a", None), payload(-2, "b", "bad app", 1), payload(8, "c", "late copy", 2), payload(9, "f", score=4)]
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), STORE_REVIEWS).write.parquet(f"{root}/landing/b1")
    stream = CleanStream(spark, f"{root}/landing", f"{root}/job", *tables)
    stream.run_available()
    assert stream.committed() == [1, 2]
    return stream


def test_earlier_payloads_correct_the_counts(corrected):
    assert {tuple(r) for r in corrected.bank_rating_counts().collect()} == {("Bank A", 5, 4), ("Bank A", 1, 1), ("Bank A", 4, 1)}


def test_earlier_payloads_correct_the_clean_table(corrected):
    want = {("b", "bad app"), ("c", "good app"), ("d", "good app"), (None, "good app"), ("e", "good app"), ("f", "good app")}
    assert {(r.id, r.review) for r in corrected.clean().collect()} == want
    corrected.compact()
    assert {(r.id, r.review) for r in corrected.clean().collect()} == want


def test_earlier_payloads_correct_the_months(corrected):
    assert [tuple(r) for r in corrected.monthly_ratings().collect()] == [("Bank A", dt.date(2025, 3, 1), 6, 25 / 6)]


def test_file_names_may_look_like_patterns(spark):
    root = fresh_work_path(spark, "test", "names")
    for name in ("b[0]", "b0", "b*"):
        spark.createDataFrame([payload(len(name), name)], STORE_REVIEWS).coalesce(1).write.parquet(f"{root}/{name}")
    assert [r.review_id for r in read_files(spark, STORE_REVIEWS, [f"{root}/b[0]"]).collect()] == ["b[0]"]
    assert [r.review_id for r in read_files(spark, STORE_REVIEWS, [f"{root}/b*"]).collect()] == ["b*"]


def test_the_clean_table_is_read_without_a_shuffle(corrected, capsys):
    corrected.clean().explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
