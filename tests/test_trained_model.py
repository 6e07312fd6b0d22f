"""The trained sentiment classifier: held-out accuracy, and blindness to held-out stars."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import trained_model
from revlens.plans import enrichment
from revlens.session import fresh_work_path, work_path
from revlens.sources.files import read_latest
from revlens.sources.tables import read_table


@pytest.fixture(scope="module")
def scored(spark, mid_dir):
    return {r.ingest_seq: r for r in enrichment.train_sentiment_model(spark, mid_dir).collect()}


def test_held_out_accuracy(spark, mid_dir, scored):
    stars = {r.ingest_seq: r.score for r in read_table(spark, mid_dir, "store_reviews").collect()}
    right = [(r.model_label == "positive") == (stars[i] > 3) for i, r in scored.items() if r.held_out and stars[i] in (1, 2, 4, 5)]
    assert sum(right) >= 0.75 * len(right) and len(right) > 1000
    report = read_latest(spark, work_path(spark, "reports", "sentiment_model")).first()
    assert (report.rows, report.right) == (len(right), sum(right))
    assert all((r.model_score > 0) == (r.model_label == "positive") and 0.5 <= abs(r.model_score) <= 1 for r in scored.values())


def test_held_out_stars_have_no_effect(spark, mid_dir, scored):
    store = read_table(spark, mid_dir, "store_reviews")
    other = fresh_work_path(spark, "tests", "other-stars")
    flipped = F.when(F.col("ingest_seq") % 5 == 0, 6 - F.col("score")).otherwise(F.col("score"))
    store.withColumn("score", flipped).write.parquet(os.path.join(other, "store_reviews.parquet"))
    got = {r.ingest_seq: r for r in enrichment.train_sentiment_model(spark, other).collect()}
    assert {i: r.model_label for i, r in got.items()} == {i: r.model_label for i, r in scored.items()}


def test_saved_model_and_odd_texts(spark, scored):
    saved = enrichment.latest_sentiment_model(spark)
    texts = [None, "", " ", "👍👍", "በጣም ጥሩ", "The app is great", "The app is great", "it never loads, worst app " * 2000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i int, content string, model_label string")
    got = [r for r in trained_model.classify(rows, saved).orderBy("i").collect()]
    assert len(got) == len(texts) and got[5].model_score == got[6].model_score
    assert got[5].model_label == "positive" and got[7].model_label == "negative" and got[0].model_score == got[1].model_score
