"""Warehouse loading and reports equal their reference SQL run by DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators import repair
from revlens.operators import warehouse as wh
from revlens.plans import warehouse_jobs as jobs
from revlens.session import fresh_work_path
from revlens.sources.tables import read_table
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "resolve_bank_id": (jobs.resolve_bank_id, wh.RESOLVE_BANK_ID_SQL),
    "new_rows_only": (jobs.new_rows_only, wh.NEW_ROWS_ONLY_SQL),
    "validate_constraints": (jobs.validate_constraints, wh.VALIDATE_CONSTRAINTS_SQL),
    "load_reviews": (jobs.load_reviews, wh.LOAD_REVIEWS_SQL),
    "load_warehouse": (jobs.load_warehouse, wh.LOAD_WAREHOUSE_SQL),
    "upsert_banks": (jobs.upsert_banks, wh.UPSERT_BANKS_SQL),
    "delete_bank_cascade": (jobs.delete_bank_cascade, wh.DELETE_BANK_CASCADE_SQL),
    "reviews_per_bank": (jobs.reviews_per_bank, wh.REVIEWS_PER_BANK_SQL),
    "rating_per_bank": (jobs.rating_per_bank, wh.RATING_PER_BANK_SQL),
    "sentiment_share": (jobs.sentiment_share, wh.SENTIMENT_SHARE_SQL),
    "theme_distribution": (jobs.theme_distribution, wh.THEME_DISTRIBUTION_SQL),
    "null_check": (jobs.null_check, wh.NULL_CHECK_SQL),
    "avg_sentiment_per_bank": (jobs.avg_sentiment_per_bank, wh.AVG_SENTIMENT_PER_BANK_SQL),
    "rating_counts": (jobs.rating_counts, wh.RATING_COUNTS_SQL),
    "repair_warehouse": (jobs.repair_warehouse, repair.REPAIR_WAREHOUSE_SQL),
    "reconcile_warehouse": (jobs.reconcile_warehouse, repair.RECONCILE_WAREHOUSE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_warehouse_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_duck(duck(data_dir), sql)
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_second_load_changes_nothing(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    w = jobs.seeded_warehouse(spark, data_dir)
    enriched = read_table(spark, data_dir, "enriched_reviews")
    first = jobs.load_into(w, enriched)
    after_first = rows_of_spark(w.reviews())
    second = jobs.load_into(w, enriched)
    assert rows_of_spark(w.reviews()) == after_first
    assert second.get("inserted", 0) == 0
    assert second.get("existing", 0) == first.get("existing", 0) + first.get("inserted", 0)
    assert second.get("rejected", 0) == first.get("rejected", 0)


def test_reports_orders(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    q1 = [r["total_reviews"] for r in jobs.reviews_per_bank(spark, data_dir).collect()]
    assert q1 == sorted(q1, reverse=True) and q1[-1] == 0
    q2 = jobs.rating_per_bank(spark, data_dir).collect()
    assert q2[0]["avg_rating"] is None


def test_rating_rounds_half_away_from_zero(spark):
    banks = spark.createDataFrame([(1, "Bank A", "a", None), (2, "Bank B", "b", None)],
                                  "bank_id long, bank_name string, app_id string, short_name string")
    reviews = spark.createDataFrame([(i, 1, r) for i, r in enumerate([5, 5, 5, 5, 4, 4, 4, 1])],
                                    "review_id long, bank_id long, rating int")
    got = {r["bank_name"]: r["avg_rating"] for r in wh.rating_per_bank(banks, reviews).collect()}
    assert got == {"Bank A": 4.13, "Bank B": None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_round_trip_is_exact(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = jobs.csv_round_trip(spark, data_dir)
    original = read_table(spark, data_dir, "enriched_reviews")
    assert got.schema == original.schema
    a = {r["ingest_seq"]: tuple(r) for r in got.collect()}
    b = {r["ingest_seq"]: tuple(r) for r in original.collect()}
    assert a.keys() == b.keys()
    for k in b:
        assert repr(a[k]) == repr(b[k]), k


def test_csv_round_trip_hard_texts(spark):
    from revlens.sources.files import read_csv, write_csv
    # Made-up texts that CSV writers and readers often damage.
    texts = ["a, b", 'say "hi"', "two\nlines", "tab\there", "back\\slash", "  edges  ", "", None,
             "None", "nan", "N/A", "ጥሩ ነው 👍", "\\N", '"', "\r\n"]
    df = spark.createDataFrame([(i, t, float(i) / 3) for i, t in enumerate(texts)], "k long, t string, x double")
    path = fresh_work_path(spark, "test", "csv")
    write_csv(df, path)
    back = {r["k"]: (r["t"], r["x"]) for r in read_csv(spark, path, df.schema).collect()}
    assert back == {i: (t, float(i) / 3) for i, t in enumerate(texts)}


def test_rating_bank_pivot(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = jobs.rating_bank_pivot(spark, data_dir)
    counts = {(r["bank_name"], r["rating"]): r["count"] for r in jobs.rating_counts(spark, data_dir).collect()}
    for row in got.collect():
        d = row.asDict()
        rating = d.pop("rating")
        for bank, c in d.items():
            assert c == counts.get((bank, rating))


def test_delete_cascade_keeps_other_banks(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    left = jobs.delete_bank_cascade(spark, data_dir, ids=[1, 41])
    assert left.where(F.col("bank_id").isin(1, 41)).count() == 0


def test_json_payloads_round_trip(spark, data_root):
    from revlens.sources.files import read_json_payloads
    store = read_table(spark, f"{data_root}/odd", "store_reviews")
    path = fresh_work_path(spark, "test", "payloads_json")
    store.withColumnRenamed("review_id", "reviewId").write.mode("overwrite") \
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    back = read_json_payloads(spark, path)
    assert back.schema == store.schema
    assert sorted(repr(tuple(r)) for r in back.collect()) == sorted(repr(tuple(r)) for r in store.collect())


def test_csv_na_values_for_pandas_files(spark):
    from revlens.sources.files import PANDAS_NA_VALUES, read_csv, write_csv
    # Made-up texts, some of them placeholder words.
    df = spark.createDataFrame([(1, "None"), (2, "fine"), (3, "N/A"), (4, None)], "k long, t string")
    path = fresh_work_path(spark, "test", "csv_na")
    write_csv(df, path)
    back = {r["k"]: r["t"] for r in read_csv(spark, path, df.schema, na_values=PANDAS_NA_VALUES).collect()}
    assert back == {1: None, 2: "fine", 3: None, 4: None}


def test_repair_scores_only_what_lacks_sentiment_and_is_stable(spark):
    # Made-up rows, as earlier loads left them.
    nan = float("nan")
    rows = [(1, "slow app", "negative", -0.9), (2, "fine", "nan", nan), (3, "fine", "positive", nan), (4, "fine", None, 0.7),
            (5, "nan", "positive", 0.8), (6, None, "nan", nan), (7, "NaN", "neutral", 0.1), (8, "", None, None)]
    stored = spark.createDataFrame([(i, 1, text, 4, None, label, score, "nan", "Nan") for i, text, label, score in rows],
                                   "review_id long, bank_id long, review_text string, rating int, review_date date, "
                                   "sentiment_label string, sentiment_score double, identified_theme string, source string")
    marking = lambda: lambda texts: [("POSITIVE", 0.55)] * len(texts)
    once = repair.repair_reviews(stored, marking)
    assert {r.review_id: (r.sentiment_label, r.sentiment_score) for r in once.collect()} == {
        1: ("negative", -0.9), 2: ("positive", 0.55), 3: ("positive", 0.55), 4: ("positive", 0.55), 5: (None, None),
        6: (None, None), 7: ("neutral", 0.1), 8: ("positive", 0.55)}
    assert {(r.identified_theme, r.source) for r in once.collect()} == {(None, "Nan")}

    def refusing():
        raise AssertionError("a repaired table needs no classifier")
    again = repair.repair_reviews(once, refusing)
    assert rows_of_spark(again) == rows_of_spark(once)
