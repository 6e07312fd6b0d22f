"""Model scoring, the rule-based scorer and the end-to-end enrichment jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from revlens.plans import enrichment
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_theme_reviews_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = rows_of_spark(enrichment.theme_reviews(spark, d))
    want = rows_of_duck(duck(d), enrichment.THEME_REVIEWS_SQL)
    assert_same_rows(got, want)


def test_enrich_reviews_end_to_end(spark, data_root):
    d = f"{data_root}/sf0.01"
    final = enrichment.enrich_reviews(spark, d)
    assert final.columns == list(enrichment.FINAL_COLUMNS)
    ids = [r["review_id"] for r in final.select("review_id").orderBy("ingest_seq").collect()]
    assert ids == list(range(1, len(ids) + 1))
    from revlens.plans.cleaning import clean_reviews_table
    assert final.count() == clean_reviews_table(spark, d).count()
    assert final.where(F.col("lexicon_score").isNull() | (F.abs("lexicon_score") > 1)).count() == 0


def test_insight_report_has_every_bank(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = enrichment.insight_report(spark, d)
    banks = {r["bank"] for r in out.collect()}
    e = duck(d).execute("SELECT count(DISTINCT trim(bank)) FROM enriched_reviews").fetchone()[0]
    assert len(banks) == e
