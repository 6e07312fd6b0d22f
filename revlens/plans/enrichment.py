"""End-to-end enrichment: landed payloads to the final themed, scored and numbered table.

One lazy plan per stage; each stage's table is written once below the work folder and
every later step reads the written table, which also cuts the plan's lineage. Only the
supplied classifier leaves the JVM.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import normalize_label
from revlens.functions.text import trim_space
from revlens.operators import clean, model, reports, sentiment, stats, text, themes, trained_model
from revlens.plans.cleaning import clean_reviews_table
from revlens.session import fresh_work_path, work_path
from revlens.sources.files import new_version_path, read_latest, write_parquet, write_version
from revlens.sources.tables import read_table

log = logging.getLogger(__name__)

FINAL_COLUMNS = ("ingest_seq", "review_id", "review", "rating", "date", "bank", "source", "lexicon_score",
                 "lexicon_label", "model_label", "model_score", "identified_theme")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def score_reviews(reviews: DataFrame, lexicon: DataFrame, classifier: model.ClassifierFactory,
                  on_error: str = "null") -> DataFrame:
    """Add lexicon and model sentiment (score and label) to every review."""
    scored = sentiment.lexicon_sentiment(reviews, lexicon)
    return model.model_sentiment(scored, classifier, on_error=on_error).drop("error")


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based compound score and label of every enriched review."""
    e = _t(spark, data_dir, "enriched_reviews").select("ingest_seq", "review")
    return sentiment.lexicon_sentiment(e, _t(spark, data_dir, "sentiment_lexicon")) \
        .select("ingest_seq", "lexicon_score", "lexicon_label")


def model_sentiment(spark: SparkSession, data_dir: str,
                    classifier: model.ClassifierFactory = model.keyword_classifier) -> DataFrame:
    """Label and signed confidence of a supplied classifier for every enriched review."""
    e = _t(spark, data_dir, "enriched_reviews").select("ingest_seq", "review")
    return model.model_sentiment(e, classifier).select("ingest_seq", "model_label", "model_score", "error")


def score_sentiment(spark: SparkSession, data_dir: str,
                    classifier: model.ClassifierFactory = model.keyword_classifier) -> DataFrame:
    """Clean the payloads, score them both ways, write the scored table and its summaries."""
    scored = score_reviews(clean_reviews_table(spark, data_dir), _t(spark, data_dir, "sentiment_lexicon"),
                           classifier)
    table = write_version(scored, work_path(spark, "tables", "scored_reviews"))
    write_version(reports.sentiment_by_bank(table), work_path(spark, "reports", "scored_by_bank"))
    write_version(reports.sentiment_by_rating(table), work_path(spark, "reports", "scored_by_rating"))
    return table


def keyword_reports(spark: SparkSession, data_dir: str, final: DataFrame) -> None:
    """Write each bank's TF-IDF and noun keyword lists next to the final table."""
    stop_words, word_forms = _t(spark, data_dir, "stop_words"), _t(spark, data_dir, "word_forms")
    docs = text.with_clean_text(final, stop_words, word_forms)
    tfidf = text.tfidf_keywords(docs, text.stop_word_table(stop_words, text.EXTENDED_LIST))
    nouns = text.noun_keywords(final, text.noun_or_name_lemma_table(word_forms), text.stop_word_table(stop_words))
    write_version(tfidf, work_path(spark, "reports", "tfidf_keywords"))
    write_version(nouns, work_path(spark, "reports", "noun_keywords"))


def theme_and_number(scored: DataFrame, theme_rules: DataFrame) -> DataFrame:
    """Assign each review its bank's theme and a gapless id in landing order."""
    themed = themes.assign_theme(scored.drop("identified_theme"), theme_rules, out="identified_theme")
    return clean.gapless_ids(themed.drop("review_id")).select(*FINAL_COLUMNS)


def theme_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-theme and renumber the scored reviews, write the final table and keyword lists."""
    final = theme_and_number(_t(spark, data_dir, "enriched_reviews"), _t(spark, data_dir, "theme_rules"))
    table = write_version(final, work_path(spark, "tables", "final_reviews"))
    keyword_reports(spark, data_dir, table)
    return table


THEME_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT bank_name, priority, theme, keywords FROM theme_rules),
hits AS (SELECT e.ingest_seq, arg_min(r.theme, r.priority) AS theme
         FROM enriched_reviews e JOIN r ON e.bank = r.bank_name
         WHERE len(list_filter(r.keywords, lambda k: strpos(lower(e.review), k) > 0)) > 0
         GROUP BY e.ingest_seq)
SELECT e.ingest_seq, row_number() OVER (ORDER BY e.ingest_seq) AS review_id, e.review, e.rating, e.date, e.bank,
       e.source, e.lexicon_score, e.lexicon_label, e.model_label, e.model_score,
       coalesce(h.theme, 'Other') AS identified_theme
FROM enriched_reviews e LEFT JOIN hits h ON e.ingest_seq = h.ingest_seq
"""


def enrich_reviews(spark: SparkSession, data_dir: str,
                   classifier: model.ClassifierFactory = model.keyword_classifier) -> DataFrame:
    """Landed payloads to the final table: ingest, translate, clean, score, theme, number, write."""
    cleaned = write_version(clean_reviews_table(spark, data_dir), work_path(spark, "tables", "enrich_clean"))
    scored = write_version(score_reviews(cleaned, _t(spark, data_dir, "sentiment_lexicon"), classifier),
                           work_path(spark, "tables", "enrich_scored"))
    final = theme_and_number(scored, _t(spark, data_dir, "theme_rules"))
    return write_version(final, work_path(spark, "tables", "enriched_reviews"))


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bank insight report over the enriched table.

    Writes each section (drivers and pain points, comparison, label shares, rating
    spread, top themes, monthly trend) below the work folder and returns one summary
    line per bank: comparison measures, top theme, strongest driver and pain point,
    median rating and the latest month's mean score.
    """
    e = _t(spark, data_dir, "enriched_reviews")
    normalized = (e.withColumn("bank", trim_space(F.col("bank")))
                  .withColumn("lexicon_label", normalize_label(F.col("lexicon_label")))
                  .withColumn("model_label", normalize_label(F.col("model_label"))))
    sections = {
        "drivers_and_pain_points": reports.drivers_and_pain_points(normalized, k=2),
        "bank_report": reports.bank_report(normalized),
        "label_share_pivot": reports.label_share_pivot(normalized),
        "rating_box_stats": stats.rating_box_stats(normalized),
        "top_themes": reports.top_themes(normalized, n=7),
        "monthly_sentiment": reports.monthly_sentiment(normalized),
    }
    written = {name: write_version(df, work_path(spark, "reports", "insights", name)) for name, df in sections.items()}
    dp = written["drivers_and_pain_points"].where(F.col("rank") == 1)
    top = dp.groupBy("bank").agg(
        F.max(F.when(F.col("kind") == "driver", F.col("theme"))).alias("top_driver"),
        F.max(F.when(F.col("kind") == "pain_point", F.col("theme"))).alias("top_pain_point"))
    monthly = written["monthly_sentiment"]
    latest = monthly.groupBy("bank").agg(F.max_by("mean_score", "month").alias("latest_month_score"),
                                         F.max("month").alias("latest_month"))
    box = written["rating_box_stats"].select("bank", F.col("median").alias("median_rating"))
    return (written["bank_report"].join(top, "bank", "left").join(box, "bank", "left")
            .join(latest, "bank", "left"))


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the clean reviews in their own language, and score all of them.

    Every fifth row in landing order is held out. The model learns from the texts and stars of
    the others. It is saved in the work folder, where :func:`latest_sentiment_model` finds it, and
    its share of right labels on the held-out rows is written as a report.
    """
    rows = clean.drop_incomplete(clean.drop_repeats(_t(spark, data_dir, "store_reviews"))).select("ingest_seq", "content", "score")
    rows = write_parquet(rows.withColumn("held_out", F.col("ingest_seq") % 5 == 0), fresh_work_path(spark, "staging", "reviews_to_learn"))
    fitted = trained_model.train(rows.where("not held_out").withColumn("label", trained_model.star_label(F.col("score"))))
    path = new_version_path(work_path(spark, "models", "sentiment"))
    fitted.write().save(path)
    scored = write_version(trained_model.classify(rows, fitted), work_path(spark, "tables", "trained_scores"))
    write_version(trained_model.accuracy(scored.where("held_out")).withColumn("model", F.lit(path)),
                  work_path(spark, "reports", "sentiment_model"))
    return scored.select("ingest_seq", "held_out", "model_label", "model_score")


def latest_sentiment_model(spark: SparkSession) -> PipelineModel:
    """The newest trained classifier whose training run ended, for ``trained_model.classify``."""
    return PipelineModel.load(read_latest(spark, work_path(spark, "reports", "sentiment_model")).first()["model"])
