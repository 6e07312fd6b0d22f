"""Reports over the enriched review table, runnable against a folder of input tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs with their declared
schemas and returns the report as a DataFrame. Summaries that are kept as files are
written below the session's work folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import reports, stats
from revlens.session import work_path
from revlens.sources.files import write_version
from revlens.sources.tables import read_table


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enriched_reviews")


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a summary with its group keys as a new version and read it back."""
    return write_version(df, work_path(spark, "reports", name))


def sentiment_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, reports.sentiment_by_bank(_enriched(spark, data_dir)), "sentiment_by_bank")


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, reports.sentiment_by_rating(_enriched(spark, data_dir)), "sentiment_by_rating")


def bank_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bank_comparison(_enriched(spark, data_dir))


def bank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bank_report(_enriched(spark, data_dir))


def monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sentiment(_enriched(spark, data_dir))


def theme_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.theme_sentiment(_enriched(spark, data_dir))


def theme_label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.theme_label_sentiment(_enriched(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.value_counts(_enriched(spark, data_dir))


def label_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_count_pivot(_enriched(spark, data_dir))


def label_share_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_share_pivot(_enriched(spark, data_dir))


def score_rating_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_rating_pivot(_enriched(spark, data_dir))


def drivers_and_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.drivers_and_pain_points(_enriched(spark, data_dir))


def top_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_themes(_enriched(spark, data_dir))


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sentiment_labels(_enriched(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.normalize_labels(_enriched(spark, data_dir))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_agreement(_enriched(spark, data_dir))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.score_summary(_enriched(spark, data_dir))


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_box_stats(_enriched(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.score_histogram(_enriched(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.score_density(_enriched(spark, data_dir))


def score_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.score_pair_grid(_enriched(spark, data_dir))


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.score_correlation(_enriched(spark, data_dir))


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_score_quartiles(_enriched(spark, data_dir))


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_reviews(read_table(spark, data_dir, "store_reviews"))


def bank_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bank_short_names(_enriched(spark, data_dir), read_table(spark, data_dir, "bank_apps"))


def rating_sentiment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank, reviews whose star rating contradicts their lexicon label."""
    return reports.rating_sentiment_mismatch(_enriched(spark, data_dir))
