"""Declared schemas of the input tables and a reader that never infers types.

Landed payloads (``store_reviews``), the enriched stage table (``enriched_reviews``) and
the warehouse table (``warehouse_reviews``) grow with the data; the rest are small
lookup tables (banks, theme rules, lexicon, stop words, word forms, translations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_REVIEWS = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])

ENRICHED_REVIEWS = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("review", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("bank", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("lexicon_score", T.DoubleType()),
    T.StructField("lexicon_label", T.StringType()),
    T.StructField("model_label", T.StringType()),
    T.StructField("model_score", T.DoubleType()),
    T.StructField("identified_theme", T.StringType()),
])

WAREHOUSE_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("bank_id", T.LongType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("identified_theme", T.StringType()),
    T.StructField("source", T.StringType()),
])

BANK_APPS = T.StructType([
    T.StructField("bank_id", T.LongType()),
    T.StructField("bank_name", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("short_name", T.StringType()),
])

THEME_RULES = T.StructType([
    T.StructField("bank_name", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("theme", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list", T.StringType()),
])

WORD_FORMS = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

TRANSLATIONS = T.StructType([
    T.StructField("source_text", T.StringType()),
    T.StructField("translated_text", T.StringType()),
])

RAW_REVIEWS = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("bank", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

CLEAN_REVIEWS = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("bank", T.StringType()),
    T.StructField("source", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "store_reviews": STORE_REVIEWS,
    "enriched_reviews": ENRICHED_REVIEWS,
    "warehouse_reviews": WAREHOUSE_REVIEWS,
    "bank_apps": BANK_APPS,
    "theme_rules": THEME_RULES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_words": STOP_WORDS,
    "word_forms": WORD_FORMS,
    "translations": TRANSLATIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
