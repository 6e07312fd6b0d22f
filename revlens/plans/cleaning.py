"""Cleaning jobs over landed review payloads, runnable against a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import clean, history, translation
from revlens.session import fresh_work_path, work_path
from revlens.sources.files import sink_by_bank as write_by_bank
from revlens.sources.files import new_version_path, write_parquet, write_version
from revlens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def detect_ethiopic(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.detect_ethiopic(_t(spark, data_dir, "store_reviews"))


def translate_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    out = clean.translate_store(_t(spark, data_dir, "store_reviews"), _t(spark, data_dir, "translations"))
    out = write_version(out, work_path(spark, "tables", "translated_reviews"))
    write_version(out.agg(F.count_if("translated").alias("translated")), work_path(spark, "reports", "translated_reviews"))
    return out


def untranslated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.untranslated_texts(_t(spark, data_dir, "store_reviews"), _t(spark, data_dir, "translations"))


def ethiopic_share_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.ethiopic_share_by_bank(_t(spark, data_dir, "store_reviews"), _t(spark, data_dir, "bank_apps"),
                                        _t(spark, data_dir, "translations"))


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _t(spark, data_dir, "store_reviews").select("ingest_seq", "review_id")
    return clean.dedup_by_id(store)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_incomplete(_t(spark, data_dir, "store_reviews")).select("ingest_seq")


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_date(_t(spark, data_dir, "store_reviews"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.cleaning_audit(_t(spark, data_dir, "store_reviews"))


def duplicate_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.duplicate_id_count(_t(spark, data_dir, "store_reviews"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.null_profile(_t(spark, data_dir, "store_reviews"))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dataset_overview(_t(spark, data_dir, "store_reviews"), _t(spark, data_dir, "bank_apps"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.late_arrivals(_t(spark, data_dir, "store_reviews"), _t(spark, data_dir, "bank_apps"))


def newest_reviews_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.newest_per_app(_t(spark, data_dir, "store_reviews"))


def ingest_store_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review table written as the newest version below the work folder and read back."""
    raw = clean.ingest_store_reviews(_t(spark, data_dir, "store_reviews"), _t(spark, data_dir, "bank_apps"))
    return write_version(raw, work_path(spark, "tables", "raw_reviews"))


def clean_reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean review table, computed lazily (not written)."""
    return clean.clean_reviews(_t(spark, data_dir, "store_reviews"), _t(spark, data_dir, "bank_apps"),
                               _t(spark, data_dir, "translations"))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed payloads, write the clean table and one output per bank, report counts.

    The clean table is written once and every later step reads the written table, which
    also cuts the lineage of the plan.
    """
    table = write_version(clean_reviews_table(spark, data_dir), work_path(spark, "tables", "clean_reviews"))
    write_by_bank(table, new_version_path(work_path(spark, "tables", "clean_reviews_by_bank")))
    write_version(clean.cleaning_counts(_t(spark, data_dir, "store_reviews"), _t(spark, data_dir, "translations")),
                  work_path(spark, "reports", "cleaning_counts"))
    return table


def sink_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean reviews per bank and count the rows read back from each output."""
    back = write_by_bank(clean_reviews_table(spark, data_dir),
                         new_version_path(work_path(spark, "tables", "clean_by_bank")))
    return back.groupBy("bank_slug").agg(F.count(F.lit(1)).alias("rows"))


def finalize_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless 1-based ids in landing order for the clean reviews."""
    kept = write_parquet(clean.surviving_rows(_t(spark, data_dir, "store_reviews")),
                         fresh_work_path(spark, "tables", "rows_to_number"))
    return clean.gapless_ids(kept).select("ingest_seq", "review_id")


def translate_via_backend(spark: SparkSession, data_dir: str, factory=None,
                          cache: str = "translation_cache") -> DataFrame:
    """Translate flagged texts without a stored translation through a backend, and apply the results.

    Results are appended to the table ``cache`` in the work folder, which later runs read
    first, so no text is sent again once it succeeded. Use another ``cache`` for another
    backend. Stored translations come before cached ones; rows whose text the backend could
    not translate keep the original and are tried again by the next run.
    """
    factory = factory or translation.marking_translator
    store = _t(spark, data_dir, "store_reviews")
    stored = translation.translation_pairs(_t(spark, data_dir, "translations"))
    path = work_path(spark, "tables", cache)
    spark.createDataFrame([], translation.PAIRS).write.mode("ignore").parquet(path)

    def known() -> DataFrame:
        cached = spark.read.schema(translation.PAIRS).parquet(path)
        return stored.unionByName(cached.join(stored.select("source_text"), "source_text", "left_anti"))

    translation.translate_texts(translation.uncovered_texts(store, known()), factory).write.mode("append").parquet(path)
    out = write_version(translation.apply_translations(store, known()), work_path(spark, "tables", "backend_translated"))
    write_version(out.agg(F.count_if("translated").alias("translated")), work_path(spark, "reports", "backend_translated"))
    return out


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of edited reviews, with the time each was current."""
    return history.review_history(_t(spark, data_dir, "store_reviews"))


def update_translation_cache(spark: SparkSession, data_dir: str, factory=None, path: str | None = None) -> DataFrame:
    """Send the flagged texts that the cache lacks to the backend, and return the cache.

    By default the cache is the table ``translation_attempts`` in the work folder, which every
    later run finds there.
    """
    cache = translation.TranslationCache(spark, path or work_path(spark, "tables", "translation_attempts"),
                                         _t(spark, data_dir, "translations"))
    cache.update(_t(spark, data_dir, "store_reviews"), factory or translation.marking_translator)
    return cache.table()
