"""Warehouse jobs: load the enriched reviews, maintain banks, and report on loaded tables.

Loads run against a :class:`~revlens.sources.warehouse.Warehouse` below the session's
work folder. Each registered run starts from a fresh warehouse seeded with the stored
state (``bank_apps`` and ``warehouse_reviews``), so running it again gives the same
answer; loading twice into the same warehouse is what the idempotency tests do.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import model, repair
from revlens.operators import warehouse as wh
from revlens.session import fresh_work_path, work_path
from revlens.sources.files import new_version_path, read_csv, write_csv, write_parquet, write_version
from revlens.sources.tables import ENRICHED_REVIEWS, read_table
from revlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Banks that the default upsert adds: made-up names and app ids of banks not yet listed.
EXTRA_BANKS = (("Unlisted Bank 1", "org.example.unlisted1.app"),
               ("Unlisted Bank 2", "org.example.unlisted2.app"),
               ("Unlisted Bank 3", "org.example.unlisted3.app"))

DEFAULT_DELETE_IDS = (1, 41)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def seeded_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> Warehouse:
    """A warehouse whose tables start as ``bank_apps`` and ``warehouse_reviews``."""
    w = Warehouse(spark, root or fresh_work_path(spark, "warehouse", "load"))
    w.create_tables(_t(spark, data_dir, "bank_apps"), _t(spark, data_dir, "warehouse_reviews"))
    return w


def upsert_banks_into(w: Warehouse, incoming: DataFrame) -> DataFrame:
    """Add unseen bank names to the banks table; returns the name-to-id mapping."""
    current = w.banks()
    after = wh.upsert_banks(current, incoming)
    new = after.join(current.select("bank_id"), "bank_id", "left_anti")
    staged = write_parquet(new, fresh_work_path(w.spark, "staging", "banks"))
    if staged.limit(1).count():
        w.append_banks(staged)
    return w.banks().select("bank_name", "bank_id")


def load_into(w: Warehouse, enriched: DataFrame) -> dict[str, int]:
    """Load the enriched reviews into the warehouse; returns the count per status.

    Statuses are computed against the current tables and written to a staging folder
    first, so the counts and the append both read that fixed snapshot; only the rows
    marked inserted are appended.
    """
    statuses = wh.load_statuses(enriched, w.banks(), w.reviews())
    staged = write_parquet(statuses, fresh_work_path(w.spark, "staging", "load"))
    counts = {r["status"]: r["rows"] for r in wh.status_counts(staged).collect()}
    w.append_reviews(wh.as_review_rows(staged.where(F.col("status") == "inserted")))
    log.info("load: %s", counts)
    return counts


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables if absent, upsert banks by name, load the reviews, return the table."""
    w = seeded_warehouse(spark, data_dir)
    banks = _t(spark, data_dir, "bank_apps")
    upsert_banks_into(w, banks.select(F.col("bank_id").alias("ordinal"), "bank_name", "app_id"))
    load_into(w, _t(spark, data_dir, "enriched_reviews"))
    return w.reviews()


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of one load: rows per status (inserted, existing, duplicate, rejected)."""
    w = seeded_warehouse(spark, data_dir)
    counts = load_into(w, _t(spark, data_dir, "enriched_reviews"))
    return spark.createDataFrame(sorted(counts.items()), "status string, rows bigint")


def upsert_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The banks table after upserting three unlisted banks and every listed bank again."""
    w = seeded_warehouse(spark, data_dir)
    extra = spark.createDataFrame([(i, n, a) for i, (n, a) in enumerate(EXTRA_BANKS)],
                                  "ordinal long, bank_name string, app_id string")
    listed = _t(spark, data_dir, "bank_apps").select(
        (F.col("bank_id") + len(EXTRA_BANKS)).alias("ordinal"), "bank_name", "app_id")
    upsert_banks_into(w, extra.unionByName(listed))
    return w.banks()


def resolve_bank_id(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _t(spark, data_dir, "enriched_reviews").select("ingest_seq", "bank")
    return wh.resolve_bank_id(e, _t(spark, data_dir, "bank_apps")).select("ingest_seq", "bank_id", "resolved")


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _t(spark, data_dir, "enriched_reviews").select("ingest_seq", "review_id")
    return wh.new_rows_only(e, _t(spark, data_dir, "warehouse_reviews")).select("ingest_seq", "review_id")


def validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.validate_constraints(_t(spark, data_dir, "bank_apps"), _t(spark, data_dir, "enriched_reviews"))


def delete_bank_cascade(spark: SparkSession, data_dir: str, ids=DEFAULT_DELETE_IDS) -> DataFrame:
    """Remove the banks ``ids`` and their reviews; both reduced tables are written as new versions."""
    banks, reviews = wh.delete_banks(_t(spark, data_dir, "bank_apps"), _t(spark, data_dir, "warehouse_reviews"),
                                     list(ids))
    root = fresh_work_path(spark, "warehouse", "after_delete")
    write_parquet(banks, f"{root}/banks")
    return write_parquet(reviews, f"{root}/reviews").select("review_id", "bank_id")


def _loaded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, data_dir, "bank_apps"), _t(spark, data_dir, "warehouse_reviews")


def reviews_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.reviews_per_bank(*_loaded(spark, data_dir))


def rating_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.rating_per_bank(*_loaded(spark, data_dir))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.sentiment_share(*_loaded(spark, data_dir))


def theme_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.theme_distribution(*_loaded(spark, data_dir))


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.null_check(_t(spark, data_dir, "warehouse_reviews"))


def avg_sentiment_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.avg_sentiment_per_bank(*_loaded(spark, data_dir))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.rating_counts(*_loaded(spark, data_dir))


def rating_bank_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.rating_bank_pivot(*_loaded(spark, data_dir))


# An analyst's question over the loaded tables: volume, mean stars and share of negative
# model labels per bank, busiest banks first.
EXAMPLE_ANALYST_SQL = """
SELECT b.bank_name, count(r.review_id) AS reviews, avg(r.rating) AS mean_rating,
       avg(CASE WHEN r.sentiment_label = 'negative' THEN 1.0 ELSE 0.0 END) AS negative_share
FROM banks b LEFT JOIN reviews r ON r.bank_id = b.bank_id
GROUP BY b.bank_name
ORDER BY reviews DESC, b.bank_name
"""


def run_sql_over(spark: SparkSession, banks: DataFrame, reviews: DataFrame, sql: str) -> DataFrame:
    """Run analyst SQL with the tables visible as ``banks`` and ``reviews``."""
    banks.createOrReplaceTempView("banks")
    reviews.createOrReplaceTempView("reviews")
    return spark.sql(sql)


def run_sql(spark: SparkSession, data_dir: str, sql: str = EXAMPLE_ANALYST_SQL) -> DataFrame:
    return run_sql_over(spark, *_loaded(spark, data_dir), sql)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table as headed CSV and read it back with its declared schema."""
    path = new_version_path(work_path(spark, "csv", "enriched_reviews"))
    write_csv(_t(spark, data_dir, "enriched_reviews"), path)
    return read_csv(spark, path, ENRICHED_REVIEWS)


def repair_warehouse(spark: SparkSession, data_dir: str,
                     classifier: model.ClassifierFactory = model.keyword_classifier) -> DataFrame:
    """Mend the reviews table: missing values stored as 'nan', and sentiment that was never scored."""
    repaired = repair.repair_reviews(_t(spark, data_dir, "warehouse_reviews"), classifier)
    return write_version(repaired, work_path(spark, "tables", "repaired_reviews"))


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final reviews that are missing from the warehouse or stored with other values."""
    return repair.reconcile_reviews(_t(spark, data_dir, "enriched_reviews"), _t(spark, data_dir, "bank_apps"),
                                    _t(spark, data_dir, "warehouse_reviews"))
