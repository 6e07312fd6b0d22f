"""Loading the enriched reviews into the warehouse tables, and reports on those tables.

The warehouse has a ``banks`` dimension (``bank_id`` key, unique ``bank_name``) and a
``reviews`` fact table (``review_id`` key, ``bank_id`` reference, rating 1..5, bounded
text lengths). Loading resolves banks by exact name, rejects rows that would break a
constraint, keeps the first row per key and skips keys already stored; it is safe to
re-run. Reports aggregate reviews by ``bank_id`` first and join the small bank table
afterwards, so the large side is never shuffled by bank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.rounding import exact_mean, round_ratio
from revlens.functions.sqltext import exact_mean_sql, round_ratio_sql, units_sql

# Column limits of the reviews table (characters).
LABEL_MAX, THEME_MAX, SOURCE_MAX, NAME_MAX = 50, 100, 50, 255


def bank_ids(bank_apps: DataFrame) -> DataFrame:
    """``(bank_name, bank_id)``: one id per name (the smallest when a name repeats)."""
    return (bank_apps.where(F.col("bank_name").isNotNull())
            .groupBy("bank_name").agg(F.min("bank_id").alias("bank_id")))


def resolve_bank_id(df: DataFrame, bank_apps: DataFrame, bank: str = "bank") -> DataFrame:
    """Add ``bank_id`` (exact name match, null when unknown) and ``resolved``."""
    ids = bank_ids(bank_apps)
    out = df.join(ids, df[bank] == ids["bank_name"], "left").drop("bank_name")
    return out.withColumn("resolved", F.col("bank_id").isNotNull())


RESOLVE_BANK_ID_SQL = """
SELECT e.ingest_seq, b.bank_id, b.bank_id IS NOT NULL AS resolved
FROM enriched_reviews e LEFT JOIN (SELECT bank_name, min(bank_id) AS bank_id FROM bank_apps GROUP BY 1) b
  ON e.bank = b.bank_name
"""


def first_rows(df: DataFrame, key: str = "review_id", order: str = "ingest_seq") -> DataFrame:
    """Rows holding the smallest ``order`` of their ``key``.

    The smallest ``order`` per key is a partial aggregate (one row per key and task);
    the rows are then matched to it with a join that adaptive execution splits when a
    key is hot.
    """
    firsts = df.groupBy(key).agg(F.min(order).alias("_first"))
    return df.join(firsts, key).where(F.col(order) == F.col("_first")).drop("_first")


def new_rows_only(incoming: DataFrame, stored: DataFrame, key: str = "review_id") -> DataFrame:
    """First incoming row per key, without keys already stored."""
    return first_rows(incoming, key).join(stored.select(key), key, "left_anti")


NEW_ROWS_ONLY_SQL = """
SELECT min(ingest_seq) AS ingest_seq, review_id FROM enriched_reviews
WHERE review_id NOT IN (SELECT review_id FROM warehouse_reviews)
GROUP BY review_id
"""


# ---------------------------------------------------------------- constraints

def _too_long(c: str, limit: int) -> Column:
    return F.coalesce(F.length(F.col(c)) > limit, F.lit(False))


def review_rejected(bank_id: Column) -> Column:
    """A review row that the reviews table refuses: unknown bank, rating missing or not
    1..5, or a text over its limit."""
    bad_rating = F.col("rating").isNull() | ~F.col("rating").between(1, 5)
    return (bank_id.isNull() | bad_rating | _too_long("model_label", LABEL_MAX)
            | _too_long("identified_theme", THEME_MAX) | _too_long("source", SOURCE_MAX))


def validate_constraints(bank_apps: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every (table, row key, rule) broken by the banks table or the incoming final table."""
    def dupes(col: str) -> DataFrame:
        many = bank_apps.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")) \
            .where(F.col("n") > 1).select(col)
        return bank_apps.join(many, col).select(F.col("bank_id").alias("row_key"))

    banks = [
        dupes("bank_id").withColumn("rule", F.lit("duplicate_key")),
        dupes("bank_name").withColumn("rule", F.lit("duplicate_name")),
        bank_apps.where(F.col("bank_name").isNull()).select(F.col("bank_id").alias("row_key"), F.lit("null_name").alias("rule")),
        bank_apps.where(F.col("app_id").isNull()).select(F.col("bank_id").alias("row_key"), F.lit("null_app").alias("rule")),
        bank_apps.where(_too_long("bank_name", NAME_MAX) | _too_long("app_id", NAME_MAX))
        .select(F.col("bank_id").alias("row_key"), F.lit("length").alias("rule")),
    ]
    names = bank_apps.where(F.col("bank_name").isNotNull()).select("bank_name").distinct()
    firsts = enriched.groupBy("review_id").agg(F.min("ingest_seq").alias("_first"))
    seq = F.col("ingest_seq").alias("row_key")
    reviews = [
        enriched.join(firsts, "review_id").where(F.col("ingest_seq") > F.col("_first"))
        .select(seq, F.lit("duplicate_key").alias("rule")),
        enriched.join(names, enriched["bank"] == names["bank_name"], "left_anti")
        .select(seq, F.lit("unknown_bank").alias("rule")),
        enriched.where(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5))
        .select(seq, F.lit("rating_range").alias("rule")),
        enriched.where(_too_long("lexicon_label", LABEL_MAX) | _too_long("model_label", LABEL_MAX)
                       | _too_long("identified_theme", THEME_MAX) | _too_long("source", SOURCE_MAX))
        .select(seq, F.lit("length").alias("rule")),
    ]

    def tag(parts: list[DataFrame], table: str) -> DataFrame:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(F.lit(table).alias("table_name"), F.col("row_key").cast("long"), "rule")

    return tag(banks, "bank_apps").unionByName(tag(reviews, "enriched_reviews")).distinct()


VALIDATE_CONSTRAINTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'bank_apps' AS table_name, bank_id AS row_key, 'duplicate_key' AS rule FROM bank_apps
    WHERE bank_id IN (SELECT bank_id FROM bank_apps GROUP BY bank_id HAVING count(*) > 1)
  UNION ALL SELECT 'bank_apps', bank_id, 'duplicate_name' FROM bank_apps
    WHERE bank_name IN (SELECT bank_name FROM bank_apps GROUP BY bank_name HAVING count(*) > 1)
  UNION ALL SELECT 'bank_apps', bank_id, 'null_name' FROM bank_apps WHERE bank_name IS NULL
  UNION ALL SELECT 'bank_apps', bank_id, 'null_app' FROM bank_apps WHERE app_id IS NULL
  UNION ALL SELECT 'bank_apps', bank_id, 'length' FROM bank_apps WHERE length(bank_name) > 255 OR length(app_id) > 255
  UNION ALL SELECT 'enriched_reviews', e.ingest_seq, 'duplicate_key' FROM enriched_reviews e
    JOIN (SELECT review_id, min(ingest_seq) AS f FROM enriched_reviews GROUP BY 1) m ON e.review_id = m.review_id
    WHERE e.ingest_seq > m.f
  UNION ALL SELECT 'enriched_reviews', ingest_seq, 'unknown_bank' FROM enriched_reviews
    WHERE bank IS NULL OR bank NOT IN (SELECT bank_name FROM bank_apps WHERE bank_name IS NOT NULL)
  UNION ALL SELECT 'enriched_reviews', ingest_seq, 'rating_range' FROM enriched_reviews
    WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
  UNION ALL SELECT 'enriched_reviews', ingest_seq, 'length' FROM enriched_reviews
    WHERE length(lexicon_label) > 50 OR length(model_label) > 50 OR length(identified_theme) > 100 OR length(source) > 50)
"""


# ---------------------------------------------------------------- load

def load_statuses(enriched: DataFrame, bank_apps: DataFrame, stored: DataFrame) -> DataFrame:
    """Every incoming row with its warehouse ``bank_id`` and load ``status``.

    ``rejected``: the reviews table would refuse the row. ``duplicate``: another
    accepted row has the same key and lands earlier. ``existing``: the key is stored.
    ``inserted``: everything else.
    """
    df = resolve_bank_id(enriched, bank_apps).drop("resolved")
    df = df.withColumn("_rejected", review_rejected(F.col("bank_id")))
    firsts = (df.where(~F.col("_rejected")).groupBy("review_id").agg(F.min("ingest_seq").alias("_first")))
    keys = stored.select("review_id").distinct().withColumn("_stored", F.lit(True))
    status = (F.when(F.col("_rejected"), "rejected")
              .when(F.col("ingest_seq") > F.col("_first"), "duplicate")
              .when(F.col("_stored"), "existing")
              .otherwise("inserted"))
    return (df.join(firsts, "review_id", "left").join(keys, "review_id", "left")
            .withColumn("status", status).drop("_rejected", "_first", "_stored"))


def as_review_rows(loaded: DataFrame) -> DataFrame:
    """Incoming rows in the reviews-table layout; the model sentiment is stored."""
    return loaded.select(
        F.col("review_id").cast("long"), F.col("bank_id").cast("long"), F.col("review").alias("review_text"),
        F.col("rating").cast("int"), F.col("date").alias("review_date"),
        F.col("model_label").alias("sentiment_label"), F.col("model_score").alias("sentiment_score"),
        "identified_theme", "source")


def status_counts(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def _status_sql(extra_where: str = "") -> str:
    return f"""
WITH b AS (SELECT bank_name, min(bank_id) AS bank_id FROM bank_apps GROUP BY 1),
r AS (SELECT e.*, b.bank_id,
             (b.bank_id IS NULL OR e.rating IS NULL OR e.rating < 1 OR e.rating > 5 OR length(e.model_label) > 50
              OR length(e.identified_theme) > 100 OR length(e.source) > 50) AS rej
      FROM enriched_reviews e LEFT JOIN b ON e.bank = b.bank_name),
f AS (SELECT review_id, min(ingest_seq) AS first FROM r WHERE NOT coalesce(rej, false) GROUP BY 1),
s AS (SELECT r.*, CASE WHEN coalesce(rej, false) THEN 'rejected' WHEN r.ingest_seq > f.first THEN 'duplicate'
                      WHEN r.review_id IN (SELECT review_id FROM warehouse_reviews) THEN 'existing'
                      ELSE 'inserted' END AS status
      FROM r LEFT JOIN f ON r.review_id = f.review_id)
"""


LOAD_REVIEWS_SQL = _status_sql() + "SELECT status, count(*) AS rows FROM s GROUP BY status"

LOAD_WAREHOUSE_SQL = _status_sql() + """
SELECT * FROM warehouse_reviews
UNION ALL
SELECT review_id, bank_id, review, rating, date, model_label, model_score, identified_theme, source
FROM s WHERE status = 'inserted'
"""


def upsert_banks(banks: DataFrame, incoming: DataFrame) -> DataFrame:
    """Banks after adding unseen names from ``incoming`` ``(ordinal, bank_name, app_id)``.

    Existing rows stay as they are; each unseen name (its first pair by ``ordinal``) gets
    the next id after the largest existing one, in name order; ``short_name`` is null.
    """
    unseen = (first_rows(incoming.where(F.col("bank_name").isNotNull()), "bank_name", "ordinal")
              .join(banks.select("bank_name"), "bank_name", "left_anti"))
    top = banks.agg(F.coalesce(F.max("bank_id"), F.lit(0)).alias("_top")).first()["_top"]
    new = unseen.select(
        (F.lit(int(top)) + F.row_number().over(Window.orderBy("bank_name"))).cast("long").alias("bank_id"),
        "bank_name", "app_id", F.lit(None).cast("string").alias("short_name"))
    return banks.select("bank_id", "bank_name", "app_id", "short_name").unionByName(new)


# ---------------------------------------------------------------- cascade delete

def delete_banks(banks: DataFrame, reviews: DataFrame, ids: list[int]) -> tuple[DataFrame, DataFrame]:
    """Both tables without the given banks and, with them, their reviews."""
    gone = F.col("bank_id").isin([int(i) for i in ids]) if ids else F.lit(False)
    keep = F.col("bank_id").isNull() | ~gone
    return banks.where(keep), reviews.where(keep)


DELETE_BANK_CASCADE_SQL = """
SELECT review_id, bank_id FROM warehouse_reviews WHERE bank_id IS NULL OR bank_id NOT IN (1, 41)
"""


# ---------------------------------------------------------------- reports on the loaded tables

def _per_bank(reviews: DataFrame, *aggs: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    return reviews.where(F.col("bank_id").isNotNull()).groupBy("bank_id", *keys).agg(*aggs)


def reviews_per_bank(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Loaded reviews of every bank, 0 for a bank without any; most first."""
    counts = _per_bank(reviews, F.count(F.lit(1)).alias("n"))
    return (banks.join(counts, "bank_id", "left")
            .select("bank_name", F.coalesce("n", F.lit(0)).cast("long").alias("total_reviews"))
            .orderBy(F.col("total_reviews").desc(), "bank_name"))


REVIEWS_PER_BANK_SQL = """
SELECT b.bank_name, count(r.review_id) AS total_reviews
FROM bank_apps b LEFT JOIN warehouse_reviews r ON b.bank_id = r.bank_id
GROUP BY b.bank_id, b.bank_name
"""


def rating_per_bank(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Average (2 places, halves away from zero), lowest and highest rating of every bank."""
    stats = _per_bank(reviews, exact_mean(F.col("rating"), 2, half_even=False).alias("avg_rating"),
                      F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
    return (banks.join(stats, "bank_id", "left")
            .select("bank_name", "avg_rating", "min_rating", "max_rating")
            .orderBy(F.col("avg_rating").desc_nulls_first(), "bank_name"))


RATING_PER_BANK_SQL = f"""
SELECT b.bank_name, {exact_mean_sql('r.rating', 2, half_even=False)} AS avg_rating,
       min(r.rating) AS min_rating, max(r.rating) AS max_rating
FROM bank_apps b LEFT JOIN warehouse_reviews r ON b.bank_id = r.bank_id
GROUP BY b.bank_id, b.bank_name
"""


def _named(banks: DataFrame, df: DataFrame) -> DataFrame:
    return banks.select("bank_id", "bank_name").join(df, "bank_id")


def sentiment_share(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count and percent (1 place, halves away from zero) of each stored label per bank."""
    counts = _per_bank(reviews, F.count(F.lit(1)).alias("count"), keys=("sentiment_label",))
    named = _named(banks, counts)
    total = F.sum("count").over(Window.partitionBy("bank_id"))
    return (named.withColumn("percentage", round_ratio(F.col("count") * 100, total, 1, half_even=False))
            .select("bank_name", "sentiment_label", "count", "percentage")
            .orderBy("bank_name", F.col("count").desc()))


SENTIMENT_SHARE_SQL = f"""
WITH c AS (SELECT b.bank_id, b.bank_name, r.sentiment_label, count(*) AS count
           FROM warehouse_reviews r JOIN bank_apps b ON r.bank_id = b.bank_id GROUP BY 1, 2, 3)
SELECT bank_name, sentiment_label, count,
       {round_ratio_sql('CAST(count * 100 AS HUGEINT)', 'sum(count) OVER (PARTITION BY bank_id)', 1, half_even=False)}
         AS percentage
FROM c
"""


def theme_distribution(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    counts = _per_bank(reviews, F.count(F.lit(1)).alias("count"), keys=("identified_theme",))
    return (_named(banks, counts).select("bank_name", "identified_theme", "count")
            .orderBy("bank_name", F.col("count").desc()))


THEME_DISTRIBUTION_SQL = """
SELECT b.bank_name, r.identified_theme, count(*) AS count
FROM warehouse_reviews r JOIN bank_apps b ON r.bank_id = b.bank_id GROUP BY b.bank_id, 1, 2
"""


def null_check(reviews: DataFrame) -> DataFrame:
    """SQL nulls in the six content columns ('nan' texts and NaN scores are values)."""
    cols = (("null_text", "review_text"), ("null_rating", "rating"), ("null_label", "sentiment_label"),
            ("null_score", "sentiment_score"), ("null_theme", "identified_theme"), ("null_date", "review_date"))
    return reviews.agg(*[F.count_if(F.col(c).isNull()).alias(n) for n, c in cols])


NULL_CHECK_SQL = """
SELECT count(*) FILTER (WHERE review_text IS NULL) AS null_text, count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE sentiment_label IS NULL) AS null_label,
       count(*) FILTER (WHERE sentiment_score IS NULL) AS null_score,
       count(*) FILTER (WHERE identified_theme IS NULL) AS null_theme,
       count(*) FILTER (WHERE review_date IS NULL) AS null_date
FROM warehouse_reviews
"""


def avg_sentiment_per_bank(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Exact mean signed score (4 places, halves away from zero) over non-NaN scores per bank."""
    score = F.when(~F.isnan("sentiment_score"), F.col("sentiment_score"))
    stats = _per_bank(reviews, exact_mean(score, 4, half_even=False).alias("avg_sentiment_score"))
    return (_named(banks, stats).select("bank_name", "avg_sentiment_score")
            .orderBy(F.col("avg_sentiment_score").desc()))


AVG_SENTIMENT_PER_BANK_SQL = f"""
WITH named AS (SELECT DISTINCT b.bank_id, b.bank_name FROM warehouse_reviews r JOIN bank_apps b ON r.bank_id = b.bank_id),
m AS (SELECT bank_id, sum({units_sql('sentiment_score')}) AS su, count(*) AS n FROM warehouse_reviews
      WHERE sentiment_score IS NOT NULL AND lower(CAST(sentiment_score AS VARCHAR)) <> 'nan' GROUP BY bank_id)
SELECT named.bank_name, {round_ratio_sql('m.su', 'm.n * CAST(100000000 AS HUGEINT)', 4, half_even=False)} AS avg_sentiment_score
FROM named LEFT JOIN m ON named.bank_id = m.bank_id
"""


def rating_counts(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    counts = _per_bank(reviews, F.count(F.lit(1)).alias("count"), keys=("rating",))
    return _named(banks, counts).select("bank_name", "rating", "count").orderBy("bank_name", "rating")


RATING_COUNTS_SQL = """
SELECT b.bank_name, r.rating, count(*) AS count
FROM warehouse_reviews r JOIN bank_apps b ON r.bank_id = b.bank_id GROUP BY b.bank_id, 1, 2
"""


def rating_bank_pivot(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ratings down, banks across: loaded review counts, null where a bank has none.

    The bank names come from the (small, size-checked) bank table, so the pivot needs
    no extra pass to find its columns.
    """
    from revlens.functions.lookup import collect_bounded
    names = sorted({r[0] for r in collect_bounded(banks.select("bank_name").where(F.col("bank_name").isNotNull()),
                                                  10_000)})
    counts = rating_counts(banks, reviews)
    return counts.groupBy("rating").pivot("bank_name", names).agg(F.sum("count")).orderBy("rating")


UPSERT_BANKS_SQL = """
WITH inc AS (
  SELECT * FROM (VALUES (0, 'Unlisted Bank 1', 'org.example.unlisted1.app'),
                        (1, 'Unlisted Bank 2', 'org.example.unlisted2.app'),
                        (2, 'Unlisted Bank 3', 'org.example.unlisted3.app')) v(ordinal, bank_name, app_id)
  UNION ALL SELECT bank_id + 3, bank_name, app_id FROM bank_apps),
firsts AS (SELECT bank_name, arg_min(app_id, ordinal) AS app_id FROM inc GROUP BY bank_name),
new AS (SELECT * FROM firsts WHERE bank_name NOT IN (SELECT bank_name FROM bank_apps WHERE bank_name IS NOT NULL))
SELECT bank_id, bank_name, app_id, short_name FROM bank_apps
UNION ALL
SELECT (SELECT max(bank_id) FROM bank_apps) + row_number() OVER (ORDER BY bank_name), bank_name, app_id, NULL FROM new
"""
