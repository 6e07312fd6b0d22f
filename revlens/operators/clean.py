"""Cleaning of landed review payloads.

The order of the steps matters: translate flagged texts, keep the first landed row of every
review id (null ids form one group), drop rows that lack text or stars, then reduce timestamps
to days. "First" means the smallest
``ingest_seq``, which stands in for file order and makes every result independent of how
the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import has_ethiopic

# ---------------------------------------------------------------- banks of apps


def app_banks(bank_apps: DataFrame) -> DataFrame:
    """``(app_id, bank)``: one bank per app id (the lowest bank id if an app is listed twice)."""
    return (bank_apps.where(F.col("app_id").isNotNull())
            .groupBy("app_id").agg(F.min_by("bank_name", "bank_id").alias("bank")))


def with_bank(store: DataFrame, bank_apps: DataFrame) -> DataFrame:
    """Attach the bank of each payload's app (exact app id match); null when unlisted."""
    banks = app_banks(bank_apps)
    return store.join(banks, "app_id", "left")


def ingest_store_reviews(store: DataFrame, bank_apps: DataFrame) -> DataFrame:
    """Landed payloads as raw reviews: store field names mapped, the app's bank attached."""
    return with_bank(store, bank_apps).select(
        "ingest_seq", F.col("review_id").alias("id"), F.col("content").alias("review"),
        F.col("score").alias("rating"), F.col("at").alias("date"), "bank", "source", "landed_at")


INGEST_STORE_REVIEWS_SQL = """
SELECT s.ingest_seq, s.review_id AS id, s.content AS review, s.score AS rating, s."at" AS date,
       b.bank, s.source, s.landed_at
FROM store_reviews s LEFT JOIN (SELECT app_id, arg_min(bank_name, bank_id) AS bank FROM bank_apps GROUP BY app_id) b
  ON s.app_id = b.app_id
"""


def newest_per_app(store: DataFrame, count: int = 600) -> DataFrame:
    """The ``count`` newest payloads of each app (``at`` descending, nulls last, then landing order).

    ``row_number() <= count`` lets Spark cut each task's rows to ``count`` per app before
    the shuffle, so an app with a huge share of the rows sends little data to one task.
    """
    w = Window.partitionBy("app_id").orderBy(F.col("at").desc_nulls_last(), F.col("ingest_seq").asc())
    return (store.select("app_id", "ingest_seq", "review_id", "at")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= count))


NEWEST_REVIEWS_PER_APP_SQL = """
SELECT * FROM (
  SELECT app_id, ingest_seq, review_id, "at",
         CAST(row_number() OVER (PARTITION BY app_id ORDER BY "at" DESC NULLS LAST, ingest_seq) AS INTEGER) AS rank
  FROM store_reviews) WHERE rank <= 600
"""


# ---------------------------------------------------------------- Ethiopic texts and translations

def detect_ethiopic(store: DataFrame, text: str = "content") -> DataFrame:
    return store.select("ingest_seq", has_ethiopic(F.col(text)).alias("has_ethiopic"))


DETECT_ETHIOPIC_SQL = """
SELECT ingest_seq, coalesce(regexp_matches(content, '[\\x{1200}-\\x{137F}]'), false) AS has_ethiopic
FROM store_reviews
"""


def translation_pairs(translations: DataFrame) -> DataFrame:
    """One translation per source text (repeated rows agree)."""
    return (translations.where(F.col("source_text").isNotNull())
            .groupBy("source_text").agg(F.min("translated_text").alias("translated_text")))


def translate_flagged(df: DataFrame, translations: DataFrame, text: str = "review") -> DataFrame:
    """Replace flagged texts that have a stored translation; add a ``translated`` flag.

    The distinct flagged texts are looked up once each; the found pairs are no more than
    the translation table holds, so the planner broadcasts them back to the rows while that
    table is small. Texts without a translation, and unflagged or null texts, stay unchanged.
    """
    flagged = df.where(has_ethiopic(F.col(text))).select(F.col(text).alias("source_text")).distinct()
    pairs = translation_pairs(translations)
    found = flagged.join(pairs, "source_text")
    out = df.join(found, F.col(text) == F.col("source_text"), "left")
    return (out.withColumn("translated", F.col("translated_text").isNotNull())
            .withColumn(text, F.coalesce(F.col("translated_text"), F.col(text)))
            .drop("source_text", "translated_text"))


def translate_each(df: DataFrame, translations: DataFrame, text: str = "review") -> DataFrame:
    """Like :func:`translate_flagged`, but each row probes the translation table directly.

    Reads its input once, so it also serves streams; the planner broadcasts the table of pairs
    while it is small.
    """
    pairs = translation_pairs(translations)
    hit = (F.col(text) == F.col("source_text")) & has_ethiopic(F.col(text))
    out = df.join(pairs, hit, "left")
    return (out.withColumn("translated", F.col("translated_text").isNotNull())
            .withColumn(text, F.coalesce(F.col("translated_text"), F.col(text)))
            .drop("source_text", "translated_text"))


def translate_store(store: DataFrame, translations: DataFrame) -> DataFrame:
    return (translate_flagged(store.select("ingest_seq", F.col("content").alias("review")), translations)
            .select("ingest_seq", "review", "translated"))


TRANSLATE_FLAGGED_SQL = """
SELECT s.ingest_seq, coalesce(t.translated_text, s.content) AS review, t.translated_text IS NOT NULL AS translated
FROM store_reviews s LEFT JOIN (SELECT source_text, min(translated_text) AS translated_text FROM translations GROUP BY 1) t
  ON s.content = t.source_text AND regexp_matches(s.content, '[\\x{1200}-\\x{137F}]')
"""


def untranslated_texts(store: DataFrame, translations: DataFrame) -> DataFrame:
    """Distinct flagged texts without a stored translation, with their row count and first row."""
    flagged = store.where(has_ethiopic(F.col("content")))
    pairs = translation_pairs(translations).select("source_text")
    missing = flagged.join(pairs, F.col("content") == F.col("source_text"), "left_anti")
    return (missing.groupBy(F.col("content").alias("text"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("ingest_seq").alias("first_seq")))


UNTRANSLATED_TEXTS_SQL = """
SELECT content AS text, count(*) AS rows, min(ingest_seq) AS first_seq FROM store_reviews
WHERE regexp_matches(content, '[\\x{1200}-\\x{137F}]')
  AND content NOT IN (SELECT source_text FROM translations WHERE source_text IS NOT NULL)
GROUP BY content
"""


def ethiopic_share_by_bank(store: DataFrame, bank_apps: DataFrame, translations: DataFrame) -> DataFrame:
    """Per bank: rows, Ethiopic rows, rows a stored translation covers, distinct uncovered texts."""
    pairs = translation_pairs(translations).select("source_text", F.lit(True).alias("_covered"))
    df = (with_bank(store, bank_apps)
          .join(pairs, F.col("content") == F.col("source_text"), "left")
          .withColumn("_eth", has_ethiopic(F.col("content")))
          .withColumn("_cov", F.col("_eth") & F.col("_covered").isNotNull()))
    return df.groupBy("bank").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_eth")).alias("ethiopic_rows"),
        F.count_if(F.col("_cov")).alias("translated_rows"),
        F.count_distinct(F.when(F.col("_eth") & ~F.col("_cov"), F.col("content"))).alias("distinct_untranslated"))


ETHIOPIC_SHARE_BY_BANK_SQL = """
WITH b AS (SELECT app_id, arg_min(bank_name, bank_id) AS bank FROM bank_apps GROUP BY app_id),
t AS (SELECT DISTINCT source_text FROM translations),
r AS (SELECT b.bank, s.content, coalesce(regexp_matches(s.content, '[\\x{1200}-\\x{137F}]'), false) AS eth,
             t.source_text IS NOT NULL AS cov
      FROM store_reviews s LEFT JOIN b ON s.app_id = b.app_id LEFT JOIN t ON s.content = t.source_text)
SELECT bank, count(*) AS rows, count(*) FILTER (WHERE eth) AS ethiopic_rows,
       count(*) FILTER (WHERE eth AND cov) AS translated_rows,
       count(DISTINCT content) FILTER (WHERE eth AND NOT cov) AS distinct_untranslated
FROM r GROUP BY bank
"""


# ---------------------------------------------------------------- dedup, completeness, dates

def first_per_key(df: DataFrame, key: str, order: str = "ingest_seq") -> DataFrame:
    """Keep the row with the smallest ``order`` for every value of ``key`` (null is one group).

    One aggregation of ``min(struct(order, ...))``: each task keeps only its own first
    row per key before the shuffle, so a key holding a third of all rows (such as the
    null id) costs one row per task, not one task for all of its rows.
    """
    others = [c for c in df.columns if c not in (key, order)]
    winner = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_w")
    return (df.groupBy(key).agg(winner)
            .select(F.col(key), *[F.col(f"_w.{c}").alias(c) for c in [order, *others]])
            .select(*df.columns))


def dedup_by_id(store: DataFrame) -> DataFrame:
    return first_per_key(store, "review_id")


DEDUP_BY_ID_SQL = """
SELECT min(ingest_seq) AS ingest_seq, review_id FROM store_reviews GROUP BY review_id
"""


def drop_incomplete(df: DataFrame, text: str = "content", stars: str = "score") -> DataFrame:
    """Keep rows that have both text and stars; empty or placeholder texts count as text."""
    return df.where(F.col(text).isNotNull() & F.col(stars).isNotNull())


DROP_INCOMPLETE_SQL = "SELECT ingest_seq FROM store_reviews WHERE content IS NOT NULL AND score IS NOT NULL"


def review_day(ts: Column) -> Column:
    """The calendar day of a wall-clock timestamp (no time-zone shift)."""
    return ts.cast("date")


def normalize_date(store: DataFrame) -> DataFrame:
    return store.select("ingest_seq", review_day(F.col("at")).alias("date"))


NORMALIZE_DATE_SQL = 'SELECT ingest_seq, CAST("at" AS DATE) AS date FROM store_reviews'


def drop_repeats(store: DataFrame) -> DataFrame:
    """Payloads without those whose review id landed before (null ids form one group).

    Only ids and row numbers are aggregated; texts are joined with the ids that repeat.
    """
    repeated = (store.groupBy(F.col("review_id").alias("_id"))
                .agg(F.min("ingest_seq").alias("_first"), F.max("ingest_seq").alias("_last"))
                .where("_first < _last").drop("_last"))
    return (store.join(repeated, F.col("review_id").eqNullSafe(F.col("_id")), "left")
            .where("_first is null or ingest_seq = _first").drop("_id", "_first"))


def clean_reviews(store: DataFrame, bank_apps: DataFrame, translations: DataFrame) -> DataFrame:
    """Landed payloads to the clean review table: translate, keep first per id, drop incomplete, days."""
    translated = translate_each(store, translations, "content").drop("translated")
    return (ingest_store_reviews(drop_incomplete(drop_repeats(translated)), bank_apps)
            .select("ingest_seq", "id", "review", "rating", review_day(F.col("date")).alias("date"), "bank", "source"))


def surviving_rows(store: DataFrame) -> DataFrame:
    """``ingest_seq`` of the rows that :func:`clean_reviews` keeps, found without their texts.

    An id's first row survives when it is also the id's first complete row. Translation
    never makes a text null, so it does not matter here.
    """
    complete = F.col("content").isNotNull() & F.col("score").isNotNull()
    return (store.groupBy("review_id").agg(
        F.min("ingest_seq").alias("ingest_seq"), F.min(F.when(complete, F.col("ingest_seq"))).alias("first_complete"))
        .where(F.col("ingest_seq") == F.col("first_complete")).select("ingest_seq"))


CLEAN_REVIEWS_SQL = """
WITH b AS (SELECT app_id, arg_min(bank_name, bank_id) AS bank FROM bank_apps GROUP BY app_id),
t AS (SELECT source_text, min(translated_text) AS translated_text FROM translations GROUP BY 1),
r AS (SELECT s.*, b.bank,
             CASE WHEN regexp_matches(s.content, '[\\x{1200}-\\x{137F}]') THEN coalesce(t.translated_text, s.content)
                  ELSE s.content END AS review
      FROM store_reviews s LEFT JOIN b ON s.app_id = b.app_id LEFT JOIN t ON s.content = t.source_text),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) AS rn FROM r) WHERE rn = 1)
SELECT ingest_seq, review_id AS id, review, score AS rating, CAST("at" AS DATE) AS date, bank, source
FROM w WHERE review IS NOT NULL AND score IS NOT NULL
"""


# ---------------------------------------------------------------- audits

def cleaning_audit(store: DataFrame) -> DataFrame:
    """Row accounting of cleaning in one pass: original, duplicates, incomplete and final."""
    incomplete = F.col("content").isNull() | F.col("score").isNull()
    per_id = store.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(F.col("ingest_seq"), incomplete.alias("incomplete"))).alias("w"))
    return (per_id.agg(F.sum("n").alias("original"), F.count(F.lit(1)).alias("groups"),
                       F.count_if(F.col("w.incomplete")).alias("nulls"))
            .select(F.coalesce("original", F.lit(0)).cast("long").alias("original"),
                    (F.coalesce("original", F.lit(0)) - F.col("groups")).cast("long").alias("duplicates"),
                    F.col("nulls").cast("long").alias("nulls"),
                    (F.col("groups") - F.col("nulls")).cast("long").alias("final")))


CLEANING_AUDIT_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) AS rn
                          FROM store_reviews) WHERE rn = 1)
SELECT (SELECT count(*) FROM store_reviews) AS original,
       (SELECT count(*) FROM store_reviews) - (SELECT count(*) FROM w) AS duplicates,
       (SELECT count(*) FROM w WHERE content IS NULL OR score IS NULL) AS nulls,
       (SELECT count(*) FROM w WHERE content IS NOT NULL AND score IS NOT NULL) AS final
"""


def cleaning_counts(store: DataFrame, translations: DataFrame) -> DataFrame:
    """Row accounting and the number of texts replaced, one row (``measure``, ``rows``) for each count.

    Texts are not translated for this: flagged ones are counted, then looked up once each.
    """
    flagged = store.where(has_ethiopic(F.col("content"))).groupBy(F.col("content").alias("source_text")).count()
    known = translation_pairs(translations).where(F.col("translated_text").isNotNull())
    replaced = flagged.join(known, "source_text").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"))
    return (cleaning_audit(store).unpivot([], None, "measure", "rows")
            .unionByName(replaced.select(F.lit("translated").alias("measure"), "rows")))


def duplicate_id_count(store: DataFrame) -> DataFrame:
    """Rows beyond the first per review id (null ids as one group)."""
    groups = store.groupBy("review_id").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicates"))


DUPLICATE_ID_COUNT_SQL = """
SELECT (SELECT count(*) FROM store_reviews) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM store_reviews))
  AS duplicates
"""


def null_profile(df: DataFrame) -> DataFrame:
    """SQL nulls per column, one row per column, from a single aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                                for c in df.columns]))
    return counts.select(pairs.alias("p")).select("p.*")


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM store_reviews"
    for c in ("ingest_seq", "review_id", "app_id", "content", "score", "at", "landed_at", "source"))


def dataset_overview(store: DataFrame, bank_apps: DataFrame) -> DataFrame:
    """Rows, first and last review time, and the banks covered (sorted)."""
    df = with_bank(store, bank_apps)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first_at"),
                  F.max("at").alias("last_at"), F.count_distinct("bank").alias("bank_count"),
                  F.array_sort(F.collect_set("bank")).alias("banks"))


DATASET_OVERVIEW_SQL = """
WITH b AS (SELECT app_id, arg_min(bank_name, bank_id) AS bank FROM bank_apps GROUP BY app_id)
SELECT count(*) AS rows, min("at") AS first_at, max("at") AS last_at, count(DISTINCT bank) AS bank_count,
       coalesce(list_sort(list_distinct(list(bank) FILTER (WHERE bank IS NOT NULL))), []) AS banks
FROM store_reviews s LEFT JOIN b ON s.app_id = b.app_id
"""


def late_arrivals(store: DataFrame, bank_apps: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per bank: rows with a review time, rows landing more than ``late_after_days`` late, the
    largest lag in whole days, and the late share."""
    micros = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("landed_at"))
    day = F.lit(86_400_000_000)
    lag = F.call_function("div", micros - F.pmod(micros, day), day)
    df = with_bank(store, bank_apps).where(F.col("at").isNotNull()).withColumn("lag", lag)
    return (df.groupBy("bank")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > late_after_days).alias("late_rows"),
                 F.max("lag").cast("long").alias("max_lag_days"))
            .withColumn("late_share", F.col("late_rows") / F.col("rows")))


LATE_ARRIVALS_SQL = """
WITH b AS (SELECT app_id, arg_min(bank_name, bank_id) AS bank FROM bank_apps GROUP BY app_id),
r AS (SELECT b.bank, CAST(floor(epoch_us(s.landed_at - s."at") / 86400000000.0) AS BIGINT) AS lag
      FROM store_reviews s LEFT JOIN b ON s.app_id = b.app_id WHERE s."at" IS NOT NULL)
SELECT bank, count(*) AS rows, count(*) FILTER (WHERE lag > 30) AS late_rows, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag > 30) / count(*) AS late_share
FROM r GROUP BY bank
"""


# ---------------------------------------------------------------- gapless ids

def gapless_ids(df: DataFrame, order: str = "ingest_seq", id_col: str = "review_id",
                bucket_width: int = 1 << 20) -> DataFrame:
    """Number the rows 1..n in ``order`` without gaps, independent of partitioning.

    ``order`` is unique, so a range bucket ``order div bucket_width`` holds at most
    ``bucket_width`` rows: rows are numbered within their bucket (a bounded sort per
    bucket) and shifted by the number of rows in all earlier buckets. The offsets table
    has one row per non-empty bucket; adaptive execution broadcasts it when it is small.
    The input is read twice (bucket counts, then numbering), so pass a written table.
    """
    bucket = F.call_function("div", F.col(order), F.lit(bucket_width))
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_bucket", (F.sum("_c").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order))
    numbered = b.withColumn("_rn", within).join(offsets, "_bucket")
    return (numbered.withColumn(id_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_off"))


FINALIZE_REVIEW_IDS_SQL = f"""
SELECT ingest_seq, row_number() OVER (ORDER BY ingest_seq) AS review_id FROM ({CLEAN_REVIEWS_SQL})
"""

SINK_BY_BANK_SQL = f"""
SELECT replace(lower(bank), ' ', '_') AS bank_slug, count(*) AS rows FROM ({CLEAN_REVIEWS_SQL})
WHERE bank IS NOT NULL GROUP BY 1
"""
