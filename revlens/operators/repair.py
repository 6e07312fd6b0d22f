"""Finding and mending what earlier warehouse loads stored wrongly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.sqltext import trim_sql
from revlens.functions.text import trim_space
from revlens.operators.model import ClassifierFactory, model_sentiment
from revlens.operators.warehouse import bank_ids

# What earlier loads wrote into text columns for a missing value.
STORED_MISSING = "nan"


def stored_text(text: Column) -> Column:
    """A stored text, null where it only stands for a missing value."""
    return F.when(text != STORED_MISSING, text)


def stored_number(number: Column) -> Column:
    """A stored number, null where it is NaN."""
    return F.when(~F.isnan(number), number)


def restore_missing(reviews: DataFrame) -> DataFrame:
    """Warehouse reviews with nulls where 'nan' was stored; a review without text has no sentiment."""
    texts = {c: stored_text(F.col(c)) for c in ("review_text", "sentiment_label", "identified_theme", "source")}
    out = reviews.withColumns(texts | {"sentiment_score": stored_number(F.col("sentiment_score"))})
    has_text = F.col("review_text").isNotNull()
    return out.withColumns({c: F.when(has_text, F.col(c)) for c in ("sentiment_label", "sentiment_score")})


def repair_reviews(reviews: DataFrame, classifier: ClassifierFactory) -> DataFrame:
    """Warehouse reviews with missing values restored and missing sentiment scored anew.

    Only reviews that have a text but lack a label or a score reach the classifier. If it fails,
    they keep nulls, so that the next repair scores them. A repaired table stays as it is.
    """
    restored = restore_missing(reviews)
    lacking = F.col("review_text").isNotNull() & (F.col("sentiment_label").isNull() | F.col("sentiment_score").isNull())
    scored = (model_sentiment(restored.where(lacking), classifier, "review_text")
              .withColumns({"sentiment_label": F.col("model_label"), "sentiment_score": F.col("model_score")}))
    return restored.where(~lacking).unionByName(scored.select(restored.columns))


REPAIR_WAREHOUSE_SQL = """
WITH r AS (SELECT review_id, bank_id, nullif(review_text, 'nan') AS review_text, rating, review_date,
                  nullif(sentiment_label, 'nan') AS label,
                  CASE WHEN CAST(sentiment_score AS VARCHAR) <> 'nan' THEN sentiment_score END AS score,
                  nullif(identified_theme, 'nan') AS identified_theme, nullif(source, 'nan') AS source FROM warehouse_reviews),
c AS (SELECT *, regexp_matches(lower(review_text), 'slow|cannot|crash|not good|worst|fail|bad') AS bad,
             (50 + length(review_text) % 50) / 100.0 AS confidence, label IS NOT NULL AND score IS NOT NULL AS whole FROM r)
SELECT review_id, bank_id, review_text, rating, review_date,
       CASE WHEN review_text IS NULL THEN NULL WHEN whole THEN label WHEN bad THEN 'negative' ELSE 'positive' END AS sentiment_label,
       CASE WHEN review_text IS NULL THEN NULL WHEN whole THEN score WHEN bad THEN -confidence ELSE confidence END AS sentiment_score,
       identified_theme, source
FROM c
"""


# Warehouse column -> column of the final reviews, in the order of the warehouse names.
EXPECTED = {"bank_id": "bank_id", "identified_theme": "identified_theme", "rating": "rating", "review_date": "date",
            "review_text": "review", "sentiment_label": "model_label", "sentiment_score": "model_score", "source": "source"}


def reconcile_reviews(final: DataFrame, bank_apps: DataFrame, stored: DataFrame) -> DataFrame:
    """Final reviews that the warehouse lacks, or holds with other values.

    Returns ``ingest_seq``, ``review_id``, ``status`` (``missing`` or ``differs``) and
    ``differing``, the names of the warehouse columns with another value. Null, NaN and the
    string 'nan' count as equal, since earlier loads stored missing values so. Several final
    reviews under one id are each compared with the one stored row.
    """
    def plain(df: DataFrame, name: str) -> Column:
        kind, col = df.schema[name].dataType.simpleString(), F.col(name)
        return stored_text(col) if kind == "string" else stored_number(col) if kind == "double" else col

    known = bank_ids(bank_apps).select(F.col("bank_name").alias("_bank"), "bank_id")
    expected = final.drop("bank_id").join(known, trim_space(F.col("bank")) == F.col("_bank"), "left")
    expected = expected.select("ingest_seq", "review_id", *(plain(expected, e).alias(f"new_{c}") for c, e in EXPECTED.items()))
    held = stored.select("review_id", F.lit(True).alias("held"), *(plain(stored, c).alias(f"old_{c}") for c in EXPECTED))
    names = F.array_compact(F.array(*(F.when(~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in EXPECTED)))
    return (expected.join(held, "review_id", "left")
            .select("ingest_seq", "review_id", F.when(F.col("held"), "differs").otherwise("missing").alias("status"),
                    F.when(F.col("held"), names).otherwise(F.array().cast("array<string>")).alias("differing"))
            .where((F.col("status") == "missing") | (F.size("differing") > 0)))


_SAME_SQL = "coalesce(nullif(CAST({} AS VARCHAR), 'nan'), chr(1)) = coalesce(nullif(CAST({} AS VARCHAR), 'nan'), chr(1))"

RECONCILE_WAREHOUSE_SQL = f"""
WITH e AS (SELECT e.*, b.bank_id FROM enriched_reviews e
           LEFT JOIN (SELECT bank_name, min(bank_id) AS bank_id FROM bank_apps GROUP BY 1) b
             ON {trim_sql('e.bank')} = b.bank_name),
d AS (SELECT e.ingest_seq, e.review_id, w.review_id IS NULL AS missing, list_filter([
        {", ".join(f"CASE WHEN NOT ({_SAME_SQL.format(f'e.{e}', f'w.{c}')}) THEN '{c}' END" for c, e in EXPECTED.items())}
      ], lambda x: x IS NOT NULL) AS differing
      FROM e LEFT JOIN warehouse_reviews w ON e.review_id = w.review_id)
SELECT ingest_seq, review_id, CASE WHEN missing THEN 'missing' ELSE 'differs' END AS status,
       CASE WHEN missing THEN [] ELSE differing END AS differing
FROM d WHERE missing OR len(differing) > 0
"""
