"""Versions of reviews that their authors edited."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def review_history(store: DataFrame) -> DataFrame:
    """Every version of every review, with the time from which and until which it was current.

    A payload starts a new version when its text or stars differ from the payload of the same
    review that landed just before it; null equals null. Fetching an unchanged review again adds
    nothing, and going back to an earlier text is a new version. The last version has no end.
    Rows without a review id are left out, as nothing tells which review they belong to.

    Both windows share one shuffle and one sort by review id; a review has few payloads.
    """
    landed = Window.partitionBy("review_id").orderBy("ingest_seq")
    before = F.lag(F.struct("content", "score")).over(landed)
    versions = (store.where(F.col("review_id").isNotNull())
                .select("review_id", "ingest_seq", "content", "score", "landed_at", before.alias("before"))
                .where(F.col("before").isNull() | ~F.struct("content", "score").eqNullSafe(F.col("before"))))
    return versions.select("review_id", F.row_number().over(landed).alias("version"), "content", "score",
                           F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(landed).alias("valid_to"),
                           "ingest_seq")


REVIEW_HISTORY_SQL = """
WITH r AS (SELECT *, lag(ingest_seq) OVER w AS earlier, lag(content) OVER w AS old_content, lag(score) OVER w AS old_score
           FROM store_reviews WHERE review_id IS NOT NULL WINDOW w AS (PARTITION BY review_id ORDER BY ingest_seq)),
v AS (SELECT * FROM r
      WHERE earlier IS NULL OR content IS DISTINCT FROM old_content OR score IS DISTINCT FROM old_score)
SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, content, score, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to, ingest_seq
FROM v WINDOW w AS (PARTITION BY review_id ORDER BY ingest_seq)
"""
