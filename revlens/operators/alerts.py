"""Days on which a bank's reviews are much less friendly than lately."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.rounding import round_ratio

# Scores have four decimals, so their sums are exact as whole numbers of this unit.
UNITS = 10_000


def daily_sums(scored: DataFrame, score: str = "lexicon_score") -> DataFrame:
    """Reviews per bank and date and the sum of their scores, in ``UNITS``; rows without either are left out."""
    return (scored.where(F.col("bank").isNotNull() & F.col("date").isNotNull()).groupBy("bank", "date")
            .agg(F.count("*").alias("reviews"), F.sum(F.round(F.col(score) * UNITS).cast("long")).alias("total")))


def sentiment_alerts(daily: DataFrame, days: int = 7, drop: float = 0.2) -> DataFrame:
    """Mean score of each bank and date beside that of the ``days`` before, and whether it fell by ``drop``.

    ``daily`` holds sums as :func:`daily_sums` gives them. Each review of the days before weighs
    the same; without one there is no baseline and no alert. Exact means are compared.
    """
    before = (Window.partitionBy("bank").orderBy(F.unix_date("date")).rangeBetween(-days, -1))
    rows = daily.withColumns({"old_reviews": F.sum("reviews").over(before), "old_total": F.sum("total").over(before)})
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("reviews", "total", "old_reviews", "old_total")}
    fallen = ((exact["total"] + exact["reviews"] * round(drop * UNITS)) * exact["old_reviews"]
              <= exact["old_total"] * exact["reviews"])
    return rows.select("bank", "date", "reviews", round_ratio(F.col("total"), F.col("reviews") * UNITS, 4).alias("mean_score"),
                       round_ratio(F.col("old_total"), F.col("old_reviews") * UNITS, 4).alias("baseline"),
                       F.coalesce(fallen, F.lit(False)).alias("alert"))
