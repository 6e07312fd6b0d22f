"""Reports over the enriched (cleaned, scored, themed) review table.

Every report is one grouped pass: Spark aggregates partially inside each task and
shuffles only one small row per group and task, so a bank holding a large share of all
reviews does not concentrate work in one task. Top-k reports rank already-aggregated
rows, never the reviews themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import normalize_label, sentiment_label
from revlens.functions.rounding import exact_mean, exact_percent
from revlens.functions.sqltext import exact_mean_sql, round_ratio_sql, trim_sql
from revlens.functions.text import trim_space

LABELS = ("positive", "neutral", "negative")


def _trimmed_bank(df: DataFrame) -> DataFrame:
    return df.withColumn("bank", trim_space(F.col("bank")))


# ---------------------------------------------------------------- per-bank sentiment means

def sentiment_by_bank(enriched: DataFrame) -> DataFrame:
    """Mean lexicon and model score (exact, half to even, 4 places) and text count per bank.

    Banks are grouped as stored; a null bank is left out.
    """
    return (enriched.where(F.col("bank").isNotNull())
            .groupBy("bank")
            .agg(exact_mean(F.col("lexicon_score"), 4).alias("lexicon_mean"),
                 exact_mean(F.col("model_score"), 4).alias("model_mean"),
                 F.count("review").alias("total_reviews")))


SENTIMENT_BY_BANK_SQL = f"""
SELECT bank,
       {exact_mean_sql('lexicon_score', 4)} AS lexicon_mean,
       {exact_mean_sql('model_score', 4)} AS model_mean,
       count(review) AS total_reviews
FROM enriched_reviews WHERE bank IS NOT NULL GROUP BY bank
"""


def sentiment_by_rating(enriched: DataFrame) -> DataFrame:
    """The same means per bank and star rating, with the number of non-null texts."""
    return (enriched.where(F.col("bank").isNotNull() & F.col("rating").isNotNull())
            .groupBy("bank", "rating")
            .agg(exact_mean(F.col("lexicon_score"), 4).alias("lexicon_mean"),
                 exact_mean(F.col("model_score"), 4).alias("model_mean"),
                 F.count("review").alias("review_count")))


SENTIMENT_BY_RATING_SQL = f"""
SELECT bank, rating,
       {exact_mean_sql('lexicon_score', 4)} AS lexicon_mean,
       {exact_mean_sql('model_score', 4)} AS model_mean,
       count(review) AS review_count
FROM enriched_reviews WHERE bank IS NOT NULL AND rating IS NOT NULL GROUP BY bank, rating
"""


# ---------------------------------------------------------------- bank comparison

def _comparison_measures(label: Column) -> list[Column]:
    n = F.count(F.lit(1))
    return [
        exact_mean(F.col("rating"), 3).alias("avg_rating"),
        exact_mean(F.col("lexicon_score"), 3).alias("avg_score"),
        n.alias("review_count"),
        exact_percent(F.count_if(label == F.lit("positive")), n, 3).alias("pct_positive"),
        exact_percent(F.count_if(label == F.lit("negative")), n, 3).alias("pct_negative"),
    ]


def bank_comparison(enriched: DataFrame) -> DataFrame:
    """Mean rating and lexicon score, volume, and positive and negative shares per bank.

    Banks are trimmed and lexicon labels normalised; doubles are rounded half to even to
    three places from exact values.
    """
    label = normalize_label(F.col("lexicon_label"))
    return _trimmed_bank(enriched).groupBy("bank").agg(*_comparison_measures(label))


def _comparison_sql(extra: str = "") -> str:
    lab = f"lower({trim_sql('lexicon_label')})"
    return f"""
SELECT {trim_sql('bank')} AS bank,
       {exact_mean_sql('rating', 3)} AS avg_rating,
       {exact_mean_sql('lexicon_score', 3)} AS avg_score,
       count(*) AS review_count,
       {round_ratio_sql(f"100 * CAST(count(*) FILTER (WHERE {lab} = 'positive') AS HUGEINT)", 'count(*)', 3)} AS pct_positive,
       {round_ratio_sql(f"100 * CAST(count(*) FILTER (WHERE {lab} = 'negative') AS HUGEINT)", 'count(*)', 3)} AS pct_negative
       {extra}
FROM enriched_reviews GROUP BY 1
"""


BANK_COMPARISON_SQL = _comparison_sql()


def bank_report(enriched: DataFrame) -> DataFrame:
    """Bank comparison plus each bank's most common theme (ties to the first by name)."""
    label = normalize_label(F.col("lexicon_label"))
    return (_trimmed_bank(enriched).groupBy("bank")
            .agg(*_comparison_measures(label),
                 F.mode("identified_theme", deterministic=True).alias("top_theme")))


BANK_REPORT_SQL = f"""
WITH c AS ({BANK_COMPARISON_SQL}),
t AS (SELECT {trim_sql('bank')} AS bank, identified_theme, count(*) AS n
      FROM enriched_reviews WHERE identified_theme IS NOT NULL GROUP BY 1, 2),
top AS (SELECT bank, identified_theme AS top_theme FROM (
          SELECT *, row_number() OVER (PARTITION BY bank ORDER BY n DESC, identified_theme) AS rn FROM t)
        WHERE rn = 1)
SELECT c.*, top.top_theme FROM c LEFT JOIN top ON c.bank IS NOT DISTINCT FROM top.bank
"""


# ---------------------------------------------------------------- trends and themes

def monthly_sentiment(enriched: DataFrame) -> DataFrame:
    """Mean lexicon score and review count per (month, bank); empty months are absent."""
    return (_trimmed_bank(enriched).where(F.col("date").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month"), "bank")
            .agg(F.avg("lexicon_score").alias("mean_score"), F.count(F.lit(1)).alias("reviews")))


MONTHLY_SENTIMENT_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, {trim_sql('bank')} AS bank,
       avg(lexicon_score) AS mean_score, count(*) AS reviews
FROM enriched_reviews WHERE date IS NOT NULL GROUP BY 1, 2
"""


def theme_sentiment(enriched: DataFrame) -> DataFrame:
    """Mean lexicon score per (bank, theme); a negative mean marks a pain point, else a driver."""
    return (_trimmed_bank(enriched)
            .groupBy("bank", F.col("identified_theme").alias("theme"))
            .agg(F.avg("lexicon_score").alias("mean_score"), F.count(F.lit(1)).alias("reviews"))
            .withColumn("kind", F.when(F.col("mean_score") < 0, "pain point").otherwise("driver"))
            .orderBy("mean_score", "bank", "theme"))


THEME_SENTIMENT_SQL = f"""
SELECT bank, theme, mean_score, reviews,
       CASE WHEN mean_score < 0 THEN 'pain point' ELSE 'driver' END AS kind
FROM (SELECT {trim_sql('bank')} AS bank, identified_theme AS theme,
             avg(lexicon_score) AS mean_score, count(*) AS reviews
      FROM enriched_reviews GROUP BY 1, 2)
"""


def theme_label_sentiment(enriched: DataFrame) -> DataFrame:
    """Mean lexicon score for every (bank, theme) and every (bank, theme, label) slice.

    One grouping-sets pass computes both levels. Rows with a null label count only at
    the all-labels level.
    """
    df = (_trimmed_bank(enriched)
          .select("bank", F.col("identified_theme").alias("theme"),
                  normalize_label(F.col("lexicon_label")).alias("label"), "lexicon_score"))
    out = (df.groupingSets([["bank", "theme"], ["bank", "theme", "label"]], "bank", "theme", "label")
           .agg(F.count(F.lit(1)).alias("reviews"), F.avg("lexicon_score").alias("mean_score"),
                F.grouping("label").alias("_all")))
    return (out.where((F.col("_all") == 1) | F.col("label").isNotNull())
            .select("bank", "theme", "label", (F.col("_all") == 1).alias("all_labels"),
                    "reviews", "mean_score"))


THEME_LABEL_SENTIMENT_SQL = f"""
WITH t AS (SELECT {trim_sql('bank')} AS bank, identified_theme AS theme,
                  lower({trim_sql('lexicon_label')}) AS label, lexicon_score FROM enriched_reviews)
SELECT bank, theme, NULL AS label, true AS all_labels, count(*) AS reviews, avg(lexicon_score) AS mean_score
FROM t GROUP BY bank, theme
UNION ALL
SELECT bank, theme, label, false, count(*), avg(lexicon_score)
FROM t WHERE label IS NOT NULL GROUP BY bank, theme, label
"""


# ---------------------------------------------------------------- counts and profiles

VALUE_COUNT_COLUMNS = ("bank", "rating", "lexicon_label", "model_label", "identified_theme")


def value_counts(enriched: DataFrame, columns=VALUE_COUNT_COLUMNS) -> DataFrame:
    """Frequency of each stored value of several categorical columns, nulls left out.

    The columns are unpivoted into (column_name, value) pairs inside each task, so all
    columns are counted in one shuffle.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    return (enriched.select(pairs.alias("p")).select("p.*")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count "
    f"FROM enriched_reviews WHERE {c} IS NOT NULL GROUP BY 2"
    for c in VALUE_COUNT_COLUMNS)


# ---------------------------------------------------------------- label pivots

def label_count_pivot(enriched: DataFrame) -> DataFrame:
    """Per bank and scorer, counts of positive, neutral and negative labels (0 when none)."""
    lex = normalize_label(F.col("lexicon_label"))
    mod = normalize_label(F.col("model_label"))
    aggs = [F.count_if(c == F.lit(v)).alias(f"{name}_{v}")
            for name, c in (("lexicon", lex), ("model", mod)) for v in LABELS]
    wide = _trimmed_bank(enriched).groupBy("bank").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("scorer"),
                 *[F.col(f"{name}_{v}").alias(v) for v in LABELS])
        for name in ("lexicon", "model")]))
    return wide.select("bank", rows.alias("r")).select("bank", "r.*")


LABEL_COUNT_PIVOT_SQL = " UNION ALL ".join(
    f"""SELECT {trim_sql('bank')} AS bank, '{name}' AS scorer,
       count(*) FILTER (WHERE lower({trim_sql(col)}) = 'positive') AS positive,
       count(*) FILTER (WHERE lower({trim_sql(col)}) = 'neutral') AS neutral,
       count(*) FILTER (WHERE lower({trim_sql(col)}) = 'negative') AS negative
FROM enriched_reviews GROUP BY 1"""
    for name, col in (("lexicon", "lexicon_label"), ("model", "model_label")))


def label_share_pivot(enriched: DataFrame) -> DataFrame:
    """Percent of positive, neutral and negative lexicon labels per bank (of those three)."""
    lab = normalize_label(F.col("lexicon_label"))
    counts = _trimmed_bank(enriched).groupBy("bank").agg(
        *[F.count_if(lab == F.lit(v)).alias(v) for v in LABELS])
    total = sum((F.col(v) for v in LABELS[1:]), F.col(LABELS[0]))
    return counts.select("bank", *[
        F.when(total > 0, F.lit(100.0) * F.col(v) / total).alias(v) for v in LABELS])


LABEL_SHARE_PIVOT_SQL = f"""
WITH c AS (SELECT {trim_sql('bank')} AS bank,
  count(*) FILTER (WHERE lower({trim_sql('lexicon_label')}) = 'positive') AS p,
  count(*) FILTER (WHERE lower({trim_sql('lexicon_label')}) = 'neutral') AS u,
  count(*) FILTER (WHERE lower({trim_sql('lexicon_label')}) = 'negative') AS n
  FROM enriched_reviews GROUP BY 1)
SELECT bank,
  CASE WHEN p + u + n > 0 THEN 100.0 * p / (p + u + n) END AS positive,
  CASE WHEN p + u + n > 0 THEN 100.0 * u / (p + u + n) END AS neutral,
  CASE WHEN p + u + n > 0 THEN 100.0 * n / (p + u + n) END AS negative
FROM c
"""


def score_rating_pivot(enriched: DataFrame) -> DataFrame:
    """Mean score per bank and rating 1..5, one column per rating, for both scorers."""
    aggs = [F.avg(F.when(F.col("rating") == r, F.col(col))).alias(f"{name}_r{r}")
            for name, col in (("lexicon", "lexicon_score"), ("model", "model_score"))
            for r in range(1, 6)]
    wide = enriched.where(F.col("bank").isNotNull()).groupBy("bank").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("scorer"), *[F.col(f"{name}_r{r}").alias(f"r{r}") for r in range(1, 6)])
        for name in ("lexicon", "model")]))
    return wide.select("bank", rows.alias("x")).select("bank", "x.*")


def rating_bank_score_pivot(enriched: DataFrame, score: str = "lexicon_score") -> DataFrame:
    """The transposed view: one row per rating 1..5, one column per bank, mean ``score``.

    The bank columns are the distinct non-null banks found in the table.
    """
    rated = enriched.where(F.col("bank").isNotNull() & F.col("rating").between(1, 5))
    return rated.groupBy("rating").pivot("bank").agg(F.avg(score)).orderBy("rating")


SCORE_RATING_PIVOT_SQL = " UNION ALL ".join(
    f"SELECT bank, '{name}' AS scorer, "
    + ", ".join(f"avg({col}) FILTER (WHERE rating = {r}) AS r{r}" for r in range(1, 6))
    + " FROM enriched_reviews WHERE bank IS NOT NULL GROUP BY bank"
    for name, col in (("lexicon", "lexicon_score"), ("model", "model_score")))


# ---------------------------------------------------------------- top-k themes

def _rank_themes(counts: DataFrame, part: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.col("count").desc(), F.col("theme").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def rank_label_themes(df: DataFrame, k: int = 2, label: str = "lexicon_label",
                      theme: str = "identified_theme") -> DataFrame:
    """Per bank (as given, null left out), the k themes most common among rows labelled
    ``positive`` (kind ``driver``) and ``negative`` (kind ``pain_point``).

    Both kinds are counted with ``count_if`` in one aggregation rather than by filtering
    rows on the label: a filter on a computed label would be pushed below the
    projections and evaluate the (costly) label expression again.
    """
    counts = (df.where(F.col("bank").isNotNull())
              .groupBy("bank", F.col(theme).alias("theme"))
              .agg(F.count_if(F.col(label) == "positive").alias("driver"),
                   F.count_if(F.col(label) == "negative").alias("pain_point")))
    kinds = F.explode(F.array(
        F.struct(F.lit("driver").alias("kind"), F.col("driver").alias("count")),
        F.struct(F.lit("pain_point").alias("kind"), F.col("pain_point").alias("count"))))
    long = counts.select("bank", "theme", kinds.alias("x")).select("bank", "theme", "x.*").where(F.col("count") > 0)
    return _rank_themes(long, ["bank", "kind"], k).select("bank", "kind", "rank", "theme", "count")


def drivers_and_pain_points(enriched: DataFrame, k: int = 2) -> DataFrame:
    """Per bank (trimmed), the k themes most common among positive (drivers) and negative
    (pain points) lexicon labels, after normalising the labels."""
    df = _trimmed_bank(enriched).withColumn("lexicon_label", normalize_label(F.col("lexicon_label")))
    return rank_label_themes(df, k)


DRIVERS_AND_PAIN_POINTS_SQL = f"""
WITH c AS (
  SELECT {trim_sql('bank')} AS bank,
         CASE lower({trim_sql('lexicon_label')}) WHEN 'positive' THEN 'driver' WHEN 'negative' THEN 'pain_point' END AS kind,
         identified_theme AS theme, count(*) AS count
  FROM enriched_reviews GROUP BY 1, 2, 3)
SELECT bank, kind, rank, theme, count FROM (
  SELECT *, row_number() OVER (PARTITION BY bank, kind ORDER BY count DESC, theme ASC) AS rank
  FROM c WHERE kind IS NOT NULL) WHERE rank <= 2
"""


def top_themes(enriched: DataFrame, n: int = 7) -> DataFrame:
    """The n most frequent themes of each bank ('Other' included)."""
    counts = (_trimmed_bank(enriched)
              .groupBy("bank", F.col("identified_theme").alias("theme"))
              .agg(F.count(F.lit(1)).alias("count")))
    return _rank_themes(counts, ["bank"], n).select("bank", "rank", "theme", "count")


TOP_THEMES_SQL = f"""
SELECT bank, rank, theme, count FROM (
  SELECT *, row_number() OVER (PARTITION BY bank ORDER BY count DESC, theme ASC) AS rank
  FROM (SELECT {trim_sql('bank')} AS bank, identified_theme AS theme, count(*) AS count
        FROM enriched_reviews GROUP BY 1, 2)) WHERE rank <= 7
"""


# ---------------------------------------------------------------- label rules per row

def sentiment_labels(enriched: DataFrame) -> DataFrame:
    """Label of every row recomputed from its lexicon score."""
    return enriched.select("ingest_seq", sentiment_label(F.col("lexicon_score")).alias("label"))


SENTIMENT_LABEL_SQL = """
SELECT ingest_seq, CASE WHEN lexicon_score >= 0.05 THEN 'positive'
                        WHEN lexicon_score <= -0.05 THEN 'negative'
                        WHEN lexicon_score IS NOT NULL THEN 'neutral' END AS label
FROM enriched_reviews
"""


def normalize_labels(enriched: DataFrame) -> DataFrame:
    """Trim bank names, normalise both labels and add the month of the review."""
    return enriched.select(
        "ingest_seq", trim_space(F.col("bank")).alias("bank"),
        normalize_label(F.col("lexicon_label")).alias("lexicon_label"),
        normalize_label(F.col("model_label")).alias("model_label"),
        F.trunc("date", "month").alias("year_month"))


NORMALIZE_LABELS_SQL = f"""
SELECT ingest_seq, {trim_sql('bank')} AS bank, lower({trim_sql('lexicon_label')}) AS lexicon_label,
       lower({trim_sql('model_label')}) AS model_label,
       CAST(date_trunc('month', date) AS DATE) AS year_month
FROM enriched_reviews
"""


def label_agreement(enriched: DataFrame) -> DataFrame:
    """Share of rows whose lexicon and model labels agree, per bank and overall.

    A rollup computes both levels in one pass; a null label on either side disagrees.
    """
    agree = F.coalesce(normalize_label(F.col("lexicon_label")) == normalize_label(F.col("model_label")),
                       F.lit(False))
    out = (enriched.withColumn("_agree", agree.cast("long")).rollup("bank")
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("_agree").alias("_agreeing"),
                F.grouping("bank").alias("_g")))
    return out.select("bank", (F.col("_g") == 1).alias("is_total"), "rows",
                      (F.col("_agreeing") / F.col("rows")).alias("agree_rate"))


LABEL_AGREEMENT_SQL = f"""
WITH t AS (SELECT bank, CAST(coalesce(lower({trim_sql('lexicon_label')}) = lower({trim_sql('model_label')}), false) AS INT) AS a
           FROM enriched_reviews)
SELECT bank, false AS is_total, count(*) AS rows, sum(a) / count(*) AS agree_rate FROM t GROUP BY bank
UNION ALL SELECT NULL, true, count(*), sum(a) / count(*) FROM t
"""


def bank_short_names(enriched: DataFrame, bank_apps: DataFrame) -> DataFrame:
    """Each distinct trimmed bank of the reviews with its short display name (null if none)."""
    banks = enriched.select(trim_space(F.col("bank")).alias("bank")).where(F.col("bank").isNotNull()).distinct()
    names = (bank_apps.where(F.col("bank_name").isNotNull())
             .groupBy("bank_name").agg(F.min_by("short_name", "bank_id").alias("short_name")))
    return banks.join(names, banks["bank"] == names["bank_name"], "left").select("bank", "short_name")


BANK_SHORT_NAMES_SQL = f"""
SELECT k.bank, s.short_name
FROM (SELECT DISTINCT {trim_sql('bank')} AS bank FROM enriched_reviews WHERE bank IS NOT NULL) k
LEFT JOIN (SELECT bank_name, arg_min(short_name, bank_id) AS short_name FROM bank_apps GROUP BY 1) s
  ON k.bank = s.bank_name
"""


def rating_sentiment_mismatch(enriched: DataFrame) -> DataFrame:
    """Per bank: reviews whose stars contradict their lexicon label.

    ``high_negative`` counts 4- and 5-star reviews labelled negative, ``low_positive``
    1- and 2-star reviews labelled positive; ``mismatch_share`` is their sum over the
    bank's rated reviews (null when it has none). Banks are trimmed and labels normalised.
    """
    lab = normalize_label(F.col("lexicon_label"))
    rated = F.col("rating").isNotNull()
    out = _trimmed_bank(enriched).groupBy("bank").agg(
        F.count_if(rated).alias("rated"),
        F.count_if((F.col("rating") >= 4) & (lab == "negative")).alias("high_negative"),
        F.count_if((F.col("rating") <= 2) & (lab == "positive")).alias("low_positive"))
    share = F.try_divide(F.col("high_negative") + F.col("low_positive"), F.col("rated"))
    return out.select("bank", "rated", "high_negative", "low_positive", share.cast("double").alias("mismatch_share"))


RATING_SENTIMENT_MISMATCH_SQL = f"""
WITH t AS (SELECT {trim_sql('bank')} AS bank, rating, lower({trim_sql('lexicon_label')}) AS label FROM enriched_reviews)
SELECT bank, count(rating) AS rated,
       count(*) FILTER (WHERE rating >= 4 AND label = 'negative') AS high_negative,
       count(*) FILTER (WHERE rating <= 2 AND label = 'positive') AS low_positive,
       CASE WHEN count(rating) > 0 THEN (count(*) FILTER (WHERE rating >= 4 AND label = 'negative')
            + count(*) FILTER (WHERE rating <= 2 AND label = 'positive')) / count(rating) END AS mismatch_share
FROM t GROUP BY bank
"""
