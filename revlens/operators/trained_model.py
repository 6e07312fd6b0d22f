"""A sentiment classifier trained on the reviews themselves, with their stars as labels.

Texts stay in their own language: words, emoji and signs, and pairs of neighbours, are hashed
into a sparse vector of fixed size, so there is no vocabulary to build or to send around. Logistic
regression is fitted by all tasks together; only the coefficients pass through the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
# A run of letters, marks and digits of any script, or any other visible character by itself.
TERM = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]"


def star_label(stars: Column) -> Column:
    """1 for four or five stars, 0 for one or two, else null."""
    return F.when(stars.isin(4, 5), 1.0).when(stars.isin(1, 2), 0.0)


def with_terms(df: DataFrame, text: str) -> DataFrame:
    """Add ``_terms``: the words and signs of a text, and its pairs of neighbours; none for null."""
    words = df.withColumn("_words", F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TERM), 0), F.array().cast("array<string>")))
    pairs = F.zip_with("_words", F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return words.withColumn("_terms", F.concat("_words", pairs)).drop("_words")


def train(labelled: DataFrame, text: str = "content", label: str = "label", penalty: float = 1e-4,
          steps: int = 40) -> PipelineModel:
    """Fit the classifier on every row; ``label`` is 1 for positive and 0 for negative texts.

    Null texts count as empty. Rows of both kinds are needed for a useful model.
    """
    hashing = HashingTF(inputCol="_terms", outputCol="_features", numFeatures=SLOTS, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol=label, probabilityCol="_chance", rawPredictionCol="_raw",
                               predictionCol="_class", maxIter=steps, regParam=penalty)
    rows = hashing.transform(with_terms(labelled.where(F.col(label).isNotNull()), text)).select("_features", label)
    return PipelineModel([hashing, model.fit(rows)])


def classify(df: DataFrame, model: PipelineModel, text: str = "content") -> DataFrame:
    """Add ``model_label`` and ``model_score``, the confidence in it, negated for 'negative'."""
    scored = model.transform(with_terms(df.drop("model_label", "model_score"), text))
    chance = F.get(vector_to_array("_chance"), F.lit(1))
    out = scored.withColumn("_positive", chance)
    positive = F.col("_positive") >= 0.5
    return (out.withColumn("model_label", F.when(positive, "positive").otherwise("negative"))
            .withColumn("model_score", F.when(positive, F.col("_positive")).otherwise(F.col("_positive") - 1))
            .drop("_terms", "_features", "_chance", "_raw", "_class", "_positive"))


def accuracy(scored: DataFrame, stars: str = "score") -> DataFrame:
    """Labelled rows, how many of them the classifier got right, and the share."""
    truth = F.when(star_label(F.col(stars)) == 1, "positive").when(star_label(F.col(stars)) == 0, "negative")
    return (scored.select((F.col("model_label") == truth).alias("right")).where(F.col("right").isNotNull())
            .agg(F.count("*").alias("rows"), F.count_if("right").alias("right"))
            .withColumn("share", F.col("right") / F.when(F.col("rows") > 0, F.col("rows"))))
