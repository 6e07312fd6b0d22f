"""Sentiment label rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import trim_space

POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05


def sentiment_label(score: Column) -> Column:
    """``positive`` at or above 0.05, ``negative`` at or below -0.05, else ``neutral``.

    A null score gives a null label.
    """
    return (F.when(score >= F.lit(POSITIVE_AT), F.lit("positive"))
            .when(score <= F.lit(NEGATIVE_AT), F.lit("negative"))
            .when(score.isNotNull(), F.lit("neutral")))


def normalize_label(label: Column) -> Column:
    """Lower-case a stored label and trim Unicode white space at its edges."""
    return F.lower(trim_space(label))
