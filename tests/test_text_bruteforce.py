"""Text, theme and lexicon jobs against plain-Python restatements of their rules."""

from __future__ import annotations

import math
import re

import pytest
from tests import bruteforce as bf

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    d = f"{data_root}/{request.param}"
    rows = bf.table(d, "enriched_reviews")
    return d, rows


def _by_seq(df, col):
    return {r["ingest_seq"]: r[col] for r in df.collect()}


def test_tfidf_worked_example(spark):
    # Three made-up documents with an empty stop list: 'app slow', 'app crash' and ''.
    from revlens.functions.lookup import TokenTable
    from revlens.operators import text
    docs = spark.createDataFrame([("b", 1, "app slow"), ("b", 2, "app crash"), ("b", 3, "")],
                                 "bank string, ingest_seq long, clean_text string")
    empty = TokenTable([], None, "string", None)
    got = {r["term"]: round(r["score"], 6) for r in text.tfidf_keywords(docs, empty).collect()}
    assert got == {"app": 0.315753, "app crash": 0.207589, "app slow": 0.207589,
                   "crash": 0.207589, "slow": 0.207589}
