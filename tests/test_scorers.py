"""Scorers on hand-made rows: emoji in running text, malformed classifier results, changed lookup tables."""

from __future__ import annotations

import pytest

from revlens.functions.lookup import TokenTable
from revlens.operators.text import drop_stop_words


def third_is_malformed():
    return lambda texts: [("POSITIVE", 0.9) if "bad" not in t else ("POSITIVE",) for t in texts]


def test_lookup_tables_are_read_afresh(spark, tmp_path):
    path = str(tmp_path / "stops")
    tokens = spark.createDataFrame([(1, ["one", "two"])], "ingest_seq long, tokens array<string>")
    left = []
    for word in ("one", "two"):
        spark.createDataFrame([(word,)], "word string").write.mode("append").parquet(path)
        stops = TokenTable.of(spark.read.parquet(path), "word")
        left.append(drop_stop_words(tokens, "tokens", stops, "kept").first().kept)
    assert left == [["two"], []]
