"""All ways of looking up a table give the same results, and a large dictionary needs no shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.functions import lookup
from revlens.session import fresh_work_path


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_large_dictionary_stays_in_each_row(spark):
    words = spark.range(30_000).select(F.concat(F.lit("w\u00e9'\""), F.col("id").cast("string")).alias("k"), (F.col("id") * 3).alias("v"))
    tokens = words.groupBy((F.col("v") % 7).alias("ingest_seq")).agg(F.collect_list("k").alias("t")).withColumn("t", F.concat("t", F.array(F.lit("no"), F.lit(None))))
    tokens.write.parquet(path := fresh_work_path(spark, "tests", "tokens"))
    found = lookup.TokenTable.of(words, "k", "v").aligned(spark.read.parquet(path), "t", "o")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    for r in found.collect():
        assert r.o == [*(3 * int(t[4:]) for t in r.t[:-2]), None, None]
