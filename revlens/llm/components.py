"""Connected components of a large graph, as joins and aggregations over its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import fresh_work_path


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id in ``links`` (columns ``a`` and ``b``).

    Rounds of star contraction: each id hands its larger, then its smaller neighbours to the
    smallest one it knows, until every id points at its component's smallest. The number of
    rounds grows with the logarithm of the longest chain. Every round is a table in the
    shared work folder. Returns ``id`` and ``component``; links with a null are ignored.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = fresh_work_path(spark, "llm", "components")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def stars(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        moved = (both.join(least, "a")
                 .withColumn("least", F.least("a", "least")))
        out = moved.where("b > a") if larger else moved.unionByName(
            least.select("a", F.col("a").alias("b"), "least"))
        return out.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()

    state = lambda frame: frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    before = state(links)
    while True:
        links = stored(stars(stars(links, larger=True), larger=False))
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
