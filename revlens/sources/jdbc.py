"""Export of the warehouse tables over JDBC and partitioned reads back.

Banks are written before reviews (reviews refer to banks). Rows go in batches of
``batch_size``; reads are split into ``partitions`` ranges of ``review_id``. Databases
without NaN in floating-point columns get it through a companion flag column:
``sentiment_score`` is written as null with ``sentiment_score_nan`` true, and restored
on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAN_FLAG = "_nan"


def _encode_nan(df: DataFrame) -> DataFrame:
    out = df
    for f in df.schema.fields:
        if f.dataType.typeName() == "double":
            out = (out.withColumn(f.name + NAN_FLAG, F.coalesce(F.isnan(F.col(f.name)), F.lit(False)))
                   .withColumn(f.name, F.when(~F.isnan(F.col(f.name)), F.col(f.name))))
    return out


def _decode_nan(df: DataFrame, columns: list[str]) -> DataFrame:
    out = df
    for c in columns:
        flag = c + NAN_FLAG
        if flag in df.columns:
            out = out.withColumn(c, F.when(F.col(flag), F.lit(float("nan"))).otherwise(F.col(c))).drop(flag)
    return out.select(*columns)


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df``, inserted in batches."""
    (_encode_nan(df).write.format("jdbc").mode("overwrite")
     .options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {}))
     .save())


def export_warehouse(banks: DataFrame, reviews: DataFrame, url: str, properties: dict | None = None,
                     batch_size: int = 10_000) -> None:
    """Write the banks table, then the reviews table."""
    write_table(banks, url, "banks", properties, batch_size)
    write_table(reviews, url, "reviews", properties, batch_size)


def read_reviews(spark: SparkSession, url: str, columns: list[str], properties: dict | None = None,
                 partitions: int = 8, table: str = "reviews", key: str = "review_id") -> DataFrame:
    """Read ``table`` back, split into ``partitions`` ranges of ``key``."""
    opts = dict(url=url, **(properties or {}))
    bounds = (spark.read.format("jdbc").options(**opts)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first())
    reader = spark.read.format("jdbc").options(dbtable=table, **opts)
    if bounds is not None and bounds[0] is not None:
        reader = reader.options(partitionColumn=key, lowerBound=str(bounds[0]), upperBound=str(int(bounds[1]) + 1),
                                numPartitions=str(partitions))
    return _decode_nan(reader.load(), columns)
