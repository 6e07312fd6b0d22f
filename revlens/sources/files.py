"""Parquet and CSV writers and readers for stage tables.

Stage tables travel as Parquet. CSV is for hand-off at the edges. It is written with a
header; null is an empty unquoted field and the empty string a quoted one, so null and
'' never meet and no text (``None``, ``nan``, ...) is mistaken for null. Commas,
quotes, newlines and edge spaces survive a round trip when read back with the table's
declared schema.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import bank_slug

def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the table read back.

    The folder must not exist yet: nothing that is already stored is removed.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_files(spark: SparkSession, schema: T.StructType, paths: list[str]) -> DataFrame:
    """The Parquet files at exactly these ``paths``; characters of patterns stand for themselves."""
    return spark.read.schema(schema).parquet(*[re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths])


def new_version_path(base: str) -> str:
    """A new version folder below ``base``; names sort in the order they were made."""
    return f"{base.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``base`` and return it read back.

    Earlier versions stay where they are; readers take the newest complete version
    (:func:`read_latest`), so a new version replaces the earlier ones for them.
    """
    return write_parquet(df, new_version_path(base))


def complete_versions(spark: SparkSession, base: str) -> list[str]:
    """Paths of all complete versions below ``base``, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    paths = [f"{base.rstrip('/')}/{name}" for name in sorted(st.getPath().getName() for st in fs.listStatus(root))
             if name.startswith("v=")]
    return [path for path in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))]


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest complete version below ``base`` (None when there is none)."""
    return max(complete_versions(spark, base), default=None)


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    """The newest complete version of the table at ``base``, without the rows of earlier ones."""
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete version below {base}")
    return spark.read.parquet(path)


# On reading, the parser reports an unquoted empty field as this marker, which then
# becomes null; a quoted empty field stays the empty string.
_READ_NULL_MARKER = "\u0000null\u0000"


def csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV to the new folder ``path``; null is an empty unquoted field, '' is quoted.

    Doubles are written as their shortest exact text (``NaN`` for NaN).
    """
    out = df.select(*[
        F.when(F.isnan(F.col(f.name)), F.lit("NaN")).otherwise(F.col(f.name).cast("string")).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields])
    out.write.mode("errorifexists").options(**csv_options(), nullValue="", emptyValue='""', lineSep="\n").csv(path)


# Placeholder words that pandas-style writers and readers treat as missing values.
PANDAS_NA_VALUES = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             na_values: tuple[str, ...] | None = None) -> DataFrame:
    """Read headed CSV with a declared schema (no type inference); fail on malformed rows.

    With ``na_values`` (for files from pandas-style tools, e.g. ``PANDAS_NA_VALUES``),
    string fields holding one of those words become null.
    """
    df = (spark.read.schema(schema)
          .options(**csv_options(), nullValue=_READ_NULL_MARKER, mode="FAILFAST")
          .csv(path))
    if not na_values:
        return df
    return df.select(*[
        F.when(F.col(f.name).isin(list(na_values)), F.lit(None).cast("string")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def sink_by_bank(clean: DataFrame, path: str) -> DataFrame:
    """Write one output per bank below the new folder ``path`` (folder ``bank_slug=<slug>``).

    The slug is the lower-cased bank name with spaces as underscores; rows keep their
    bank column and rows without a bank are not written. Returns the rows read back.
    """
    out = clean.where(F.col("bank").isNotNull()).withColumn("bank_slug", bank_slug(F.col("bank")))
    # Rebalance by bank: few files per bank instead of one per bank and task, while
    # adaptive execution splits the partition of a bank that holds a large share.
    out = out.hint("rebalance", "bank_slug")
    out.write.mode("errorifexists").partitionBy("bank_slug").parquet(path)
    schema = T.StructType([*clean.schema.fields, T.StructField("bank_slug", T.StringType())])
    return clean.sparkSession.read.schema(schema).parquet(path)


# Landed store payloads as JSON lines, in the collector's field names.
PAYLOAD_JSON = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("reviewId", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])


def read_json_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON-lines payloads with a declared schema, in the ``store_reviews`` layout.

    A missing field reads as null; no type is inferred. Malformed lines fail the read.
    """
    raw = (spark.read.schema(PAYLOAD_JSON)
           .options(mode="FAILFAST", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
           .json(path))
    return raw.select("ingest_seq", F.col("reviewId").alias("review_id"), "app_id", "content", "score", "at",
                      "landed_at", "source")
