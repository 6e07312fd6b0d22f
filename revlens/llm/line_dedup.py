"""Drop lines that many documents share, keeping each in one document only.

Lines are known by the hash of their key: the line without white space at its ends, with A-Z
in lower case. Hashes live in sorted runs on levels: every batch of documents adds a run, and
when a level holds ``fanout`` runs they are merged into one run of the next level. A key's
count and last document are summed over the runs. Lines are then joined with the merged runs,
and those that a later document repeats are dropped.

All steps are DataFrame operations. Counts are aggregated in each task before a shuffle, so a
line that most documents hold costs one row a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.columns import let
from revlens.session import fresh_work_path

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key_a", "key_b"]


class LineRuns:
    """Sorted runs of line hashes with their number of documents and last document."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add one batch: columns ``id``, ``key_a`` and ``key_b``, a row for each document and key."""
        self._put(0, lines.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("id").alias("last_id")))

    def _put(self, level: int, run: DataFrame) -> None:
        path = fresh_work_path(self.spark, "llm", f"line-runs-{level}")
        run.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.spark.read.parquet(path))
        if len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merge(runs))

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy(*KEY)
                .agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id")))

    def keys(self) -> DataFrame:
        """Every key once, over all levels."""
        return self._merge([run for level in self.levels for run in level])


def _key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                      min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents except in the largest id holding them.

    Only keys of at least ``min_chars`` characters count. Returns the input's rows and columns
    with ``kept_text`` (the other lines, joined by line feeds), ``n_lines`` (before dropping)
    and ``n_dropped``. Input columns of those names are replaced.

    A null or empty text is one empty line. Where the last document holds a line several times,
    all of them stay. Rows with one id count as one document. Rows with a null id stay whole
    and aren't counted.
    """
    spark = docs.sparkSession
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    path = fresh_work_path(spark, "llm", "line-keys")
    (docs.where(F.col(id_col).isNotNull())
     .select(F.col(id_col).alias("id"), F.posexplode_outer(lines).alias("line", "content"))
     .select("id", "line", _key(F.col("content")).alias("key")).where(F.length("key") >= min_chars)
     .select("id", "line", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"),
             F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch"))
     .write.partitionBy("batch").parquet(path))
    keys = spark.read.schema("id " + docs.schema[id_col].dataType.simpleString()
                             + ", line int, key_a long, key_b long, batch int").parquet(path)
    runs = LineRuns(spark)
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch).select("id", *KEY).distinct())

    shared = runs.keys().where(F.col("docs") >= min_docs).select(*KEY, "last_id")
    dropped = (keys.join(shared, KEY).where("id < last_id").groupBy("id")
               .agg(F.sort_array(F.collect_set("line")).alias("dropped")))

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), lines.alias("lines"))
    # What stays are the slices between dropped lines.
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    between = let(edges, lambda e: F.transform(F.sequence(F.lit(0), F.size("dropped")), lambda i: F.slice(
        "lines", F.get(e, i) + 2, F.get(e, i + 1) - F.get(e, i) - 1)))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.flatten(between))
    return (rows.join(dropped, "id", "left")
            .select("row.*", F.array_join(kept, "\n").alias("kept_text_"), F.size("lines").cast("long").alias("n_lines_"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped_"))
            .drop("kept_text", "n_lines", "n_dropped")
            .withColumnsRenamed({x + "_": x for x in ("kept_text", "n_lines", "n_dropped")}))


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that at least three documents share."""
    out = drop_shared_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
