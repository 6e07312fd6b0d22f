"""Find benchmark passages inside documents by winnowed fingerprints.

Texts become arrays of word hashes. Of the five-word runs in every 13-word window only the one
with the smallest hash is kept, with its position. Equal windows keep equal runs, so joining
the kept runs of documents and benchmark items meets every shared window. Each meeting is then
extended word by word to both sides, and counts when it spans a whole window.

All steps are DataFrame operations. The benchmark's fingerprints are a table of their own, so
Spark broadcasts them when they are small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.columns import let
from revlens.session import fresh_work_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
NOT_WORD_ANY_CASE = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
RUN = 5
POSITION_BITS = 30


def _count_words(text: Column) -> Column:
    parts = F.split(F.coalesce(text, F.lit("")), NOT_WORD_ANY_CASE)
    return (F.size(parts) - F.when(F.get(parts, F.lit(0)) == "", 1).otherwise(0)
            - F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)).cast("long")


def _word_hashes(text: Column) -> Column:
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _kept_runs(rows: DataFrame, window: int) -> DataFrame:
    """Kept runs of texts of at least a window: ``seed``, ``at`` and the words around, ``near``.

    ``rows`` has the word hashes in ``words``; its other columns stay.
    """
    side = window - RUN
    mask = F.lit((1 << POSITION_BITS) - 1)
    edge = F.array_repeat(F.lit(None).cast("long"), side)

    def runs(words: Column) -> Column:
        """Every run as one number that orders by hash, then by position."""
        return F.transform(F.sequence(F.lit(0), F.size(words) - RUN), lambda i: F.shiftleft(
            F.xxhash64(*(F.get(words, i + j) for j in range(RUN))), POSITION_BITS).bitwiseOR(i.cast("long")))

    def least(runs: Column) -> Column:
        width = window - RUN + 1
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(runs) - width + 1),
                                            lambda i: F.array_min(F.slice(runs, i, width))))

    def kept(words: Column) -> Column:
        return let(F.concat(edge, words, edge), lambda padded: F.transform(let(runs(words), least), lambda m: F.struct(
            F.shiftright(m, POSITION_BITS).alias("seed"), m.bitwiseAND(mask).cast("int").alias("at"),
            F.slice(padded, m.bitwiseAND(mask).cast("int") + 1, 2 * side + RUN).alias("near"))))

    rest = [c for c in rows.columns if c != "words"]
    found = let(F.col("words"), lambda words: F.when(F.size(words) >= window, kept(words)))
    return rows.select(*rest, F.explode_outer(found).alias("run")).select(*rest, "run.*").where("seed is not null")


def _equal_words(same: Column, side: int) -> Column:
    """How many leading values of ``same`` are true, at most ``side``."""
    first = F.array_position(same, F.lit(False))
    return F.when(first == 0, F.lit(side)).otherwise(first - 1).cast("int")


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", window: int = 13) -> DataFrame:
    """Spans of documents that equal ``window`` consecutive words of a benchmark item, or more.

    An item of fewer words matches as a whole. Returns ``id``, ``item``, and the span's first
    word ``start`` and ``end`` (exclusive), counted from 0; spans of one item may overlap.
    Null texts have no words; rows with a null document or item id find nothing.
    """
    spark = docs.sparkSession
    items = (benchmark.where(F.col(item_col).isNotNull())
             .select(F.col(item_col).alias("item"), _word_hashes(F.col(text_col)).alias("words")))
    words = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), _word_hashes(F.col(text_col)).alias("words"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_work_path(spark, "llm", name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    side = window - RUN
    known = stored(_kept_runs(items, window).withColumnsRenamed({"near": "item_near", "at": "item_at"}).distinct(),
                   "benchmark-runs")
    same = F.zip_with("near", "item_near", lambda x, y: F.coalesce(x == y, F.lit(False)))
    spans = (_kept_runs(words, window).join(known, "seed").withColumn("same", same)
             .where(F.forall(F.slice("same", side + 1, RUN), lambda x: x))
             .select("id", "item",
                     (F.col("at") - _equal_words(F.reverse(F.slice("same", 1, side)), side)).alias("start"),
                     (F.col("at") + RUN + _equal_words(F.slice("same", side + RUN + 1, side), side)).alias("end"))
             .where(F.col("end") - F.col("start") >= window))

    short = stored(items.where(F.size("words").between(1, window - 1))
                   .select("item", F.size("words").alias("n"), F.xxhash64("words").alias("seed"), "words"), "short-items")
    for n in sorted(r.n for r in short.select("n").distinct().collect()):  # fewer than a window
        runs = let(F.col("words"), lambda w: F.when(F.size(w) >= n, F.transform(
            F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.slice(w, i, n))))
        own = (words.select("id", F.posexplode_outer(runs).alias("start", "found")).where("found is not null")
               .withColumn("seed", F.xxhash64("found")))
        spans = spans.unionByName(own.join(short.where(F.col("n") == n), "seed").where("found = words")
                                  .select("id", "item", "start", (F.col("start") + n).alias("end")))
    return spans


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", window: int = 13, percent: int = 5) -> DataFrame:
    """How much of every document stands in benchmark passages.

    Returns the id, ``n_words``, ``n_hit`` (words inside matching windows), ``items`` (their
    ids as sorted strings) and ``contaminated``: at least ``percent`` of the words are hit.
    Every input row gives one row; repeated rows give the same each time. Null and empty texts
    have no words and aren't contaminated.
    """
    spans = find_passages(docs, benchmark, id_col, text_col, item_col, window)
    # Walk the sorted spans and add what each one covers beyond the last.
    covered = F.aggregate(
        F.sort_array("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct((a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.upto))).alias("n"),
                              F.greatest(a.upto, s.end).alias("upto")), lambda a: a.n)
    hits = (spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"),
                                    F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
            .select("id", covered.cast("long").alias("n_hit"), "items"))
    rows = docs.select(F.col(id_col).alias("id"), _count_words(F.col(text_col)).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(hits, "id", "left").select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and of which items."""
    out = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
