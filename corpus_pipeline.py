"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode.

Every stage is a function of the session, the documents kept so far and the folder with the
other input tables. ``run`` writes each stage's result as Parquet and goes on from there, so a
lost executor never costs more than one stage.

Quality and contamination are judged row by row, also where ids are null or repeated. An empty
table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, jaccard_join, line_dedup, piece_codec, quality_rules
from revlens.session import fresh_work_path


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents as a written table of ``doc`` (the whole row) and ``row``, a number of its own."""
    path = fresh_work_path(spark, "corpus", "numbered")
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    return spark.read.parquet(path)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not.

    Each document passes the judge as a whole row, so no text is copied to disk or shuffled.
    """
    model = quality_rules.train_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return quality_rules.judge_quality(rows, model, "doc", "doc.text").where("kept").select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; the length column follows the text.

    Rows with one id count as one document here, and rows without an id stay whole.
    """
    out = line_dedup.drop_shared_lines(docs)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text"))
    out = out.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Rows without an id, and rows that repeat the id that stays, all stay. The ids that go are
    written first, so that the planner knows how few they are and does not shuffle the texts.
    """
    path = fresh_work_path(spark, "corpus", "near-copies")
    jaccard_join.similarity_groups(docs).where("doc_id > component_id").select("doc_id").distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages."""
    rows = _numbered(spark, docs)
    found = decontamination.contamination(rows.select("row", "doc.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row")
    return rows.join(found.where("contaminated").select("row"), "row", "left_anti").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and source positions of every document, ready for training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.encode_texts(docs, model).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "token_ends")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
