"""Remove passages that also start earlier in the corpus, down to single shared windows.

Seed and extend: every window of ``min_words`` words has an anchor, the smallest hash of the
short word runs inside it (winnowing), so equal windows always have equal anchors. Documents
are joined on anchors. Only around anchors that several documents share are matches extended
both ways, to all windows that hold the anchor; the earliest document with a window keeps it.
Windows that touch merge into maximal repeats, which are cut from the later documents.

Documents with the same word sequence are settled first by a hash of the whole sequence, so
large groups of copies add no anchors. No pairs of documents are formed: counts and minima
are aggregated in every task before the shuffle, and joins may split hot anchors or windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import Words, first_of_each, per_row, sliding_min, text_slices
from revlens.session import fresh_work_path, python_workers_see_package


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 20) -> DataFrame:
    """Cut every word covered by a window of ``min_words`` words that also starts earlier.

    Earlier means in a row with a smaller id, or earlier in the same text. Returns one row
    for each input row: the id, ``n_words``, ``n_removed`` and ``kept_text``, the words left,
    joined by one space. Windows are judged on the input, not on what is left.

    Null and empty texts have no words and give an empty ``kept_text``. Texts shorter than a
    window stay whole. A row that is repeated with its id gives the same result each time.
    Rows with a null id lose only what repeats within them. Other columns are ignored.
    """
    spark = docs.sparkSession
    python_workers_see_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    path = fresh_work_path(spark, "llm", "passage-anchors")
    rows.mapInArrow(_fingerprints(min_words),
                    f"id {kind}, whole_a long, whole_b long, anchors array<long>").write.parquet(path)
    prints = spark.read.parquet(path).where("size(anchors) > 0")

    whole = ["whole_a", "whole_b"]
    earliest = prints.groupBy(*whole).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    copies = (prints.select("id", *whole).join(earliest.where("first_id < last_id"), whole)
              .where("id > first_id").select("id").distinct())

    anchors = prints.join(copies, "id", "left_anti").select("id", F.explode("anchors").alias("anchor"))
    shared = (anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"))
              .where("a < b").select("anchor"))
    seeds = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("seeds"))

    windows = (seeds.join(rows, "id").select("id", "text", "seeds")
               .mapInArrow(_windows(min_words), f"id {kind}, a long, b long, start int"))
    path = fresh_work_path(spark, "llm", "passage-windows")
    windows.write.parquet(path)
    windows = spark.read.parquet(path)
    first = (windows.groupBy("a", "b").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
             .where("first_id < last_id").select("a", "b", "first_id"))
    later = (windows.join(first, ["a", "b"]).where("id > first_id")
             .groupBy("id").agg(F.collect_set("start").alias("starts")))
    cuts = later.withColumn("copy", F.lit(False)).unionByName(
        copies.select("id", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copy")))

    return (rows.join(cuts, "id", "left").select("id", "text", "starts", "copy")
            .mapInArrow(_cut(min_words), f"id {kind}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))


def _anchors(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word of every window, and the window's anchor."""
    short = max(1, min_words // 3)
    runs = np.zeros(len(words.row), np.uint64)
    start, value = words.runs(short)
    runs[start] = value
    window = words.runs(min_words)[0]
    if not len(window):
        return window, np.zeros(0, np.uint64)
    return window, sliding_min(runs, min_words - short + 1)[window]


def _fingerprints(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part.column("text"))
            window, anchor = _anchors(words, min_words)
            new = np.ones(len(anchor), bool)
            new[1:] = anchor[1:] != anchor[:-1]  # neighbours mostly share theirs
            rows, anchor = words.row[window][new], anchor[new]
            new = first_of_each(rows, anchor)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(words.sequences(0)), pa.array(words.sequences(1)),
                 per_row(rows[new], part.num_rows, anchor[new])],
                ["id", "whole_a", "whole_b", "anchors"])
    return run


def _windows(min_words: int):
    """The first occurrence in each text of every window whose anchor is among the seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part.column("text"))
            window, anchor = _anchors(words, min_words)
            seeds = part.column("seeds")
            at = np.searchsorted(words.row[window], np.arange(part.num_rows + 1))
            held = np.zeros(len(window), bool)
            for i in range(part.num_rows):
                own = seeds[i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                held[at[i]:at[i + 1]] = np.isin(anchor[at[i]:at[i + 1]], own)
            rows = words.row[window]
            a, b = (words.runs(min_words, which)[1] for which in (0, 1))
            rows, window, a, b = rows[held], window[held], a[held], b[held]
            new = first_of_each(rows, a, b)
            rows, window = rows[new], window[new]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(rows)), pa.array(a[new].view(np.int64)),
                 pa.array(b[new].view(np.int64)),
                 pa.array((window - words.bounds[rows]).astype(np.int32))],
                ["id", "a", "b", "start"])
    return run


def _cut(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part.column("text"))
            window, a = words.runs(min_words)
            b = words.runs(min_words, 1)[1]
            own = window[~first_of_each(words.row[window], a, b)]
            cover = np.zeros(len(words.row) + min_words + 1, np.int64)
            np.add.at(cover, own, 1)
            np.add.at(cover, own + min_words, -1)
            starts, copy = part.column("starts"), part.column("copy")
            for i in np.flatnonzero(part.column("starts").is_valid().to_numpy(zero_copy_only=False)):
                if copy[i].as_py():
                    cover[words.bounds[i]] += 1
                    cover[words.bounds[i + 1]] -= 1
                else:
                    at = starts[i].values.to_numpy(zero_copy_only=False) + words.bounds[i]
                    cover[at] += 1
                    cover[at + min_words] -= 1
            gone = np.cumsum(cover)[:len(words.row)] > 0
            kept = []
            for i, text in enumerate(part.column("text").cast(pa.large_binary())):
                own = gone[words.bounds[i]:words.bounds[i + 1]]
                parts = (text.as_py() or b"").split()
                if own.any():
                    parts = [parts[j] for j in np.flatnonzero(~own)]
                kept.append(b" ".join(parts))
            total = np.concatenate(([0], np.cumsum(gone)))[words.bounds]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(words.bounds)), pa.array(np.diff(total)),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])
    return run


def removed_passages(spark, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words that start earlier are cut."""
    out = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
