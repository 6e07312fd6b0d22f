"""Quality rules for whole documents: counted limits, then a verdict from labelled lines.

A linear-chain conditional random field marks every line as content or boilerplate from its
shape (word lengths, symbols, capitals, digits, repeats) and from its neighbours. A document
stays when at least half of its words stand in content lines.

Line labels for training come from document labels: the lines of a good document count as
content, those of a bad one as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from revlens.llm.crf import ChainModel, fit
from revlens.llm.hashing import BASE, BYTE_VALUE, Words, first_of_each, sums, text_slices
from revlens.session import python_workers_see_package

REPEAT_WINDOW = 8
LEVELS = 8
SLOTS = 9
TRAIN_LINES = 40  # a longer document trains as several sequences of so many lines


def _mask(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


SYMBOL = _mask(b"#*$%&|<>")
CAPITAL = _mask(bytes(range(65, 91)))
DIGIT = _mask(b"0123456789")
PUNCTUATION = _mask(b"!?=/\\_{}[]@^~")


class Lines:
    """Lines of every text of a column, with word counts, repeats and features."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self.words, raw = words, words.raw
        n = len(texts)
        self.at = words.at
        feeds = np.flatnonzero(raw == 10)
        own = np.searchsorted(self.at, feeds, side="right") - 1
        first, end = np.concatenate((self.at[:-1], feeds + 1)), np.concatenate((self.at[1:], feeds))
        rows = np.concatenate((np.arange(n), own))
        order = np.lexsort((first, rows))
        self.first, self.row = first[order], rows[order]
        self.end = end[np.lexsort((end, rows))]
        self.span = np.append(np.searchsorted(words.first, self.first), len(words.first))
        self.n_words = np.diff(self.span)
        self.hash = sums(BYTE_VALUE[raw], BASE, self.first, self.end)
        self.repeated = (self.n_words > 0) & ~first_of_each(self.row, self.hash)
        self.bounds = np.searchsorted(self.row, np.arange(n + 1))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Bytes of the mask in every line."""
        total = np.concatenate(([0], np.cumsum(mask[self.words.raw])))
        return total[self.end] - total[self.first]

    def features(self) -> np.ndarray:
        """Feature numbers of every line: nine measures, each cut into eight levels."""
        words, n = self.words, np.maximum(self.n_words, 1)
        size = np.maximum(self.end - self.first, 1)
        same = np.zeros(len(words.row) + 1, np.int64)
        same[2:] = np.cumsum(words.hash[1:] == words.hash[:-1])
        same = same[self.span[1:]] - same[np.minimum(self.span[:-1] + 1, len(words.row))]
        share = lambda x, of: np.minimum(LEVELS - 1, np.ceil(10 * np.maximum(x, 0) / of)).astype(np.int64)
        levels = [
            np.minimum(LEVELS - 1, np.log2(self.n_words + 1)).astype(np.int64),
            np.minimum(LEVELS - 1, size // n // 2),
            share(self.count(SYMBOL), n), share(self.count(CAPITAL), size), share(self.count(DIGIT), size),
            share(self.count(PUNCTUATION), n), share(same, n), self.repeated.astype(np.int64),
            share(self.count(_mask(b",.;:")), n),
        ]
        return np.stack([x + i * LEVELS for i, x in enumerate(levels)], 1)


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        lines = Lines(part.column("text"))
        order = np.arange(len(lines.row)) - lines.bounds[lines.row]
        yield pa.RecordBatch.from_arrays(
            [part.column("id").take(pa.array(lines.row)), part.column("good").take(pa.array(lines.row)),
             pa.array(order), pa.array(lines.features().tolist(), pa.list_(pa.int64()))],
            ["id", "good", "line", "features"])


def train_line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", per_class: int = 400) -> ChainModel | None:
    """Fit the line model on at most ``per_class`` good and as many bad labelled documents.

    The documents are chosen by a hash of their id. Returns None without rows of both kinds.
    """
    python_workers_see_package(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
    chosen = [known.where(F.col("good") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
              for value in (0, 1)]
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id"))
    kind = rows.schema["id"].dataType.simpleString()
    lines = rows.mapInArrow(_training_lines, f"id {kind}, good int, line long, features array<long>").toPandas()
    lines = lines.sort_values(["id", "line"], kind="stable", ignore_index=True)
    if lines.good.nunique() < 2:
        return None
    new = (lines.id != lines.id.shift()) | (lines.line % TRAIN_LINES == 0)
    bounds = np.append(np.flatnonzero(new), len(lines))
    return fit(np.stack(lines.features), lines.good.to_numpy(np.int64), bounds, SLOTS * LEVELS, 2)


def judge_quality(docs: DataFrame, model: ChainModel | None, id_col: str = "doc_id", text_col: str = "text",
                  min_content: float = 0.5) -> DataFrame:
    """Counts and verdict for every row: fails the base rules, or lacks content, or is kept.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``content_words``, ``base_failed`` and ``kept``. A text fails the
    base rules with fewer than 20 words, or when over 30% of its words stand in eight-word
    windows that it holds twice. Null and empty texts have no words and fail. Every row is
    judged alone, so repeated rows and null ids are judged like any other. Without a model
    all lines count as content. The id may be a struct, such as the whole row, to keep it
    beside its verdict.
    """
    python_workers_see_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = [StructField(name, LongType()) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words")]
    verdicts = [StructField(name, BooleanType()) for name in ("base_failed", "kept")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield _judge(part, model, min_content)

    return rows.mapInArrow(run, StructType([rows.schema["id"], *counts, *verdicts])).withColumnRenamed("id", id_col)


def _judge(part: pa.RecordBatch, model: ChainModel | None, min_content: float) -> pa.RecordBatch:
    lines = Lines(part.column("text"))
    words, raw = lines.words, lines.words.raw
    within = lambda values, bounds: np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])
    n_words = np.diff(words.bounds)
    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    window, value = words.runs(REPEAT_WINDOW)
    order = np.lexsort((value, words.row[window]))
    rows, value = words.row[window][order], value[order]
    twin = np.zeros(len(order) + 1, bool)
    twin[1:-1] = (rows[1:] == rows[:-1]) & (value[1:] == value[:-1])
    found = window[order[twin[1:] | twin[:-1]]]
    cover = np.zeros(len(words.row) + REPEAT_WINDOW + 1, np.int64)
    cover[found] += 1
    np.subtract.at(cover, found + REPEAT_WINDOW, 1)
    repeat = within(np.cumsum(cover)[:len(words.row)] > 0, words.bounds)
    content = np.ones(len(lines.row), np.int8) if model is None else model.decode(lines.features(), lines.bounds)
    content = within(lines.n_words * content, lines.bounds)
    failed = (n_words < 20) | (100 * repeat > 30 * n_words)
    return pa.RecordBatch.from_arrays(
        [part.column("id"), *map(pa.array, (
            n_words, within(chars[words.end] - chars[words.first], words.bounds), within(SYMBOL[raw], lines.at),
            within(lines.repeated, lines.bounds), repeat, content, failed,
            ~failed & (content >= min_content * n_words)))],
        ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words",
         "base_failed", "kept"])


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Which documents are worth keeping, with the counts behind each verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_quality(docs, train_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
