"""Group spelling variants: words one edit apart, each led to its most frequent neighbour.

Two words meet through chunks that one edit leaves whole. A word is cut in half, and each half in
half again: an edit touches one half and leaves the other, and of the touched half one quarter
stays too. So a word contributes two disjoint chunks (a half, each time with either quarter of the
other half), and every other word the grams that stand in the same places, or one place further
on where it is longer by one. Words that share such a key are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import LOWER, text_slices
from revlens.session import fresh_work_path, python_workers_see_package

WORD, BREAK = re.compile("[a-zÀ-ÿ]+"), re.compile("[^a-zÀ-ÿ]")
PIECE = 1 << 20  # characters
HELD_WORDS = 500_000  # distinct words that a task adds up before it hands them on
QUARTERS = 4


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces of about a million characters that cut no word."""
    at = 0
    while at < len(text):
        end = BREAK.search(text, at + PIECE)
        yield text[at:end.start() if end else len(text)]
        at = end.start() if end else len(text)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each run of letters occurs, with A-Z in lower case, as ``word`` and ``n``.

    Every task adds up its own words first. Null texts and texts without letters give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for part in text_slices(batches, "text"):
            for text in part.column("text").cast(pa.large_binary()).drop_null():
                for piece in _pieces(text.as_py().translate(LOWER.tobytes()).decode()):
                    seen.update(WORD.findall(piece))
            if len(seen) > HELD_WORDS:
                yield rows()
                seen.clear()
        yield rows()

    python_workers_see_package(docs.sparkSession)
    return (docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _keys(word: Column, length: Column, longer: int) -> Column:
    """One key for each quarter that an edit may touch: everything but this quarter.

    With ``longer`` = 1 the word is compared with words shorter by one, so the quarters are
    theirs, and what follows the touched one stands one place further on.
    """
    size = length - longer
    cut = lambda i: F.floor(size * i / QUARTERS).cast("int")
    one = lambda i: F.xxhash64(F.lit(i), size, F.substring(word, F.lit(1), cut(i)),
                               F.substring(word, cut(i + 1) + 1 + longer, length))
    return F.array(*(one(i) for i in range(QUARTERS)))


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_work_path(frame.sparkSession, "llm", name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of different words one edit apart, in both directions, for distinct words.

    ``counts`` has ``word`` and ``n``; the result has ``word``, ``other`` and ``other_n``, with
    rows of one word side by side and possibly repeated.
    """
    size = F.length("word")
    chunks = counts.select("word", "n", F.explode(_keys(F.col("word"), size, 0)).alias("key"))
    longer = counts.select("word", "n", F.explode(_keys(F.col("word"), size, 1)).alias("key"))
    grams = chunks.unionByName(longer).select(F.col("word").alias("b"), F.col("n").alias("b_n"), "key")
    met = (chunks.join(grams, "key")
           # Words of one length meet in both directions, others only from the shorter one.
           .where((F.length("word") < F.length("b")) | (F.col("word") < F.col("b")))
           .where(F.levenshtein("word", "b", 1) == 1))
    ends = F.array(F.struct("word", F.col("b").alias("other"), F.col("b_n").alias("other_n")),
                   F.struct(F.col("b").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return met.select(F.inline(ends)).repartition("word")


def _roots(forms: DataFrame) -> DataFrame:
    """Last word of every chain of forms. Each step doubles how far a word looks ahead, and a
    form is at least ``ratio`` times as frequent as its word, so few steps are needed."""
    ahead = _stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while ahead.where("moved").limit(1).count():
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = _stored(ahead.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return ahead.select("word", "root")


def spelling_variants(words: DataFrame, word_col: str = "word", count_col: str = "n", min_length: int = 5,
                      min_count: int = 3, ratio: float = 2) -> DataFrame:
    """The usual form of every word, found among the words one edit away.

    ``words`` has words with their occurrences, as :func:`count_words` gives them; several rows of
    one word add up. Words count with at least ``min_length`` code points and ``min_count``
    occurrences. Returns one row for each: ``word``; ``form``, its most
    frequent near word (ties: the smallest in code-point order) if that is at least ``ratio``
    times as frequent, else null; ``root``, the end of the chain of forms, or the word itself;
    ``n``, its occurrences; ``n_near``, its number of near words; ``form_n``, those of the form.

    Null words and counts are ignored, other columns have no effect, and an empty table gives an
    empty one. ``ratio`` must be above 1, so that chains end.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counts = _stored(words.select(F.col(word_col).alias("word"), F.col(count_col).alias("n")).where(F.length("word") >= min_length)
                     .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "word-counts")
    best = F.min(F.struct((-F.col("other_n")).alias("m"), F.col("other").alias("form")))
    near = (near_words(counts).groupBy("word", "other", "other_n").agg(F.lit(1).alias("one"))
            .groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    usual = -F.col("best.m") >= ratio * F.col("n")
    found = _stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.m")).alias("form_n")), "near-words")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
