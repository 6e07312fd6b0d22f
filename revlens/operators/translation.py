"""Translating flagged reviews through a supplied translation backend.

Only the distinct flagged texts that the stored translations do not cover go to the
backend, each once. They are spread over tasks by a shuffle on the text and sent in
small batches from a ``mapInPandas`` task, where the backend is built once per worker
process. Successful results extend the translation cache; a failed text keeps its
original wording and is tried again on a later run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import has_ethiopic
from revlens.operators.clean import translation_pairs
from revlens.session import python_workers_see_package
from revlens.sources.files import complete_versions, write_version

__all__ = ["translation_pairs", "uncovered_texts", "translate_texts", "apply_translations", "TranslationCache",
           "MarkingTranslator", "marking_translator"]

# A backend maps a list of texts to one translation per text (None for a failure).
Translator = Callable[[Sequence[str]], Sequence[str | None]]
TranslatorFactory = Callable[[], Translator]

PAIRS = T.StructType([T.StructField("source_text", T.StringType()),
                      T.StructField("translated_text", T.StringType())])

_BUILT: dict[str, Translator] = {}


def _built(factory: TranslatorFactory) -> Translator:
    key = hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()
    if key not in _BUILT:
        _BUILT[key] = factory()
    return _BUILT[key]


def uncovered_texts(store: DataFrame, cache: DataFrame, text: str = "content") -> DataFrame:
    """Distinct flagged texts without a cached translation, as ``source_text``."""
    flagged = store.where(has_ethiopic(F.col(text))).select(F.col(text).alias("source_text")).distinct()
    return flagged.join(cache.select("source_text"), "source_text", "left_anti")


def translate_texts(texts: DataFrame, factory: TranslatorFactory, batch_size: int = 32,
                    partitions: int | None = None, keep_failures: bool = False) -> DataFrame:
    """``(source_text, translated_text)`` for each text the backend translated.

    A batch that raises is retried text by text, so one bad text does not fail its
    neighbours; with a ``batch_size`` of 1 each text is sent exactly once. Texts that still fail
    are left out or, with ``keep_failures``, have a null translation.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = _built(factory)
        for frame in frames:
            sources = frame["source_text"].tolist()
            out_src, out_dst = [], []
            for start in range(0, len(sources), batch_size):
                chunk = sources[start:start + batch_size]
                try:
                    results = list(backend(chunk))
                except Exception:
                    results = []
                    for one in chunk if len(chunk) > 1 else []:
                        try:
                            results.append(backend([one])[0])
                        except Exception:
                            results.append(None)
                for src, dst in zip(chunk, results or [None]):
                    if dst is not None or keep_failures:
                        out_src.append(src)
                        out_dst.append(dst)
            yield pd.DataFrame({"source_text": out_src, "translated_text": pd.Series(out_dst, dtype=object)})

    python_workers_see_package(texts.sparkSession)
    spread = texts.repartition(partitions, "source_text") if partitions else texts
    return spread.mapInPandas(run, PAIRS)


def apply_translations(store: DataFrame, pairs: DataFrame) -> DataFrame:
    """Store rows with flagged texts replaced by their translation where one exists."""
    flagged = F.coalesce(has_ethiopic(F.col("content")), F.lit(False))
    rows = store.select("ingest_seq", F.col("content").alias("source_text"), flagged.alias("flagged"))
    # Only flagged rows take part in the join, so no other text is shuffled.
    found = rows.where("flagged").join(translation_pairs(pairs), "source_text", "left")
    rest = rows.where("not flagged").withColumn("translated_text", F.lit(None).cast("string"))
    return found.unionByName(rest).select("ingest_seq", F.coalesce("translated_text", "source_text").alias("review"),
                                          F.col("translated_text").isNotNull().alias("translated"))


ATTEMPTS = T.StructType([*PAIRS.fields, T.StructField("calls", T.LongType())])


class TranslationCache:
    """A lasting table of texts sent to a translation backend, with every attempt.

    ``path`` is a folder of the cache alone. Each run appends what it sent, failures included, so
    a stop never loses earlier runs, and a failed text is sent again by the next one. A run that
    fails leaves nothing behind. Runs must not overlap, or both may send the same text.
    """

    def __init__(self, spark, path: str, translations: DataFrame):
        self.path, self.spark = path, spark
        if not any(True for _ in complete_versions(spark, path)):
            seeds = translation_pairs(translations).where(F.col("translated_text").isNotNull())
            write_version(seeds.withColumn("calls", F.lit(0).cast("long")), path)

    def table(self) -> DataFrame:
        """One row per text cached or sent: its translation, null so far if all failed, and its number of calls."""
        attempts = self.spark.read.schema(ATTEMPTS).parquet(*complete_versions(self.spark, self.path))
        return attempts.groupBy("source_text").agg(F.max("translated_text").alias("translated_text"), F.sum("calls").alias("calls"))

    def update(self, store: DataFrame, factory: TranslatorFactory, text: str = "content", tasks: int | None = None) -> None:
        """Send every distinct flagged text without a translation once, and keep what comes back."""
        missing = uncovered_texts(store, self.table().where(F.col("translated_text").isNotNull()), text)
        sent = translate_texts(missing, factory, 1, tasks, keep_failures=True)
        write_version(sent.withColumn("calls", F.lit(1).cast("long")), self.path)


class MarkingTranslator:
    """A stand-in backend for dry runs: it tags each text instead of translating it.

    With ``max_chars`` it fails on longer texts, as backends with a length limit do.
    """

    def __init__(self, tag: str = "[en] ", max_chars: int | None = None):
        self.tag = tag
        self.max_chars = max_chars

    def __call__(self, texts: Sequence[str]) -> list[str]:
        if self.max_chars is not None and any(len(t) > self.max_chars for t in texts):
            raise ValueError("text too long for this backend")
        return [self.tag + t for t in texts]


def marking_translator() -> Translator:
    return MarkingTranslator()
