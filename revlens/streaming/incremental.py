"""Batch-by-batch cleaning of landed payloads that resumes after a stop.

Payload batches land as folders below a landing folder, in landing order. A run
processes every file landed since the last run, oldest first, in steps of limited size, with
the cleaning stream of :mod:`revlens.streaming.clean_stream` under an ``availableNow``
trigger: the first landed payload of every review id stays in a written log, the stream
checkpoint is the durable record of progress, and each step's rows are committed by a marker.
After every step the clean table equals the cleaning of everything processed so far;
running again with nothing new landed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.streaming.clean_stream import BYTES_PER_TRIGGER, CleanStream


class IncrementalCleaner:
    """Cleans the payload batches landed below ``landing``; state and outputs below ``root``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, bank_apps: DataFrame,
                 translations: DataFrame, bytes_per_step: int = BYTES_PER_TRIGGER):
        self.stream = CleanStream(spark, landing, root, bank_apps, translations, bytes_per_step)

    def run(self, timeout_s: float | None = None) -> None:
        """Process everything landed since the last run, then stop."""
        self.stream.run_available(timeout_s)

    def clean(self) -> DataFrame:
        return self.stream.clean()
