"""Structured Streaming cleaning of payloads as they land.

Payload files are read from a landing folder (oldest first), in micro-batches of limited size
however many files they are. The stream itself carries only the names of the files, so that each step
of a micro-batch reads just the columns it needs. Of each micro-batch, the payloads that are the first landed of their
review id so far get their bank and, for flagged texts, their stored translation, and are appended
to a log. Incomplete ones are logged too, since they also decide about their id. A payload that
landed earlier than the one known for its id names the row that it replaces.

The log is the table of review ids seen so far: a micro-batch compares hashes of its ids with it,
so nothing has to fit in memory and no id costs a call of its own. Running counts per bank, rating and
calendar month of the review follow from the rows that a micro-batch adds and replaces. A late
row moves its own (possibly old) month; no row is dropped for lateness, unlike a
watermark-bounded window.

Each micro-batch's outputs go to a new attempt folder and become visible through a commit
marker, so a replayed micro-batch (after a restart from the checkpoint) neither loses nor
double-counts rows. The clean table holds the complete rows of the log that no later one
replaces. :meth:`CleanStream.compact` writes the log without replaced rows as a base, so later
reads need only the rows committed after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import clean as ops
from revlens.sources.files import read_files, write_parquet, write_version
from revlens.sources.tables import STORE_REVIEWS
from revlens.sources.warehouse import path_exists
from revlens.streaming.first_landed import first_landed
from revlens.streaming.markers import list_names, read_marker, write_marker

# What a later payload of the same review id may have to take back.
_KNOWN = "ingest_seq long, complete boolean, rating int, date timestamp_ntz, bank string"
# The first landed payload of a review id; ``before`` is the row it replaces.
LOG = f"id string, review string, source string, {_KNOWN}, before struct<{_KNOWN.replace(' ', ':').replace(',:', ',')}>"
# Running counts of complete reviews.
TALLIES = "bank string, rating int, month date, reviews long"

# Micro-batches are cut at this size of their files.
BYTES_PER_TRIGGER = 1 << 30


class CleanStream:
    """A restartable cleaning stream from ``landing`` with its outputs below ``root``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, bank_apps: DataFrame,
                 translations: DataFrame, bytes_per_trigger: int = BYTES_PER_TRIGGER):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")
        self.bank_apps = bank_apps
        self.translations = translations
        self.bytes_per_trigger = bytes_per_trigger

    # ------------------------------------------------------------ versions

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}"

    def _path(self, name: str, version: int, attempt: str) -> str:
        return f"{self.root}/{name}/v={version:010d}/attempt={attempt}"

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit())

    def _attempt(self, version: int) -> str:
        return read_marker(self.spark, self._commit_path(version)).strip()

    # ------------------------------------------------------------ the stream

    def landed_files(self) -> DataFrame:
        """Paths of the payload files as they land; the files are not opened for this."""
        return (self.spark.readStream.format("binaryFile")
                .schema("path string, modificationTime timestamp, length long, content binary")
                .option("maxBytesPerTrigger", str(self.bytes_per_trigger))
                .option("recursiveFileLookup", "true")
                .load(self.landing).select("path"))

    def _on_batch(self, files: DataFrame, epoch: int) -> None:
        version = epoch + 1
        if path_exists(self.spark, self._commit_path(version)):
            return
        payloads = read_files(self.spark, STORE_REVIEWS, [r.path for r in files.collect()])
        attempt = uuid.uuid4().hex
        known = self.log(upto=version - 1).selectExpr("id as review_id", "ingest_seq", "complete", "rating", "date", "bank")
        firsts = first_landed(payloads, known, self._path("repeats", version, attempt))
        rows = ops.translate_each(ops.with_bank(firsts, self.bank_apps), self.translations, "content")
        written = write_parquet(rows.select(
            F.expr("review_id as id"), F.expr("content as review"), "source", "ingest_seq",
            F.expr("content is not null and score is not null as complete"), F.expr("score as rating"), F.expr("at as date"), "bank",
            F.col("before").dropFields("review_id").alias("before")), self._path("log", version, attempt))
        tallies = (written.where("complete").selectExpr("bank", "rating", "trunc(date, 'month') as month", "1L as reviews")
                   .union(written.where("before.complete")
                          .selectExpr("before.bank", "before.rating", "trunc(before.date, 'month')", "-1L")))
        prev = max((v for v in self.committed() if v < version), default=None)
        if prev is not None:
            tallies = self._tallies(prev).union(tallies)
        write_parquet(tallies.groupBy("bank", "rating", "month").agg(F.sum("reviews").alias("reviews")).where("reviews != 0"),
                      self._path("tallies", version, attempt))
        write_marker(self.spark, self._commit_path(version), attempt)

    def _tallies(self, version: int) -> DataFrame:
        return self.spark.read.schema(TALLIES).parquet(self._path("tallies", version, self._attempt(version)))

    def run_available(self, timeout_s: float | None = None) -> None:
        """Process every file landed so far, then stop (the checkpoint keeps the position)."""
        query = (self.landed_files().writeStream.foreachBatch(self._on_batch)
                 .option("checkpointLocation", f"{self.root}/_checkpoint")
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
        if query.exception() is not None:
            raise query.exception()

    # ------------------------------------------------------------ results

    def _base_marker(self, version: int) -> str:
        return f"{self.root}/_bases/{version:010d}"

    def latest_base(self) -> int | None:
        versions = [int(n) for n in list_names(self.spark, f"{self.root}/_bases") if n.isdigit()]
        return max(versions) if versions else None

    def log(self, upto: int | None = None) -> DataFrame:
        """First landed payloads as of version ``upto``: the latest base and what was committed after it."""
        base = self.latest_base()
        if base is not None and upto is not None and base > upto:
            base = None
        paths = [self._path("log", v, self._attempt(v)) for v in self.committed()
                 if (base is None or v > base) and (upto is None or v <= upto)]
        if base is not None:
            paths.append(self._path("base", base, read_marker(self.spark, self._base_marker(base)).strip()))
        return self.spark.read.schema(LOG).parquet(*paths) if paths else self.spark.createDataFrame([], LOG)

    def compact(self) -> int | None:
        """Write the log as of the latest committed version, without replaced rows, as a new base.

        Later reads start from the base and add only the rows committed after it.
        Returns the version compacted (None when nothing is committed).
        """
        versions = self.committed()
        if not versions:
            return None
        version = versions[-1]
        if path_exists(self.spark, self._base_marker(version)):
            return version
        attempt = uuid.uuid4().hex
        rows = self._standing(self.log(version)).withColumn("before", F.lit(None).cast(self.log().schema["before"].dataType))
        write_parquet(rows, self._path("base", version, attempt))
        write_marker(self.spark, self._base_marker(version), attempt)
        return version

    def _standing(self, log: DataFrame) -> DataFrame:
        """Rows of the log that no other one replaces.

        The replaced ones are written first, so that the planner knows how few they are and leaves
        all other rows where they are read.
        """
        replaced = write_version(log.where("before is not null").select(F.col("id").alias("_id"), F.col("before.ingest_seq").alias("_seq")),
                                 f"{self.root}/replaced")
        return log.join(replaced, F.col("id").eqNullSafe(F.col("_id")) & (F.col("ingest_seq") == F.col("_seq")), "left_anti")

    def clean(self) -> DataFrame:
        """The clean table after everything committed so far."""
        return self._standing(self.log()).where("complete").select(
            "ingest_seq", "id", "review", "rating", ops.review_day(F.col("date")).alias("date"), "bank", "source")

    def _latest_tallies(self) -> DataFrame:
        versions = self.committed()
        if not versions:
            raise ValueError("nothing has been processed yet")
        return self._tallies(versions[-1])

    def bank_rating_counts(self) -> DataFrame:
        return self._latest_tallies().groupBy("bank", "rating").agg(F.sum("reviews").alias("reviews"))

    def monthly_ratings(self) -> DataFrame:
        dated = self._latest_tallies().where("bank is not null and month is not null")
        return (dated.groupBy("bank", "month").agg(F.sum("reviews").alias("reviews"), F.sum(F.col("rating") * F.col("reviews")).alias("_sum"))
                .select("bank", "month", "reviews", (F.col("_sum") / F.col("reviews")).alias("avg_rating")))
