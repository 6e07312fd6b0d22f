"""Sentiment alerts while payloads land.

Each payload that is the first landed of its review id so far is scored as it arrives. What it adds
to its day is logged; a row that turns out to have landed earlier than the known one takes this back
and adds its own. A micro-batch adds these changes to the sums per bank and
date, which are few, and issues the alerts of all days that it touches: a late review counts on its
own date and corrects that day and those whose baseline holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import alerts, clean, sentiment
from revlens.sources.files import latest_version, write_version
from revlens.sources.tables import STORE_REVIEWS
from revlens.streaming.first_landed import first_landed
from revlens.streaming.markers import list_names

# What the first landed payload of a review id adds to its day; null where it doesn't count.
_SHARE = ("ingest_seq", "bank", "date", "total")
KNOWN = "review_id string, ingest_seq long, bank string, date date, total long"

# Micro-batches are cut at this size of their files.
BYTES_PER_TRIGGER = 1 << 30


class AlertStream:
    """A restartable stream of alerts from the payload files below ``landing``; its tables lie below ``root``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, bank_apps: DataFrame, translations: DataFrame,
                 lexicon: DataFrame, days: int = 7, drop: float = 0.2, bytes_per_trigger: int = BYTES_PER_TRIGGER):
        self.spark, self.landing, self.root = spark, landing, root.rstrip("/")
        self.bank_apps, self.translations, self.lexicon = bank_apps, translations, lexicon
        self.days, self.drop, self.bytes_per_trigger = days, drop, bytes_per_trigger

    def _scored(self, firsts: DataFrame) -> DataFrame:
        """The share of each payload in its day, and ``before``, that of the row it replaces."""
        rows = clean.with_bank(firsts, self.bank_apps).withColumnsRenamed({"content": "review", "score": "rating"})
        scored = sentiment.lexicon_sentiment(clean.translate_each(rows, self.translations), self.lexicon)
        counts = F.expr("review is not null and rating is not null and bank is not null and at is not null")
        return scored.select(
            "review_id", "ingest_seq", "bank", clean.review_day(F.col("at")).alias("date"),
            F.when(counts, F.round(F.col("lexicon_score") * alerts.UNITS)).cast("long").alias("total"),
            F.when(F.col("before").isNotNull(), F.struct(*[f"before.{c}" for c in _SHARE])).alias("before"))

    def _epochs(self, table: str) -> list[int]:
        return sorted(int(n.partition("=")[2]) for n in list_names(self.spark, f"{self.root}/{table}"))

    def _known(self, before: int) -> DataFrame:
        """Shares that micro-batches ``before`` another have logged."""
        paths = [latest_version(self.spark, f"{self.root}/shares/epoch={epoch}") for epoch in self._epochs("shares") if epoch < before]
        return self.spark.read.schema(KNOWN).parquet(*paths) if paths else self.spark.createDataFrame([], KNOWN)

    def _daily(self, before: int | None = None) -> DataFrame | None:
        """Sums per bank and date after the last finished micro-batch (or the last one ``before`` another)."""
        for epoch in reversed(self._epochs("daily")):
            path = latest_version(self.spark, f"{self.root}/daily/epoch={epoch}")
            if path and (before is None or epoch < before):
                return self.spark.read.parquet(path)
        return None

    def _on_batch(self, payloads: DataFrame, epoch: int) -> None:
        # A repeated micro-batch starts from the same shares and sums and gives the same changes.
        firsts = first_landed(payloads, self._known(before=epoch), f"{self.root}/repeats/epoch={epoch}")
        # Scoring takes much longer than moving the texts, and a batch may have landed in one or two files.
        firsts = firsts.repartition(self.spark.sparkContext.defaultParallelism)
        shares = write_version(self._scored(firsts), f"{self.root}/shares/epoch={epoch}")
        signed = (shares.where("total is not null").select("bank", "date", F.lit(1).alias("reviews"), "total")
                  .unionByName(shares.where("before.total is not null")
                               .select("before.bank", "before.date", F.lit(-1).alias("reviews"), (-F.col("before.total")).alias("total"))))
        new = write_version(signed.groupBy("bank", "date").agg(F.sum("reviews").alias("reviews"), F.sum("total").alias("total")),
                            f"{self.root}/changes/epoch={epoch}")
        old = self._daily(before=epoch)
        daily = write_version((new if old is None else old.unionByName(new)).groupBy("bank", "date")
                              .agg(F.sum("reviews").alias("reviews"), F.sum("total").alias("total")).where("reviews > 0"),
                              f"{self.root}/daily/epoch={epoch}")
        touched = new.select("bank", F.explode(F.sequence("date", F.date_add("date", self.days))).alias("date")).distinct()
        write_version(alerts.sentiment_alerts(daily, self.days, self.drop).join(touched, ["bank", "date"], "left_semi"),
                      f"{self.root}/issued/epoch={epoch}")

    def run_available(self) -> None:
        """Process every file landed so far, then stop; the checkpoint keeps the position."""
        source = (self.spark.readStream.schema(STORE_REVIEWS).option("maxBytesPerTrigger", str(self.bytes_per_trigger))
                  .option("recursiveFileLookup", "true").parquet(self.landing))
        query = (source.writeStream.foreachBatch(self._on_batch).option("checkpointLocation", f"{self.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def issued(self, epoch: int) -> DataFrame:
        """Rows of the days that one micro-batch touched, as they were after it."""
        return self.spark.read.parquet(latest_version(self.spark, f"{self.root}/issued/epoch={epoch}"))

    def current(self) -> DataFrame:
        """Alerts of all days, after everything that landed so far."""
        daily = self._daily()
        if daily is None:
            raise ValueError("nothing has been processed yet")
        return alerts.sentiment_alerts(daily, self.days, self.drop)
