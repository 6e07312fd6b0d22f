"""Judge web addresses by host rules, and the rest by what is known of similar paths.

Addresses that a rule decides serve as labelled examples. Under every host the path segments
form a tree. A segment stays itself where it is common and its labelled share of blocked
addresses stands out from its siblings'; all others merge into one wildcard branch. Each
resulting template is rejected when its smoothed share of blocked addresses is high. Where a
host has few examples or none, those of the same branch or template on all hosts count.

All steps are DataFrame operations on distinct (host, path) pairs and their counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import fresh_work_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host and path start, and the verdict for addresses of the host and its subdomains.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null or an address without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(F.coalesce(rest, F.lit("")), F.length(host) + 1, F.length(url)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, url_col: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES, depth: int | None = None,
               min_count: int = 20, contrast: float = 0.2, prior: float = 5.0, reject: float = 0.7) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, or null), ``template`` and ``verdict``.

    Templates grow by one segment at a time while ``min_count`` addresses have another one, or up
    to ``depth`` segments; what follows belongs to the last one. A segment becomes a branch of its own with ``min_count`` addresses over all hosts and a blocked share
    that differs by ``contrast`` from its siblings'. Shares count ``prior`` addresses besides
    a host's own, blocked as often as in the same place on all hosts; a template is blocked
    from a share of ``reject`` on.

    Null and broken addresses have an empty host and path and one template of their own. Input
    columns with the names of new ones are replaced; repeated rows each get their verdict.
    """
    host, path = host_and_path(F.col(url_col))
    fits = F.lit(None).cast("string")
    verdicts = F.lit(None).cast("string")
    for rule_host, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        match = ((F.col("host") == rule_host) | F.endswith("host", F.lit("." + rule_host))) & F.startswith("path", F.lit(start))
        fits = F.when(match, rule_host + start).otherwise(fits)
        verdicts = F.when(match, verdict).otherwise(verdicts)
    rows = pages.drop("host", "path", "rule", "template", "verdict").withColumns({"host": host, "path": path})

    known = (rows.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn("ruled", verdicts)
             .select("host", "path", F.split(F.ltrim("path", F.lit("/")), "/").alias("parts"), "n",
                     F.when(F.col("ruled").isNotNull(), F.col("n")).otherwise(0).alias("labelled"),
                     F.when(F.col("ruled") == "block", F.col("n")).otherwise(0).alias("blocked"),
                     F.lit("").alias("template")))
    sums = lambda name="": [F.sum(c).alias(name + c) for c in ("labelled", "blocked")]
    share = lambda blocked, labelled, usual: (blocked + prior * usual) / (labelled + prior)
    level = 0
    while level != depth and (known.where(F.size("parts") > level).agg(F.sum("n")).first()[0] or 0) >= min_count:
        known = known.withColumn("part", F.get("parts", F.lit(level)))
        own = known.where("part is not null").groupBy("host", "template", "part").agg(F.sum("n").alias("total"), *sums())
        alike = own.groupBy("template", "part").agg(F.sum("total").alias("common"), *sums("alike_")).where(F.col("common") >= min_count)
        usual = share(F.col("alike_blocked"), F.col("alike_labelled"), 0.5)
        usual_rest = share(F.col("all_blocked") - F.col("alike_blocked"), F.col("all_labelled") - F.col("alike_labelled"), 0.5)
        rest = share(F.col("host_blocked") - F.col("blocked"), F.col("host_labelled") - F.col("labelled"), usual_rest)
        branches = (own.join(alike, ["template", "part"])
                    .join(own.groupBy("host", "template").agg(*sums("host_")), ["host", "template"])
                    .join(own.groupBy("template").agg(*sums("all_")), "template")
                    .where(F.abs(share(F.col("blocked"), F.col("labelled"), usual) - rest) >= contrast)
                    .select("host", "template", "part", F.col("part").alias("own")))
        known = known.join(branches, ["host", "template", "part"], "left").withColumn("template", F.concat(
            "template", F.when(F.col("part").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("own", F.lit("*")))))).drop("part", "own")
        path = fresh_work_path(pages.sparkSession, "llm", f"url-templates-{level}")
        known.write.parquet(path)  # else every level would repeat the plans of those before it
        known = pages.sparkSession.read.parquet(path)
        level += 1
    overall = known.agg((F.coalesce(F.sum("blocked"), F.lit(0)) / F.greatest(F.sum("labelled"), F.lit(1))).alias("overall"))
    templates = known.groupBy("host", "template").agg(*sums())
    alike = (templates.groupBy("template").agg(*sums("alike_")).join(F.broadcast(overall))
             .select("template", share(F.col("alike_blocked"), F.col("alike_labelled"), F.col("overall")).alias("usual")))
    judged = templates.join(alike, "template").select(
        "host", "template", (share(F.col("blocked"), F.col("labelled"), F.col("usual")) >= reject).alias("_rejected"))
    found = known.select("host", "path", "template").join(judged, ["host", "template"])
    return (rows.join(found, ["host", "path"], "left")
            .withColumns({"rule": fits, "verdict": F.coalesce(verdicts, F.when(F.col("_rejected"), "block").otherwise("allow"))})
            .drop("_rejected"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to keep, judged by their addresses."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template")
