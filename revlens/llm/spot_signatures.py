"""Fingerprints of texts from what follows their common words, and groups of alike texts.

Running text is full of words such as "the" or "of"; menus, tables and lists are not. Each common
word is an anchor: it and the next content words after it form one signature. A text's fingerprint
is the set of its signatures, so text around an article changes it little.

Alike texts are searched by set length: two sets can only reach a similarity within a certain
factor of each other's length, so they meet in bands of neighbouring lengths, under their rarest
signatures. What meets is compared with one text of each such meeting first. Similarity
distances obey the triangle inequality, so these values rule out most other pairs unseen.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.hashing import BASE, BYTE_VALUE, Words, mix, sums, text_slices
from revlens.session import fresh_work_path, python_workers_see_package

BETWEEN_WORDS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
CHAIN = 2  # content words after an anchor
SHARE = 500  # a word is common if it is at least one in so many running words
REPORTED = 10  # a task hands on words that reach this part of the share in its own texts
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def common_words(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Hashes of the words that are at least one in ``SHARE`` words of all texts, ascending.

    There can be no more than ``SHARE`` of them. Every task leaves out words that are rare in its
    own texts, so a count may lack a tenth of the share.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts, total = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for part in text_slices(batches, "text"):
            new, n = np.unique(Words(part.column("text"), True, BETWEEN_WORDS).hash, return_counts=True)
            total += int(n.sum())
            found, at = np.unique(np.concatenate((found, new)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, n)), len(found)).astype(np.int64)
        keep = counts * SHARE * REPORTED >= total
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *found[keep].view(np.int64).tolist()], pa.int64()), pa.array([total, *counts[keep].tolist()], pa.int64())], ["word", "n"])

    python_workers_see_package(docs.sparkSession)
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    path = fresh_work_path(docs.sparkSession, "llm", "common-words")
    counts.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    total = counts.where("word is null").agg(F.sum("n")).first()[0] or 0
    rows = counts.where("word is not null").where(F.col("n") * SHARE >= total).collect()
    return np.sort(np.array([r.word for r in rows], np.int64).view(np.uint64))


def _signatures(texts: pa.Array, anchors: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct signatures of every text."""
    words = Words(texts, True, BETWEEN_WORDS)
    place = np.searchsorted(anchors, words.hash)
    common = np.append(anchors, np.uint64(0))[place] == words.hash if len(anchors) else np.zeros(len(words.hash), bool)
    content = np.flatnonzero(~common)
    # A text's start is an anchor too, so that a text without common words has a signature.
    begins = np.flatnonzero(np.diff(words.bounds))
    anchor = np.concatenate((np.flatnonzero(common), words.bounds[begins] - 1))
    row = np.concatenate((words.row[common], begins))
    value = np.concatenate((words.hash[common], np.zeros(len(begins), np.uint64))) * PLACES[0]
    after = np.searchsorted(content, anchor, side="right")
    for step in range(CHAIN):
        at = np.append(content, -1)[np.minimum(after + step, len(content))]
        inside = (at >= 0) & (np.append(words.row, -1)[at] == row)
        value = value + np.where(inside, np.append(words.hash, np.uint64(0))[at], np.uint64(0)) * PLACES[step + 1]
    value = mix(value) >> np.uint64(32)
    order = np.argsort(row, kind="stable")
    value, at = value[order].astype(np.uint32), np.searchsorted(row[order], np.arange(len(texts) + 1))
    whole = sums(BYTE_VALUE[words.raw], BASE, words.at[:-1], words.at[1:]) >> np.uint64(32)
    for i, (a, b) in enumerate(zip(at, at[1:])):
        # A text of signs only is its own signature.
        yield np.unique(value[a:b]) if b > a else whole[i:i + int(words.at[i + 1] > words.at[i])].astype(np.uint32)


def fingerprints(texts: pa.Array, anchors: np.ndarray) -> pa.Array:
    """Fingerprint of every text of an Arrow array; see :func:`fingerprint`."""
    slices = text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
    return pa.array((base64.b64encode(own.astype("<u4").tobytes()).decode()
                     for part in slices for own in _signatures(part.column("text"), anchors)), pa.string())


def fingerprint(text: Column, anchors: np.ndarray) -> Column:
    """Signatures of a text as a string: sorted 32-bit integers, little-endian, in base 64.

    Letters count without regard to the case of A-Z. Equal texts have equal fingerprints; null and
    empty texts have an empty one.
    """
    return F.arrow_udf(lambda texts: fingerprints(texts, anchors), "string")(text)


def _unpacked(packed: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(packed or ""), "<u4")


def likenesses(a: pa.Array, b: pa.Array, at_least: float = 0.0) -> pa.Array:
    """Similarity of each pair from two arrays of fingerprints; see :func:`likeness`."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        if x == y:
            out.append(1.0)
            continue
        x, y = _unpacked(x), _unpacked(y)
        if min(len(x), len(y)) <= at_least * max(len(x), len(y)) - 1e-9 or not len(x) or not len(y):
            out.append(0.0)
            continue
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both / (len(x) + len(y) - both))
    return pa.array(out, pa.float64())


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1; below ``at_least`` it may be given as 0.

    Sets whose lengths alone rule out ``at_least`` are not compared. Equal fingerprints give 1.
    """
    return F.arrow_udf(lambda a, b: likenesses(a, b, at_least), "double")(a, b)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_work_path(frame.sparkSession, "llm", name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def alike_groups(docs: DataFrame, anchors: np.ndarray | None = None, at_least: float = 0.8, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Groups of texts whose fingerprints are alike, directly or over others.

    Returns one row for each input row: the id, ``fingerprint`` and ``group_id``, the smallest id
    reachable over likenesses of ``at_least`` or more. ``anchors`` are word hashes as
    :func:`common_words` finds them, by default in ``docs``.

    Null and empty texts, and null ids, are alike to nothing. Rows that repeat an id count as
    texts of one document.
    """
    python_workers_see_package(docs.sparkSession)
    anchors = common_words(docs, text_col) if anchors is None else anchors
    prints = _stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), anchors).alias("fingerprint")), "fingerprints")
    named = prints.where("id is not null and fingerprint != ''").withColumn("known", F.md5("fingerprint"))
    heads = _stored(named.groupBy("known").agg(F.min("id").alias("head"), F.any_value("fingerprint").alias("fingerprint"))
                    .withColumn("n", (F.length(F.unbase64("fingerprint")) / 4).cast("int")), "fingerprint-heads")
    copies = named.join(heads.select("known", "head"), "known").where("id > head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    links = _links(heads.select("known", "n", "fingerprint"), at_least)
    own = heads.select("known", "head")
    links = (links.join(own.select(F.col("known").alias("a"), F.col("head").alias("head_a")), "a")
             .join(own.select(F.col("known").alias("b"), F.col("head").alias("head_b")), "b").select(F.col("head_a").alias("a"), F.col("head_b").alias("b")))
    groups = connected_components(links.unionByName(copies))
    return prints.join(groups, "id", "left").select(F.col("id").alias(id_col), "fingerprint", F.coalesce("component", "id").alias("group_id"))


def _links(sets: DataFrame, at_least: float) -> DataFrame:
    """Enough alike pairs ``a``, ``b`` to connect all alike sets (``known``, ``n``, ``fingerprint``)."""
    @F.arrow_udf("array<long>")
    def unpack(packed: pa.Array) -> pa.Array:
        return pa.array([_unpacked(x).astype(np.int64) for x in packed.to_pylist()], pa.list_(pa.int64()))

    spots = sets.select("known", "n", F.explode(unpack("fingerprint")).alias("spot"))
    shared = spots.groupBy("spot").agg(F.count("*").alias("texts")).where("texts > 1")
    # Two alike sets share one of their rarest signatures: all but at_least * n - 1 of them.
    rare = (spots.join(shared, "spot").groupBy("known", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "spot"))).alias("spots"))
            .withColumn("take", F.size("spots") - F.ceil(at_least * F.col("n") - 1e-9).cast("int") + 1).where("take > 0")
            .select("known", "n", F.explode(F.slice("spots", F.lit(1), F.col("take"))["spot"]).alias("spot")))
    # Alike sets lie in the same band of lengths or in neighbouring ones; a meeting has one band and the next.
    band = F.floor(F.log("n") / -np.log(at_least) + 1e-9) if at_least < 1 else F.col("n")
    seats = rare.withColumn("band", F.explode(F.array(band, band - 1))).select("known", "band", "spot")
    pair = lambda frame: frame.select(F.greatest("known", "other").alias("a"), F.least("known", "other").alias("b")).where("a > b").distinct()

    def compared(pairs: DataFrame, least: float) -> DataFrame:
        side = lambda name: sets.select(F.col("known").alias(name), F.col("fingerprint").alias(f"print_{name}"))
        return (pairs.join(side("a"), "a").join(side("b"), "b")
                .select("a", "b", likeness(F.col("print_a"), F.col("print_b"), least).alias("like")))

    pivots = seats.groupBy("band", "spot").agg(F.min("known").alias("other"), F.count("*").alias("seats")).where("seats > 1").drop("seats")
    seats = _stored(seats.join(pivots, ["band", "spot"]), "fingerprint-seats")
    first = _stored(compared(pair(seats), 0.0), "fingerprint-pivots")
    near = first.select(F.col("a").alias("known"), F.col("b").alias("other"), "like")
    both = near.unionByName(near.select(F.col("other").alias("known"), F.col("known").alias("other"), "like"))
    seats = seats.join(both, ["known", "other"])  # without the pivots themselves
    # |d(x, pivot) - d(y, pivot)| is at most d(x, y), and what links with the pivot is connected already.
    others = seats.select("band", "spot", F.col("known").alias("next"), F.col("like").alias("next_like"))
    rest = (seats.where(F.col("like") < at_least).join(others, ["band", "spot"]).where("known != next")
            .where(F.abs(F.col("like") - F.col("next_like")) <= 1 - at_least + 1e-9)
            .select("known", F.col("next").alias("other")))
    return first.unionByName(compared(pair(rest), at_least)).where(F.col("like") >= at_least).select("a", "b")
