"""Group documents whose sets of word shingles overlap strongly (Jaccard similarity).

Documents with equal sets form one class; only one of each class goes on. Similar sets must
share some of their rarest ones (prefix filter), so documents meet under those, and one that
meets others under too few of them goes no further.
Shingle frequencies come from a sketch of fixed size. Where documents meet, they are dealt
into tiles of neighbouring set sizes. In a tile, hashed bitmaps bound the overlap of two sets
from above. Documents that may link by these bounds form families, and only within a family
are the sorted sets fetched, once for each document, and intersected.

A tile returns a link from every linked document to the smallest one of its group, never all
pairs. Large tiles and families are cut into blocks, each pair of blocks being its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.hashing import Words, mix, text_slices
from revlens.session import fresh_work_path, python_workers_see_package

SLOT_BITS = 20
CHUNK = 1 << 12
EXTRA = 20  # one shingle in so many is added to the prefix, and as many must be shared
BLOCK_SHINGLES = 1_000_000  # of one block; a task holds two blocks
SEAT_LOAD = 250  # what a document counts besides its shingles, so that a block has few documents


def similarity_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                      percent: int = 80) -> DataFrame:
    """Component of every document under links of at least ``percent`` Jaccard similarity.

    Sets hold distinct runs of ``size`` words with A-Z in lower case; a shorter text is one
    run. Returns one row for each input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id reachable over links.

    Null and empty texts have no shingles and link with nothing. Rows that repeat an id and
    its text each return the same result. A null id links with nothing.
    """
    spark = docs.sparkSession
    python_workers_see_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rarity = _slot_levels(rows, size)

    path = fresh_work_path(spark, "llm", "shingle-sets")
    rows.mapInArrow(_signatures(size, percent, rarity), f"id {kind}, n long, set_a long, set_b long, "
                    "prefix array<long>, marks binary").write.parquet(path)
    sets = spark.read.parquet(path)
    narrow = sets.select("id", "n", "set_a", "set_b")
    classes = (narrow.where("n > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.max("id").alias("last"))
               .where("first < last").drop("last"))
    copies = narrow.where("n > 0").join(classes, ["set_a", "set_b"]).where("id > first").select("id", "first").distinct()

    keys = (sets.where("id is not null").select("id", "prefix").join(copies, "id", "left_anti")
            .select("id", F.explode("prefix").alias("key")))
    met = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key")
    path = fresh_work_path(spark, "llm", "met-documents")
    keys.join(met, "key").write.parquet(path)
    # Tiles are known by their members, so a document that is repeated must count once.
    links = _links(spark.read.parquet(path).distinct(), sets.select("id", "n", "marks"), rows, kind, size, percent)
    found = connected_components(links.unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    return (narrow.join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def _links(met: DataFrame, sets: DataFrame, rows: DataFrame, kind: str, size: int, percent: int) -> DataFrame:
    """Links found in tiles; ``met`` has the documents under each shingle that several share."""
    sizes = sets.select("id", "n").distinct()
    # Two sets that link share n / EXTRA keys of the smaller one, whose n is at least percent of the other's.
    able = (met.groupBy("id").agg(F.count("*").alias("keys")).join(sizes, "id")
            .where(F.col("keys") * (100 * EXTRA) >= F.col("n") * percent).drop("keys"))
    met = met.join(able, "id")
    # Sets can only link within a factor 100 / percent of each other's size: the same band or
    # the next. A tile has the documents of its own band and, as guests, those of the next.
    met = met.withColumn("band", F.floor(F.log("n") / F.log(F.lit(100 / percent)) + 1e-9))
    seats = met.withColumn("guest", F.lit(False)).unionByName(
        met.withColumn("band", F.col("band") - 1).withColumn("guest", F.lit(True)))
    member = F.xxhash64("id", "guest")
    tiles = (seats.groupBy("key", "band")
             .agg(F.count("*").alias("seats"), F.count_if(~F.col("guest")).alias("own"),
                  F.sum(F.col("n") + SEAT_LOAD).alias("load"),
                  F.bit_xor(member).alias("who_a"), F.bit_xor(F.xxhash64(member, F.lit(1))).alias("who_b"))
             .where("seats > 1 and own > 0")
             # The same documents often meet under many shingles: one tile is enough.
             .groupBy("band", "seats", "who_a", "who_b").agg(F.min("key").alias("key"), F.max("load").alias("load"))
             .select("key", "band", F.ceil(F.col("load") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    seats = _blocks(seats.join(tiles, ["key", "band"])).join(sets.select("id", "marks").dropDuplicates(["id"]), "id")
    schema = f"a {kind}, b {kind}"
    families = connected_components(
        seats.groupBy("key", "band", "i", "j").applyInArrow(_possible(percent), schema).distinct())

    members = (rows.join(families, "id").mapInArrow(_shingles(size), f"id {kind}, family {kind}, shingles array<long>")
               .dropDuplicates(["id"]))
    sizes = (families.withColumnRenamed("component", "family").join(sizes, "id").groupBy("family")
             .agg(F.ceil(F.sum(F.col("n") + SEAT_LOAD) / BLOCK_SHINGLES).cast("int").alias("blocks")))
    return _blocks(members.join(sizes, "family")).groupBy("family", "i", "j").applyInArrow(_compare(percent), schema)


def _blocks(seats: DataFrame) -> DataFrame:
    """Deal the documents of large groups into blocks; each goes to all pairs (i, j) with its own."""
    return (seats.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    words = Words(texts, lower=True)
    start, value = words.runs(size)
    at = np.searchsorted(words.row[start], np.arange(len(texts) + 1))
    whole = words.sequences().view(np.uint64)
    for i, n in enumerate(np.diff(words.bounds)):
        yield np.unique(value[at[i]:at[i + 1]]) if n >= size else whole[i:i + bool(n)]


def _slot_levels(rows: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each hash slot are, as eighths of a power of two.

    The counts of all documents are added up in a table of 2**20 slots; only that table
    reaches the driver. Its use is the order of shingles, which decides speed, not results.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for part in text_slices(batches, "text"):
            every = np.concatenate([np.zeros(0, np.uint64), *_sets(part.column("text"), size)])
            total += np.bincount((every >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        yield from chunks(total)

    def chunks(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = total.reshape(-1, CHUNK)
        used = np.flatnonzero(parts.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for i, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                total[i * CHUNK:(i + 1) * CHUNK] += np.frombuffer(counts.as_buffer(), np.int64)
        yield from chunks(total)

    schema = "chunk long, counts binary"
    total = np.zeros(1 << SLOT_BITS, np.int64)
    for chunk, counts in rows.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect():
        total[chunk * CHUNK:(chunk + 1) * CHUNK] = np.frombuffer(counts, np.int64)
    return np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).view(np.int64)))


def _marks(own: np.ndarray) -> bytes:
    """A bitmap of hashed shingles, with at least two bits for each of them."""
    width = max(64, 1 << int(2 * len(own)).bit_length())
    marks = np.zeros(width, bool)
    marks[(own & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(marks, bitorder="little").tobytes()


def _signatures(size: int, percent: int, rarity: np.ndarray):
    """Size, hash, rarest shingles and bitmap of every text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            n, a, b, prefix, marks = [], [], [], [], []
            for own in _sets(part.column("text"), size):
                spread = mix(own)
                n.append(len(own))
                a.append(spread.sum(dtype=np.uint64))
                b.append(mix(spread ^ np.uint64(1)).sum(dtype=np.uint64))
                keep = len(own) - -(-percent * len(own) // 100) - (-len(own) // EXTRA)
                order = (rarity[own >> np.uint64(64 - SLOT_BITS)].astype(np.uint64) << np.uint64(54)) | (own >> np.uint64(10))
                prefix.append(own[np.argsort(order, kind="stable")[:keep]])
                marks.append(_marks(own))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n, pa.int64()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)), _lists(prefix), pa.array(marks)],
                ["id", "n", "set_a", "set_b", "prefix", "marks"])
    return run


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("component"), _lists(list(_sets(part.column("text"), size)))],
                ["id", "family", "shingles"])
    return run


class _Tile:
    """Documents of a tile, or of two blocks of a large one, joined into groups step by step."""

    def __init__(self, ids: np.ndarray, size: np.ndarray, marks: list[np.ndarray], block: np.ndarray, percent: int):
        self.ids, self.size, self.block, self.percent = ids, size, block, percent
        width = min(map(len, marks))
        # A wider bitmap folds onto a narrower one.
        self.marks = np.array([np.bitwise_or.reduce(x.reshape(-1, width)) for x in marks])
        self.two_blocks = block.min() != block.max()
        self.group = np.arange(len(ids))

    def partners(self, i: int, among: np.ndarray) -> np.ndarray:
        """Documents of other groups whose overlap with i can reach a link, judged by bit counts."""
        among = among & (self.group != self.group[i])
        if self.two_blocks:
            among = among & (self.block != self.block[i])
        other = np.flatnonzero(among)
        size, rest, a, b = self.size[i], self.size[other], self.marks[i], self.marks[other]
        need = -(-self.percent * (size + rest) // (100 + self.percent))
        only_a = np.bitwise_count(a & ~b).sum(1, dtype=np.int64)
        only_b = np.bitwise_count(b & ~a).sum(1, dtype=np.int64)
        return other[np.minimum(size - only_a, rest - only_b) >= need]

    def links(self) -> pa.Table:
        least = np.full(len(self.ids), np.iinfo(np.int64).max)
        np.minimum.at(least, self.group, self.ids)
        least = least[self.group]
        linked = least < self.ids
        return pa.table({"a": self.ids[linked], "b": least[linked]})


def _possible(percent: int):
    """Links that the bitmaps of a tile do not rule out."""
    def run(seats: pa.Table) -> pa.Table:
        ids, size, guest, block = (seats.column(x).to_numpy() for x in ("id", "n", "guest", "block"))
        tile = _Tile(ids, size, [np.frombuffer(x.as_buffer(), np.uint64) for x in seats.column("marks")], block, percent)
        for i in np.flatnonzero(~guest):
            found = tile.partners(i, guest | (np.arange(len(ids)) > i))
            tile.group[np.isin(tile.group, tile.group[found])] = tile.group[i]
        return tile.links()
    return run


def _compare(percent: int):
    """Links between the documents of a family, by intersecting their sets."""
    def run(members: pa.Table) -> pa.Table:
        sets = [x.values.to_numpy() for chunk in members.column("shingles").chunks for x in chunk]
        size = np.array([len(x) for x in sets])
        marks = [np.frombuffer(_marks(x.view(np.uint64)), np.uint64) for x in sets]
        tile = _Tile(members.column("id").to_numpy(), size, marks, members.column("block").to_numpy(), percent)
        for i in range(len(sets)):
            for j in tile.partners(i, np.arange(len(sets)) > i):
                if tile.group[i] != tile.group[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (size[i] + size[j] - both):
                        tile.group[tile.group == tile.group[j]] = tile.group[i]
        return tile.links()
    return run


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Which documents are near duplicates: the group of every document."""
    return similarity_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
