"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut in two places between lines, and its three parts are put in another order, each
behind a marker. The line ends of a whole column of texts form one sorted set of positions, held
in containers of 65,536 neighbouring positions: a list where there are few, a bitmap where there
are many, runs where they follow each other. Container sizes are added up, so that the n-th line
end of any text is found by a search over containers and a look into one of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.columns import let
from revlens.llm.hashing import text_slices
from revlens.session import python_workers_see_package

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
LIST_BYTES, BITMAP_BYTES, RUN_BYTES = 2, 8192, 4  # of a list entry, a whole bitmap, a run


class SortedList:
    """A few positions, one after another."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: np.ndarray) -> np.ndarray:
        return self.low[rank].astype(np.int64)


class Bitmap:
    """Many positions as 1,024 words of 64 bits, with the number of bits before each word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << 16, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def select(self, rank: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, rank, side="right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        seen = np.cumsum(bits, axis=1, dtype=np.int64)
        return word * 64 + (seen > (rank - self.before[word])[:, None]).argmax(1)


class Runs:
    """Stretches of neighbouring positions, with the number of positions before each stretch."""

    def __init__(self, low: np.ndarray):
        new = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        self.first, self.before = low[new], new

    def select(self, rank: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, rank, side="right") - 1
        return self.first[run] + rank - self.before[run]


def container(low: np.ndarray) -> SortedList | Bitmap | Runs:
    """The smallest container for ascending positions below 65,536."""
    runs = 1 + np.count_nonzero(np.diff(low) != 1)
    if RUN_BYTES * runs < min(LIST_BYTES * len(low), BITMAP_BYTES):
        return Runs(low)
    return SortedList(low) if LIST_BYTES * len(low) <= BITMAP_BYTES else Bitmap(low)


class PositionSet:
    """An ascending set of positions that gives its n-th member."""

    def __init__(self, positions: np.ndarray):
        high = positions >> 16
        first = np.flatnonzero(np.diff(high, prepend=-1))
        self.high = high[first]
        self.before = np.append(first, len(positions))
        self.containers = [container(positions[a:b] & 0xFFFF) for a, b in zip(self.before, self.before[1:])]

    def select(self, rank: np.ndarray) -> np.ndarray:
        """The member with so many smaller ones, for every rank."""
        at = np.searchsorted(self.before, rank, side="right") - 1
        out = np.zeros(len(rank), np.int64)
        for i in np.unique(at):
            own = at == i
            out[own] = (self.high[i] << 16) + self.containers[i].select(rank[own] - self.before[i])
        return out


def _draws(ids: pa.Array, seed: int) -> np.ndarray:
    """Four numbers below 2**32 for every id; they depend on nothing else."""
    return np.array([np.frombuffer(hashlib.sha256(f"{seed}:{i or ''}".encode()).digest()[:16], ">u4")
                     for i in ids.to_pylist()], np.int64).reshape(-1, 4)


def _rearrange(part: pa.RecordBatch, seed: int, percent: int, suffix_first: int, markers: tuple[str, str, str]) -> pa.RecordBatch:
    texts = pc.fill_null(part.column("text").cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    filled = np.flatnonzero(np.diff(at))
    open_end = at[1:][filled[raw[at[1:][filled] - 1] != 10]]  # a last line without a line feed
    ends = np.sort(np.concatenate((np.flatnonzero(raw == 10) + 1, open_end)))
    first = np.searchsorted(ends, at, side="right")
    n = np.diff(first)

    draws = _draws(part.column("draw"), seed)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    places = np.repeat(at[:-1, None], 2, axis=1)
    inside = cuts > 0
    places[inside] = PositionSet(ends).select((first[:-1, None] + cuts - 1)[inside])

    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    lengths = np.diff(chars[np.column_stack((at[:-1], places))], axis=1)
    before, after, between = (m.encode() for m in markers)
    forms, outputs, text = [], [], raw.tobytes()
    for a, b, c, d, (_, _, changed, order) in zip(at[:-1].tolist(), *places.T.tolist(), at[1:].tolist(), draws.tolist()):
        whole = text[a:d]
        if not whole or changed % 100 >= percent or before in whole or after in whole or between in whole:
            forms.append(PLAIN)
            outputs.append(whole)
            continue
        prefix, suffix = before + text[a:b], after + text[c:d]
        forms.append(SUFFIX_FIRST if order % 100 < suffix_first else PREFIX_FIRST)
        outputs.append((suffix + prefix if order % 100 < suffix_first else prefix + suffix) + between + text[b:c])
    plain = np.array(forms, object) == PLAIN
    return pa.RecordBatch.from_arrays(
        [part.column("id"), pa.array(n, pa.int64()), pa.array(forms, pa.string()),
         *(pa.array(lengths[:, i], pa.int64(), mask=plain) for i in (0, 1)), pa.array(outputs, pa.binary()).cast(pa.string())],
        ["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100,
                   suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Cut every text twice between lines and put the middle last.

    ``percent`` of the texts change, the others stay plain; of those that change, ``suffix_first``
    percent begin with the suffix (``spm``), the others with the prefix (``psm``). All choices
    follow from ``seed`` and the id, so a repeated run, and a repeated id, gets the same ones.

    Returns one row for each input row: the id, ``n`` (lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. Null and empty texts give an empty plain
    output. A text that holds a marker stays plain, so that :func:`restored` is always exact. A
    null id counts as an empty one. Any part may be empty.
    """
    python_workers_see_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("draw"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield _rearrange(part, seed, percent, suffix_first, markers)

    return rows.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
                           ).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` was given, rebuilt from its output and form."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers), -1)
    in_order = lambda *order: let(parts, lambda p: F.concat(*(F.get(p, F.lit(i)) for i in order)))
    return (F.when(form == PREFIX_FIRST, in_order(1, 3, 2)).when(form == SUFFIX_FIRST, in_order(2, 3, 1))
            .otherwise(output))


def rearranged_documents(spark, sf_dir: str) -> DataFrame:
    """How each document was cut, with checksums of the new text and of the text rebuilt from it."""
    out = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
