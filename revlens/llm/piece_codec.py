"""Encode texts into the pieces of a SentencePiece model, keeping where each piece came from.

Texts are first normalised with the model's compiled character map: at every position the
longest matching prefix is replaced, and each normalised byte remembers its source. The model
cuts the normalised text into pieces, and their lengths project them back onto bytes of the
original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from revlens.llm.hashing import text_slices
from revlens.session import python_workers_see_package

SPACE = "▁".encode()
BYTE_PIECE = 6


class CharMap:
    """Longest-prefix replacement by a model's compiled character map (a double-array trie)."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.targets = compiled[4 + size:]
        root = self._base(self.units[0]) if self.units else 0
        starts = [c for c in range(256) if self.units and self.units[root ^ c] & 0x800000FF == c]
        self.start = re.compile(b"[" + b"".join(re.escape(bytes([c])) for c in starts) + b"]") if starts else None

    @staticmethod
    def _base(unit: int) -> int:
        return unit >> 10 << (unit >> 6 & 8)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of ``text[at:]``, and what replaces it."""
        found, node = None, self._base(self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._base(unit)
            if unit >> 8 & 1:
                target = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.targets[target:self.targets.index(b"\0", target)]
        return found


class PieceCodec:
    """A SentencePiece model that also reports source positions."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        spec = proto.normalizer_spec
        if spec.remove_extra_whitespaces or not spec.escape_whitespaces or not proto.trainer_spec.byte_fallback \
                or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that keep white space and fall back to bytes are supported")
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.map, self.prefix = CharMap(spec.precompiled_charsmap), SPACE if spec.add_dummy_prefix else b""
        spec.add_dummy_prefix, spec.precompiled_charsmap = False, b""
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.lengths = np.array([1 if p.type == BYTE_PIECE else len(p.piece.encode()) for p in proto.pieces])

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray | None]:
        """Normalised text, and the source byte of each of its bytes (and of its end).

        The positions are None where only spaces changed, each into three bytes.
        """
        if self.map.start is None or not self.map.start.search(text):
            return self.prefix + text.replace(b" ", SPACE), None
        out, source, at = [self.prefix], [0] * len(self.prefix), 0
        while at < len(text):
            found = self.map.longest(text, at)
            size = found[0] if found else 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
            new = (found[1] if found else text[at:at + size]).replace(b" ", SPACE)
            out.append(new)
            source += [at] * len(new)
            at += size
        return b"".join(out), np.array([*source, len(text)])

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of a text, and the byte of the text at which each piece ends.

        Pieces follow each other without gaps. A character without a piece is spelled in byte
        pieces, each of which covers its own byte.
        """
        if not text:
            return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        normal, source = self.normalise(text)
        ids = np.array(self.segmenter.encode(normal.decode()), np.uint32)
        ends = np.cumsum(self.lengths[ids])
        if source is None:
            width = np.where(np.frombuffer(text, np.uint8) == 32, len(SPACE), 1)
            grown = np.concatenate(([0], np.cumsum(width))) + len(self.prefix)
            return ids, np.searchsorted(grown, ends).astype(np.uint32)
        return ids, source[ends].astype(np.uint32)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with begin and end ids, and decode it again.

    Returns one row for each input row: the id, ``token_ids`` and ``token_ends`` (packed
    little-endian unsigned 32-bit integers) and ``decoded``. A token covers the text's UTF-8
    bytes from the previous token's end to its own; begin and end tokens cover none.

    Null and empty texts hold only the begin and end ids and decode to an empty text. Every
    row is encoded alone, so repeated rows and null ids need no care. ``model_path`` must be
    readable on the driver; the model reaches the executors with the job.
    """
    spark = docs.sparkSession
    python_workers_see_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spark.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import SparkFiles

        codec = PieceCodec(SparkFiles.get(name))
        begin, end = codec.model.bos_id(), codec.model.eos_id()
        for part in text_slices(batches, "text"):
            ids, ends, decoded = [], [], []
            for text in part.column("text").cast(pa.large_binary()):
                text = text.as_py() or b""
                own, at = codec.encode(text)
                own = np.concatenate(([begin], own, [end])).astype("<u4")
                ids.append(own.tobytes())
                ends.append(np.concatenate(([0], at, [len(text)])).astype("<u4").tobytes())
                decoded.append(codec.model.decode(own.tolist()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(ids, pa.binary()), pa.array(ends, pa.binary()), pa.array(decoded, pa.string())],
                ["id", "token_ids", "token_ends", "decoded"])

    return rows.mapInArrow(run, f"id {kind}, token_ids binary, token_ends binary, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and checksums of all documents, encoded and decoded."""
    import os

    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return out.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
