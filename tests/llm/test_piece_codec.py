"""Encoding against the sentencepiece library: ids, source positions and normalisation."""

import os
import re

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from revlens.llm.piece_codec import CharMap, PieceCodec, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "  two  spaces ", "a\nb\n\n c", "▁literal ▁mark", "é ö \U0001f600\U0001f600 漢字 x", "<s> </s> <unk> <0x0A>",
         "tab\tand\r\nfeed", "word " * 3000, "\x00nul", "ﬁ ① ｱ", "x" * 4000, "é ​ z"]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(MODEL)


def test_ids_and_spans(codec):
    for text in TEXTS:
        ids, ends = codec.encode(text.encode())
        assert ids.tolist() == codec.model.encode(text)
        raw, first = text.encode(), 0
        for i, end in zip(ids.tolist(), ends.tolist()):
            piece = codec.model.id_to_piece(i)
            if not codec.model.is_byte(i):
                shown = raw[first:end].decode().replace(" ", "▁")
                assert piece in (shown, "▁" + shown if first == 0 else shown)
            else:
                assert piece == f"<0x{raw[first]:02X}>" and end == first + 1
            first = end
        assert first == len(raw)


def test_character_map_matches_the_library():
    proto = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    spec = sentencepiece_model_pb2.ModelProto.FromString(proto).normalizer_spec
    codec = PieceCodec(MODEL)
    codec.map, codec.prefix = CharMap(spec.precompiled_charsmap), b""
    plain = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    for text in TEXTS:
        normal, source = codec.normalise(text.encode())
        single = re.sub(" +", " ", normal.decode().replace("▁", " ")).strip(" ")  # as the library does by itself
        assert single == plain.normalize(text).replace("▁", " ").strip(" ")
        assert source is None or (len(source) == len(normal) + 1 and source[-1] == len(text.encode()))


def test_operator(spark):
    rows = [(i, text, "x") for i, text in enumerate([None, *TEXTS])]
    rows += [(None, "a b", "x"), (3, "a b", "x"), (3, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = sorted((r.doc_id is None, r.doc_id or 0, tuple(np.frombuffer(r.token_ids, "<u4").tolist()), r.decoded)
                 for r in encode_texts(docs, MODEL).collect())
    want = [(i is None, i or 0, tuple(model.encode(t or "", add_bos=True, add_eos=True))) for i, t, _ in rows]
    assert got == sorted((*w, model.decode(list(w[2]))) for w in want)
    assert encode_texts(docs.limit(0), MODEL).count() == 0
