"""Cuts against a plain restatement, exact round trips, and the n-th member of position sets."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm.fill_middle import Bitmap, PositionSet, Runs, SortedList, fill_in_middle, rearranged_documents, restored

TEXTS = [None, "", "\n", "one line", "a\nb\nc", "a\nb\nc\n", "\n\n\n\n", "é漢\nü\n\U0001f600", "holds <P> a marker\nb", "x<M>",
         "a <S\nb> c", "w\n" * 70_000, "\n" * 70_000 + "end", "line of text\n" * 30_000, "r\r\nn"]


def plainly(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_round_trip(spark):
    rows = [(i * len(TEXTS) + j, text, "x") for i in range(6) for j, text in enumerate(TEXTS)]
    rows += [(None, "a\nb", "x"), (4, "c\nd\n", "x"), (4, "c\nd\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")  # one more column, of a clashing name
    out = fill_in_middle(docs)
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    got = sorted((tuple(r) for r in out.collect()), key=key)
    assert got == sorted((plainly(i, text) for i, text, _ in rows), key=key)
    back = out.select("doc_id", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((i, text or "") for i, text, _ in rows), key=str)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_share_of_changed_texts(spark):
    docs = spark.range(2000).select(F.col("id").cast("string").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = dict(fill_in_middle(docs, percent=30, suffix_first=0).groupBy("form").count().collect())
    assert set(forms) == {"plain", "psm"} and 500 < forms["psm"] < 700


@pytest.mark.parametrize("kind, low", [
    (SortedList, np.arange(0, 60_000, 60)), (Bitmap, np.arange(1, 65_536, 3)), (Runs, np.r_[5:9000, 20_000:20_004, 65_535])])
def test_position_sets(kind, low):
    positions = np.concatenate((low, low + (7 << 16)))
    found = PositionSet(positions)
    assert [type(c) for c in found.containers] == [kind, kind]
    assert np.array_equal(found.select(np.arange(len(positions))), positions)


def test_checksums_over_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {(*plainly(*d)[:5], sha(plainly(*d)[5]), sha(d.text or "")) for d in docs}
    assert {tuple(r) for r in rearranged_documents(spark, small_dir).collect()} == want
