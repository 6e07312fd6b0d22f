"""Cleaning jobs over landed payloads equal their reference SQL run by DuckDB."""

from __future__ import annotations

import re
import uuid

import pytest

from revlens.operators import clean
from revlens.plans import cleaning
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_translate_via_backend(spark, data_root):
    from revlens.operators import translation
    d = f"{data_root}/sf0.01"
    capped = lambda: translation.MarkingTranslator(max_chars=120)
    cache = f"capped-{uuid.uuid4().hex}"
    out = {r["ingest_seq"]: r for r in cleaning.translate_via_backend(spark, d, capped, cache).collect()}
    con = duck(d)
    stored = dict(con.execute("SELECT source_text, min(translated_text) FROM translations GROUP BY 1").fetchall())
    rows = con.execute("SELECT ingest_seq, content FROM store_reviews").fetchall()
    flagged = re.compile("[\u1200-\u137f]")
    for seq, content in rows:
        r = out[seq]
        if content is not None and flagged.search(content):
            if content in stored:
                assert r["review"] == stored[content] and r["translated"]
            elif len(content) <= 120:
                assert r["review"] == "[en] " + content and r["translated"]
            else:
                assert r["review"] == content and not r["translated"]
        else:
            assert r["review"] == content and not r["translated"]
    # Each uncovered text reaches the backend once: one result per distinct text.
    def counting():
        return lambda texts: list(texts)
    texts = translation.uncovered_texts(read_store(spark, d), spark.createDataFrame([], translation.PAIRS))
    texts = texts.coalesce(1)
    pairs = translation.translate_texts(texts, counting).collect()
    assert len(pairs) == texts.count() == len({p["source_text"] for p in pairs})


def test_translated_texts_are_never_sent_again(spark, data_root):
    from revlens.operators import translation
    d, cache = f"{data_root}/sf0.001", f"lasting-{uuid.uuid4().hex}"
    first = rows_of_spark(cleaning.translate_via_backend(spark, d, translation.marking_translator, cache))
    assert any(text and text.startswith("[en] ") for _, text, _ in first)

    def other():
        return lambda texts: ["sent again" for _ in texts]
    assert_same_rows(rows_of_spark(cleaning.translate_via_backend(spark, d, other, cache)), first)


def test_readers_get_the_newest_output(spark, data_root):
    from revlens.session import work_path
    from revlens.sources.files import read_latest
    d = f"{data_root}/sf0.001"
    runs = [cleaning.ingest_store_reviews(spark, d).count() for _ in range(2)]
    assert read_latest(spark, work_path(spark, "tables", "raw_reviews")).count() == runs[0] == runs[1]
    for _ in range(2):
        table = cleaning.clean_reviews(spark, d)
    by_bank = read_latest(spark, work_path(spark, "tables", "clean_reviews_by_bank"))
    assert by_bank.count() == table.where("bank is not null").count()
    counts = dict(map(tuple, read_latest(spark, work_path(spark, "reports", "cleaning_counts")).collect()))
    assert counts["final"] == table.count()
    with pytest.raises(FileNotFoundError):
        read_latest(spark, work_path(spark, "tables", "never_written"))


def read_store(spark, d):
    from revlens.sources.tables import read_table
    return read_table(spark, d, "store_reviews")


def test_cleaning_handworked_cases(spark):
    from pyspark.sql import functions as F

    from revlens.operators import clean as ops
    from revlens.sources.tables import BANK_APPS, STORE_REVIEWS, TRANSLATIONS
    # Made-up payloads: a repeated id whose first copy has no text, null ids, an
    # Ethiopic text, and the word "None" as a text.
    rows = [(1, "a", "Great app", 5), (2, "a", "Changed my mind", 1), (3, "b", None, 4), (4, "b", "Second copy", 4),
            (5, "c", "No stars", None), (6, None, "First without id", 3), (7, None, "Second without id", 3),
            (8, "d", "ጥሩ ነው 👍", 5), (9, "e", "None", 2)]
    store = spark.createDataFrame(
        [(s, i, "app.x", t, r, None, None, "Google Play") for s, i, t, r in rows], STORE_REVIEWS)
    banks = spark.createDataFrame([(1, "Bank X", "app.x", None)], BANK_APPS)
    none = spark.createDataFrame([], TRANSLATIONS)
    kept = {r["ingest_seq"] for r in ops.clean_reviews(store, banks, none).collect()}
    assert kept == {1, 6, 8, 9}
    audit = ops.cleaning_audit(store).first()
    assert tuple(audit) == (9, 3, 2, 4)
    assert ops.duplicate_id_count(store).first()["duplicates"] == 3
    flags = {r["ingest_seq"]: r["has_ethiopic"] for r in ops.detect_ethiopic(store).collect()}
    assert flags[8] and not flags[3] and not flags[1]
    assert ops.dedup_by_id(store).where(F.col("review_id").isNull()).first()["ingest_seq"] == 6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_counts_agree(spark, data_root, folder):
    from revlens.operators import clean as ops
    from revlens.sources.tables import read_table
    d = f"{data_root}/{folder}"
    counts = ops.cleaning_counts(read_table(spark, d, "store_reviews"), read_table(spark, d, "translations"))
    counts = dict(map(tuple, counts.collect()))
    audit = rows_of_duck(duck(d), clean.CLEANING_AUDIT_SQL)[0]
    assert tuple(counts[name] for name in ("original", "duplicates", "nulls", "final")) == audit
    translated = rows_of_duck(duck(d), f"SELECT count(*) FROM ({clean.TRANSLATE_FLAGGED_SQL}) WHERE translated")[0][0]
    assert counts["translated"] == translated
