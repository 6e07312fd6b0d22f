"""Repeated passages against a plain restatement of the rule."""

import re

import pytest

from revlens.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, n):
    """Kept words and removed counts by comparing every window with all earlier ones."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - n + 1):
            window = tuple(words[i:i + n])
            if window in seen:
                gone.update(range(i, i + n))
            seen.add(window)
        out[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.fixture(scope="module")
def rows():
    base = " ".join(f"w{i % 37}x{i}" for i in range(120))
    words = base.split()
    shared = " ".join(f"licence{i}" for i in range(25))
    return [
        (1, base), (2, base), (3, " ".join(words[:60] + ["new"] + words[60:])),
        (4, f"own start {shared} own end"), (5, f"{shared}\tother\nend"), (6, f"é ö {shared}"),
        (7, None), (8, ""), (9, " \n\t"), (10, "a few words"), (11, "a few words"),
        (12, "same " * 50), (13, "same " * 19), (14, "same " * 20), (15, " ".join(words[40:59])),
        (16, " ".join(words[40:60])), (17, " ".join(words[30:70] + words[30:70])),
        (18, "\U0001f600 " * 25 + "x" * 5000), (-3, " ".join(words[100:])),
    ]


@pytest.mark.parametrize("length", [20, 5, 1])
def test_matches_plain_rule(spark, rows, length):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in remove_repeated_passages(docs.repartition(5), min_words=length).collect()}
    assert got == plain(rows, length)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
