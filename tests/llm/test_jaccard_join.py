"""Similarity groups against comparing every pair."""

import random
import re

import pytest

from revlens.llm import jaccard_join
from revlens.llm.components import connected_components
from revlens.llm.jaccard_join import similarity_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(1, len(words))))}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = components(sets, links)
    return {key: (len(own), root[key]) for key, own in sets.items()}


@pytest.fixture(scope="module")
def rows():
    """Made-up families of texts whose members differ by zero to twelve random edits."""
    rng = random.Random(5)
    out = [None, "", " \n", "One two", "one TWO", "É a b c", "é a b c", "one two three four five", "x " * 400, "x " * 20]
    common = [f"common{i}" for i in range(30)]
    for family in range(12):
        base = [f"f{family}w{rng.randrange(60)}" for _ in range(rng.choice([6, 30, 80, 300]))]
        for _ in range(rng.choice([2, 9, 25])):
            words = list(base)
            for _ in range(rng.randrange(13)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
            out.append(" ".join(words + common * (family % 3 == 0)))
    return [(i * 7 % 1009, text) for i, text in enumerate(out)]


@pytest.mark.parametrize("percent", [80, 55])
def test_matches_all_pairs(spark, rows, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 3000)  # cuts large tiles into blocks
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_groups(docs, percent=percent).collect()}
    assert got == plain(rows, 5, percent)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in similarity_groups(docs).collect())
    assert got == [(0, None), (2, 2), (5, 2), (5, 2)]
    assert similarity_groups(docs.limit(0)).count() == 0


def test_near_texts_in_repeated_rows(spark):
    texts = [" ".join(f"f{family}w{i}" for i in range(60)) + end for family in range(20) for end in ("", f" end{family}")]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string").repartition(4)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similarity_groups(docs).collect())
    assert got == sorted((key, *found) for key, found in plain(rows, 5, 80).items() for _ in range(2))


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(1, 70)] + [(200, 100), (200, 300), (5, 5), (400, None)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 71)}, 100: 100, 200: 100, 300: 100}
