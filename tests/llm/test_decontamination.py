"""Benchmark passages against comparing every window."""

import random
import re

from revlens.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    out = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            other = words(passage)
            n = min(13, len(other))
            windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        out[doc] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    return out


def test_matches_every_window(spark):
    rng = random.Random(11)
    some = lambda n, k=50: [f"w{rng.randrange(k)}" for _ in range(n)]
    passages = [some(rng.choice([13, 14, 40, 70]), 10**6) for _ in range(10)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)]
    items += [(20, "just two"), (21, "Ünï"), (22, None), (23, "..."), (24, "same " * 30), (25, items[3][1]), (None, "w1"),
              (26, " ".join(some(12, 9)))]
    texts = [None, "", "?", "one", "JUST-TWO!", "just  one two", "ünï Ünï", "same " * 12, "same " * 13, "same " * 99]
    for _ in range(80):
        text = some(rng.randrange(300))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            a = rng.randrange(len(passage))
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage[a:a + rng.choice([12, 13, 14, 30, 80])] if rng.random() < 0.6 else passage
        texts.append(rng.choice([" ", ", ", "\n"]).join(text).replace("w", rng.choice("wW")))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item int").repartition(3)
    got = contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain(rows, [x for x in items if x[0] is not None])


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    items = spark.createDataFrame([(7, text), (7, text)], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.n_hit, len(r["items"])) for r in contamination(docs, items).collect()) == [
        (0, 0, 0), (1, 30, 1), (1, 30, 1)]
    assert contamination(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in contamination(docs, items.limit(0)).collect()} == {0}
