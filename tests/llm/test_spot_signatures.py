"""Fingerprints against a plain restatement, and groups against a comparison of all pairs."""

import base64
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revlens.llm.hashing import Words
from revlens.llm.spot_signatures import alike_groups, common_words, fingerprint, likeness

COMMON = ["the", "of", "to", "é"]
ANCHORS = np.sort(Words(pa.array(COMMON)).hash)


def plainly(text):
    """Signatures of a text as tuples of words."""
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    content = lambda i: [w for w in words[i:] if w not in COMMON][:2]
    return {(w, *content(i + 1)) for i, w in enumerate(words) if w in COMMON} | ({("", *content(0))} if words else {text} - {"", None})


def jaccard(a, b):
    return 1.0 if a == b else len(a & b) / len(a | b)


def test_fingerprints_and_likeness(spark):
    texts = [None, "", "The cat of the house", "the CAT, of the house!", "the of to", "the", "no anchors here", "!!! ###", "é b\nthe c",
             "cat the dog of the house to é end of", "the of", "word " * 50_000 + "of a text"]
    pairs = spark.createDataFrame([(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)], "i int, j int, a string, b string")
    prints = pairs.select("i", "j", fingerprint(F.col("a"), ANCHORS).alias("a"), fingerprint(F.col("b"), ANCHORS).alias("b"))
    for r in prints.select("*", likeness(F.col("a"), F.col("b")).alias("like"), likeness(F.col("a"), F.col("b"), 0.5).alias("half")).collect():
        want = jaccard(plainly(texts[r.i]), plainly(texts[r.j]))
        assert len(base64.b64decode(r.a)) == 4 * len(plainly(texts[r.i]))
        assert r.like == want and (r.half == want or want < 0.5 and r.half == 0)


def test_common_words(spark):
    rng = random.Random(5)
    texts = ["The " + " of ".join(f"w{rng.randrange(5000)}" for _ in range(20)) for _ in range(200)] + [None, ""]
    found = common_words(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert set(found.tolist()) == set(Words(pa.array(["the", "of"])).hash.tolist())
    assert len(common_words(spark.createDataFrame([], "text string"))) == 0


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for family in range(12):
        base = [rng.choice(COMMON) if k % 3 == 0 else f"f{family if k < 60 else 0}w{k}" for k in range(rng.choice((30, 90, 150)))]
        for _ in range(rng.choice((1, 6, 12))):
            own = list(base)
            for _ in range(rng.choice((0, 1, 4, 9))):
                own[rng.randrange(len(own))] = f"x{rng.randrange(30)}"
            texts.append(" ".join(own[:rng.choice((len(own), len(own), len(own) - 12))]))
    texts += [None, "", "", "short", "short"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "short", "x"), (0, texts[0], "x")],
                                 "doc_id long, text string, id string")  # one more column, of a clashing name
    sets = [plainly(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and jaccard(sets[i], sets[j]) >= 0.8 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = [(r.doc_id, r.group_id) for r in alike_groups(docs, ANCHORS).collect()]
    assert sorted(got, key=str) == sorted([*enumerate(group), (None, None), (0, group[0])], key=str)
    assert alike_groups(docs.limit(0), ANCHORS).count() == 0
