"""Quality counts against plain Python, and the line model against held-out labels."""

import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from revlens.llm.crf import ChainModel
from revlens.llm.quality_rules import judge_quality, train_line_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = text.split("\n")
    dup = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered), failed)


def test_counts(spark):
    line = " ".join(f"wörd{i}" for i in range(12))
    texts = [None, "", "\n", " \t\n\n", "one", "a\nb\n", "a\n a\na\n\n\na", f"{line}\n{line}\n{line}x", line + "\n" + line + "\n",
             "x\n", "\nx", "### | <b> é　é \U0001f600\n", "same " * 300, " ".join(map(str, range(5000))), "x\n", "\n\nq\nq"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    got = {r.doc_id: (*r[1:6], r.base_failed) for r in judge_quality(docs.coalesce(1), None).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert judge_quality(docs.limit(0), None).count() == 0


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    model = ChainModel(rng.normal(size=(6, 3)).astype("f4"), rng.normal(size=(3, 3)).astype("f4"))
    sizes = [4, 0, 1, 5, 2]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    features = rng.integers(0, 6, (bounds[-1], 2))
    got = model.decode(features, bounds)
    for a, b in zip(bounds, bounds[1:]):
        score = model.weights[features[a:b]].sum(1)
        value = lambda p: sum(score[i, x] for i, x in enumerate(p)) + sum(model.moves[x, y] for x, y in zip(p, p[1:]))
        assert tuple(got[a:b]) == max(product(range(3), repeat=b - a), key=value)


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(2)) == 0
    model = train_line_model(docs, labels.where(~held))
    rows = judge_quality(docs, model).where("not base_failed").join(labels.where(held), "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.99 and np.mean(bad) < 0.1
