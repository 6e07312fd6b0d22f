"""Dropped lines against a plain restatement of the rule."""

import random
from collections import defaultdict

from revlens.llm.line_dedup import drop_shared_lines

WHITE = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_plain_rule(spark):
    rng = random.Random(3)
    pool = [f"Line number {i} é É shared by documents" for i in range(8)] + ["short", "", " \t", "x" * 19, "x" * 20, "Ж" * 20]
    texts = [None, "", "\n\n", "\n".join(pool), "\n".join(pool * 50) + "\n"]
    texts += ["\n".join(rng.choice([x, f" {x.upper()}\r", f" {x}", x.replace("A", "a")])
                        for x in rng.choices(pool, k=rng.randrange(12))) for _ in range(60)]
    rows = [(i * 13 % 101 - 5, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, id string, n_lines int")
    got = drop_shared_lines(docs.repartition(3))
    assert got.columns == ["doc_id", "text", "id", "kept_text", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in got.collect()} == plain(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    line = "a line of more than twenty characters"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line), (None, line)], "doc_id long, text string")
    assert {r.n_dropped for r in drop_shared_lines(docs).collect()} == {0}
    more = docs.union(spark.createDataFrame([(3, line)], docs.schema))
    assert sorted((r.doc_id or 0, r.n_dropped) for r in drop_shared_lines(more).collect()) == [
        (0, 0), (0, 0), (1, 1), (1, 1), (2, 1), (3, 0)]
    assert drop_shared_lines(docs.limit(0)).count() == 0
