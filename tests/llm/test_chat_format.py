"""Reply trees and exact round trips of the chat format. All turns are made up for the tests."""

import hashlib
from itertools import product

from revlens.llm.chat_format import conversation_digests, format_best_paths, read_back


def test_paths_ranks_and_mask(spark):
    tree = [(1, None, 1.0), (2, 1, 0.0), (3, 1, 1.0), (4, 3, 0.5), (5, 3, 0.9), (6, 99, 0.1), (7, 5, None)]
    rows = [(t, m, p, "assistant" if m % 2 == 0 else "user", f"t{m}", s, "x") for t in (8, 9) for m, p, s in tree]
    rows += [rows[0], (8, None, 1, "user", "no number", 1.0, "x")]
    rows += [(8, m, p, "user", "circle", 9.0, "x") for m, p in [(20, 22), (21, 20), (22, 21), (23, 22), (24, 24), (25, 24)]]
    rows += [(None, 1, None, "user", "t1", 1.0, "x"), (None, 2, 1, "user", "t2", 1.0, "x")]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double, leaf string")
    got = {(r.tree, r["rank"]): [t.text for t in r.turns] for r in read_back(format_best_paths(messages, 9)).collect()}
    want = [["t1", "t3", "t4"], ["t1", "t3", "t5", "t7"], ["t1", "t2"], ["t6"]]
    assert got == {(t, i + 1): path for t in (8, 9) for i, path in enumerate(want)} | {(None, 1): ["t1", "t2"]}
    assert format_best_paths(messages.limit(0)).count() == 0


def test_round_trip(spark):
    bits = ["\\", "###", "</turn>", "\n", ": ", "#", "é\U0001f600", " Assistant: "]
    texts = ["".join(p) for p in product(bits, repeat=3)] + ["", None, "\n</turn>\n", "### user: x\n</turn>\n" * 50, "x" * 10000]
    rows = [(i // 7, i % 7, ["user", "assistant", "system"][i % 3], t, 1) for i, t in enumerate(texts)]
    rows += [(5000, None, None, "no role", 1), (5000, 1, "assistant", "a", 1), (5000, 1, "assistant", "a", 1)]
    rows += [(6000, i, "assistant", f"{i}", 1) for i in range(70)] + [(None, 0, "user", "a", 1), (None, 1, "assistant", "b", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tree int")
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(turns).collect()}
    want = {}
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])]
        learned = "".join(t for r, t in own if r == "assistant")
        want[conv] = (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), digest(learned))
    assert got == want
