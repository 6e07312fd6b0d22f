"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from revlens.llm.spelling import PIECE, count_words, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plainly(words, min_length=5, min_count=3, ratio=2):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= min_length and c >= min_count}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    best = {w: min(near[w], key=lambda o: (-n[o], o), default=None) for w in n}
    form = {w: b if b is not None and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("letters, lengths", [("ab", range(4, 9)), ("abé\U0001f600", range(5, 8)), ("a", range(1, 30))])
def test_against_all_pairs(spark, letters, lengths):
    rng = random.Random(len(letters))
    made = ["".join(rng.choice(letters) for _ in range(rng.choice(lengths))) for _ in range(150)]
    words = [w for w in made for _ in range(rng.choice((1, 3, 4, 7, 15, 40)))] + [None, "", "abcd"] * 5
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n long, form string")  # one more column, of a clashing name
    got = spelling_variants(rows).collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == plainly(words)


def test_long_chain_and_empty_table(spark):
    words = [w for i in range(9) for w in ["stammword"[:9 - i % 2] + "s" * i] * 3 * 2**i]
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    assert {tuple(r) for r in spelling_variants(rows).collect()} == plainly(words)
    assert spelling_variants(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(rows, ratio=1)


def test_candidates_hold_every_pair_once_per_direction(spark):
    words = ["aaaaa", "aaaaaa", "aaaab", "baaaa", "abaaaa"]
    pairs = near_words(spark.createDataFrame([(w, 3) for w in words], "word string, n long"))
    assert {(r.word, r.other) for r in pairs.collect()} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_words_of_texts(spark):
    texts = ["Straße, ÉCOLE x2y", None, "", "123 ...", "don't\nŁódź don", "abc " * 3, "q" * (PIECE + 9) + " wort" * PIECE]
    rows = count_words(spark.createDataFrame([(t, "x") for t in texts], "text string, word string")).collect()
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    assert dict(map(tuple, rows)) == Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
