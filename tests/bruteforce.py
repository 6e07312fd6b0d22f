"""Plain-Python restatements of the text, theme and lexicon rules, row by row.

They are slow and obvious on purpose: the Spark operators are checked against them.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import duckdb

SPLITS = {"cannot": ["can", "not"], "gimme": ["gim", "me"], "gonna": ["gon", "na"],
          "gotta": ["got", "ta"], "lemme": ["lem", "me"], "wanna": ["wan", "na"]}


def table(data_dir: str, name: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def stop_set(data_dir: str, which: str) -> set[str]:
    return {r["word"] for r in table(data_dir, "stop_words") if r["list"] == which}


def noun_lemmas(data_dir: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for r in sorted(table(data_dir, "word_forms"), key=lambda r: (r["form"], r["lemma"])):
        if r["pos"] == "NOUN":
            out.setdefault(r["form"], r["lemma"])
    return out


def tokenize(text):
    if text is None:
        return []
    toks = re.sub(r"[^a-z]+", " ", text.lower()).split()
    out = []
    for t in toks:
        out.extend(SPLITS.get(t, [t]))
    return out


def remove_stopwords(tokens, stops):
    return [t for t in tokens if t not in stops and len(t) >= 3]


def lemmatize(tokens, lemmas):
    return [lemmas.get(t, t) for t in tokens]


def clean_text(text, stops, lemmas):
    return " ".join(lemmatize(remove_stopwords(tokenize(text), stops), lemmas))


def tfidf(docs: list[str], extended: set[str], features=200, top_n=30):
    n = len(docs)
    per_doc = []
    for d in docs:
        words = [w for w in re.findall(r"[a-z0-9_]{2,}", d) if w not in extended]
        terms = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        per_doc.append(Counter(terms))
    total = Counter()
    dfreq = Counter()
    for c in per_doc:
        total.update(c)
        dfreq.update(set(c))
    vocab = [t for t, _ in sorted(total.items(), key=lambda kv: (-kv[1], kv[0]))[:features]]
    if not vocab:
        return []
    idf = {t: math.log((1 + n) / (1 + dfreq[t])) + 1 for t in vocab}
    score = defaultdict(float)
    for c in per_doc:
        w = {t: c[t] * idf[t] for t in vocab if c[t]}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            score[t] += v / norm
    ranked = sorted(((t, s / n) for t, s in score.items()), key=lambda kv: (-kv[1], kv[0]))[:top_n]
    return [(i + 1, t, s) for i, (t, s) in enumerate(ranked)]


def first_theme(text, rules):
    if text is None:
        return "Other"
    low = text.lower()
    for _, theme, kws in rules:
        if any(k in low for k in kws):
            return theme
    return "Other"


def rules_by_bank(data_dir):
    rules = defaultdict(set)
    for r in table(data_dir, "theme_rules"):
        rules[r["bank_name"]].add((r["priority"], r["theme"], tuple(r["keywords"])))
    return {b: sorted(v) for b, v in rules.items()}


def basic_score(text, words: dict, negators: set):
    if text is None:
        return None
    toks = [t.strip(string.punctuation).lower() for t in text.split()]
    toks = [t for t in toks if t]
    s = Decimal(0)
    for i, t in enumerate(toks):
        if words.get(t) is not None:
            v = Decimal(str(words[t]))
            if any(p in negators for p in toks[max(0, i - 3):i]):
                v = v * Decimal("-0.74")
            s += v
    f = float(s)
    score = f / math.sqrt(f * f + 15)
    return float(Decimal(repr(score)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN))


def label(score):
    if score is None:
        return None
    return "positive" if score >= 0.05 else "negative" if score <= -0.05 else "neutral"
