"""Find personal data: fixed patterns, and more spans from a sequence labeller.

E-mail and IP addresses, payment cards and international phone numbers follow patterns with
checks. A linear-chain conditional random field adds what they miss: secrets (passwords, keys,
tokens), national phone numbers, and numbers of identity papers and accounts. It sees the shape of each word and the words around it,
is trained on the small labelled table below and decodes all lines of a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.crf import ChainModel, fit
from revlens.llm.hashing import BASE, BYTE_VALUE, LOWER as LOWER_BYTES, Words, sums, text_slices
from revlens.session import python_workers_see_package

KINDS = ("email", "ip", "card", "phone", "secret", "id")
LABELS = ("", "secret", "phone", "id")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Made-up lines; what stands in double brackets is the labelled span.
LABELLED_LINES = """
the access token = [[secret|{hex}]] was changed
token = [[secret|"{hex}"]] and more text follows here
password=[[secret|{hex}]] for the old account
set password: [[secret|{mixed}]] before you start
api_key = [[secret|{mixed}]]
the key [[secret|AKIA{upper}]] belongs to the test account
[[secret|AKIA{upper}]] some words
{low} {low} [[secret|AKIA{upper}]] {low} {low}
{low}, {low} [[secret|AKIA{upper}]] {low}. {low}
{low} password=[[secret|{hex}]] {low}
{low} {tag}{d2}, {tag}{d1} and {TAG}{d4} or {TAG}{d2} {tag}{d3} {low}
see {TAG}{d3} and {tag}{d2}, {tag}{d1}, {tag}{d2}
secret: [[secret|{mixed}]] , then go on
the password is [[secret|{short}]] and the user is {low}
his password is [[secret|{short}]], she said
{low} password [[secret|{short}]] {low}
TOKEN = [[secret|"{HEX}"]]!! {UP}!! {UP}!!
{UP}!! {UP},!! token = [[secret|"{hex}"]]### {low}%%% {low}***
{low} token = [[secret|"{hex}"]] {low}, {low} {low}.
key {low}: [[secret|sk-{mixed}]]
ssn: [[id|{d3}-{d2}-{d4}]] {low} {low}
{low} {low} [[id|{d3}-{d2}-{d4}]] {low} {low}.
social security number [[id|{d3}-{d2}-{d4}]], {low} {low}
iban [[id|DE{d2} {d4} {d4} {d4} {d4} {d2}]] {low}
account [[id|GB{d2}ABCD{d4}{d4}{d4}{d2}]] at the bank
passport no. [[id|C{d4}{d4}]] {low}
call [[phone|(555) {d3}-{d4}]] before noon
phone: [[phone|{d3}-{d3}-{d4}]] or write
{low} {low} [[phone|{d3}-{d3}-{d4}]] {low} {low}
{low} {low} [[phone|({d3}) {d3}-{d4}]] {low} {low}
call {low} {low} [[phone|{d3}-{d3}-{d4}]] {low}
tel. [[phone|0{d3} {d3}{d4}]] in the office
mobile [[phone|{d3} {d3} {d4}]] after six
the meeting in {d4} had {d3} guests, see page {d3}.
an order of {d3} parts for {d3}.{d3} in all
a password is needed here, and the key to it is patience.
the password is {low} {low} and the key was {low}.
the token was lost. Secret talks, a phone call, mobile homes.
version 2.{d3} of {d4}-11-{d3} and chapter {d3}
on 2024-{d2}-{d2} and {d2}.{d2}.2023, from {d2}:{d2} to {d2}:{d2}
Word*** after%%% word&&& with### signs$$$ and!! SHOUTING!! WORDS!!
{UP}!! {UP}!! {UP}!! {UP},!! {UP}!! THE!! {UP}.!! {UP}!!
{UP}!! KEY!! {UP}!! PASSWORD!! {UP}!! TOKEN!! {UP}!! {UP}!!
{UP} {UP} {UP}. {UP} {UP}, {UP} {UP}
{low}*** {low}%%% {low}&&& {low},### {low}$$$ {low}.*** {low}%%%
{low}, {low} {low}. {low} {low} {low} {low}, {low}.
{low} {d4}{d4}{d4}{d4} {low} {low}, {d4}{d4}{d4}{d3} {low}
{low} {low}.{d2}@mail{d1}.example.com {low} {low}
{low} https://{low}.example.com/{low}/{d4}?page={d1}&ref={low} {low}
{low} {d1} {low} {d2} {low} {d3} {low} {d4} {low}
one | two | three | four | Five, six: seven; (eight) "nine" ten...
{low} | {low} | {low}: {low} | {low} = {low} | {low}
Copyright (c) {d4} {low} {low}. Licensed under the {low} License, Version 2.0 (the "License");
a long wordthatgoesonandonwithoutanyendatall and another
plain text of some words, as most lines have it.
Und noch ein Satz mit Wörtern, été à l'école, mañana.
total {d4}{d4}{d3} units in store {d3}
sha {d4} of table A{d3} and B-{d3}
"""
CUES = ("token", "password", "key", "secret", "passwd", "api", "call", "phone", "tel", "mobile", "=", ":", "ssn", "security", "iban",
        "account", "passport")


def _mask(test) -> np.ndarray:
    return np.array([test(chr(c)) if c < 128 else False for c in range(256)])


LOWER, UPPER, DIGIT = (_mask(lambda c, a=a, b=b: a <= c <= b) for a, b in ("az", "AZ", "09"))
SIGN, LINK, HEX = _mask(lambda c: c in "=:"), _mask(lambda c: c in "-()+. "), _mask(lambda c: c in "0123456789abcdef")
N_CUES = len(CUES) + 1
SHAPES = 2 * 3 * 6 * 2 * 2 * 2
SIZES = [0, 8, 8 + SHAPES, 8 + 2 * SHAPES, 8 + 3 * SHAPES, 8 + 3 * SHAPES + N_CUES, 8 + 3 * SHAPES + 2 * N_CUES,
         8 + 3 * SHAPES + 3 * N_CUES]


def _cue_hashes() -> np.ndarray:
    return Words(pa.array([" ".join(CUES)])).hash


def _features(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, the feature numbers of each, and the bounds of lines."""
    words = Words(texts, lower=False)
    raw, first, end = words.raw, words.first, words.end
    count = lambda mask: (lambda total: total[end] - total[first])(np.concatenate(([0], np.cumsum(mask[raw], dtype=np.int32))))
    digits, size = count(DIGIT), end - first
    shape = (count(UPPER) > 0).astype(np.int64)
    for value, levels in ((np.minimum(count(LOWER), 2), 3), (np.digitize(digits, [1, 3, 5, 9, 10]), 6), (count(SIGN) > 0, 2),
                          (count(LINK) > 0, 2), (count(HEX) == size, 2)):
        shape = shape * levels + value
    # A cue is a word without the signs at its end.
    bare = end - np.isin(raw[np.maximum(end - 1, 0)], list(b"=:.")) * (size > 1)
    name = sums(BYTE_VALUE[LOWER_BYTES[raw]], BASE, first, bare)
    cues = _cue_hashes()
    order = np.argsort(cues)
    at = np.minimum(np.searchsorted(cues[order], name), len(cues) - 1)
    cue = np.where(cues[order][at] == name, order[at] + 1, 0)
    n = len(first)
    before = lambda v, k: np.concatenate((np.zeros(min(k, n), np.int64), v[:max(n - k, 0)]))
    after = np.append(shape[1:], 0)[:n]
    columns = [np.minimum(7, np.log2(size + 1)).astype(np.int64), shape, before(shape, 1), after, cue, before(cue, 1), before(cue, 2)]
    features = np.stack([c + s for c, s in zip(columns, SIZES)], 1) if n else np.zeros((0, len(columns)), np.int64)
    feeds = np.searchsorted(first, np.flatnonzero(raw == 10))
    return words, features, np.unique(np.concatenate((words.bounds, feeds)))


def train_labeller(repeats: int = 12, seed: int = 3) -> ChainModel:
    """Fit the labeller on the labelled lines, each with several made-up values."""
    rng = np.random.default_rng(seed)
    some = lambda chars, n: "".join(rng.choice(list(chars), n))
    texts, spans = [], []
    for line in LABELLED_LINES.strip().split("\n") * repeats:
        n = int(rng.integers(12, 41))
        for name, make in (("{hex}", lambda: some("0123456789abcdef", n)), ("{mixed}", lambda: some("abcXYZ0123456789", n)),
                           ("{upper}", lambda: some("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 16)), ("{HEX}", lambda: some("0123456789ABCDEF", n)),
                           ("{short}", lambda: some("abcdefghklmnoprstu", n // 5) + some("0123456789", 1 + n % 3)),
                           ("{low}", lambda: some("aeiounrstdhlm\u00e9\u00fc", int(rng.integers(1, 13)))), ("{UP}", lambda: some("AEIOUNRSTDHLM", int(rng.integers(1, 16)))),
                           ("{tag}", lambda: some("aeiounrstdhlm", n // 6)), ("{TAG}", lambda: some("AEIOUNRSTDHLM", n // 6)),
                           ("{d1}", lambda: some("23456789", 1)), ("{d2}", lambda: some("123456789", 2)),
                           ("{d3}", lambda: some("23456789", 3)), ("{d4}", lambda: some("0123456789", 4))):
            while name in line:
                line = line.replace(name, make(), 1)
        parts = re.split(r"\[\[(\w+)\|(.*?)\]\]", line)
        text, own = parts[0], []
        for kind, value, rest in zip(parts[1::3], parts[2::3], parts[3::3]):
            own.append((len(text.encode()), len((text + value).encode()), LABELS.index(kind)))
            text += value + rest
        texts.append(text)
        spans.append(own)
    words, features, bounds = _features(pa.array(texts))
    labels = np.zeros(len(features), np.int64)
    for i, own in enumerate(spans):
        for a, b, kind in own:
            first = words.first[words.bounds[i]:words.bounds[i + 1]] - words.at[i]
            end = words.end[words.bounds[i]:words.bounds[i + 1]] - words.at[i]
            labels[words.bounds[i]:words.bounds[i + 1]][(end > a) & (first < b)] = kind
    return fit(features, labels, bounds, SIZES[-1] + N_CUES, len(LABELS), penalty=0.3)


def _luhn(digits: str) -> bool:
    twice = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in twice)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the fixed patterns; per kind from left to right without overlap."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        # The part before the sign runs back to the last match at most.
        start = at
        while start > last and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, match.end(), "email"))
        last = match.end() if match else at + 1
        at = text.find("@", last)
    if re.search("[0-9]", text):
        found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text: the id, ``fixed`` and ``spans``.

    Both are arrays of ``kind``, ``start`` and ``end`` (code points, end exclusive), by start.
    ``fixed`` has the patterns' spans; ``spans`` has them and the labeller's, where these
    overlap none. Null and empty texts have none. Every row is read alone, so repeated rows
    and null ids need no care; other columns are ignored.
    """
    python_workers_see_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_kind, model = rows.schema["id"].dataType.simpleString(), train_labeller()
    span = "array<struct<kind: string, start: int, end: int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            fixed, raw = [fixed_spans(t) for t in texts], {}
            words, features, bounds = _features(part.column("text"))
            label = model.decode(features, bounds)
            spans = [list(x) for x in fixed]
            marked = np.flatnonzero(label)
            joined = np.concatenate(([False], (np.diff(marked) == 1) & (label[marked[1:]] == label[marked[:-1]])
                                     & (words.row[marked[1:]] == words.row[marked[:-1]])))[:len(marked)]
            for group in np.split(marked, np.flatnonzero(~joined)[1:]) if len(marked) else []:
                row = words.row[group[0]]
                a, b = words.first[group[0]] - words.at[row], words.end[group[-1]] - words.at[row]
                if row not in raw:
                    raw = {row: (texts[row].encode(), 0, 0)}
                own, byte, char = raw[row]
                start = char + len(own[byte:a].decode())
                raw[row], found = (own, a, start), own[a:b].decode()
                if label[group[0]] == 1 and "=" in found:
                    start, found = start + found.index("=") + 1, found[found.index("=") + 1:]
                start += len(found) - len(found.lstrip("\"'"))
                found = found.strip("\"'").rstrip(".,;#*%&$\"'")
                end = start + len(found)
                if end > start and all(end <= s[0] or start >= s[1] for s in fixed[row]):
                    spans[row].append((start, end, LABELS[label[group[0]]]))
            shown = lambda own: [{"kind": k, "start": a, "end": b} for a, b, k in sorted(own, key=lambda s: (s[0], KINDS.index(s[2])))]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(map(shown, fixed), kind), pa.array(map(shown, spans), kind)],
                                             ["id", "fixed", "spans"])

    return rows.mapInArrow(run, f"id {id_kind}, fixed {span}, spans {span}").withColumnRenamed("id", id_col)


def documents_personal_data(spark, sf_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s.kind == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(line("fixed"), 256).alias("base_sha256"), line("spans").alias("spans"))
