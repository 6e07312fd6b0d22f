"""Distribution statistics against NumPy, and independence from input partitioning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import clean
from revlens.plans import reporting
from revlens.sources.tables import read_table
from tests.bruteforce import table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_density_matches_numpy(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    by_bank: dict[str, list[float]] = {}
    for r in table(d, "enriched_reviews"):
        if r["lexicon_score"] is not None and r["bank"] is not None:
            by_bank.setdefault(r["bank"].strip(), []).append(r["lexicon_score"])
    want = {}
    for bank, xs in by_bank.items():
        x = np.array(xs)
        if len(x) < 2 or x.std(ddof=1) == 0:
            continue
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        dens = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        for k in range(200):
            want[(bank, k + 1)] = (grid[k], dens[k])
    got = {(r["bank"], r["point"]): (r["x"], r["density"]) for r in reporting.score_density(spark, d).collect()}
    assert set(got) == set(want)
    for key, (x, dens) in want.items():
        assert math.isclose(got[key][0], x, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[key][1], dens, rel_tol=1e-7, abs_tol=1e-12)


def test_approx_quartiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    by_bank: dict[str, list[float]] = {}
    for r in table(d, "enriched_reviews"):
        if r["lexicon_score"] is not None:
            by_bank.setdefault(r["bank"].strip(), []).append(r["lexicon_score"])
    for r in reporting.approx_score_quartiles(spark, d).collect():
        xs = sorted(by_bank[r["bank"]])
        n = len(xs)
        assert r["n"] == n
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_cleaning_does_not_depend_on_partitioning(spark, data_root, parts):
    d = f"{data_root}/odd"
    store = read_table(spark, d, "store_reviews")
    shuffled = store.repartition(parts, F.rand(seed=parts))
    args = (read_table(spark, d, "bank_apps"), read_table(spark, d, "translations"))
    base = sorted(tuple(r) for r in clean.clean_reviews(store, *args).collect())
    again = sorted(tuple(r) for r in clean.clean_reviews(shuffled, *args).collect())
    assert base == again
    ids = {r["ingest_seq"]: r["review_id"] for r in clean.gapless_ids(
        clean.clean_reviews(shuffled, *args).select("ingest_seq"), bucket_width=7).collect()}
    assert sorted(ids.values()) == list(range(1, len(ids) + 1))
    assert [ids[k] for k in sorted(ids)] == list(range(1, len(ids) + 1))
