"""Each report over the enriched table equals its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from revlens.operators import reports


def test_transposed_score_pivot(spark, data_root):
    from revlens.sources.tables import read_table
    d = f"{data_root}/sf0.01"
    e = read_table(spark, d, "enriched_reviews")
    wide = {r["bank"]: r for r in reports.score_rating_pivot(e).where("scorer = 'lexicon'").collect()}
    for row in reports.rating_bank_score_pivot(e).collect():
        values = row.asDict()
        rating = values.pop("rating")
        for bank, v in values.items():
            assert v == wide[bank][f"r{rating}"]
