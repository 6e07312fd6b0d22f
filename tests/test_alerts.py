"""Sentiment alerts: the rule by hand, and the stream against a computation over all rows at once."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest

from revlens.operators.alerts import daily_sums, sentiment_alerts


def rounded(x):
    if x is None:
        return None
    scaled = x * 10_000
    low = scaled.numerator // scaled.denominator
    rest = scaled - low
    return float(Decimal(low + (rest > Fraction(1, 2) or (rest == Fraction(1, 2) and low % 2))) / 10_000)


def plainly(rows):
    """Alerts from (bank, date, score) rows."""
    days = defaultdict(list)
    for bank, date, score in rows:
        if bank is not None and date is not None:
            days[bank, date].append(Fraction(Decimal(repr(score)).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)))
    out = set()
    for (bank, date), own in days.items():
        past = [s for d in range(1, 8) for s in days.get((bank, date - dt.timedelta(d)), [])]
        mean, base = sum(own) / len(own), sum(past) / len(past) if past else None
        out.add((bank, date, len(own), rounded(mean), rounded(base), base is not None and mean <= base - Fraction(1, 5)))
    return out


def test_rule_by_hand(spark):
    day = lambda d: dt.date(2025, 3, d)
    rows = [("A", day(1), 0.5), ("A", day(8), 0.3), ("A", day(9), 0.1001), ("A", day(10), 0.1), ("A", day(20), -1.0),
            ("B", day(9), -0.9), (None, day(9), 0.1), ("A", None, 0.1)]
    got = sentiment_alerts(daily_sums(spark.createDataFrame(rows, "bank string, date date, lexicon_score double")))
    assert {tuple(r) for r in got.collect()} == plainly(rows)
    assert {(r.date.day, r.alert) for r in got.where("bank = 'A'").collect()} == {(1, False), (8, True), (9, False), (10, False), (20, False)}
