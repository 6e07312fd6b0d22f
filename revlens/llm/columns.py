"""Column helpers for work on arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once for each row.

    Without this, an array that a lambda refers to is computed anew for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
