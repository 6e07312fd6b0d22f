"""Small lookup tables as lookups.

Theme rules, lexicons, stop words and word forms are lookup tables of fixed size.
Rather than exploding every review's tokens and shuffling them back together, a small
table is turned into a literal that each task holds; every lookup is then a narrow, per-row
expression. Up to ``SMALL_ENTRIES`` keys are a set and a map. More are dealt by their hash into
an array of small maps, so that a lookup reads a few keys however large the dictionary is. The
size is checked first: a table above ``max_entries`` is looked up by a join instead.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALL_ENTRIES = 1_000  # map lookups read entry by entry
DEFAULT_MAX_ENTRIES = 200_000  # held by every task; a few dozen megabytes
KEYS_PER_MAP = 2


class TableTooLarge(ValueError):
    """A lookup table exceeds the size allowed for an in-task lookup."""


def collect_bounded(df: DataFrame, max_rows: int) -> list:
    """Collect at most ``max_rows`` rows; raise ``TableTooLarge`` when there are more."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TableTooLarge(f"lookup table has more than {max_rows} rows")
    return rows


class TokenTable:
    """A ``key -> value`` lookup table for per-token lookups.

    A table of at most ``max_entries`` keys is held in every task. For up to ``SMALL_ENTRIES``
    keys, membership is tested with ``isin``, which the optimizer turns into a hash-set probe
    (``InSet``), and only tokens that are keys pay for the map lookup of their value (Spark map
    lookups scan keys one by one). A larger one is an array of small maps, addressed by the
    token's hash. A table above ``max_entries`` stays a DataFrame and token arrays are looked up
    by a join: explode with positions, join, regroup per row (see :meth:`aligned`).
    """

    def __init__(self, keys: list, values: list | None, key_type: str, value_type: str | None,
                 frame: DataFrame | None = None, places: list[int] | None = None):
        self.keys = keys
        self.key_type = key_type
        self.value_type = value_type
        self.frame = frame
        self.maps = None
        if places is not None:
            maps: list[dict] = [{} for _ in range(len(keys) // KEYS_PER_MAP)]
            for key, value, place in zip(keys, values or [True] * len(keys), places):
                maps[place % len(maps)][key] = value
            # One constant text, which the optimizer turns into a literal once.
            self.maps = F.from_json(F.lit(json.dumps(maps)), f"array<map<string,{value_type or 'boolean'}>>"), len(maps)
        if values is None or not keys or places is not None:
            self.mapping = None
        else:
            self.mapping = F.map_from_arrays(F.lit(keys).cast(f"array<{key_type}>"),
                                             F.lit(values).cast(f"array<{value_type}>"))

    @classmethod
    def of(cls, df: DataFrame, key: str, value: str | None = None,
           max_entries: int | None = None) -> "TokenTable":
        """Collect ``df`` when it has at most ``max_entries`` rows (default
        ``DEFAULT_MAX_ENTRIES`` of this module), else keep it for joins.

        Duplicate keys keep one value (the smallest).
        """
        if max_entries is None:
            max_entries = DEFAULT_MAX_ENTRIES
        cols = [key] if value is None else [key, value]
        src = df.select(*cols, F.hash(key).alias("_place")).where(F.col(key).isNotNull())
        key_type = df.schema[key].dataType.simpleString()
        value_type = None if value is None else df.schema[value].dataType.simpleString()
        try:
            rows = collect_bounded(src, max_entries)
        except TableTooLarge:
            val = F.lit(True) if value is None else F.col(value)
            frame = src.groupBy(F.col(key).alias("_k")).agg(F.min(val).alias("_v"))
            return cls([], None, key_type, value_type or "boolean", frame=frame)
        mapping: dict = {}
        for r in sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r)):
            mapping.setdefault(r[0], (None if value is None else r[1], r["_place"]))
        keys = sorted(mapping)
        values = None if value is None else [mapping[k][0] for k in keys]
        places = [mapping[k][1] for k in keys] if len(keys) > SMALL_ENTRIES and key_type == "string" else None
        return cls(keys, values, key_type, value_type, places=places)

    @property
    def in_task(self) -> bool:
        """True when the table is held in every task (no join needed)."""
        return self.frame is None

    def contains(self, token: Column) -> Column:
        """True when ``token`` is a key (false for null). Only for tables held in tasks."""
        self._require_in_task()
        if self.maps:
            return F.coalesce(F.map_contains_key(self._map_of(token), token), F.lit(False))
        if not self.keys:
            return F.lit(False)
        return F.coalesce(token.isin(self.keys), F.lit(False))

    def get(self, token: Column, default: Column | None = None) -> Column:
        """The value of ``token``, or ``default`` (null if not given) when it is not a key.

        Only for tables held in tasks.
        """
        self._require_in_task()
        if self.maps:
            hit = F.try_element_at(self._map_of(token), token)
            return hit if default is None else F.coalesce(hit, default)
        if self.mapping is None:
            return default if default is not None else F.lit(None)
        hit = F.when(token.isin(self.keys), F.try_element_at(self.mapping, token))
        return hit if default is None else F.coalesce(hit, default)

    def _map_of(self, token: Column) -> Column:
        maps, count = self.maps
        return F.get(maps, F.pmod(F.hash(token), F.lit(count)))

    def _require_in_task(self) -> None:
        if not self.in_task:
            raise TableTooLarge("table is looked up by a join; use TokenTable.aligned")

    def aligned(self, df: DataFrame, tokens: str, out: str, row_key: str = "ingest_seq",
                present: bool = False) -> DataFrame:
        """Add ``out``: for each token of the array ``tokens``, its value (or, with
        ``present``, whether it is a key), aligned position by position.

        ``row_key`` must identify rows uniquely; it is only used by the join path.
        """
        if self.in_task:
            if present:
                return df.withColumn(out, F.transform(F.col(tokens), lambda t: self.contains(t)))
            return df.withColumn(out, F.transform(F.col(tokens), lambda t: self.get(t)))
        exploded = df.select(row_key, F.posexplode_outer(tokens).alias("_p", "_k"))
        hits = exploded.join(self.frame, "_k", "left")
        val = F.col("_v").isNotNull() if present else F.col("_v")
        regrouped = (hits.groupBy(row_key)
                     .agg(F.array_sort(F.collect_list(F.struct(F.col("_p"), val.alias("_v")))).alias("_a")))
        values = F.transform(F.filter(F.col("_a"), lambda x: x["_p"].isNotNull()), lambda x: x["_v"])
        return df.join(regrouped.select(row_key, values.alias(out)), row_key, "left")
