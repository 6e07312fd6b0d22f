"""Snippets for writing reference SQL (DuckDB dialect) that rounds exactly.

The reference SQL beside each report restates its result independently of Spark. These
builders spell out the same exact rounding in plain integer arithmetic.
"""

from __future__ import annotations


def units_sql(col: str, scale: int = 8) -> str:
    """A double as a whole number of ``10**-scale`` units."""
    return f"TRY_CAST(round({col} * {10 ** scale}) AS HUGEINT)"


def round_ratio_sql(num: str, den: str, places: int, half_even: bool = True) -> str:
    """Exact rounding of ``num / den`` (integral expressions, ``den`` > 0) to ``places``."""
    a = f"(abs({num}) * {10 ** places})"
    q = f"({a} // ({den}))"
    r = f"({a} % ({den}))"
    if half_even:
        bump = f"CASE WHEN 2 * {r} > ({den}) THEN 1 WHEN 2 * {r} = ({den}) THEN {q} % 2 ELSE 0 END"
    else:
        bump = f"CASE WHEN 2 * {r} >= ({den}) THEN 1 ELSE 0 END"
    return (f"CASE WHEN ({den}) > 0 THEN (CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * "
            f"CAST({q} + {bump} AS DOUBLE) / {float(10 ** places)} END")


def exact_mean_sql(col: str, places: int, half_even: bool = True, scale: int = 8) -> str:
    """Aggregate: exact mean of ``col`` rounded to ``places``."""
    return round_ratio_sql(f"sum({units_sql(col, scale)})",
                           f"(count({col}) * CAST({10 ** scale} AS HUGEINT))", places, half_even)


def trim_sql(col: str) -> str:
    """Trim Unicode white space at both ends (DuckDB regex is RE2)."""
    ws = "[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
    return f"regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g')"
