"""Text column expressions: script detection, Unicode white space, slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ethiopic block, U+1200..U+137F.
ETHIOPIC_CLASS = "[\\x{1200}-\\x{137F}]"

# White space as Python's ``str.isspace`` defines it (Java's ``\s`` alone is ASCII only).
UNICODE_SPACE = ("[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                 "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")

# ASCII punctuation, as Python's ``string.punctuation``.
ASCII_PUNCT = "[!\"#$%&'()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]"


def has_ethiopic(text: Column) -> Column:
    """True when the text holds at least one Ethiopic code point; false for null text."""
    return F.coalesce(text.rlike(ETHIOPIC_CLASS), F.lit(False))


def trim_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(text, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def split_space(text: Column) -> Column:
    """Split on runs of Unicode white space, dropping empty pieces."""
    return F.filter(F.split(text, f"{UNICODE_SPACE}+"), lambda t: t != F.lit(""))


def strip_punct(token: Column) -> Column:
    """Remove leading and trailing ASCII punctuation from a token."""
    return F.regexp_replace(token, f"^{ASCII_PUNCT}+|{ASCII_PUNCT}+$", "")


def bank_slug(bank: Column) -> Column:
    """Output name of a bank: lower-cased, each space replaced by an underscore."""
    return F.replace(F.lower(bank), F.lit(" "), F.lit("_"))
