"""String expressions: Unicode-aware trimming, release years and catalog genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is ASCII-only unless UNICODE_CHARACTER_CLASS ((?U)) is on.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# The genre text that stands for "no genres".
NO_GENRES = "(no genres listed)"


def col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def release_year(title: Column | str) -> Column:
    """The first ``(dddd)`` anywhere in the title, four ASCII digits, as an int; else null."""
    digits = F.regexp_extract(col(title), r"\(([0-9]{4})\)", 1)
    return F.when(digits != "", digits.cast("int"))


def genre_list(genres: Column | str) -> Column:
    """Distinct non-empty pipe-separated tokens in order of first appearance, without the
    no-genres marker. Null text gives an empty list, never null."""
    tokens = F.split(F.coalesce(col(genres), F.lit("")), r"\|")
    kept = F.filter(tokens, lambda t: (t != "") & (t != NO_GENRES))
    return F.array_distinct(kept)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, floored."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(1_000_000)).cast("bigint")
