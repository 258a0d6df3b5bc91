"""Date and time column expressions, all independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_sub,
    expr,
    from_csv,
    lit,
    next_day,
    regexp_replace,
    sequence,
    trunc,
    when,
)

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_DAY_FIRST_DATE = f"([0-9]{{1,2}})[./-]([0-9]{{1,2}})[./-]({_YEAR})"
_TIME = " [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"

# Datetime pattern token for each ISO timestamp field, mapped to the separator that precedes it.
_ISO_FIELDS = {
    "yyyy": "",
    "MM": "-",
    "dd": "-",
    "HH": " ",
    "mm": ":",
    "ss": ":",
    "SSSSSS": ".",
}


def parse_day_first(text: Column) -> Column:
    """Parse ``31.01.2021 09:05:00``, ``31/1/2021 9:05`` or ``2021-01-31`` as ``timestamp_ntz``.

    Returns null for other formats and invalid dates or times. Input is never parsed month-first.
    """
    well_formed = text.rlike(rf"\A(?:{_DAY_FIRST_DATE}|{_ISO_DATE})(?:{_TIME})?\z")
    year_first = regexp_replace(text, rf"\A{_DAY_FIRST_DATE}", "$3-$2-$1")
    return when(well_formed, year_first.try_cast("timestamp_ntz"))


def parse_formatted(text: Column, formats: Sequence[str]) -> Column:
    """Parse a ``timestamp_ntz`` with the first matching Spark datetime pattern, or return null.

    The CSV parser is the only built-in that neither fails on malformed input nor applies a time
    zone. It is slow, especially on a mismatch, so it only runs on values that may match and that
    the cast-based fast path cannot parse.
    """

    def try_parse(pattern: str) -> Column:
        options = {"sep": "\x01", "quote": "", "timestampNTZFormat": pattern}
        parsed = from_csv(text, "moment timestamp_ntz", options)["moment"]
        may_match = _has_separators_of(text, pattern)
        return coalesce(_parse_by_position(text, pattern), when(may_match, parsed))

    return coalesce(*map(try_parse, formats))


def _parse_by_position(text: Column, pattern: str) -> Column:
    """Parse a fixed-width timestamp if the pattern has only ISO fields (any order), else null."""
    unquoted_pattern = pattern.replace("'T'", "T")
    tokens = re.findall("y+|M+|d+|H+|m+|s+|S+|.", unquoted_pattern, re.DOTALL)
    fields = [token for token in tokens if token not in "-./: T"]
    expected_fields = list(_ISO_FIELDS)[: len(fields)]
    if "mm" not in fields or sorted(fields) != sorted(expected_fields):
        return moment(None)
    regex = "".join(
        "[0-9]" * len(token) if token in fields else f"[{token}]" for token in tokens
    )
    parts = []
    for field in expected_fields:
        parts += [
            lit(_ISO_FIELDS[field]),
            text.substr(unquoted_pattern.index(field) + 1, len(field)),
        ]
    return when(text.rlike(rf"\A{regex}\z"), concat(*parts).try_cast("timestamp_ntz"))


def _has_separators_of(text: Column, pattern: str) -> Column:
    """Check that ``text`` has, in order, the separators before the pattern's optional sections."""
    separators = [char for char in pattern.partition("[")[0] if char in "-./:"]
    return text.rlike(r"\A" + "".join(f"[^{sep}]*+[{sep}]" for sep in separators))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, or return null."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def format_iso_date(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_col.cast("string")


def week_ending(date_col: Column | str) -> Column:
    """Return the Sunday on or after a date, which identifies its Monday-to-Sunday week."""
    return next_day(date_sub(date_col, 1), "Sun")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def date_range(start: Column, end: Column, step: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    return when(start <= end, sequence(start, end, expr(f"INTERVAL {step} DAYS")))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two ``timestamp_ntz`` values, ignoring DST changes."""
    return (end - start).cast("decimal(24,6)").cast("double") / 3600


def moment(text: str | None) -> Column:
    """Build a ``timestamp_ntz`` literal. A Python datetime would be shifted by the local zone."""
    return lit(text).cast("timestamp_ntz")
