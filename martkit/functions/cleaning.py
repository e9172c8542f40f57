"""Cleaning expressions: missing-value markers, names, dates, lists and keys."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The two-character text the title files write for an unknown value.
MISSING = "\\N"

#: Upper-case English month abbreviations, January first; only these map to 1..12.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_long(c: str | Column, sentinel: str = MISSING, fill: int = 0) -> Column:
    """Typed year/runtime: the sentinel becomes ``fill``, digits their number.

    NULL stays NULL.  Any other text, signs and spaces included, stops the job
    instead of silently loading a wrong value.
    """
    c = _col(c)
    wrong = F.raise_error(F.concat(F.lit("not a number: "), c)).cast("bigint")
    return (F.when(c == F.lit(sentinel), F.lit(fill).cast("bigint"))
            .when(c.isNull(), F.lit(None).cast("bigint"))
            .when(c.rlike(r"\A[0-9]+\z"), c.cast("bigint"))
            .otherwise(wrong))


def _tokens(name: Column) -> Column:
    # Split on each single U+0020; repeated or edge spaces give empty tokens.
    return F.split(name, " ", -1)


def first_and_second_name(name: str | Column, missing: str = MISSING) -> tuple[Column, Column]:
    """(first token, second token) of a name; second is ``missing`` for one token."""
    name = _col(name)
    parts = _tokens(name)
    first = F.try_element_at(parts, F.lit(1))
    second = (F.when(name.isNull(), F.lit(None).cast("string"))
              .when(F.size(parts) >= 2, F.try_element_at(parts, F.lit(2)))
              .otherwise(F.lit(missing)))
    return first, second


def first_and_last_name(name: str | Column, missing: str = MISSING) -> tuple[Column, Column]:
    """(first token, final token) of a name; final is ``missing`` for one token."""
    name = _col(name)
    parts = _tokens(name)
    first = F.try_element_at(parts, F.lit(1))
    last = (F.when(name.isNull(), F.lit(None).cast("string"))
            .when(F.size(parts) >= 2, F.try_element_at(parts, F.lit(-1)))
            .otherwise(F.lit(missing)))
    return first, last


def month_number(month: str | Column) -> Column:
    """1..12 for exactly ``JAN``..``DEC``; NULL for anything else, lower case included."""
    pairs = []
    for i, abbr in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(abbr), F.lit(i).cast("bigint")]
    return F.try_element_at(F.create_map(*pairs), _col(month))


def release_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Calendar date from parts; NULL when a part is unknown or the date does not exist."""
    text = F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string"),
                    F.lit("-"), _col(day).cast("string"))
    return F.try_to_date(text, "y-M-d")


def day_ordinal(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Sortable pseudo-day ``year*365 + (month-1)*30 + day``; NULL if a part is NULL.

    It is computed even for impossible dates, and Jan 31 and Feb 1 collide.
    """
    return (_col(year) * 365 + (_col(month) - 1) * 30 + _col(day)).cast("bigint")


def list_tokens(packed: str | Column, sep: str = ",") -> Column:
    """Array of the tokens of a packed list, split on every separator, untrimmed."""
    return F.split(_col(packed), sep, -1)


def content_key(value: str | Column) -> Column:
    """Lowercase hex SHA-1 of the value's UTF-8 bytes: a stable content-hash key."""
    return F.sha1(F.encode(_col(value), "UTF-8"))


def _plain_letters() -> tuple[str, str]:
    """Lower-case letters with a mark, and beside each the letter that its Unicode name puts the mark on."""
    marked, plain = [], []
    for code in range(0xC0, 0x2000):
        name, mark, _ = unicodedata.name(chr(code), "").partition(" WITH ")
        if mark and "SMALL LETTER" in name:
            try:
                plain.append(unicodedata.lookup(name))
                marked.append(chr(code))
            except KeyError:  # no letter without the mark exists
                continue
    return "".join(marked), "".join(plain)


def match_text(c: str | Column) -> Column:
    """Text reduced to what people mean by the same name.

    Case and marks on letters are gone (é and ø become e and o), and every run of
    characters other than letters and digits is one space, none at the ends.
    """
    marked, plain = _plain_letters()
    lower = F.replace(F.lower(_col(c)), F.lit("ß"), F.lit("ss"))  # upper case writes it SS
    letters = F.regexp_replace(F.translate(lower, marked, plain), r"\p{M}+", "")
    return F.trim(F.regexp_replace(letters, r"[^\p{L}\p{Nd}]+", " "))
