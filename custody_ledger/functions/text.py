"""Cleaning of cell texts and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

# Every Unicode white-space character, and the separators U+001C to U+001F.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# The site separates the lines of a cell by CR, LF, tab or a no-break space.
_BREAKS = r"\r\n\t\xa0"
_TRIMMED_LINE = f"[^{_BREAKS}, ](?:[^{_BREAKS}]*[^{_BREAKS}, ])?"

# The name that the site shows for anyone it could not identify.
UNKNOWN_NAME = "UNKNOWN, UNKNOWN"


def clean_text(text: Column | str) -> Column:
    """The text without outer white space of any kind; ``trim`` removes plain spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def lines(text: Column | str) -> Column:
    """The non-empty lines of a cleaned cell, without commas and spaces at their ends, repeats kept."""
    return regexp_extract_all(text, lit(_TRIMMED_LINE), 0)


def distinct_lines(text: Column | str) -> Column:
    """Like ``lines``, with only the first of equal lines."""
    return array_distinct(lines(text))


def collapse_lines(text: Column | str) -> Column:
    """The distinct lines of a cleaned cell as one line."""
    return array_join(distinct_lines(text), " ")


def person_name(name: Column | str) -> Column:
    """A name in upper case with single spaces, or null where it identifies nobody."""
    normal = trim(regexp_replace(upper(name), " +", " "))
    return when(~normal.isin("", UNKNOWN_NAME), normal)
