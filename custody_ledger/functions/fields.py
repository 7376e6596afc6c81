"""Parse cleaned cell text into typed values. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    equal_null,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
    when,
)

from custody_ledger.schemas import MONEY_TYPE

# Sentinel values used by the site: denied bail, and the prefix of the visitation placeholder.
NO_BOND = "*NO BOND*"
VISIT_PLACEHOLDER = "Call for Visit Info"

_US_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_HEIGHT = r"\A[0-9](?:[0-9]{2}|[0-9]\z)"
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def _extract_match(text: Column | str, pattern: str) -> Column:
    """Return the matching substring, or ``''`` if there is none, which ``try_cast`` converts to null."""
    return regexp_extract(text, pattern, 0)


def us_date(text: Column | str) -> Column:
    """Parse a valid month/day/year date with a four-digit year."""
    return regexp_replace(
        _extract_match(text, _US_DATE), _US_DATE, "$3-$1-$2"
    ).try_cast("date")


def height_inches(text: Column | str) -> Column:
    """Convert one digit of feet and up to two of inches to inches (``511`` is 71), ignoring trailing text."""
    digits = _extract_match(text, _HEIGHT)
    return substring(digits, 1, 1).try_cast("int") * 12 + substring(
        digits, 2, 2
    ).try_cast("int")


def weight_pounds(text: Column | str) -> Column:
    """Parse a weight in pounds as a 32-bit integer."""
    return _extract_match(text, _INTEGER).try_cast("int")


def bail_amount(text: Column | str) -> Column:
    """Parse a decimal amount, ignoring commas and rounding to the nearest cent."""
    return _extract_match(translate(text, ",", ""), _DECIMAL).try_cast(MONEY_TYPE)


def bail_status(text: Column | str) -> Column:
    """Return ``NO_BOND`` if the text matches it exactly, otherwise null."""
    no_bond = lit(NO_BOND)
    return when(equal_null(text, no_bond), no_bond)


def charge_grade(description: Column | str) -> Column:
    """Return the first word of a charge description, which usually indicates its severity."""
    return substring_index(description, " ", 1)
