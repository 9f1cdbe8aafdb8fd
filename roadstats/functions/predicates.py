"""Column expressions shared by the analyses.

All comparisons are exact (case-, space- and accent-sensitive) unless a
function says otherwise, and NULL never satisfies a predicate.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Injury severity codes that count as hurt: three injury levels and death.
INJURY_LEVELS = ("POSSIBLE INJURY", "NON-INCAPACITATING INJURY",
                 "INCAPACITATING INJURY", "KILLED")
INJURED_ONLY = ("POSSIBLE INJURY", "NON-INCAPACITATING INJURY",
                "INCAPACITATING INJURY")
# Body styles counted as two-wheelers.
MOTORCYCLE_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")
# Damage scale codes at level 5 or more.
SEVERE_DAMAGE_LEVELS = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")
# Endorsement placeholders that do not show a licensed driver.
ENDORSEMENT_PLACEHOLDERS = ("NONE", "UNKNOWN", "UNLICENSED")

# A vehicle identification number: 17 characters, upper-case letters other
# than I, O and Q, or digits.
VIN_PATTERN = "^[A-HJ-NPR-Z0-9]{17}\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(**values: object) -> Column:
    """AND of exact equality tests, ``matches(prsn_gndr_id="MALE", ...)``."""
    terms = [F.col(name) == F.lit(value) for name, value in values.items()]
    return reduce(lambda a, b: a & b, terms)


def is_in(c: str | Column, values: Iterable[object]) -> Column:
    """Value is one of ``values``; NULL fails."""
    return _col(c).isin(list(values))


def not_in(c: str | Column, values: Iterable[object]) -> Column:
    """Value is not NULL and equals none of ``values``."""
    col = _col(c)
    return col.isNotNull() & ~col.isin(list(values))


def any_in(cols: Iterable[str | Column], values: Iterable[object]) -> Column:
    """True when any of ``cols`` is in ``values``; one hit is enough even if
    another column is NULL."""
    vals = list(values)
    terms = [F.coalesce(_col(c).isin(vals), F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, terms)


def mentions(c: str | Column, word: str) -> Column:
    """Lower-cased text contains ``word`` anywhere (no word boundaries, no
    accent or width folding); NULL fails."""
    return F.lower(_col(c)).contains(word.lower())


def is_valid_vin(c: str | Column) -> Column:
    """Vehicle identification number of valid shape; NULL gives NULL."""
    return _col(c).rlike(VIN_PATTERN)


def age_band(c: str | Column) -> Column:
    """Age band label: 0-15, 16-24, 25-44, 45-64, 65+ or unknown."""
    age = _col(c)
    return (F.when(age.isNull(), "unknown")
            .when(age <= 15, "0-15")
            .when(age <= 24, "16-24")
            .when(age <= 44, "25-44")
            .when(age <= 64, "45-64")
            .otherwise("65+"))


def normalise_text(c: str | Column) -> Column:
    """Trim Unicode white space, collapse inner runs to one space and
    upper-case.  Invisible characters that are not white space stay."""
    col = _col(c)
    trimmed = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, r"(?U)\s+", " "))
