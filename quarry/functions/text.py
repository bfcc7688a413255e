"""String column functions used when cleaning scraped and typed-in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any white space at either end, including tabs and newlines (``trim`` only removes spaces).
_OUTER_SPACE = r"^\s+|\s+$"


def strip_outer_space(c: Column) -> Column:
    """Remove white space of any kind from both ends; NULL stays NULL."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def normalise_key(c: Column) -> Column:
    """Lower-cased, outer-space-stripped text for matching names across sources."""
    return F.lower(strip_outer_space(c))


def parse_locale_number(c: Column, thousands: str = ".", decimal: str = ",") -> Column:
    """Read numbers written like ``12.345.678`` or ``45,30``; anything else gives NULL."""
    no_groups = F.replace(c, F.lit(thousands), F.lit(""))
    dotted = F.replace(no_groups, F.lit(decimal), F.lit("."))
    text = strip_outer_space(dotted)
    numeric = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(numeric, text.try_cast("double"))
