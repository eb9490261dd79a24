"""Parse point text such as ``POINT (lon lat)`` into two doubles.

A point is accepted when the whole text is: optional white space, an optional
upper-case ``POINT`` followed by optional spaces and ``(``, two decimal numbers
(optional sign, fraction and exponent) separated by white space, an optional
``)`` and optional white space. The first number is the longitude. Anything
else - ``POINT EMPTY``, lower-case ``point``, commas, three numbers, ``nan``,
``inf``, junk - gives NULL for both numbers, as does a number that is not
finite or lies outside [-180, 180] (longitude) or [-90, 90] (latitude).

Everything is a native regular-expression column, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal number: sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER = r"([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)"

# A whole point text; group 1 is the longitude, group 2 the latitude.
POINT_PATTERN = r"^\s*(?:POINT\s*\()?\s*" + NUMBER + r"\s+" + NUMBER + r"\s*\)?\s*\z"

# Marks a text the pattern rewrote; a point text can never start with it.
_MATCHED = "\u0001"


def point_lon_lat(text: Column) -> tuple[Column, Column]:
    """Return ``(lon, lat)`` double columns parsed from point text.

    One regular-expression pass per text: a match is rewritten to a marker
    followed by the two numbers, anything else comes back unchanged.
    """
    rewritten = F.regexp_replace(text, POINT_PATTERN, _MATCHED + "$1 $2")
    matched = rewritten != text
    numbers = F.substr(rewritten, F.lit(2))
    lon = F.substring_index(numbers, " ", 1).try_cast("double")
    lat = F.substring_index(numbers, " ", -1).try_cast("double")
    valid = matched & (F.abs(lon) <= 180.0) & (F.abs(lat) <= 90.0)
    return F.when(valid, lon), F.when(valid, lat)


def clean_point_text(text: Column) -> Column:
    """Rewrite valid point text to ``POINT (lon lat)``; NULL when the text is invalid.

    The numbers are the tokens as written (``0.857659e1`` stays as is), never a
    double printed back, so no digits are gained or lost.
    """
    rewritten = F.regexp_replace(text, POINT_PATTERN, _MATCHED + "$1 $2")
    numbers = F.substr(rewritten, F.lit(2))
    lon, lat = point_lon_lat(text)
    return F.when(lon.isNotNull(), F.concat(F.lit("POINT ("), numbers, F.lit(")")))
