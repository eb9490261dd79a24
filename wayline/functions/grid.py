"""Grid cells: a coordinate rounded to a fixed number of decimals.

Spark's ``round`` on a double rounds the shortest decimal form of the value
half away from zero (8.65 gives 8.7, -0.25 gives -0.3) and never yields -0.0,
which is exactly the cell rule the reports use. One decimal is about 11 km.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_DECIMALS = 1

# Half the cell width, widened a little: a point whose cell lies in [lo, hi]
# lies in [lo - CELL_MARGIN, hi + CELL_MARGIN]. Used for pushdown-friendly
# pre-filters on the raw coordinates.
CELL_MARGIN = 0.0501


def cell(coordinate: Column, decimals: int = CELL_DECIMALS) -> Column:
    """The grid cell of a coordinate; NULL stays NULL."""
    return F.round(coordinate, decimals)
