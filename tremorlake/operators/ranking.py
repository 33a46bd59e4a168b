"""Top-k ranking of the batch view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of region-year rows the batch layer reports as its top list.
TOP_K = 20


def top_region_years(view: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k (region, year) rows with the most quakes.

    Ties are broken by region, then year, in code point order, so the set of rows is unique.
    A sort followed by a limit plans as ``TakeOrderedAndProject``: each task keeps its own top
    k and only those reach the final merge, with no full sort of the view.
    """
    return view.orderBy(F.col("num_quakes").desc(), F.col("region").asc(), F.col("year").asc()).limit(k)
