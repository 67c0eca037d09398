"""Small dimension tables: the opening families listed by each report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_families(families: DataFrame, report: str) -> DataFrame:
    """Family names listed for ``report`` ('popularity' or 'heatmap'), one column ``family``.

    Spark broadcasts the list in joins as long as its files are small.
    """
    flag = {"popularity": "popularity_list", "heatmap": "heatmap_list"}[report]
    return families.where(F.col(flag)).select("family").distinct()
