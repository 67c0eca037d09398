"""Which documents models may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from learning: the checksum of its key falls in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))


def sampled_keys(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> list[tuple]:
    """Up to ``per_label`` (key, label) pairs for each label, the same ones on every run."""
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    return [tuple(r) for r in rows.select(key, label).withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= per_label).select(key, label).collect()]
