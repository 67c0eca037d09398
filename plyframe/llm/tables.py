"""Where the text jobs read from, and where they keep intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from plyframe.session import checkpoint_dir
from plyframe.sources.tables import read_table

#: Whether Spark deletes what a query shuffled as soon as the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_columns(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table, whatever else it holds."""
    return read_table(spark, base_dir, name).select(*columns)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a scan of what was written.

    Later steps then neither compute it again nor lose it with an executor, and
    Spark knows its size, so that it broadcasts the table in joins only while it is small.
    What was shuffled for the table is deleted once it is written, so that the disk only has
    to hold the shuffles of one table at a time.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, True)
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
