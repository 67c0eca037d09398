"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plyframe.schema import PGN_LINES, POSITION_QUERIES, STORED_GAMES

_SCHEMAS = {
    "stored_games": STORED_GAMES,
    "pgn_lines": PGN_LINES,
    "position_queries": POSITION_QUERIES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Tables with a known layout are read with an explicit schema, so column
    pruning and filter pushdown reach the scan and no schema is inferred.
    """
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
