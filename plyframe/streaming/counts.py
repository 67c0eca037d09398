"""Continuously updated counts: popularity outcomes and report requests per hour.

Both are stateful streaming aggregations whose state lives in the stream
checkpoint, so a restart resumes without counting a row twice. Every batch
rewrites the (small, bounded) result table from the full aggregate.
Rows that arrive late still count: no watermark drops them unless one is
asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plyframe.functions.openings import strip_ws
from plyframe.operators.dims import listed_families
from plyframe.operators.popularity import BUCKET, popularity_games
from plyframe.schema import POSITION_QUERIES, STORED_GAMES
from plyframe.sources.landed import landed_rows


def _overwrite(output: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)
    return run


def _start(agg: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite(output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def popularity_counts(games: DataFrame, families: DataFrame) -> DataFrame:
    """Games and outcomes per bucket and listed family; works on a stream or a table."""
    g = popularity_games(games).withColumnRenamed("family", "name")
    listed = listed_families(families, "popularity").withColumnRenamed("family", "name")
    return g.join(listed, "name", "left_semi").groupBy(*BUCKET, "name", "color").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("result_value") == 1).cast("long").alias("white_wins"),
        F.count_if(F.col("result_value") == 0).cast("long").alias("draws"),
        F.count_if(F.col("result_value") == -1).cast("long").alias("black_wins"))


def start_popularity(spark: SparkSession, landing: str, families: DataFrame, output: str,
                     checkpoint: str, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Keep popularity counts current over games-table files landing in ``landing``."""
    games = landed_rows(spark, landing, STORED_GAMES, files_per_batch)
    return _start(popularity_counts(games, families), output, checkpoint, available_now)


def request_counts(queries: DataFrame, watermark: str | None = None) -> DataFrame:
    """Requests per UTC hour and report type (trimmed, lower case)."""
    if watermark:
        queries = queries.withWatermark("asked_at", watermark)
    hourly = queries.groupBy(F.window("asked_at", "1 hour").alias("w"),
                             F.lower(strip_ws(F.col("report"))).alias("report"))
    return hourly.agg(F.count(F.lit(1)).alias("requests")).select(
        F.col("w.start").alias("window_start"), "report", "requests")


def start_request_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         files_per_batch: int | None = None, watermark: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Count report requests per hour over request files landing in ``landing``."""
    queries = landed_rows(spark, landing, POSITION_QUERIES, files_per_batch)
    return _start(request_counts(queries, watermark), output, checkpoint, available_now)
