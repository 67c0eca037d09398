"""Schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

MOVE = T.StructType([
    T.StructField("move", T.StringType()),
    T.StructField("eval", T.DoubleType()),
    T.StructField("tag", T.StringType()),
    T.StructField("label", T.StringType()),
])
MOVES = T.ArrayType(MOVE)

STORED_GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("utc_date", T.StringType()),
    T.StructField("time_control_raw", T.StringType()),
    T.StructField("white_elo", T.IntegerType()),
    T.StructField("black_elo", T.IntegerType()),
    T.StructField("result_raw", T.StringType()),
    T.StructField("eco", T.StringType()),
    T.StructField("opening", T.StringType()),
    T.StructField("moves", MOVES),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PGN_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

POSITION_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("report", T.StringType()),
    T.StructField("time_control", T.StringType()),
    T.StructField("rating_bracket", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("opening", T.StringType()),
    T.StructField("pgn_text", T.StringType()),
])

# Columns of the games table written by the ingest (partitioned by ``source``).
INGESTED_GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("utc_date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("time_control_raw", T.StringType()),
    T.StructField("time_control", T.StringType()),
    T.StructField("white_elo", T.IntegerType()),
    T.StructField("black_elo", T.IntegerType()),
    T.StructField("average_elo", T.DoubleType()),
    T.StructField("result_raw", T.StringType()),
    T.StructField("result_value", T.ByteType()),
    T.StructField("eco", T.StringType()),
    T.StructField("opening", T.StringType()),
    T.StructField("has_eval", T.BooleanType()),
    T.StructField("average_accuracy", T.DoubleType()),
    T.StructField("avg_accuracy_white", T.DoubleType()),
    T.StructField("avg_accuracy_black", T.DoubleType()),
    T.StructField("average_accuracy_per_move", T.ArrayType(T.DoubleType())),
    T.StructField("avg_accuracy_per_move_white", T.ArrayType(T.DoubleType())),
    T.StructField("avg_accuracy_per_move_black", T.ArrayType(T.DoubleType())),
    T.StructField("moves", MOVES),
    T.StructField("pgn_source", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])
