"""What a stage of the corpus pipeline holds in memory and leaves on disk."""

import tempfile
import time
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def settings(spark):
    """The session's settings, as they were once the test is over."""
    names = ["spark.sql.execution.arrow.maxBytesPerBatch", "spark.sql.classic.shuffleDependency.fileCleanup.enabled"]
    yield
    for name in names:
        spark.conf.unset(name)


def shuffle_files():
    return {f for folder in Path(tempfile.gettempdir()).glob("blockmgr-*") for f in folder.rglob("shuffle_*.data")}


def test_long_texts_reach_python_a_few_at_a_time_and_no_shuffle_files_stay(spark, settings, tmp_path):
    def sizes(frames):
        for frame in frames:
            yield pd.DataFrame({"size": [int(frame["text"].str.len().sum())]})

    def measured(frames):
        return frames.mapInPandas(sizes, "size long")

    docs = spark.range(0, 200, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"),
                                            F.lit("en").alias("lang"), F.lit(100_000).alias("n_chars"))
    corpus_pipeline.cut_repeated_passages(spark, docs, "")
    found = [r["size"] for r in measured(docs).collect()]
    assert sum(found) == 20_000_000 and max(found) < 2 * corpus_pipeline.BATCH_BYTES

    before = shuffle_files()
    docs.groupBy("doc_id").count().repartition(3).write.parquet(str(tmp_path / "counts"))
    time.sleep(1)
    assert shuffle_files() <= before
