"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "plyframe",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job here expects.

    Time zone is pinned to UTC (all PGN times are UTC) and adaptive execution
    is on so that joins against small report tables become broadcasts only
    when Spark has measured them small, and skewed shuffle partitions split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster, raises when none is configured: lineage cuts and streaming
    state must live on storage every executor can reach, never on a
    machine-local folder. A local-mode session (one machine, as in tests)
    without the setting gets a new temporary folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
        configured = tempfile.mkdtemp(prefix="plyframe-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def written_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and return a scan of it.

    Used where later steps read few of the columns, several times.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan reading it.

    Used where a large intermediate result is read several times (the explorer
    node table is probed once per tree level); a reliable checkpoint survives
    the loss of any executor, unlike a cache.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
