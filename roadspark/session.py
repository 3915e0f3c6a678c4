"""Session helpers: table loading, work folders and size-checked broadcasts."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Row bound under which a derived lookup table is broadcast. Lookup tables
# here are per run, per duplicated page or per catalogue type; the bound keeps
# the broadcast well below the default 8 GiB broadcast limit and executor
# memory even with wide rows.
BROADCAST_MAX_ROWS = 2_000_000
# Bound for tables whose size in bytes is summed before they are broadcast.
BROADCAST_MAX_BYTES = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def with_row_identity(files: DataFrame) -> DataFrame:
    """Add each row's file path and row index to a DataFrame that is read from Parquet files."""
    return files.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of landed pages with each row's file path and row index.

    The identity columns let page acceptance keep one of several identical
    copies of a page without shuffling bodies.
    """
    return with_row_identity(read_table(spark, data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream of the files that land in it.

    ``files_per_batch`` bounds a micro-batch; without it, one takes all new files.
    """
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern, as Spark takes a plain path of a stream for a folder, and a table may be one file.
    return reader.parquet(os.path.join(data_dir, f"{name}.{{parquet}}"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy input over all task slots when its scan has fewer splits.

    Landed page bodies and line geometry are parsed row by row; a small
    table stored as one file would otherwise be parsed by one task. Large
    inputs already have more splits than slots and are left as they are, so
    their bodies are never shuffled.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from the SparkContext, or from ``spark.checkpoint.dir`` when the
    context has none yet. When neither is set, a local master gets a fresh
    temporary folder; on a cluster this raises, since a job must not fall
    back to a machine-local folder there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ABFS, ...) before running jobs that persist state"
            )
        # A local master runs on one machine, so a local folder is shared by
        # every task; never taken on a cluster.
        configured = tempfile.mkdtemp(prefix="roadspark-checkpoints-")
        log.warning("spark.checkpoint.dir is not set; using %s for this local session", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for a job's output."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/roadspark/{name}/{uuid.uuid4().hex}"


def written_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, for results that are exported and returned."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small derived tables that are read several times (size checks,
    iterative joins), so the inputs are not scanned again and a lost executor
    does not force a recomputation from the raw pages.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be at most ``max_rows``.

    The count runs on ``df`` as given, so callers pass tables that are cheap
    to count (checkpointed or small aggregates). Above the bound the table is
    returned unchanged and the join stays a shuffle join, where adaptive
    execution can still split skewed partitions.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
