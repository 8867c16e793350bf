"""Helpers for fault-tolerant storage of intermediate results and for running job steps."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_MAX_TASKS = 2**31 - 1


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured in `spark.checkpoint.dir`.

    If no checkpoint directory is set, local mode falls back to a temporary directory. On a cluster
    this raises instead, because a local directory is not visible to the other nodes.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs run without an output directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so it can be reused without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to Parquet and read it back, so downstream joins get accurate size statistics.

    Prefer this to `materialize` for iterative joins: a checkpoint inherits its plan's size
    estimate, which every join multiplies. The output is coalesced to roughly the number of input
    splits to avoid writing many small files.
    """
    rows.coalesce(_estimate_input_splits(rows)).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _estimate_input_splits(rows: DataFrame) -> int:
    """Return twice the larger of the input split count and the default parallelism.

    Inputs of unknown size are treated as very large.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return min(
        2 * max(input_bytes // split_bytes, spark.sparkContext.defaultParallelism),
        _MAX_TASKS,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. This preserves lineage and leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
