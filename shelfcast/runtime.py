"""Cluster runtime utilities: shared scratch storage, checkpointing and concurrency.

Intermediate results are written to ``spark.checkpoint.dir``, never to executor-local disk, so
losing an executor only requires retrying the tasks it was running.
"""

import logging
import math
import pickle
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8
ROWS_PER_TASK = 500_000


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if set; otherwise generate, log and return a scratch path."""
    if not output:
        output = scratch_folder(spark, job)
        logging.getLogger("shelfcast").info("%s writes its tables to %s", job, output)
    return output


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which uses far less space than a regular checkpoint."""
    folder = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


class _CloudpickleWrapper:
    """Wrapper that serializes a value with cloudpickle and deserializes to the unwrapped value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(sc: SparkContext, value: object) -> Broadcast:
    """Broadcast an object with its code to avoid shipping both with every job that uses it."""
    return sc.broadcast(_CloudpickleWrapper(value))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for a CPU-bound stage, which Spark would otherwise size by bytes.

    The count is a multiple of the number of cores, so none sit idle in the last wave of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(n_rows / (cores * ROWS_PER_TASK)), 1)


def heap_per_task_mb(spark: SparkSession, n_tasks: int) -> int:
    """Return the executor heap available per task, in MB, for a stage with ``n_tasks`` tasks."""
    sc = spark.sparkContext
    scala_sc = sc._jsc.sc()
    if scala_sc.isLocal():
        heap_mb = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() >> 20
        n_executors = 1
    else:
        heap_mb = scala_sc.executorMemory()
        n_executors = max(scala_sc.getExecutorMemoryStatus().size() - 1, 1)
    cores = math.ceil(sc.defaultParallelism / n_executors)
    cores = int(spark.conf.get("spark.executor.cores", str(cores)))
    slots = cores // int(spark.conf.get("spark.task.cpus", "1"))
    return heap_mb // max(min(slots, n_tasks), 1)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has too few partitions to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    limit: int = CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    If an action fails, running actions finish and pending ones are cancelled. If the caller is
    interrupted, running Spark jobs are cancelled too, so a long search stops immediately.
    """
    job_tag = f"shelfcast-{uuid4().hex}"

    def run_with_tag(action: Callable[[], Result]) -> Result:
        spark.sparkContext.addJobTag(job_tag)
        return action()

    pool = ThreadPoolExecutor(limit)
    futures = [
        pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
        for action in actions
    ]
    try:
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    finally:
        pool.shutdown(wait=False, cancel_futures=True)
        while running := [future for future in futures if not future.done()]:
            spark.sparkContext.cancelJobsWithTag(job_tag)
            wait(running, timeout=0.1)
    return [future.result() for future in futures]
