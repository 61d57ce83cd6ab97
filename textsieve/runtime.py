"""Spark session utilities shared by all jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet only splits on row group boundaries, so a single task may read an input of this size.
ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 128 << 10
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    A cluster must have the setting. A local session without it uses a folder in its warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        sc.setCheckpointDir(configured_dir or default_dir)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a batch scan smaller than one row group to parallelize expensive work.

    This caps the shuffle at one row group on any cluster and preserves predicate pushdown. Larger
    inputs are returned unchanged and rely on file splits for parallelism.
    """
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, math.ceil(size_bytes / MIN_TASK_BYTES))
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < ROW_GROUP_BYTES
        else df
    )


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def dataframe_from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    names = StructType.fromDDL(schema).names
    columns = list(zip(*rows)) or [()] * len(names)
    return dataframe_from_columns(spark, dict(zip(names, map(list, columns))), schema)


def dataframe_from_columns(
    spark: SparkSession, columns: Mapping[str, Any], schema: str
) -> DataFrame:
    """Create a DataFrame from equal-length lists or NumPy arrays, such as model parameters."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(columns), to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)
