"""Direct file I/O from Spark tasks on storage shared by all executors.

A file is renamed to its final name, which ends in a content checksum, only once it is complete.
This makes task retries idempotent. The manifest table that Spark commits lists the valid files.
"""

import io
import itertools
import threading
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from textsieve.runtime import get_checkpoint_dir

BUFFER_BYTES = 1 << 20

# Once this limit is reached, each task processes additional files or blocks sequentially.
MAX_TASKS = 50_000
PARTITION_SHIFT = 24

PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIP_PACKAGE_LOCK = threading.Lock()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """An unused folder under ``spark.checkpoint.dir``."""
    return f"{get_checkpoint_dir(spark)}/textsieve/{prefix}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Qualify ``directory`` with the scheme Spark uses, so tasks resolve the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(directory))
    file_system = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system.makeQualified(path).toString()


def commit_files(manifest: DataFrame, path: str) -> DataFrame:
    """Run the file-writing job once and persist its ``manifest`` as a new table at ``path``."""
    manifest.write.parquet(path)
    return manifest.sparkSession.read.schema(manifest.schema).parquet(path)


def repartition_work(
    work_items: DataFrame, *sort_cols: str, rows_per_task: int = 1
) -> DataFrame:
    """Range-partition and sort materialized work items: small rows that each describe a large read."""
    n_tasks = min(-(-work_items.count() // rows_per_task), MAX_TASKS)
    return work_items.repartitionByRange(
        max(n_tasks, 1), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def task_output_ids() -> Iterator[int]:
    """Generate ids for the current task's output, increasing monotonically across partitions."""
    return itertools.count(TaskContext.get().partitionId() << PARTITION_SHIFT)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def open_lines(uri: str) -> io.BufferedReader:
    return io.BufferedReader(open_file(uri), BUFFER_BYTES)


class StagedFile:
    """A file written to a hidden staging path until :meth:`publish` renames it."""

    def __init__(self, directory: str):
        self.folder = directory
        self.size = 0
        self.checksum = 0
        self._file_system, self._parent = _resolve_filesystem(directory)
        self._file_system.create_dir(self._parent)
        self._hidden = f"{self._parent}/.{uuid.uuid4().hex}.partial"
        self._stream = self._file_system.open_output_stream(
            self._hidden, None, BUFFER_BYTES
        )

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self.size += len(data)
        self.checksum = zlib.crc32(data, self.checksum)

    def publish(self, name: str) -> str:
        self._stream.close()
        self._file_system.move(self._hidden, f"{self._parent}/{name}")
        return f"{self.folder}/{name}"


def write_parquet_file(table: pa.Table, directory: str, stem: str, **options) -> str:
    """Write a table of bounded size as one new file and return its name within ``directory``."""
    buffer = pa.BufferOutputStream()
    file = StagedFile(directory)
    pq.write_table(table, buffer, compression="zstd", **options)
    file.write(buffer.getvalue())
    file.publish(name := f"{stem}-{file.checksum:08x}.parquet")
    return name


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers, unless loaded from an archive or already shipped."""
    sc = spark.sparkContext
    name = f"{PACKAGE_DIR.name}.zip"
    with _SHIP_PACKAGE_LOCK:
        if not PACKAGE_DIR.is_dir() or any(
            uri.endswith(f"/{name}") for uri in sc.listFiles
        ):
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", strict_timestamps=False
        ) as archive:
            for module in PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(PACKAGE_DIR.parent))
        file = StagedFile(qualify_path(spark, new_scratch_dir(spark, "code")))
        file.write(buffer.getvalue())
        sc.addPyFile(file.publish(name))
