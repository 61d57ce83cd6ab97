"""Write and discover committed output on any Hadoop file system.

Spark writes ``_SUCCESS`` to a folder after all its data files. Treating a folder without this marker
as absent makes every write here atomic, even on object stores, without renames or deletes.

Concurrent jobs use :func:`claim` to reserve unique folder numbers.
"""

import itertools
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
CLAIMS_FOLDER = "_claims"

# Matches at least one entry in any complete or partial Spark output folder.
SPARK_OUTPUT_GLOB = f"{{{SUCCESS_MARKER},_temporary,part-*.parquet,*=*}}"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` and commit it. Raises if it holds only non-Spark files."""
    spark = df.sparkSession
    if exists(spark, f"{path}/[^.]*") and not exists(
        spark, f"{path}/{SPARK_OUTPUT_GLOB}"
    ):
        raise FileExistsError(f"{path} holds files that are not an earlier table")
    (
        df.write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .option("partitionOverwriteMode", "static")
        .parquet(path, partitionBy=list(partition_by) or None)
    )


def _path(spark: SparkSession, uri: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)


def _get_filesystem_and_path(
    spark: SparkSession, uri: str
) -> tuple[JavaObject, JavaObject]:
    path = _path(spark, uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(path) or ()


def exists(spark: SparkSession, pattern: str) -> bool:
    return len(_glob_status(spark, pattern)) > 0


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def mark_committed(spark: SparkSession, path: str) -> None:
    fs, marker = _get_filesystem_and_path(spark, f"{path}/{SUCCESS_MARKER}")
    if not fs.exists(marker):
        fs.create(marker).close()


def get_commit_time(spark: SparkSession, path: str) -> int | None:
    """Return a folder's commit time in milliseconds, which distinguishes successive writes."""
    markers = _glob_status(spark, f"{path}/{SUCCESS_MARKER}")
    return markers[0].getModificationTime() if markers else None


def list_committed_folders(
    spark: SparkSession, parent: str, prefix: str, *subpath: str
) -> list[str]:
    """List the suffixes of committed folders named ``<prefix><suffix>`` in ``parent``.

    If ``subpath`` is given, look for the commit marker under that path within each folder.
    """
    markers = _glob_status(
        spark, "/".join([parent, f"{prefix}*", *subpath, SUCCESS_MARKER])
    )
    names = (
        marker.getPath().toString().split("/")[-2 - len(subpath)] for marker in markers
    )
    return [name.removeprefix(prefix) for name in names]


def list_committed_numbers(
    spark: SparkSession, parent: str, prefix: str, *subpath: str
) -> list[int]:
    """List the suffixes from :func:`list_committed_folders` as integers in ascending order."""
    return sorted(map(int, list_committed_folders(spark, parent, prefix, *subpath)))


def list_folder_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """List the numbers of all ``<prefix><number>`` folders in ``parent``, committed or not."""
    names = (
        folder.getPath().getName()
        for folder in _glob_status(spark, f"{parent}/{prefix}*")
    )
    return sorted(int(name.removeprefix(prefix)) for name in names)


def next_numbered_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Return the next ``<prefix><number>`` path in ``parent``. Not safe for concurrent writers."""
    return f"{parent}/{prefix}{max(list_folder_numbers(spark, parent, prefix), default=0) + 1}"


def claim(spark: SparkSession, path: str, owner: str) -> bool:
    """Try to acquire the permanent claim at ``path`` and return whether ``owner`` holds it.

    A claim is a folder containing an empty file named after its owner, published by a single rename.
    The first caller wins; a later caller's folder is either moved inside it or left in place. This
    requires atomic renames, as on HDFS and POSIX file systems. On S3, two concurrent callers may
    both acquire the claim.
    """
    fs, claim_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(claim_path):
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        fs.create(_path(spark, f"{temp_path}/{owner}")).close()
        if not fs.rename(_path(spark, temp_path), claim_path) and not fs.exists(
            claim_path
        ):
            raise OSError(f"{temp_path} could not be renamed to {path}")
    return fs.exists(_path(spark, f"{path}/{owner}"))


def claim_number(spark: SparkSession, parent: str, number: int, owner: str) -> bool:
    return claim(spark, f"{parent}/{CLAIMS_FOLDER}/{number}", owner)


def reserve_number(
    spark: SparkSession, parent: str, prefix: str, first: int = 1
) -> int:
    """Reserve a number above all existing ``<prefix><number>`` folders, unique across jobs."""
    start = max(list_folder_numbers(spark, parent, prefix), default=first - 1) + 1
    owner = uuid.uuid4().hex
    return next(
        n for n in itertools.count(start) if claim_number(spark, parent, n, owner)
    )
