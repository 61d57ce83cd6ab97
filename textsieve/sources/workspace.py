"""Storage locations for a job's tables, models and checkpoints."""

import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from textsieve.runtime import map_concurrently, get_checkpoint_dir
from textsieve.sources.folders import write_parquet

CORPUS_TABLE = "cleaned_corpus"


class Workspace:
    """A folder on shared storage and a catalog database. Reuse a workspace to resume a job.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``. The corpus is published as
    ``table``. The default ``database`` name is derived from a hash of the root, so that two
    workspaces never share a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        table: str = CORPUS_TABLE,
    ):
        self.spark = spark
        self.root = str(
            root or f"{get_checkpoint_dir(spark)}/textsieve/{uuid.uuid4().hex}"
        ).rstrip("/")
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = database or f"textsieve_{digest[:12]}"
        self.table = table

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named table and return it as read back from storage."""
        write_parquet(df, self.path(name), partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently using :meth:`write`."""
        stored = map_concurrently(
            self.spark, lambda table: self.write(*table), tables.items()
        )
        return dict(zip(tables, stored))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
