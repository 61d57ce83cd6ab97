"""The published corpus: an external catalog table backed by Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from textsieve.functions.quoting import quote_identifier, sql_string
from textsieve.sources.workspace import Workspace

CORPUS_FOLDER = "corpus"
CORPUS_COLUMNS = "text STRING, label INT"


def qualified_name(database: str, table: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: str,
    path: str,
    database_path: str,
) -> str:
    """Drop and recreate an external table over a Parquet folder, and return its qualified name.

    The session's current database does not change. Raises if a managed table has the same name,
    because dropping it would delete its files.
    """
    name = qualified_name(database, table)
    location = sql_string(database_path)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {location}"
    )
    if _is_registered(spark, name):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING PARQUET LOCATION {sql_string(path)}"
    )
    return name


def _is_registered(spark: SparkSession, name: str) -> bool:
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    return exists


class CorpusTable:
    """A workspace's corpus table. The files may contain columns not in the table schema."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.spark = workspace.spark
        self.name = qualified_name(workspace.database, workspace.table)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def publish(self, corpus: DataFrame) -> DataFrame:
        """Overwrite the corpus folder, register the table over it, and return the written data."""
        stored_df = self.workspace.write(CORPUS_FOLDER, corpus)
        self._register(CORPUS_FOLDER)
        return stored_df

    def point_at(self, folder: str) -> None:
        """Atomically switch the table location to another committed workspace folder.

        Registers the table if it is missing, as in a new session without a persistent metastore.
        """
        if _is_registered(self.spark, self.name):
            location = sql_string(self.workspace.path(folder))
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
        else:
            self._register(folder)

    def _register(self, folder: str) -> None:
        workspace = self.workspace
        paths = workspace.path(folder), workspace.path("catalog")
        register_table(
            self.spark, workspace.database, workspace.table, CORPUS_COLUMNS, *paths
        )
