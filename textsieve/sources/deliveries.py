"""Parse and stage CSV files delivered as rows of ``file_id``, ``source`` and ``content``.

A manifest defines each source's ``text_column`` and ``label_column``. It is counted and broadcast,
so files are parsed in the tasks that read them, regardless of skew across sources.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions.csv import csv_data_records, csv_fields, csv_header, csv_value
from textsieve.operators.relational import lookup_join, with_column_no_pushdown
from textsieve.sources.workspace import Workspace


def with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` unless it was stored at staging. Never fails on bad content."""
    if "header" in files_df.columns:
        return files_df
    return with_column_no_pushdown(files_df, "header", csv_header("content"))


def parse_csv_cells(files_df: DataFrame) -> DataFrame:
    """Parse files of any schema into long format: one row per data record and header position."""
    records_df = with_header(files_df).withColumn(
        "record", F.explode(csv_data_records("content"))
    )
    cells_df = with_column_no_pushdown(
        records_df, "fields", csv_fields("record")
    ).select("file_id", "fields", F.posexplode("header").alias("position", "name"))
    return cells_df.select(
        "file_id",
        "position",
        F.expr("coalesce(name, concat('_c', position)) AS column_name"),
        csv_value(F.expr("get(fields, position)")).alias("value"),
    )


def inspect_deliveries(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Add each file's ``status``, ``missing`` columns, and text and label column positions."""
    mappings_df = manifest_df.selectExpr(
        "source", "text_column", "coalesce(label_column, 'label') AS label_column"
    )
    joined_df = lookup_join(
        with_header(files_df), mappings_df, ["source"], "file_id", "left"
    )
    positions_df = joined_df.selectExpr(
        "*",
        "int(array_position(header, text_column)) AS text_position",
        "int(array_position(header, label_column)) AS label_position",
    )
    return positions_df.selectExpr(
        "file_id",
        "source",
        """CASE WHEN label_column IS NULL THEN 'unknown_source'
                WHEN header IS NULL THEN 'unreadable'
                WHEN text_position > 0 AND label_position > 0 THEN 'loaded'
                ELSE 'missing_columns' END AS status""",
        """nullif(concat_ws(',', IF(text_position = 0, 'text', NULL),
                                 IF(label_position = 0, 'label', NULL)), '') AS missing""",
        "text_position",
        "label_position",
        "content",
    )


def file_statuses(inspected_df: DataFrame) -> DataFrame:
    return inspected_df.select("file_id", "source", "status", "missing")


def file_record_counts(inspected_df: DataFrame) -> DataFrame:
    """Return :func:`file_statuses` plus the number of data ``records`` in each loaded file."""
    record_count = F.when(
        F.col("status") == "loaded", F.size(csv_data_records("content"))
    ).otherwise(0)
    return inspected_df.select(
        "file_id",
        "source",
        "status",
        "missing",
        record_count.cast("long").alias("records"),
    )


def extract_labelled_records(inspected_df: DataFrame) -> DataFrame:
    """Extract the ``text`` and ``label`` of every data record in the loaded files."""
    records_df = inspected_df.filter("status = 'loaded'").withColumn(
        "record", F.explode(csv_data_records("content"))
    )
    fields_df = with_column_no_pushdown(records_df, "fields", csv_fields("record"))
    return fields_df.select(
        "file_id",
        "source",
        csv_value(F.expr("get(fields, text_position - 1)")).alias("text"),
        csv_value(F.expr("get(fields, label_position - 1)")).alias("label"),
    )


def stage_deliveries(
    files_df: DataFrame, manifest_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Overwrite the raw zone with these deliveries in one pass and return the written data.

    Downloaded files from known sources go to ``raw/outcome=staged/folder=<source>``. The others are
    recorded, without content, as "unknown_source" or "failed".
    """
    sources_df = manifest_df.selectExpr("source", "file_name", "source AS folder")
    outcomes_df = lookup_join(
        files_df, sources_df, ["source"], "file_id", "left"
    ).selectExpr(
        "file_id",
        "source",
        "file_name",
        "delivered_at",
        "IF(folder IS NULL, NULL, content) AS content",
        """CASE WHEN folder IS NULL THEN 'unknown_source'
                WHEN content IS NULL THEN 'failed'
                ELSE 'staged' END AS outcome""",
        "folder",
    )
    return workspace.write(
        "raw", with_header(outcomes_df), partition_by=["outcome", "folder"]
    )


def staging_report(raw_df: DataFrame) -> DataFrame:
    """Return each delivery's outcome with the size and checksum of its stored content."""
    return raw_df.selectExpr(
        "file_id",
        "source",
        "outcome AS status",
        "bigint(octet_length(content)) AS n_bytes",
        "md5(content) AS content_md5",
    )


def silent_sources(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the sources in the manifest that delivered no files."""
    delivered_sources_df = files_df.select("source").distinct()
    return manifest_df.select("source", "file_name").join(
        delivered_sources_df, "source", "anti"
    )
