"""Input table schemas and readers. Each table is a file or folder ``<data_dir>/<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "source_manifest": "source string, file_name string, text_column string, label_column string",
    "source_files": "file_id bigint, source string, delivered_at timestamp, content string",
    "mail_archive": "file_path string, message string",
    "contributions": (
        "contribution_id bigint, dataset_id bigint, contributor string, submitted_at timestamp,"
        " text string, label string"
    ),
    "inbox_messages": "message_id bigint, client_id bigint, received_at timestamp, text string",
    "label_feedback": "feedback_id bigint, message_id bigint, reported_at timestamp, label string",
    "predict_requests": "request_id bigint, client_id bigint, received_at timestamp, body string",
    "prediction_log": (
        "call_id bigint, client_id bigint, called_at timestamp, logged_at timestamp,"
        " endpoint string, status int, latency_ms double, model_version int, prediction int,"
        " spam_probability double, label int"
    ),
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
}

# Limit the micro-batch size per core so that a backlog is committed incrementally.
BATCH_BYTES_PER_CORE = 1 << 30

# By default, Spark ignores new files whose timestamp is over a week older than the latest file's.
ANY_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_checked_table(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] | None = None
) -> DataFrame:
    """Read a table after validating that its files contain the required columns.

    With only a declared schema, a missing column would be read as all nulls.
    """
    actual_columns = spark.read.parquet(table_path(data_dir, name)).columns
    required = required or StructType.fromDDL(SCHEMAS[name]).names
    missing = [column for column in required if column not in actual_columns]
    if missing:
        raise ValueError(f"Table {name} lacks the columns {', '.join(missing)}")
    return read_table(spark, data_dir, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The file source requires a directory or a glob. This glob matches only the table's own path.
    pattern = table_path(data_dir, f"{{{name}}}")
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=ANY_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(pattern)
