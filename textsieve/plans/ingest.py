"""Jobs that load delivered files and landed tables into one labelled schema and validate them."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from textsieve.functions.hashing import SEED
from textsieve.operators import profiling
from textsieve.operators.sampling import sample_rows
from textsieve.plans import inputs
from textsieve.runtime import repartition_small_scan
from textsieve.sources import deliveries
from textsieve.sources.datasets import NoUsableSourceError, load_sources
from textsieve.sources.tables import read_table
from textsieve.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Maximum number of rows per source; 0 means unlimited.
SOURCE_LIMITS = {
    "opinion_reviews": 0,
    "sms_messages": 50_000,
    "tagged_mails": 1_000,
    "mail_bodies": 20,
}


def stage_source_files(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stage each delivered file in its source's raw directory and report its status.

    Writes ``raw``, plus ``silent_sources`` for manifest sources with no delivered files.
    """
    workspace = workspace or Workspace(spark)
    files = read_table(spark, data_dir, "source_files")
    manifest = read_table(spark, data_dir, "source_manifest")
    raw_zone = deliveries.stage_deliveries(files, manifest, workspace)
    workspace.write("silent_sources", deliveries.silent_sources(files, manifest))
    return deliveries.staging_report(raw_zone)


def load_deliveries(
    files: DataFrame, manifest: DataFrame, workspace: Workspace
) -> DataFrame:
    """Load labelled records from valid files. Writes ``file_status``; raises if no file loads."""
    statuses = deliveries.file_statuses(deliveries.inspect_deliveries(files, manifest))
    stored_statuses = workspace.write("file_status", statuses)
    status_counts = dict(stored_statuses.groupBy("status").count().collect())
    report_path = workspace.path("file_status")
    if not status_counts.pop("loaded", 0):
        raise NoUsableSourceError(
            f"No delivered file could be loaded; see {report_path}"
        )
    if status_counts:
        logger.warning(
            "Skipped files by reason: %s; see %s", status_counts, report_path
        )
    return deliveries.extract_labelled_records(
        deliveries.inspect_deliveries(repartition_small_scan(files), manifest)
    )


def load_csv_sources(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load CSV files with varying schemas into one text/label table using the manifest mappings."""
    files = read_table(spark, data_dir, "source_files")
    manifest = read_table(spark, data_dir, "source_manifest")
    return load_deliveries(files, manifest, workspace or Workspace(spark))


def read_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every cell of each delivered file as a string, for inspection before column mapping."""
    return deliveries.parse_csv_cells(
        inputs.read_text_table(spark, data_dir, "source_files")
    )


def source_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's load status, with its record count or failure reason."""
    files = inputs.read_text_table(spark, data_dir, "source_files")
    manifest = read_table(spark, data_dir, "source_manifest")
    return deliveries.file_record_counts(deliveries.inspect_deliveries(files, manifest))


def union_sources(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Union the landed tables into source, text and label columns. Writes ``source_status``."""
    sources = inputs.load_landed_sources(spark, data_dir)
    (workspace or Workspace(spark)).write("source_status", sources.report())
    return sources.rows


def cap_source_rows(
    spark: SparkSession, data_dir: str, limits: Mapping[str, int] = SOURCE_LIMITS
) -> DataFrame:
    """Load the labelled sources with per-source row limits so that none dominates the corpus."""
    specs = [
        inputs.build_landed_spec(data_dir, name, limit=limits.get(name))
        for name in inputs.LABELLED_SOURCES
    ]
    return load_sources(spark, specs).rows


def sample_source_rows(
    spark: SparkSession,
    data_dir: str,
    limit: int = 200_000,
    size: int = 50_000,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically sample about ``size`` rows from up to ``limit`` mail archive rows."""
    archive = read_table(spark, data_dir, "mail_archive")
    return sample_rows(archive, limit, size, seed, key="file_path")


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before cleaning, per labelled source and in total."""
    sources = inputs.load_labelled_sources(spark, data_dir)
    return profiling.count_source_rows(sources.rows, sources.names)


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per labelled source. Logs and omits sources missing mapped columns."""
    sources = inputs.load_labelled_sources(spark, data_dir)
    return profiling.source_quality(repartition_small_scan(sources.rows), sources.names)


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw label value and its class to detect datasets with incorrectly mapped labels."""
    sources = inputs.load_sources_and_contributions(spark, data_dir)
    return profiling.raw_label_distribution(sources.rows, sources.names)
