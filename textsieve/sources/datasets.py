"""Load labelled datasets and standardize them to a ``source``, ``text``, ``label`` schema."""

import logging
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.quoting import quote_identifier
from textsieve.operators.sampling import is_sampled, sample_rows
from textsieve.runtime import map_concurrently, dataframe_from_rows
from textsieve.sources.folders import write_parquet

logger = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("text", "label")

# By default, Spark's CSV reader ends a record at any line break and uses backslash escapes.
RFC_4180 = {"multiLine": "true", "escape": '"'}


class MissingColumnsError(ValueError):
    def __init__(self, missing: Sequence[str]):
        super().__init__(f"missing columns: {', '.join(missing)}")
        self.missing = tuple(missing)


class NoUsableSourceError(RuntimeError):
    """No source could be loaded, so the corpus cannot be built."""


class MissingSourceError(RuntimeError):
    """A required source could not be loaded."""


@dataclass(frozen=True)
class SourceSpec:
    """A dataset's location and the mapping of its columns to ``text`` and ``label``.

    ``limit`` and ``sample_size`` are passed to :func:`~textsieve.operators.sampling.sample_rows`.
    ``constant_label`` assigns the same label to every row, so unlabelled datasets can be used.
    """

    name: str
    path: str
    columns: Mapping[str, str]
    format: str = "csv"
    options: Mapping[str, str] = field(default_factory=dict)
    limit: int | None = None
    sample_size: int | None = None
    constant_label: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w[\w.-]*", self.name):
            raise ValueError(
                f"A source's name must be fit to name a folder, not {self.name!r}"
            )


def require_distinct_names(specs: Sequence[SourceSpec]) -> None:
    """Reject datasets with duplicate names, since they would be written to the same folder."""
    duplicates = [
        name
        for name, count in Counter(spec.name for spec in specs).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"More than one dataset is named {', '.join(duplicates)}")


@dataclass(frozen=True)
class SourceStatus:
    """A source's ingestion status: "loaded", "landed", "missing_columns" or "unreadable"."""

    source: str
    status: str
    reason: str | None = None


@dataclass(frozen=True)
class LoadedSources:
    rows: DataFrame
    statuses: tuple[SourceStatus, ...]

    @property
    def names(self) -> list[str]:
        """Names of the sources loaded into :attr:`rows`, including empty ones."""
        return [entry.source for entry in self.statuses if entry.status == "loaded"]

    def report(self) -> DataFrame:
        return status_report(self.rows.sparkSession, self.statuses)


def status_report(spark: SparkSession, statuses: Iterable[SourceStatus]) -> DataFrame:
    schema = "source string, status string, reason string"
    return dataframe_from_rows(spark, map(astuple, statuses), schema).coalesce(1)


def read_csv_source(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files with a header row and all columns as strings. See also :data:`RFC_4180`."""
    return spark.read.options(**{"header": "true", **options}).csv(path)


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    if spec.format == "csv":
        return read_csv_source(spark, spec.path, **spec.options)
    return spark.read.format(spec.format).options(**spec.options).load(spec.path)


def drop_conflicting_columns(
    df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Drop unmapped columns whose names collide with a rename target (case-sensitive)."""
    conflicting = set(column_mapping.values()) - set(column_mapping)
    if conflicting.isdisjoint(df.columns):
        return df
    return df.select(
        *(quote_identifier(name) for name in df.columns if name not in conflicting)
    )


def map_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns that are present (case-sensitive)."""
    return df.toDF(*(column_mapping.get(name, name) for name in df.columns))


def require_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Select the required columns as strings. Raises if any are missing (case-sensitive)."""
    columns = df.columns
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(missing)
    # Select by position, because names that differ only in case are ambiguous to Spark.
    positional_df = df.toDF(*(f"c{position}" for position in range(len(columns))))
    return positional_df.selectExpr(
        *(
            f"CAST(c{columns.index(name)} AS STRING) AS {quote_identifier(name)}"
            for name in required
        )
    )


def read_messages(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Read a full dataset and apply its column mapping. Requires ``text`` but not ``label``."""
    raw_df = read_source(spark, spec)
    messages_df = map_columns(
        drop_conflicting_columns(raw_df, spec.columns), spec.columns
    )
    if "text" not in messages_df.columns:
        raise MissingColumnsError(["text"])
    return messages_df


def standardize_source(raw_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Map a dataset to ``source``, ``text`` and ``label``, applying its row limit and sampling."""
    mapped_df = map_columns(
        drop_conflicting_columns(raw_df, spec.columns), spec.columns
    )
    if spec.constant_label is None:
        df = require_columns(mapped_df)
    else:
        df = require_columns(mapped_df, ["text"]).withColumn(
            "label", F.lit(spec.constant_label)
        )
    sampled_df = sample_rows(df, spec.limit, spec.sample_size)
    return sampled_df.select(F.lit(spec.name).alias("source"), *REQUIRED_COLUMNS)


def union_sources(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union standardized datasets by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def load_sources(spark: SparkSession, specs: Sequence[SourceSpec]) -> LoadedSources:
    """Load all usable datasets and record why others are skipped. Raises if none are usable."""

    def load_source(spec: SourceSpec) -> tuple[DataFrame | None, SourceStatus]:
        try:
            df = standardize_source(read_source(spark, spec), spec)
        except MissingColumnsError as error:
            return None, _skipped_status(spec, "missing_columns", error)
        except (PySparkException, Py4JJavaError) as error:
            return None, _skipped_status(spec, "unreadable", error)
        sample_ignored = spec.sample_size and not is_sampled(
            spec.limit, spec.sample_size
        )
        note = (
            "sample size ignored: it needs a limit at least as large"
            if sample_ignored
            else None
        )
        return df, SourceStatus(spec.name, "loaded", note)

    results = map_concurrently(spark, load_source, specs)
    statuses = tuple(status for _, status in results)
    dfs = [df for df, _ in results if df is not None]
    if not dfs:
        reasons = "; ".join(f"{entry.source}: {entry.reason}" for entry in statuses)
        raise NoUsableSourceError(f"No source could be loaded ({reasons})")
    return LoadedSources(union_sources(dfs), statuses)


def load_all_sources(spark: SparkSession, specs: Sequence[SourceSpec]) -> LoadedSources:
    """Load datasets with :func:`load_sources`, but raise if any source is skipped."""
    loaded = load_sources(spark, specs)
    if skipped := [entry for entry in loaded.statuses if entry.status != "loaded"]:
        raise MissingSourceError(
            "; ".join(f"{entry.source}: {entry.reason}" for entry in skipped)
        )
    return loaded


def land_sources(
    spark: SparkSession, specs: Sequence[SourceSpec], raw_root: str
) -> list[SourceStatus]:
    """Copy each dataset to ``<raw_root>/<name>`` as Parquet and return the statuses.

    CSV files with quoted line breaks are not splittable, so they are best read only once.
    Unreadable datasets are reported and their existing copies are left in place. Write failures
    are raised, since they do not indicate a problem with the dataset.
    """
    require_distinct_names(specs)

    def land_source(spec: SourceSpec) -> SourceStatus:
        try:
            df = read_source(spark, spec)
        except (PySparkException, Py4JJavaError) as error:
            return _skipped_status(spec, "unreadable", error)
        write_parquet(df, f"{raw_root}/{spec.name}")
        return SourceStatus(spec.name, "landed")

    return map_concurrently(spark, land_source, specs)


def _skipped_status(spec: SourceSpec, status: str, error: Exception) -> SourceStatus:
    reason = str(error).partition("\n")[0]
    logger.warning("Skipping source %s: %s", spec.name, reason)
    return SourceStatus(spec.name, status, reason)


def messages_from_values(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a small DataFrame with a single ``text`` column from literal messages."""
    return dataframe_from_rows(spark, [(text,) for text in texts], "text string")
