"""Helpers to write input tables and compare results, plus pure-Python reference implementations."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from textsieve import expected_sql
from textsieve.functions.text import english_stop_words

TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()
TABLE_COLUMNS = {
    "source_manifest": dict(
        source=TEXT, file_name=TEXT, text_column=TEXT, label_column=TEXT
    ),
    "source_files": dict(
        file_id=pa.int64(), source=TEXT, delivered_at=TIMESTAMP, content=TEXT
    ),
    "mail_archive": dict(file_path=TEXT, message=TEXT),
    "opinion_reviews": dict(deceptive=TEXT, text=TEXT),
    "sms_messages": dict(v1=TEXT, v2=TEXT),
    "tagged_mails": dict(label=TEXT, text=TEXT, label_num=TEXT),
    "mail_bodies": dict(body=TEXT, label=TEXT),
    "contributions": dict(
        contribution_id=pa.int64(),
        dataset_id=pa.int64(),
        contributor=TEXT,
        submitted_at=TIMESTAMP,
        text=TEXT,
        label=TEXT,
    ),
    "inbox_messages": dict(
        message_id=pa.int64(), client_id=pa.int64(), received_at=TIMESTAMP, text=TEXT
    ),
    "label_feedback": dict(
        feedback_id=pa.int64(), message_id=pa.int64(), reported_at=TIMESTAMP, label=TEXT
    ),
    "predict_requests": dict(
        request_id=pa.int64(), client_id=pa.int64(), received_at=TIMESTAMP, body=TEXT
    ),
    "prediction_log": dict(
        call_id=pa.int64(),
        client_id=pa.int64(),
        called_at=TIMESTAMP,
        logged_at=TIMESTAMP,
        endpoint=TEXT,
        status=pa.int32(),
        latency_ms=pa.float64(),
        model_version=pa.int32(),
        prediction=pa.int32(),
        spam_probability=pa.float64(),
        label=pa.int32(),
    ),
    "documents": dict(doc_id=pa.int64(), text=TEXT),
    "labels": dict(doc_id=pa.int64(), toxic=pa.int32()),
}

FIRST_MONDAY = datetime(2025, 1, 6, tzinfo=timezone.utc)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return FIRST_MONDAY + timedelta(days, **timedelta_kwargs)


def week_start(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(timestamp.weekday())


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Append the rows to each table as a new Parquet part file and return the data directory."""
    for name, table_rows in tables.items():
        schema = pa.schema(TABLE_COLUMNS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename atomically so a stream never reads a partial file.
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(table, table_dir / ".unfinished")
        (table_dir / ".unfinished").replace(part_path)
    return str(data_dir)


class Stopped(Exception):
    pass


_FAILURE_POINTS: list[tuple[str, ...]] = []
_original_write_parquet = DataFrameWriter.parquet


def _write_with_fault_injection(writer, path, *arguments, **options):
    if any(all(part in str(path) for part in parts) for parts in list(_FAILURE_POINTS)):
        raise Stopped
    _original_write_parquet(writer, path, *arguments, **options)


@contextmanager
def stopped_at(*parts: str):
    """Inject and expect a failure when the job writes Parquet to a path containing all ``parts``."""
    DataFrameWriter.parquet = _write_with_fault_injection
    _FAILURE_POINTS.append(parts)
    try:
        with pytest.raises(Stopped):
            yield
    finally:
        _FAILURE_POINTS.remove(parts)


def run_cases(
    request: pytest.FixtureRequest, run_case: Callable[..., None]
) -> dict[tuple, Future]:
    """Run each selected ``case`` of a fixture's tests concurrently, as one case leaves cores idle."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [item.callspec.params["case"] for item in test_items]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_case, *case) for case in cases}


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(TIMESTAMP) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return _sort_rows(zip(*(column.to_pylist() for column in columns)))


def _sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (
                (0, 0, "")
                if value is None
                else (1, value, "") if isinstance(value, int) else (2, 0, str(value))
            )
            for value in row
            if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, unsorted_rows), key=sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = rows(result)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str) -> None:
    expected = run_duckdb_query(expected_sql.load(job_name), data_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, rows(expected))


def plain_normalize(text: str) -> str:
    cleaned = re.sub(r"[^a-zA-Z0-9\s]", " ", text, flags=re.ASCII)
    return re.sub(r"\s+", " ", cleaned.strip(" ").lower(), flags=re.ASCII)


def reference_terms(texts: Iterable[str | None]) -> list[str]:
    stop_words = set(english_stop_words())
    words = (word for text in texts for word in plain_normalize(text or "").split())
    return [word for word in words if word not in stop_words]


def reference_auc(
    positives: Sequence[float], negatives: Sequence[float]
) -> float | None:
    """Compute ROC AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        concordant_pairs / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )
