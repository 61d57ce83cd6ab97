"""Tests for dataset loading, column mapping, landing, row limits and sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, rows, write_tables
from textsieve.operators.sampling import limit_rows, sample_rows, train_test_split
from textsieve.plans import ingest
from textsieve.sources.datasets import (
    RFC_4180,
    NoUsableSourceError,
    SourceSpec,
    land_sources,
    load_sources,
)


@pytest.fixture
def csv_spec(tmp_path):
    def make_spec(name, content, columns, **spec_kwargs):
        path = tmp_path / f"{name}.csv"
        if content is not None:
            path.write_text(content, encoding="utf-8", newline="")
        return SourceSpec(name, str(path), columns, **spec_kwargs)

    return make_spec


def test_sources_are_mapped_to_common_schema_and_unioned(spark, csv_spec):
    specs = [
        csv_spec(
            "sms", "v1,v2,,\nspam,win,,\nspam,win,,\n", {"v2": "text", "v1": "label"}
        ),
        csv_spec("tagged", "label,text,label_num\nham,hi,01\n", {"label_num": "label"}),
        csv_spec(
            "dotted", "a.b,Text,Label\nyo,decoy,0\n", {"a.b": "text", "Label": "label"}
        ),
    ]
    expected = [("sms", "win", "spam")] * 2 + [
        ("tagged", "hi", "01"),
        ("dotted", "yo", "0"),
    ]
    assert_rows_equal(load_sources(spark, specs).rows, expected)


def test_unusable_sources_are_skipped_with_reason(spark, csv_spec):
    specs = [
        csv_spec("good", "text,label\nhello,0\n", {}),
        csv_spec("unlabelled", "message\nhello\n", {"message": "text"}),
        csv_spec("decoy", "text,Label\nhello,0\n", {"Body": "text", "Label": "label"}),
        csv_spec("other_case", "Text,label\nhello,0\n", {}),
        csv_spec("absent", None, {}),
    ]
    loaded = load_sources(spark, specs)
    assert [(entry.status, entry.reason) for entry in loaded.statuses[:4]] == [
        ("loaded", None),
        ("missing_columns", "missing columns: label"),
        ("missing_columns", "missing columns: text"),
        ("missing_columns", "missing columns: text"),
    ]
    assert loaded.statuses[4].status == "unreadable"
    assert_rows_equal(loaded.rows, [("good", "hello", "0")])


def test_loading_fails_if_no_source_is_usable(spark, csv_spec):
    with pytest.raises(NoUsableSourceError, match="unlabelled: missing columns: label"):
        load_sources(spark, [csv_spec("unlabelled", "text\nhello\n", {})])


@pytest.mark.parametrize("name", ["", "..", "a/b", "*"])
def test_source_name_must_be_safe_directory_name(name):
    with pytest.raises(ValueError, match="name a folder"):
        SourceSpec(name, "anywhere", {})


def test_landing_rejects_duplicate_source_names(spark, tmp_path):
    specs = [SourceSpec("sms", path, {}) for path in ("first.csv", "second.csv")]
    with pytest.raises(ValueError, match="named sms"):
        land_sources(spark, specs, str(tmp_path))


def test_unlabelled_source_loads_with_constant_label(spark, csv_spec):
    spec = csv_spec(
        "archive", "message\nhello\n", {"message": "text"}, constant_label="0"
    )
    assert_rows_equal(load_sources(spark, [spec]).rows, [("archive", "hello", "0")])


def test_sample_size_without_limit_is_reported_as_ignored(spark, csv_spec):
    loaded = load_sources(
        spark, [csv_spec("a", "text,label\nx,0\n", {}, limit=0, sample_size=5)]
    )
    assert "ignored" in loaded.statuses[0].reason
    assert loaded.rows.count() == 1


def test_landing_preserves_multiline_text_and_skips_unreadable_source(
    spark, csv_spec, tmp_path
):
    content = 'text,label\n"two\nlines, ""quoted"" \\",1\n'
    specs = [
        csv_spec("absent", None, {}),
        csv_spec("mails", content, {}, options=RFC_4180),
    ]
    for _ in range(2):
        report = land_sources(spark, specs, str(tmp_path / "raw"))
        statuses = [(entry.source, entry.status) for entry in report]
        assert statuses == [("absent", "unreadable"), ("mails", "landed")]
        landed_df = spark.read.parquet(str(tmp_path / "raw" / "mails"))
        assert_rows_equal(landed_df, [('two\nlines, "quoted" \\', "1")])


def test_landing_propagates_write_errors(spark, csv_spec, tmp_path):
    (tmp_path / "a file").write_text("in the way")
    with pytest.raises(Exception, match="(?i)mkdirs|not a directory"):
        land_sources(
            spark,
            [csv_spec("mails", "text,label\nx,1\n", {})],
            str(tmp_path / "a file"),
        )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows where a third share one value and a tenth of the rest are null."""
    text_expr = (
        "CASE WHEN id % 3 = 0 THEN 'copy' WHEN id % 10 > 0 THEN string(id) END AS text"
    )
    return spark.range(3_000, numPartitions=4).selectExpr(text_expr)


@pytest.mark.parametrize("limit", [1, 20, 1_500, 2_999, 3_000, 5_000])
def test_limit_returns_exact_size_subset_regardless_of_partitioning(skewed, limit):
    limited_rows = rows(limit_rows(skewed, limit))
    assert len(limited_rows) == min(limit, 3_000)
    assert not Counter(limited_rows) - Counter(rows(skewed))
    assert rows(limit_rows(skewed.repartition(7), limit)) == limited_rows


@pytest.mark.parametrize("limit", [None, 0, -1])
def test_sampling_is_skipped_without_limit(skewed, limit):
    assert sample_rows(skewed, limit, 50).count() == 3_000


def test_sampling_applies_only_if_size_is_within_limit(skewed):
    assert sample_rows(skewed, 1_000, 2_000).count() == 1_000
    assert 180 < sample_rows(skewed, 1_000, 250).count() < 320


@pytest.mark.parametrize("key", ["text", None])
def test_train_test_split_is_disjoint_and_complete(spark, key):
    texts_df = spark.range(2_000).select(F.col("id").cast("string").alias("text"))
    train_rows, test_rows = map(rows, train_test_split(texts_df, key=key))
    assert sorted(train_rows + test_rows) == rows(texts_df)
    assert 1_500 < len(train_rows) < 1_700


def test_row_limits_are_applied_per_source(spark, odd_dir, odd_rows):
    limits = {"opinion_reviews": 0, "sms_messages": 1_000, "tagged_mails": 7}
    limited_rows = rows(ingest.cap_source_rows(spark, odd_dir, limits))
    source_counts = {name: len(odd_rows[name]) for name in (*limits, "mail_bodies")}
    assert Counter(row[0] for row in limited_rows) == source_counts | {
        "tagged_mails": 7
    }
    assert not Counter(limited_rows) - Counter(
        rows(ingest.union_sources(spark, odd_dir))
    )


def test_archive_sample_is_uniform_and_deterministic(spark, tmp_path):
    mails = [(f"box{n % 2}/{n}.", None if n % 2 else "same") for n in range(4_000)]
    data_dir = write_tables(tmp_path, {"mail_archive": mails})
    sample = rows(ingest.sample_source_rows(spark, data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(mails)
    assert all(
        420 < n < 580 for n in Counter(message for _, message in sample).values()
    )
    assert rows(ingest.sample_source_rows(spark, data_dir)) == sample
    assert rows(ingest.sample_source_rows(spark, data_dir, seed=1)) != sample
    assert (
        180
        < ingest.sample_source_rows(spark, data_dir, limit=1_000, size=250).count()
        < 320
    )
