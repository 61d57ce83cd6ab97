"""Tests for the side outputs of batch jobs and their state after an interruption and rerun."""

from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    rows,
    run_cases,
    stopped_at,
    write_tables,
)
from textsieve.jobs import all_jobs
from textsieve.plans import feedback, ingest, monitoring, retraining, scoring, training
from textsieve.plans.inputs import LABELLED_SOURCES
from textsieve.settings import MissingSettingsError
from textsieve.sources.catalog import CorpusTable
from textsieve.sources.datasets import (
    MissingSourceError,
    NoUsableSourceError,
    SourceSpec,
)
from textsieve.sources.models import ModelRegistry, load_model
from textsieve.sources.tables import read_table
from textsieve.sources.workspace import Workspace

JOBS = all_jobs()


@pytest.fixture(scope="module")
def reruns(request, spark, odd_dir):
    def interrupt_and_rerun(name, folder, registry, versions):
        workspace = Workspace(session := spark.newSession())
        with stopped_at(workspace.root, folder):
            JOBS[name](session, odd_dir, workspace)
        for _ in range(2):
            assert_matches_sql(JOBS[name](session, odd_dir, workspace), name, odd_dir)
        assert list(ModelRegistry(workspace, registry).versions()) == list(
            range(1, versions + 1)
        )

    return run_cases(request, interrupt_and_rerun)


def test_pipeline_fails_fast_and_lists_all_missing_inputs(spark, workspace, tmp_path):
    with pytest.raises(MissingSettingsError, match="data_dir"):
        training.stage_and_train_classifier(spark, "", workspace)
    with pytest.raises(MissingSettingsError, match="source_manifest.*source_files"):
        training.stage_and_train_classifier(spark, str(tmp_path), workspace)
    assert not Path(workspace.root).exists()


def test_pipeline_writes_staged_files_reports_and_model(spark, odd_dir, workspace):
    result = training.stage_and_train_classifier(spark, odd_dir, workspace).first()
    partitions = {
        path.name for path in Path(workspace.path("raw/outcome=staged")).iterdir()
    }
    assert partitions == {"folder=sms", "folder=tagged", "folder=archive"}
    assert_rows_equal(workspace.read("silent_sources"), [("silent", "never.csv")])
    skipped_df = (
        workspace.read("file_status").filter("status <> 'loaded'").drop("source")
    )
    assert_rows_equal(
        skipped_df,
        [
            (4, "missing_columns", "text,label"),
            (5, "missing_columns", "text"),
            (6, "unreadable", None),
            (7, "unreadable", None),
            (8, "unreadable", None),
            (10, "missing_columns", "label"),
            (11, "missing_columns", "label"),
            (13, "unknown_source", None),
        ],
    )
    assert CorpusTable(workspace).read().count() == result.corpus_rows
    class_counts = workspace.read("class_counts").collect()
    assert sum(row.n_texts for row in class_counts) == result.corpus_rows
    holdout_count = sum(row.n for row in workspace.read("confusion_counts").collect())
    assert holdout_count == result.corpus_rows - result.train_rows
    assert 0.5 < workspace.read("metrics").first().auc <= 1
    assert load_model(spark, workspace.path("model")).training_rows == result.train_rows
    assert workspace.read("sample_predictions").count() == len(training.SAMPLE_MESSAGES)


def test_loading_fails_if_no_source_file_is_usable(
    spark, odd_rows, workspace, tmp_path
):
    tables = odd_rows | {"source_files": [(1, "sms", at(), "x")]}
    with pytest.raises(NoUsableSourceError):
        ingest.load_csv_sources(spark, write_tables(tmp_path, tables), workspace)
    assert_rows_equal(
        workspace.read("file_status"), [(1, "sms", "missing_columns", "text,label")]
    )


def test_training_writes_source_reports(spark, odd_dir, workspace):
    result = training.train_from_landed_sources(spark, odd_dir, workspace).first()
    skipped_df = workspace.read("source_status").filter("status <> 'loaded'")
    assert_rows_equal(
        skipped_df, [("mail_archive", "missing_columns", "missing columns: label")]
    )
    assert_matches_sql(workspace.read("source_counts"), "source_row_counts", odd_dir)
    assert_matches_sql(workspace.read("class_counts"), "class_distribution", odd_dir)
    loaded_count = result.rows_loaded
    corpus_count = result.corpus_rows
    assert_rows_equal(
        workspace.read("cleaning"),
        [(loaded_count, corpus_count, loaded_count - corpus_count)],
    )


def test_training_rejects_single_class_and_saves_no_model(spark, workspace, tmp_path):
    ham = [("ham", f"a harmless message {n}") for n in range(20)]
    data_dir = write_tables(
        tmp_path, dict.fromkeys(LABELLED_SOURCES, []) | {"sms_messages": ham}
    )
    with pytest.raises(ValueError, match="both classes"):
        training.train_and_save_model(spark, data_dir, workspace)
    assert not Path(workspace.path("model")).exists()


def test_job_fails_if_required_source_is_missing(spark, odd_rows, workspace, tmp_path):
    available_tables = {
        name: odd_rows[name] for name in LABELLED_SOURCES if name != "tagged_mails"
    }
    with pytest.raises(MissingSourceError, match="tagged_mails"):
        JOBS["publish_cleaned_corpus"](
            spark, write_tables(tmp_path, available_tables), workspace
        )
    assert not Path(workspace.path("corpus")).exists()


def test_training_ignores_stale_landed_copy_of_missing_source(
    spark, odd_dir, workspace
):
    def make_spec(name, table_name):
        columns = {"v2": "text", "v1": "label"}
        return SourceSpec(name, f"{odd_dir}/{table_name}.parquet", columns, "parquet")

    first = make_spec("first", "sms_messages")
    second = make_spec("second", "sms_messages")
    full_result = training.land_and_train(spark, [first, second], workspace).first()
    partial_result = training.land_and_train(
        spark, [first, make_spec("second", "gone")], workspace
    ).first()
    assert 2 * partial_result.rows_loaded == full_result.rows_loaded
    for table, status in [("landing_status", "landed"), ("source_status", "loaded")]:
        expected = [("first", status), ("second", "unreadable")]
        assert_rows_equal(workspace.read(table).drop("reason"), expected)


def test_merging_contributions_is_idempotent(spark, odd_dir, workspace):
    merge = JOBS["merge_contributions_into_corpus"]
    merged = rows(merge(spark, odd_dir, workspace))
    assert {change for *_, change in merged} == {"inserted", "updated", "unchanged"}
    assert_rows_equal(
        merge(spark, odd_dir, workspace), [(*row[:2], "unchanged") for row in merged]
    )
    assert_rows_equal(CorpusTable(workspace).read(), [row[:2] for row in merged])


def test_every_contribution_is_accepted_or_quarantined_with_reasons(
    spark, workspace, tmp_path
):
    valid_text = "long enough to keep"
    submitted = [(1, valid_text, "ham")] * 4 + [
        (1, "short", "Ham"),
        (2, valid_text, "1"),
        (2, None, "0"),
    ]
    contributions = [
        (n, row[0], "ann", at(), *row[1:]) for n, row in enumerate(submitted)
    ]
    data_dir = write_tables(tmp_path, {"contributions": contributions})
    retraining.validate_contributed_datasets(spark, data_dir, workspace)
    report_df = workspace.read("dataset_report").select("dataset_id", "passed")
    assert_rows_equal(report_df, [(1, True), (2, False)])
    assert_rows_equal(
        workspace.read("contributions").select("contribution_id", "outcome", "reasons"),
        [
            *((n, "accepted", []) for n in range(4)),
            (4, "quarantined", ["bad_text", "bad_label"]),
            (5, "quarantined", ["dataset_rejected"]),
            (6, "quarantined", ["bad_text", "dataset_rejected"]),
        ],
    )


def test_contributions_without_label_column_are_rejected(spark, odd_dir, tmp_path):
    unlabelled_df = read_table(spark, odd_dir, "contributions").drop("label")
    unlabelled_df.write.parquet(str(tmp_path / "contributions.parquet"))
    with pytest.raises(ValueError, match="lacks the columns label"):
        retraining.validate_contributed_datasets(spark, str(tmp_path))


def test_better_model_is_registered_as_live(spark, odd_dir, workspace):
    live_rows = (
        retraining.promote_candidate_model(spark, odd_dir, workspace)
        .filter("live")
        .collect()
    )
    assert [row.model_version for row in live_rows] == [
        ModelRegistry(workspace).live_version()
    ]


def test_rescoring_upserts_new_model_predictions(spark, odd_dir, odd_rows, workspace):
    changed_rows = rows(scoring.rescore_after_retraining(spark, odd_dir, workspace))
    predictions = rows(scoring.predictions_upsert_table(workspace).read())
    assert len(predictions) == len(set(odd_rows["inbox_messages"]))
    assert changed_rows and {(*row[:2], row[3]) for row in changed_rows} <= set(
        predictions
    )


def test_feedback_can_arrive_out_of_order_and_before_its_message(
    spark, workspace, tmp_path
):
    def apply_feedback(messages, feedback_rows):
        tables = {"inbox_messages": messages, "label_feedback": feedback_rows}
        labelled_df = feedback.apply_label_feedback(
            spark, write_tables(tmp_path, tables), workspace
        )
        return labelled_df.select("message_id", "label", "reports")

    messages = [(n, None, at(), "text") for n in (1, 2, 3)]
    feedback_rows = [
        (10, 1, at(5), "spam"),
        (11, 2, at(5), "ham"),
        (12, 3, at(5), "ham"),
    ]
    assert_rows_equal(
        apply_feedback(messages[:2], feedback_rows), [(1, 1, 1), (2, 0, 1)]
    )
    assert_rows_equal(
        workspace.read("unmatched_feedback").select("feedback_id"), [(12,)]
    )
    stale_feedback = (13, 1, at(4), "ham")
    withdrawal = (14, 2, at(6), None)
    assert_rows_equal(
        apply_feedback(messages, [stale_feedback, withdrawal]), [(1, 1, 2), (3, 0, 1)]
    )
    assert_rows_equal(workspace.read("unmatched_feedback"), [])


def test_incremental_report_updates_only_days_with_new_rows(spark, workspace, tmp_path):
    day_offsets = [(0, 0), (1, 1), (2, 2), (1, 40), (41, 41)]
    calls = [
        (n, 1, at(called_day), at(logged_day), None, 200, 1.0, 1, 1, 0.5, 1)
        for n, (called_day, logged_day) in enumerate(day_offsets)
    ]
    data_dir = write_tables(tmp_path, {"prediction_log": calls})
    monitoring.publish_monitoring_report(spark, data_dir, workspace)
    updates_df = workspace.read("daily_report/changes/commit=1").select("day", "calls")
    assert_rows_equal(updates_df, [(at(1).date(), 2), (at(41).date(), 1)])


def test_export_does_not_overwrite_previous_export(spark, odd_dir, workspace):
    partial_export = Path(workspace.path("mllib_models/export=1/metadata"))
    partial_export.mkdir(parents=True)
    JOBS["export_mllib_model"](spark, odd_dir, workspace)
    assert (
        partial_export.exists()
        and Path(workspace.path("mllib_models/export=2/stages")).exists()
    )
