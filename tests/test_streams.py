"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, at, rows, write_tables
from textsieve.jobs import get_category_jobs
from textsieve.operators.classifier import classify_messages
from textsieve.plans.retraining import retrain_with_contributions
from textsieve.runtime import dataframe_from_rows
from textsieve.sources import tables
from textsieve.sources.models import ModelRegistry
from textsieve.sources.upserts import PartitionedLog
from textsieve.streaming import corpus, feedback, monitoring, runner, scoring

STREAMING_JOBS = get_category_jobs("Streams")
STREAMED_TABLES = (
    "source_files",
    "contributions",
    "inbox_messages",
    "label_feedback",
    "predict_requests",
    "prediction_log",
)


def remove_last_commit(workspace):
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    (commits_dir,) = Path(workspace.path("checkpoints")).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_rows, workspace, tmp_path, name
):
    static_tables = {
        table: rows for table, rows in odd_rows.items() if table not in STREAMED_TABLES
    }
    data_dir = write_tables(tmp_path, static_tables)
    for part in range(3):
        write_tables(
            tmp_path, {table: odd_rows[table][part::3] for table in STREAMED_TABLES}
        )
        result_df = STREAMING_JOBS[name](spark, data_dir, workspace)
        if part == 1:
            remove_last_commit(workspace)
    assert_matches_sql(result_df, name, data_dir)
    assert_matches_sql(STREAMING_JOBS[name](spark, data_dir, workspace), name, data_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_empty_stream_returns_empty_result(spark, odd_rows, tmp_path, name):
    data_dir = write_tables(tmp_path, odd_rows | dict.fromkeys(STREAMED_TABLES, []))
    assert_matches_sql(STREAMING_JOBS[name](spark, data_dir), name, data_dir)


def test_stream_splits_backlog_into_batches_and_includes_old_files(
    spark, odd_rows, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    log_rows = odd_rows["prediction_log"]
    for part in (0, 1):
        data_dir = write_tables(tmp_path, {"prediction_log": log_rows[part::3]})
    monitoring.stream_model_metrics(spark, data_dir, workspace)
    assert len(list(Path(workspace.path("daily_outcomes/changes")).iterdir())) == 2

    write_tables(tmp_path, {"prediction_log": log_rows[2::3]})
    os.utime(tmp_path / "prediction_log.parquet" / "part-2.parquet", (1, 1))
    result_df = monitoring.stream_model_metrics(spark, data_dir, workspace)
    assert_matches_sql(result_df, "stream_model_metrics", data_dir)


def test_late_message_merges_two_bursts(spark, workspace, tmp_path):
    def append_and_run(*arrivals):
        messages = [
            (n, n % 2, at(day), "the same made-up offer") for n, day in arrivals
        ]
        data_dir = write_tables(tmp_path, {"inbox_messages": messages})
        return monitoring.stream_mass_mail_bursts(spark, data_dir, workspace).drop(
            "text"
        )

    separate_bursts_df = append_and_run((1, 0), (2, 1), (3, 2), (4, 8), (5, 8), (6, 9))
    assert_rows_equal(separate_bursts_df, [(at(0), at(2), 3, 2), (at(8), at(9), 3, 2)])
    assert_rows_equal(append_and_run((7, 5), (1, 0)), [(at(0), at(9), 7, 2)])


def test_feedback_join_matches_report_arriving_before_its_message(
    spark, workspace, tmp_path
):
    def append_and_run(messages, reports):
        data_dir = write_tables(
            tmp_path, {"inbox_messages": messages, "label_feedback": reports}
        )
        return feedback.stream_feedback_join(spark, data_dir, workspace)

    reports = [(1, 9, at(7), "spam"), (2, 9, at(7, seconds=1), "spam")]
    assert_rows_equal(append_and_run([], reports), [])
    assert_rows_equal(
        append_and_run([(9, None, at(0), "hi")], []),
        [(1, 9, None, "hi", 1, 7 * 86_400)],
    )


def test_null_and_duplicate_rows_do_not_rematch_earlier_reports(
    spark, workspace, tmp_path
):
    def append_and_run(messages, reports):
        data_dir = write_tables(
            tmp_path, {"inbox_messages": messages, "label_feedback": reports}
        )
        examples_df = feedback.stream_feedback_join(spark, data_dir, workspace)
        return examples_df.select("feedback_id", "text")

    messages = [(8, None, at(), None), (None, None, at(), "hi")]
    reports = [
        *[(1, 8, at(1), "ham"), (2, 9, at(1), "spam")] * 2,
        (3, None, at(1), "spam"),
    ]
    assert_rows_equal(append_and_run(messages, reports), [(1, None)] * 2)
    messages += [(9, None, at(), "")] * 2
    reports = [(None, 8, at(), "spam"), (4, 8, at(2), "spam"), (5, 9, at(2), None)]
    assert_rows_equal(
        append_and_run(messages, reports), [*[(1, None), (2, "")] * 2, (4, None)]
    )


def test_text_relabelled_as_spam_is_removed_from_ham_counts(spark, workspace, tmp_path):
    for n, label in enumerate(["ham", "spam", "ham"]):
        row = (n, 1, "ann", at(n), "win a free prize", label)
        data_dir = write_tables(tmp_path, {"contributions": [row]})
        parameters_df = corpus.stream_model_update(spark, data_dir, workspace)
        assert_matches_sql(parameters_df, "stream_model_update", data_dir)
    registry = ModelRegistry(workspace, "live_models")
    assert registry.load(1).prior_margin < 0 < registry.load(2).prior_margin


def test_model_promotion_takes_effect_in_next_batch(
    spark, odd_rows, workspace, tmp_path
):
    messages = [(1, None, at(), "before"), (2, None, at(), "after")]
    data_dir = write_tables(tmp_path, odd_rows | {"inbox_messages": messages[:1]})
    scoring.stream_with_live_model(spark, data_dir, workspace)
    retrain_with_contributions(spark, data_dir, workspace)
    ModelRegistry(workspace).promote(2)
    write_tables(tmp_path, {"inbox_messages": messages})
    predictions_df = scoring.stream_with_live_model(spark, data_dir, workspace)
    assert_rows_equal(
        predictions_df.select("message_id", "model_version"), [(1, 1), (2, 2)]
    )


def test_invalid_requests_are_quarantined_with_their_bodies(
    spark, odd_rows, workspace, tmp_path
):
    # Synthetic request bodies; all but the last are deliberately invalid.
    bodies = [None, '{"text": "cut', '{"Text": "hi"}', '{"text": "hi"}']
    requests = [(n, None, at(), body) for n, body in enumerate(bodies)] * 2
    data_dir = write_tables(tmp_path, odd_rows | {"predict_requests": requests})
    scoring.serve_predict_requests(spark, data_dir, workspace)
    quarantined_df = workspace.read("responses").filter("outcome = 'quarantined'")
    expected = zip(range(3), ["no_body", "not_json", "no_text_string"], bodies)
    assert_rows_equal(quarantined_df.select("request_id", "reason", "body"), expected)


def test_stream_leaves_session_state_unchanged(spark, odd_dir):
    original_conf = spark.conf.getAll
    monitoring.stream_model_metrics(spark, odd_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_requests_with_duplicate_json_keys_are_valid(spark, odd_rows, tmp_path):
    # Synthetic request bodies.
    bodies = [
        '{"text":"a","b":1,"b":2}',
        '{"text":"a","m":{"k":1,"k":2}}',
        '{"text":1,"text":""}',
    ]
    requests = [(n, None, at(), body) for n, body in enumerate(bodies)]
    data_dir = write_tables(tmp_path, odd_rows | {"predict_requests": requests})
    assert_rows_equal(
        scoring.serve_predict_requests(spark, data_dir).select("valid"), [(True,)] * 3
    )


def wait_until(condition, timeout_seconds=180):
    deadline = time.monotonic() + timeout_seconds
    while not (value := condition()):
        assert time.monotonic() < deadline
        time.sleep(0.3)
    return value


@contextmanager
def running(spark, job, data_dir, workspace):
    """Run a streaming job in a separate session, polling for new files, and yield its query."""
    session = spark.newSession()
    session_workspace = type(workspace)(session, workspace.root)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, session, data_dir, session_workspace, "200 milliseconds"
        )
        try:
            wait_until(
                lambda: session.streams.active or (future.done() and future.result())
            )
            yield session.streams.active[0]
        finally:
            while not future.done():
                for query in session.streams.active:
                    query.stop()
                time.sleep(0.1)


def count_committed_batches(workspace):
    return len(list(Path(workspace.path("checkpoints")).glob("*/commits/[0-9]*")))


def test_stream_parallelism_scales_with_input_size(
    spark, odd_rows, workspace, tmp_path
):
    def make_message(message_id):
        return message_id, None, at(), os.urandom(2_000).hex()

    initial_tables = {"inbox_messages": [make_message(n) for n in range(100)]}
    data_dir = write_tables(tmp_path / "data", odd_rows | initial_tables)
    with running(spark, scoring.score_message_stream, data_dir, workspace) as query:
        wait_until(lambda: count_committed_batches(workspace) == 1)
        for n in range(32):
            write_tables(tmp_path / "data", {"inbox_messages": [make_message(100 + n)]})
        wait_until(
            lambda: sum(batch.numInputRows for batch in query.recentProgress) == 132
        )
        tracker = spark.sparkContext.statusTracker()
        jobs = [
            tracker.getJobInfo(job_id)
            for job_id in tracker.getJobIdsForGroup(str(query.runId))
        ]
    # Each micro-batch has two stages: scan and score, then deduplicate and write.
    assert all(len(job.stageIds) == 2 for job in jobs)
    task_counts = [tracker.getStageInfo(min(job.stageIds)).numTasks for job in jobs]
    assert min(task_counts) == 1 and max(task_counts) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_running_stream_serves_newly_promoted_model(
    spark, odd_rows, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "POLL_SECONDS", 0.2)
    body = '{"text": "free prize"}'
    data_dir = write_tables(
        tmp_path, odd_rows | {"predict_requests": [(1, None, at(), body)]}
    )
    retrain_with_contributions(spark, data_dir, workspace)
    with running(
        spark, scoring.serve_predict_requests, data_dir, workspace
    ) as initial_query:
        wait_until(lambda: count_committed_batches(workspace) == 1)
        ModelRegistry(workspace).promote(2)
        wait_until(lambda: not initial_query.isActive)
        write_tables(tmp_path, {"predict_requests": [(2, None, at(), body)]})
        wait_until(lambda: count_committed_batches(workspace) == 2)
    text_df = dataframe_from_rows(spark, [("free prize",)], "text string")
    expected = [
        (
            n,
            classify_messages(ModelRegistry(workspace).load(n), text_df)
            .first()
            .spam_probability,
        )
        for n in (1, 2)
    ]
    assert expected[0][1] != expected[1][1]
    assert_rows_equal(
        workspace.read("responses").select("request_id", "spam_probability"), expected
    )


def test_bursts_are_written_while_the_stream_runs(spark, workspace, tmp_path):
    messages = [(n, n, at(n), "the same made-up offer") for n in range(3)]
    data_dir = write_tables(tmp_path, {"inbox_messages": messages})
    with running(spark, monitoring.stream_mass_mail_bursts, data_dir, workspace):
        wait_until(lambda: count_committed_batches(workspace) == 1)
        bursts = rows(monitoring.read_current_bursts(workspace))
    assert bursts == [("the same made up offer", at(0), at(2), 3, 3)]


def track_partition_reads(monkeypatch):
    """Return a set that records the partition directories read by any :class:`PartitionedLog`."""
    partitions_read = set()
    original_read = PartitionedLog.read

    def read_and_track(log, values, before):
        df = original_read(log, values, before)
        partitions_read.update(path.split("/")[-3] for path in df.inputFiles())
        return df

    monkeypatch.setattr(PartitionedLog, "read", read_and_track)
    return partitions_read


def test_late_report_reads_only_partitions_in_join_window(
    spark, workspace, tmp_path, monkeypatch
):
    messages = [(day, None, at(day), "hi") for day in range(0, 100, 5)]
    data_dir = write_tables(
        tmp_path, {"inbox_messages": messages, "label_feedback": []}
    )
    feedback.stream_feedback_join(spark, data_dir, workspace)
    partitions_read = track_partition_reads(monkeypatch)
    write_tables(
        tmp_path, {"label_feedback": [(1, 10, at(11), "spam"), (2, 95, at(96), "ham")]}
    )
    examples_df = feedback.stream_feedback_join(spark, data_dir, workspace)
    assert_rows_equal(
        examples_df.select("feedback_id", "message_id"), [(1, 10), (2, 95)]
    )
    assert partitions_read == {
        f"day={at(day).date()}" for day in (5, 10, 11, 90, 95, 96)
    }


def test_batch_reads_only_partitions_near_affected_bursts(
    spark, workspace, tmp_path, monkeypatch
):
    burst_messages = [
        (day, 1, at(day), "a long-running made-up offer") for day in range(300, 330, 2)
    ]
    unrelated_messages = [
        (day, 1, at(day), f"an unrelated message {day}") for day in range(0, 200, 20)
    ]
    data_dir = write_tables(
        tmp_path, {"inbox_messages": burst_messages + unrelated_messages}
    )
    monitoring.stream_mass_mail_bursts(spark, data_dir, workspace)
    partitions_read = track_partition_reads(monkeypatch)
    write_tables(
        tmp_path, {"inbox_messages": [(999, 2, at(330), burst_messages[0][3])]}
    )
    bursts_df = monitoring.stream_mass_mail_bursts(spark, data_dir, workspace)
    assert_rows_equal(bursts_df.drop("text"), [(at(300), at(330), 16, 2)])
    assert len(partitions_read) <= 11
