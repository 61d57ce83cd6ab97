"""Tests for the query plan properties that the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.support import assert_rows_equal, at, write_tables
from textsieve.jobs import all_jobs
from textsieve.operators.classifier import classify_messages
from textsieve.operators.cleaning import merge_into_corpus
from textsieve.operators.provenance import remove_withdrawn_datasets
from textsieve.plans import inputs
from textsieve.runtime import dataframe_from_rows, repartition_small_scan
from textsieve.sources.ledger import CorpusLedger
from textsieve.sources.tables import read_table
from textsieve.sources.upserts import AppendTable

JOBS = all_jobs()


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so queries are planned as for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(plan):
    """Return each shuffle's input columns, ignoring the round-robin repartition of small scans."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (?!RoundRobin)", plan
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_cleaning_reads_two_columns_normalises_once_and_shuffles_once(
    spark, sample_dir
):
    plan = get_query_plan(inputs.build_source_corpus(spark, sample_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert [len(schema.split(",")) for schema in schemas] == [2] * 4
    assert plan.count("regexp_extract_all") == 1
    assert len(get_shuffled_columns(plan)) == 1 and "partial_max" in plan


def test_repartitions_only_small_scans_and_preserves_filter_pushdown(spark, sample_dir):
    inbox_df = read_table(spark, sample_dir, "inbox_messages")
    plan = get_query_plan(repartition_small_scan(inbox_df).filter("client_id = 1"))
    assert "RoundRobin" in plan and "EqualTo(client_id,1)" in plan
    assert "Exchange" not in get_query_plan(
        repartition_small_scan(spark.range(100_000_000))
    )


def test_messages_without_feedback_are_filtered_before_shuffle(spark, sample_dir):
    tree = get_query_plan(inputs.load_labelled_inbox(spark, sample_dir)).partition(
        "\n\n"
    )[0]
    downstream, semi_join, upstream = tree.partition("BroadcastHashJoin LeftSemi")
    assert semi_join and " Exchange (" in downstream
    assert " Exchange (" not in upstream.partition("Scan parquet")[0]


def test_small_merge_shuffles_only_affected_texts(spark):
    corpus_df, incoming_df = (
        spark.range(size).selectExpr("string(id) AS text", "0 AS label")
        for size in (1_000, 10)
    )
    plan = get_query_plan(merge_into_corpus(corpus_df, incoming_df))
    assert len(get_shuffled_columns(plan)) == 1
    assert "BroadcastHashJoin LeftSemi" in plan and "BroadcastHashJoin LeftAnti" in plan


def test_scoring_uses_no_shuffle_join_or_python_udf(spark, sample_dir):
    model = inputs.train_source_model(spark, sample_dir)
    plan = get_query_plan(
        classify_messages(model, read_table(spark, sample_dir, "inbox_messages"))
    )
    assert not re.search("Exchange|Join|Python|InArrow", plan)
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_summary",
        "class_distribution",
        "validate_sources",
        "score_uncleaned_messages",
        "score_with_model_version",
        "score_mail_archive",
        "approx_traffic_variety",
    ],
)
def test_counting_and_scoring_jobs_do_not_shuffle_text(spark, sample_dir, name):
    shuffles = get_shuffled_columns(get_query_plan(JOBS[name](spark, sample_dir)))
    assert shuffles and not any({"text", "term"} & columns for columns in shuffles)


@pytest.mark.parametrize(
    "name", ["source_load_status", "load_csv_sources", "read_csv_cells"]
)
def test_source_files_are_parsed_without_shuffle(spark, sample_dir, name):
    assert get_shuffled_columns(get_query_plan(JOBS[name](spark, sample_dir))) == []


def test_quality_reports_push_down_filters_and_prune_columns(spark, sample_dir):
    plan = get_query_plan(JOBS["class_metrics"](spark, sample_dir))
    assert "PushedFilters: [In(label, [0,1]), In(prediction, [0,1])]" in plan
    assert "ReadSchema: struct<call_id:bigint,prediction:int,label:int>" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(JOBS["worst_holdout_errors"](spark, sample_dir))
    assert re.search(r"row_number\(\), 100, Partial", plan)


def test_explaining_predictions_shuffles_once(spark, sample_dir):
    assert (
        len(
            get_shuffled_columns(
                get_query_plan(JOBS["explain_spam_verdicts"](spark, sample_dir))
            )
        )
        == 1
    )


def test_ranges_without_a_percentile_are_pruned_before_shuffle(spark, sample_dir):
    tree = get_query_plan(JOBS["usage_metrics"](spark, sample_dir)).partition("\n\n")[0]
    assert (
        "Exchange ("
        not in tree.partition("BroadcastHashJoin LeftSemi")[2].split("Scan")[0]
    )
    assert "BroadcastHashJoin LeftSemi" in tree


@pytest.mark.parametrize("name", ["roc_auc_exact", "roc_curve_points", "usage_metrics"])
def test_exact_rank_windows_are_partitioned_by_range(spark, sample_dir, name):
    plan = get_query_plan(JOBS[name](spark, sample_dir))
    window_specs = re.findall(
        r"windowspecdefinition\(([^(]*(?:threshold|latency_ms)#)", plan
    )
    assert window_specs and all("_range#" in window for window in window_specs)


def test_withdrawal_does_not_shuffle_text(spark, sample_dir, workspace):
    contributions_df = inputs.ledger_rows_from_contributions(
        read_table(spark, sample_dir, "contributions")
    )
    corpus_df = CorpusLedger(workspace).admit("all", contributions_df)
    withdrawn_df = spark.range(1, 2).toDF("dataset_id")
    origins_df = workspace.read("provenance/change=1/origins")
    assert (
        get_shuffled_columns(
            get_query_plan(
                remove_withdrawn_datasets(
                    corpus_df, origins_df, withdrawn_df, withdrawn_df
                )
            )
        )
        == []
    )


def admit_single_row(ledger, origin, text, label="spam"):
    schema = "origin string, dataset_id long, text string, label string"
    return ledger.admit(
        origin, dataframe_from_rows(ledger.spark, [(origin, 1, text, label)], schema)
    )


def test_admission_runs_no_extra_actions_for_row_count_or_log(
    spark, workspace, monkeypatch
):
    ledger = CorpusLedger(workspace)
    texts = ["a made-up offer", "another made-up offer"]
    with monkeypatch.context() as patcher:
        for action in ("count", "isEmpty", "collect"):
            patcher.setattr(
                type(spark.range(0)), action, lambda df: pytest.fail(get_query_plan(df))
            )
        for text in [*texts, texts[0]]:
            admit_single_row(ledger, "mail", text)
        assert ledger.folder == "provenance/change=2/corpus"
    assert_rows_equal(
        ledger.log().select("change", "inserted"), [(1, 1), (2, 1), (3, 0)]
    )


def test_reverted_texts_query_scans_only_contributed_rows(
    spark, workspace, monkeypatch
):
    def capture_plan_and_write(name, df):
        plans[name.rpartition("/")[2]] = get_query_plan(df)
        return original_write(name, df)

    ledger = CorpusLedger(workspace)
    plans = {}
    original_write = workspace.write
    admit_single_row(ledger, "mail", "a made-up mail")
    admit_single_row(ledger, "contributions", "a made-up contribution")
    monkeypatch.setattr(workspace, "write", capture_plan_and_write)
    ledger.withdraw(
        "one", spark.range(1, 2).selectExpr("id AS dataset_id", "'bad' AS reason")
    )
    assert "PushedFilters: [IsNotNull(contributed_label)]" in plans["undone"]
    assert_rows_equal(ledger.undone_texts(), [("a made up contribution", 1, None, 1)])


def test_changed_texts_pushes_down_filter_and_covers_single_admission_only(
    spark, workspace
):
    ledger, snapshots = CorpusLedger(workspace), []
    for writer, text, label in [
        (ledger, "a first made up text", "ham"),
        (ledger, "a first made up text", "spam"),
        (CorpusLedger(workspace), "a second made up text", "ham"),
        (ledger, "a third made up text", "ham"),
    ]:
        admit_single_row(writer, "contributions", text, label)
        snapshots.append(ledger.table.read())
    assert_rows_equal(
        ledger.changed_texts(*snapshots[:2]), [("a first made up text", 1, 0)]
    )
    assert_rows_equal(
        changes_df := ledger.changed_texts(*snapshots[2:]),
        [("a third made up text", 0, None)],
    )
    assert "EqualTo(changed,true)" in get_query_plan(changes_df)
    assert ledger.changed_texts(snapshots[1], snapshots[3]) is None
    ledger.withdraw(
        "one", spark.range(1, 2).selectExpr("id AS dataset_id", "'bad' AS reason")
    )
    assert ledger.changed_texts(snapshots[3], ledger.table.read()) is None


def test_feedback_join_shuffles_text_once(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(
        AppendTable, "append", lambda table, df, batch: plans.append(get_query_plan(df))
    )
    tables = {
        "inbox_messages": [(n, None, at(), f"made-up message {n}") for n in range(50)],
        "label_feedback": [(n, n % 3, at(1), "spam") for n in range(9)],
    }
    JOBS["stream_feedback_join"](spark, write_tables(tmp_path, tables))
    (plan,) = plans
    assert sum("text" in columns for columns in get_shuffled_columns(plan)) == 1
