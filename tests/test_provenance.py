"""Test the corpus ledger and the jobs that share it against an in-memory reference implementation."""

import itertools
import random
from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    at,
    run_duckdb_query,
    rows,
    run_cases,
    stopped_at,
    write_tables,
)
from textsieve import expected_sql
from textsieve.cli import main
from textsieve.jobs import all_jobs
from textsieve.operators import provenance, relational
from textsieve.plans.inputs import LABELLED_SOURCES, get_or_create_ledger
from textsieve.runtime import map_concurrently, dataframe_from_rows
from textsieve.sources.catalog import CorpusTable
from textsieve.sources.ledger import CorpusLedger
from textsieve.sources.models import ModelRegistry
from textsieve.sources.tables import read_table
from textsieve.sources.upserts import UpsertTable
from textsieve.sources.workspace import Workspace
from textsieve.streaming import runner

JOBS = all_jobs()

# Synthetic (origin, dataset, text, label) rows. Dataset 2 fails review due to invalid labels.
SOURCE_ROWS = [
    *(("sms_messages", None, f"win free prize cash s{n}", "spam") for n in range(9)),
    *(("sms_messages", None, f"meeting agenda notes h{n}", "ham") for n in range(9)),
]
ACCEPTED_ROWS = [
    ("contributions", 1, "a text of both datasets", "ham"),
    *(("contributions", 1, f"an accepted contribution a{n}", "spam") for n in range(4)),
]
CONTRIBUTION_ROWS = [
    *ACCEPTED_ROWS,
    ("contributions", 1, "unusable in a sound dataset", "unsure"),
    ("contributions", 2, "a text of both datasets", "spam"),
    ("contributions", 2, "meeting agenda notes h1", "spam"),
    ("contributions", 2, "a user reported this too", "not spam"),
    *[("contributions", 2, "only the bad dataset has this", "maybe")] * 2,
]
FEEDBACK_ROWS = [
    ("inbox_messages", None, "a user reported this too", "ham"),
    ("inbox_messages", None, "only a user reported this", "spam"),
]
ADMITTED_ROWS_BY_JOB = {
    "retrain_with_contributions": CONTRIBUTION_ROWS,
    "retrain_with_user_feedback": FEEDBACK_ROWS,
    "review_and_retrain": ACCEPTED_ROWS,
    "track_model_versions": CONTRIBUTION_ROWS + FEEDBACK_ROWS,
    "withdraw_contributed_datasets": [],
}


class ReferenceLedger:
    def __init__(self):
        self.counts, self.withdrawn = Counter(), set()

    def admit(self, incoming_rows):
        self.counts |= Counter(
            (*row[:3], int("spam" in row[3])) for row in incoming_rows
        )

    def revise(self, reports):
        for text, _ in reports:
            for label in (0, 1):
                self.counts.pop(("inbox_messages", None, text, label), None)
        self.counts.update(
            ("inbox_messages", None, *row) for row in reports if row[1] is not None
        )

    def corpus(self):
        active_rows = [row[2:] for row in self.counts if row[1] not in self.withdrawn]
        return dict(sorted(active_rows))

    def origins(self):
        for origin, dataset, text in {row[:3] for row in self.counts}:
            counts = (self.counts[origin, dataset, text, label] for label in (0, 1))
            yield text, origin, dataset, *counts, dataset in self.withdrawn, self.corpus().get(
                text
            )


def count_changes(before, after):
    relabelled = sum(
        before[text] != after[text] for text in before.keys() & after.keys()
    )
    return (
        len(after.keys() - before.keys()),
        relabelled,
        len(before.keys() - after.keys()),
    )


def offer(spark, incoming_rows):
    return dataframe_from_rows(
        spark,
        incoming_rows,
        "origin string, dataset_id long, text string, label string",
    )


def make_poisoned_datasets_df(spark, *ids):
    return dataframe_from_rows(
        spark, [(n, "poisoned") for n in ids], "dataset_id long, reason string"
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "sms_messages": [(label, text) for *_, text, label in SOURCE_ROWS],
        "contributions": [
            (n, row[1], "ann", at(), *row[2:])
            for n, row in enumerate(CONTRIBUTION_ROWS)
        ],
        "inbox_messages": [
            (n, None, at(), row[2]) for n, row in enumerate(FEEDBACK_ROWS)
        ]
        * 2,
        "label_feedback": [
            (n, n, at(1), row[3]) for n, row in enumerate(FEEDBACK_ROWS)
        ],
    }
    folder = tmp_path_factory.mktemp("provenance")
    return write_tables(folder, dict.fromkeys(LABELLED_SOURCES, []) | tables)


def run_jobs_sequentially(spark, data_dir, job_names):
    workspace = Workspace(spark)
    reference = ReferenceLedger()
    for name in job_names:
        is_withdrawal = name == "withdraw_contributed_datasets"
        job_rows = (
            CONTRIBUTION_ROWS
            if is_withdrawal and not reference.counts
            else ADMITTED_ROWS_BY_JOB[name]
        )
        reference.admit(SOURCE_ROWS + job_rows)
        before, result_df = reference.corpus(), JOBS[name](spark, data_dir, workspace)
        if is_withdrawal:
            reference.withdrawn.add(2)
            label_transitions = [
                (text, old, reference.corpus().get(text))
                for text, old in before.items()
            ]
            expected_changes = [row for row in label_transitions if row[1] != row[2]]
            assert_rows_equal(
                result_df.select("text", "old_label", "new_label"), expected_changes
            )
        assert_rows_equal(CorpusTable(workspace).read(), reference.corpus().items())
    assert_rows_equal(CorpusLedger(workspace).origins(), reference.origins())


@pytest.fixture(scope="module")
def pair_runs(request, spark, data_dir):
    return run_cases(
        request,
        lambda *job_names: run_jobs_sequentially(
            spark.newSession(), data_dir, job_names
        ),
    )


@pytest.mark.parametrize(
    "case", list(itertools.permutations(ADMITTED_ROWS_BY_JOB, 2)), ids="-".join
)
def test_jobs_preserve_texts_and_withdrawals_in_any_order(pair_runs, case):
    pair_runs[case].result()


def test_concurrent_jobs_preserve_texts_and_withdrawals(spark, data_dir, workspace):
    def run_job(name):
        session = spark.newSession()
        JOBS[name](session, data_dir, Workspace(session, workspace.root)).collect()

    map_concurrently(spark, run_job, ADMITTED_ROWS_BY_JOB)
    reference = ReferenceLedger()
    ledger = CorpusLedger(workspace)
    registry = ModelRegistry(workspace)
    reference.admit(SOURCE_ROWS + CONTRIBUTION_ROWS + FEEDBACK_ROWS)
    reference.withdrawn.add(2)
    assert_rows_equal(ledger.table.read(), reference.corpus().items())
    assert_rows_equal(ledger.origins(), reference.origins())
    assert_rows_equal(
        ledger.log().selectExpr("sum(inserted - deleted)"), [(len(reference.corpus()),)]
    )
    keys_by_version = registry.versions()
    assert list(keys_by_version) == list(
        range(1, len(set(keys_by_version.values())) + 1)
    )
    assert_rows_equal(
        registry.runs().select("model_version").distinct(),
        [(n,) for n in keys_by_version],
    )
    assert_rows_equal(
        registry.runs().select("job").distinct(),
        [(name,) for name in ADMITTED_ROWS_BY_JOB],
    )


@pytest.fixture(params=[0, 1_000])
def broadcast_limit(request, monkeypatch):
    for join in (relational.lookup_join, relational.prefilter):
        monkeypatch.setattr(
            provenance, join.__name__, partial(join, broadcast_limit=request.param)
        )
    return request.param


def test_random_changes_match_reference_ledger(spark, workspace, broadcast_limit):
    rng = random.Random(broadcast_limit)
    ledger = CorpusLedger(workspace)
    reference = ReferenceLedger()
    origins = [
        ("mail", None),
        ("inbox_messages", None),
        *(("contributions", n) for n in range(5)),
    ]
    expected_log = []
    for change_id, withdrawn_ids in enumerate(
        [[4], [], [], [0, 0, None], [], [0, 1], []], 1
    ):
        before = reference.corpus()
        if withdrawn_ids:
            ledger.withdraw("step", make_poisoned_datasets_df(spark, *withdrawn_ids))
            reference.withdrawn |= set(withdrawn_ids) - {None}
        else:
            texts = [f"message number {rng.randrange(30)}" for _ in range(30)]
            incoming_rows = [
                (*rng.choice(origins), t, rng.choice(["spam", "ham"])) for t in texts
            ]
            ledger.admit(
                "step", offer(spark, [*incoming_rows, ("mail", None, None, None)])
            )
            reference.admit(incoming_rows)
        expected_log.append(
            (change_id, "step", *count_changes(before, reference.corpus()))
        )
    assert all(map(any, zip(*expected_log)))
    assert_rows_equal(ledger.log(), expected_log)
    assert_rows_equal(ledger.table.read(), reference.corpus().items())
    assert_rows_equal(ledger.origins(), reference.origins())


def test_interleaved_feedback_revisions_match_reference_ledger(
    spark, workspace, broadcast_limit
):
    rng = random.Random(broadcast_limit)
    ledger = CorpusLedger(workspace)
    reference = ReferenceLedger()
    origins = [("mail", None), ("contributions", 1), *[("inbox_messages", None)] * 3]
    expected_log = []
    for change_id, step in enumerate(
        ["admit", "revise", "admit", "withdraw", "revise"], 1
    ):
        before, texts = reference.corpus(), [
            f"message number {rng.randrange(60)}" for _ in range(60)
        ]
        if step == "admit":
            incoming_rows = [
                (*rng.choice(origins), t, rng.choice(["spam", "ham"])) for t in texts
            ]
            ledger.admit(step, offer(spark, incoming_rows))
            reference.admit(incoming_rows)
        elif step == "revise":
            reports = [(text, rng.choice([0, 1, None])) for text in texts]
            raw_reports = [
                *((f"{text.upper()}!", label) for text, label in reports),
                (None, 1),
                ("hi", 1),
            ]
            ledger.revise_feedback(
                step, dataframe_from_rows(spark, raw_reports, "text string, label int")
            )
            reference.revise(reports)
        else:
            ledger.withdraw(step, make_poisoned_datasets_df(spark, 1))
            reference.withdrawn.add(1)
        expected_log.append(
            (change_id, step, *count_changes(before, reference.corpus()))
        )
    assert all(expected_log[1]) and all(expected_log[4])
    assert_rows_equal(ledger.log(), expected_log)
    assert_rows_equal(ledger.table.read(), reference.corpus().items())
    assert_rows_equal(ledger.origins(), reference.origins())


def test_retracted_report_is_excluded_until_resubmitted(spark, workspace, tmp_path):
    def reconcile_reports(*reports):
        write_tables(tmp_path, {"label_feedback": reports})
        return JOBS["reconcile_user_feedback"](spark, data_dir, workspace)

    texts = [
        "meeting agenda notes h1",
        "win free prize cash s1",
        "only a user reported this",
    ]
    tables = {
        "sms_messages": [(label, text) for *_, text, label in SOURCE_ROWS],
        "inbox_messages": [(n, None, at(), text) for n, text in enumerate(texts)],
        "label_feedback": [(n, n, at(1), "spam") for n in range(3)],
    }
    data_dir = write_tables(tmp_path, dict.fromkeys(LABELLED_SOURCES, []) | tables)
    JOBS["retrain_with_user_feedback"](spark, data_dir, workspace)
    ledger = CorpusLedger(workspace)
    source_rows = [(r[2], int(r[3] == "spam")) for r in SOURCE_ROWS]
    with stopped_at("/log"):
        reconcile_reports(
            (3, 0, at(2), "ham"), (4, 1, at(2), "ham"), (5, 2, at(2), None)
        )
    assert (
        ledger.corrected_texts().isEmpty()
        and ledger.table.read().count() == len(source_rows) + 1
    )

    corrections = [(texts[0], "relabelled", 1, 0), (texts[2], "deleted", 1, None)]
    assert_rows_equal(reconcile_reports(), corrections)
    ledger.table.publish(
        dataframe_from_rows(spark, source_rows[:1], "text string, label int")
    )
    assert_rows_equal(reconcile_reports(), corrections)
    assert_rows_equal(ledger.table.read(), source_rows)
    assert len(ModelRegistry(workspace).versions()) == 2
    assert_rows_equal(
        reconcile_reports((6, 2, at(3), "ham")),
        [corrections[0], (texts[2], "inserted", None, 0)],
    )


def test_reconciliation_matches_full_recompute(spark, sample_dir, workspace):
    reports_df = read_table(spark, sample_dir, "label_feedback").filter(
        "label IN ('spam', 'ham')"
    )
    report_history_df = read_table(spark, sample_dir, "inbox_messages").join(
        reports_df, "message_id"
    )
    ledger = get_or_create_ledger(sample_dir, workspace)
    origin_exprs = "'inbox_messages' AS origin", "bigint(NULL) AS dataset_id"
    ledger.admit(
        "every report", report_history_df.selectExpr(*origin_exprs, "text", "label")
    )
    changes_df = JOBS["reconcile_user_feedback"](spark, sample_dir, workspace)
    assert_rows_equal(
        changes_df.select("change").distinct(), [("deleted",), ("relabelled",)]
    )
    recompute_sql = expected_sql.expand_shared_sql("""
        WITH ${sources}, ${confirmed}
        SELECT text, max(label)
        FROM (FROM source_corpus UNION ALL FROM confirmed WHERE length(text) > 10)
        GROUP BY text
    """)
    assert_rows_equal(
        ledger.table.read(), rows(run_duckdb_query(recompute_sql, sample_dir))
    )


@pytest.mark.parametrize("name", ["stream_clean_contributions", "stream_model_update"])
def test_stream_drops_withdrawn_dataset_and_rejects_its_late_rows(
    spark, workspace, tmp_path, name
):
    def append_and_run(*contributions):
        rows_with_ids = [
            (next(ids), row[1], "ann", at(), *row[2:]) for row in contributions
        ]
        write_tables(
            tmp_path / "sound",
            {"contributions": [r for r in rows_with_ids if r[1] == 1]},
        )
        data_dir = write_tables(tmp_path / "all", {"contributions": rows_with_ids})
        return JOBS[name](spark, data_dir, workspace)

    ids = itertools.count()
    ledger = CorpusLedger(workspace)
    assert_matches_sql(append_and_run(*CONTRIBUTION_ROWS), name, str(tmp_path / "all"))
    for late_rows in (
        [],
        [("contributions", n % 2 + 1, f"a late arrival {n}", "1") for n in range(8)],
    ):
        ledger.withdraw("moderation", make_poisoned_datasets_df(spark, 2))
        assert_matches_sql(append_and_run(*late_rows), name, str(tmp_path / "sound"))
    # Withdrawing the same dataset again must not restart the stream from a new checkpoint.
    assert len(list(Path(workspace.path("checkpoints")).iterdir())) == 2


def test_running_stream_restarts_when_dataset_is_withdrawn(
    spark, data_dir, workspace, monkeypatch
):
    def withdraw_then_stop(table, texts_df, batch_id):
        row_counts.append(original_upsert(table, texts_df, batch_id).count())
        if len(row_counts) == 2:
            raise Stopped
        CorpusLedger(workspace).withdraw(
            "moderation", make_poisoned_datasets_df(spark, 2)
        )

    row_counts = []
    original_upsert = UpsertTable.upsert
    monkeypatch.setattr(UpsertTable, "upsert", withdraw_then_stop)
    monkeypatch.setattr(runner, "POLL_SECONDS", 1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        JOBS["stream_clean_contributions"](
            spark, data_dir, workspace, interval="1 second"
        )
    assert row_counts == [9, 6]


def test_corpus_can_start_and_end_empty(spark, workspace):
    ledger = CorpusLedger(workspace)
    assert (
        ledger.origins().isEmpty()
        and ledger.admit("nothing", offer(spark, [])).isEmpty()
    )
    ledger.admit("one dataset", offer(spark, ACCEPTED_ROWS))
    assert (
        ledger.withdraw("all", make_poisoned_datasets_df(spark, 1)).isEmpty()
        and ledger.table.read().isEmpty()
    )
    assert_rows_equal(
        ledger.log().drop("name"), [(1, 0, 0, 0), (2, 5, 0, 0), (3, 0, 0, 5)]
    )


def test_empty_null_and_duplicate_rows_do_not_rewrite_corpus(spark, workspace):
    ledger = CorpusLedger(workspace)
    null_origin_rows = [(None, None, "of an unnamed origin", None)] * 2
    ledger.admit("twice", offer(spark, null_origin_rows))
    for incoming_rows in (
        [],
        [("mail", None, None, "spam"), ("mail", None, "", None)],
        null_origin_rows,
    ):
        ledger.admit("nothing new", offer(spark, incoming_rows))
    ledger.withdraw("no dataset", make_poisoned_datasets_df(spark, None))
    assert (
        ledger.folder == CorpusLedger(workspace).folder == "provenance/change=1/corpus"
    )
    assert_rows_equal(
        ledger.origins(), [("of an unnamed origin", None, None, 2, 0, False, 0)]
    )

    CorpusLedger(workspace).admit("another job's", offer(spark, ACCEPTED_ROWS))
    assert ledger.folder == "provenance/change=6/corpus"


def test_only_contributions_can_be_withdrawn(spark, workspace):
    ledger = CorpusLedger(workspace)
    other_origin_rows = [
        (None, 1, "of an unnamed origin", "ham"),
        ("mail", 1, "of a numbered source", "spam"),
    ]
    ledger.admit("all", offer(spark, ACCEPTED_ROWS + other_origin_rows))
    remaining_df = ledger.withdraw("one", make_poisoned_datasets_df(spark, 1)).select(
        "text", "label"
    )
    assert_rows_equal(
        remaining_df, [("of an unnamed origin", 0), ("of a numbered source", 1)]
    )


def test_interrupted_change_is_atomic(spark, workspace):
    ledger = CorpusLedger(workspace)
    reference = ReferenceLedger()
    ledger.admit("first", offer(spark, SOURCE_ROWS + CONTRIBUTION_ROWS))
    reference.admit(SOURCE_ROWS + CONTRIBUTION_ROWS)
    with stopped_at("/log"):
        ledger.admit("lost", offer(spark, FEEDBACK_ROWS))
    with stopped_at("/log"):
        ledger.withdraw("lost", make_poisoned_datasets_df(spark, 1))
    assert_rows_equal(ledger.origins(), reference.origins())

    # Fail after the change is logged but before the table location is updated.
    with patch.object(CorpusTable, "point_at", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        ledger.withdraw("logged", make_poisoned_datasets_df(spark, 2))
    assert_rows_equal(ledger.table.read(), reference.corpus().items())
    ledger.withdraw("again", make_poisoned_datasets_df(spark, 2))
    reference.withdrawn.add(2)
    assert_rows_equal(ledger.table.read(), reference.corpus().items())
    later_changes_df = ledger.log().filter("change > 1").drop("change")
    assert_rows_equal(later_changes_df, [("logged", 0, 2, 2), ("again", 0, 0, 0)])
    assert ledger.undone_texts().count() == 4


def test_ledger_texts_are_restored_after_training_job_overwrites_corpus(
    spark, data_dir, workspace
):
    JOBS["keep_corpus_provenance"](spark, data_dir, workspace)
    ledger = CorpusLedger(workspace)
    expected_log = [
        (1, 18, 0, 0),
        (2, 8, 1, 0),
        (3, 1, 0, 0),
        (4, 0, 3, 1),
        (5, 0, 0, 0),
    ]
    assert_rows_equal(ledger.log().drop("name"), expected_log)
    original_rows = rows(ledger.table.read())
    published_row = ("only the bad dataset has this", 1)
    ledger.table.publish(
        dataframe_from_rows(spark, [published_row], "text string, label int")
    )
    assert_rows_equal(
        ledger.withdraw("adds nothing", make_poisoned_datasets_df(spark, 3)).select(
            "text", "label"
        ),
        [published_row],
    )
    JOBS["retrain_with_user_feedback"](spark, data_dir, workspace)
    assert_rows_equal(ledger.table.read(), [*original_rows, published_row])


def test_releases_are_not_trained_on_withdrawn_datasets(spark, data_dir, workspace):
    JOBS["withdraw_contributed_datasets"](spark, data_dir, workspace)
    JOBS["release_models_and_score"](spark, data_dir, workspace)
    corpus_sizes_df = (
        ModelRegistry(workspace)
        .cards()
        .select("model_version", "origin", "corpus_rows")
    )
    assert_rows_equal(
        corpus_sizes_df,
        [(1, "published", 24), (2, "sources", 18), (3, "contributions", 6)],
    )


def test_withdrawal_by_dataset_id_matches_impact_report(spark, data_dir, workspace):
    JOBS["track_model_versions"](spark, data_dir, workspace)
    path_args = ["--data-dir", data_dir, "--workspace", workspace.root]
    for dataset, expected in [(1, [(1, 6, 5, 0), (2, 4, 1, 3)]), (2, [(2, 4, 2, 2)])]:
        assert_rows_equal(
            JOBS["withdrawal_impact"](spark, data_dir, workspace), expected
        )
        main(
            ["withdraw_contributed_datasets", *path_args, "--dataset-ids", str(dataset)]
        )
        last_change = (
            JOBS["corpus_change_log"](spark, data_dir, workspace)
            .orderBy("change")
            .tail(1)[0]
        )
        assert (last_change.deleted, last_change.relabelled) == expected[0][2:]
