"""Tests for model versioning in a reused workspace, with hand-computed expected results."""

from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    rows,
    stopped_at,
    write_tables,
)
from textsieve.cli import main
from textsieve.operators import classifier
from textsieve.plans import (
    feedback,
    inputs,
    provenance,
    releases,
    retraining,
    scoring,
    studies,
    training,
    versions,
)
from textsieve.settings import TrainingSettings
from textsieve.sources.catalog import CorpusTable
from textsieve.sources.ledger import CorpusLedger
from textsieve.sources.models import ModelRegistry, RetirementError, UnknownModelError

# Synthetic source messages: spam mentions prizes, ham mentions meetings, and none mention coins.
SMS = [
    *(("spam", f"win free prize cash s{n}") for n in range(30)),
    *(("ham", f"meeting agenda notes h{n}") for n in range(40)),
]
SOURCE_TABLES = dict.fromkeys(inputs.LABELLED_SOURCES, []) | {"sms_messages": SMS}


def coins(n):
    return f"meeting about crypto coin wallet c{n}"


def write_test_tables(directory, contributions=(), inbox=(), **extra_tables):
    """Write sources, (contributor, text, label) contributions and (text, feedback) inbox rows."""
    tables = {
        "contributions": [
            (n, 1, user, at(), *row) for n, (user, *row) in enumerate(contributions)
        ],
        "inbox_messages": [(n, None, at(), text) for n, (text, _) in enumerate(inbox)],
        "label_feedback": [
            (n, n, at(1), label) for n, (_, label) in enumerate(inbox) if label
        ],
    }
    return write_tables(directory, SOURCE_TABLES | tables | extra_tables)


def test_better_live_version_is_retained_and_used_for_scoring(
    spark, workspace, tmp_path
):
    def count_spam_predictions():
        predictions_df = scoring.score_new_messages(spark, data_dir, workspace)
        return predictions_df.filter("prediction = 1").count()

    data_dir = write_test_tables(
        tmp_path, inbox=[(coins(n), "spam") for n in range(40)]
    )
    retraining.retrain_with_user_feedback(spark, data_dir, workspace)
    assert count_spam_predictions() == 0
    registry = ModelRegistry(workspace)
    registry.promote(2)

    # Without contributions, the candidate is the source-only model, already stored as version 1.
    promotion_df = retraining.promote_candidate_model(spark, data_dir, workspace)
    assert_rows_equal(promotion_df, [(2, 40, 40, True), (1, 40, 0, False)])
    assert registry.live_version() == 2
    assert_rows_equal(versions.decisions(registry).read(), [(1, 2, 40, 0, 40, False)])
    assert count_spam_predictions() == 40


def test_release_promotes_only_strictly_better_version(spark, workspace, tmp_path):
    contributions = [("ann", coins(n), "spam") for n in range(30)]
    contributions += [("ann", f"meeting agenda notes x{n}", "ham") for n in range(30)]
    data_dir = write_test_tables(
        tmp_path, contributions, [(coins(99), "spam"), ("meeting agenda", "ham")]
    )
    predictions_df = releases.release_models_and_score(spark, data_dir, workspace)
    assert_rows_equal(predictions_df.drop("margin"), [(0, 2, 1), (1, 2, 0)])
    decisions_df = versions.decisions(ModelRegistry(workspace)).read()
    assert_rows_equal(decisions_df, [(2, 1, 2, 2, 1, True), (3, 2, 2, 2, 2, False)])


def test_feedback_retraining_preserves_accepted_contributions(
    spark, workspace, tmp_path
):
    contributions = [
        ("ann", f"an accepted contribution a{n}", "ham") for n in range(10)
    ]
    data_dir = write_test_tables(
        tmp_path, contributions, [(coins(n), "spam") for n in range(20)]
    )
    retraining.review_and_retrain(spark, data_dir, workspace)
    # Simulate a new session without a persistent metastore.
    spark.sql(f"DROP TABLE {CorpusTable(workspace).name}")
    metrics_df = retraining.retrain_with_user_feedback(spark, data_dir, workspace)
    assert_rows_equal(
        metrics_df.select("model_version", "corpus_rows"), [(1, 80), (2, 100)]
    )
    assert (
        CorpusTable(workspace).read().filter("text LIKE 'an accepted%'").count() == 10
    )
    stored_metrics_df = (
        versions.holdout_metrics_table(ModelRegistry(workspace))
        .read()
        .filter("model_version = 2")
    )
    assert_rows_equal(
        stored_metrics_df.select("accuracy", "weighted_f1", "auc"), [(1, 1, 1)]
    )
    retraining.retrain_with_user_feedback(spark, data_dir, workspace)
    assert list(ModelRegistry(workspace).versions()) == [1, 2]


def test_weekly_rerun_with_new_and_late_rows_matches_fresh_run(
    spark, odd_rows, workspace, tmp_path
):
    sorted_rows = sorted(odd_rows["contributions"], key=lambda row: row[3])
    second_week = [row for row in sorted_rows if at(7) <= row[3] < at(14)]
    delayed_rows = second_week + [row for row in sorted_rows[::3] if row[3] >= at(21)]
    initial_rows = [row for row in sorted_rows if row not in delayed_rows]
    data_dir = write_tables(tmp_path, odd_rows | {"contributions": initial_rows})
    retraining.weekly_model_update(spark, data_dir, workspace)
    (success_marker,) = Path(workspace.path("weekly_models/versions")).glob(
        "v1-*/_SUCCESS"
    )
    original_mtime = success_marker.stat().st_mtime_ns

    write_tables(tmp_path, {"contributions": delayed_rows})
    weekly_df = retraining.weekly_model_update(spark, data_dir, workspace)
    assert_matches_sql(weekly_df, "weekly_model_update", data_dir)
    registry = ModelRegistry(workspace, "weekly_models")
    stored_row_counts = [
        (n, registry.load(n).training_rows) for n in registry.versions()
    ]
    assert_rows_equal(
        weekly_df.select("model_version", "train_rows"), stored_row_counts
    )
    assert success_marker.stat().st_mtime_ns == original_mtime
    assert [save_dir.name for save_dir in success_marker.parent.glob("save=*")] == [
        "save=1"
    ]


def test_dataset_withdrawal_preserves_rows_from_other_sources(
    spark, workspace, tmp_path
):
    submitted = [
        (1, "a text of both datasets", "ham"),
        (2, "a text of both datasets", "spam"),
        (2, "meeting agenda notes h1", "spam"),
        (2, "win free prize cash s1", "spam"),
        *[(2, "only the bad dataset has this", "maybe")] * 2,
    ]
    contributions = [
        (n, row[0], "ann", at(), *row[1:]) for n, row in enumerate(submitted)
    ]
    data_dir = write_tables(tmp_path, SOURCE_TABLES | {"contributions": contributions})
    changes_df = provenance.withdraw_contributed_datasets(spark, data_dir, workspace)
    assert_rows_equal(
        changes_df,
        [
            ("a text of both datasets", "relabelled", 1, 0, 1),
            ("meeting agenda notes h1", "relabelled", 1, 0, 1),
            ("only the bad dataset has this", "deleted", 0, None, 2),
        ],
    )
    expected_rows = [
        *rows(inputs.build_source_corpus(spark, data_dir)),
        ("a text of both datasets", 0),
    ]
    assert_rows_equal(CorpusTable(workspace).read(), expected_rows)
    withdrawals_df = CorpusLedger(workspace).withdrawn_datasets()
    assert_rows_equal(withdrawals_df, [(2, "only 3 of 5 rows are usable")])


def test_release_then_tracking_creates_four_versions_with_separate_metrics(
    spark, odd_dir, workspace
):
    releases.release_models_and_score(spark, odd_dir, workspace)
    tracked_df = releases.track_model_versions(spark, odd_dir, workspace)
    assert [row[0] for row in rows(tracked_df)] == [1, 2, 3, 4]
    tracking_only_df = tracked_df.filter("model_version <> 3").replace(
        4, 3, "model_version"
    )
    assert_matches_sql(tracking_only_df, "track_model_versions", odd_dir)


def test_tracking_reaggregates_only_relabelled_texts(
    spark, workspace, tmp_path, monkeypatch
):
    def tally_spy(counts_df, *args):
        batches.append(set(rows(counts_df.select("text", "label"))))
        return original_tally(counts_df, *args)

    batches, original_tally = [], classifier.tally
    monkeypatch.setattr(classifier, "tally", tally_spy)
    texts = [
        *map(coins, range(9)),
        coins(0),
        None,
        "",
        *(text for _, text in SMS[25:35]),
    ]
    inbox = [(coins(n), "ham") for n in range(5, 15)]
    data_dir = write_test_tables(
        tmp_path, [("ann", text, "spam") for text in texts], inbox
    )
    tracked_df = releases.track_model_versions(spark, data_dir, workspace)
    assert_matches_sql(tracked_df, "track_model_versions", data_dir)
    assert len(batches) == 3 and sum(map(len, batches)) == len(set.union(*batches))


def test_evaluating_other_test_sets_preserves_original_metrics(
    spark, odd_dir, workspace
):
    registry = ModelRegistry(workspace)
    initial_df = training.train_from_landed_sources(spark, odd_dir, workspace)
    original_metrics = rows(
        initial_df.selectExpr("1", "corpus_rows", *releases.QUALITY_METRICS)
    )
    retraining.retrain_with_contributions(spark, odd_dir, workspace)
    evaluation_df = releases.evaluate_stored_versions(spark, odd_dir, workspace)
    assert_matches_sql(evaluation_df, "evaluate_stored_versions", odd_dir)
    metrics_df = versions.get_version_metrics(registry).filter("model_version = 1")
    assert_rows_equal(
        metrics_df.select("model_version", "corpus_rows", *releases.QUALITY_METRICS),
        original_metrics,
    )
    assert versions.holdout_metrics_table(registry).read().count() == 9

    runs_df = (
        registry.runs()
        .orderBy("commit", "step")
        .select("job", "model_version", "is_new")
    )
    assert runs_df.collect() == [
        ("training", 1, True),
        *(("retrain_with_contributions", n, n == 2) for n in (1, 2)),
        *(("evaluate_stored_versions", n, n == 3) for n in (1, 2, 1, 3)),
    ]


def test_corpus_differing_only_in_test_rows_reuses_existing_version(
    spark, workspace, tmp_path
):
    # The first text is in the holdout set; the rest already exist in the sources.
    contributions = [
        ("ann", coins(11), "spam"),
        *(("ann", t, y) for y, t in SMS[27:34]),
    ]
    data_dir = write_test_tables(tmp_path, contributions)
    evaluation_df = releases.evaluate_stored_versions(spark, data_dir, workspace)
    assert_matches_sql(evaluation_df, "evaluate_stored_versions", data_dir)
    assert_rows_equal(
        evaluation_df.select("model_version", "corpus_rows").distinct(),
        [(1, 70), (2, 8)],
    )
    with pytest.raises(ValueError, match="feedback"):
        releases.evaluate_stored_versions(spark, data_dir, workspace, ["feedback"])


@pytest.mark.parametrize("spam_rows", [0, 20])
def test_contributions_without_ham_still_produce_a_version(spark, tmp_path, spam_rows):
    data_dir = write_test_tables(
        tmp_path, [("ann", coins(n), "spam") for n in range(spam_rows)]
    )
    evaluation_df = releases.evaluate_stored_versions(spark, data_dir)
    assert_matches_sql(evaluation_df, "evaluate_stored_versions", data_dir)
    assert evaluation_df.filter(
        "test_set = 'contributions' AND auc IS NOT NULL"
    ).isEmpty()


def test_versions_persist_settings_and_are_evaluated_in_batches(
    spark, workspace, tmp_path, monkeypatch
):
    data_dir = write_test_tables(tmp_path)
    patterns = {"sms_messages": "^s"}
    for settings in [TrainingSettings(), TrainingSettings(patterns, 0.5, 7, 64, 0.1)]:
        training.train_from_landed_sources(spark, data_dir, workspace, settings)
    cards_df = ModelRegistry(workspace).cards().orderBy("model_version")
    settings_df = cards_df.select(
        "label_patterns", "train_fraction", "seed", "num_features", "smoothing"
    )
    assert settings_df.collect() == [
        ({}, 0.8, 42, 10_000, 1.0),
        (patterns, 0.5, 7, 64, 0.1),
    ]

    monkeypatch.setattr(versions, "VERSIONS_PER_PASS", 1)
    evaluation_df = releases.evaluate_stored_versions(
        spark, data_dir, workspace, train_on=()
    )
    accuracies = {"sources": 1.0, "merged": 1.0, "contributions": None}
    expected = [(version, *entry) for version in (1, 2) for entry in accuracies.items()]
    assert_rows_equal(
        evaluation_df.select("model_version", "test_set", "accuracy"), expected
    )


def test_contributor_track_record_counts_usable_rows_and_label_conflicts(
    spark, tmp_path
):
    contributions = [
        ("ann", "win free prize cash s1", "spam"),
        ("ann", "a text that nobody knows", "ham"),
        ("bob", "win free prize cash s2", "ham"),
        ("bob", "meeting agenda notes h2", "0"),
        ("bob", "short", "ham"),
    ]
    stats_df = retraining.contributor_track_record(
        spark, write_test_tables(tmp_path, contributions)
    )
    assert_rows_equal(
        stats_df, [("ann", 1, 2, 2, 1, 0, 1.0), ("bob", 1, 3, 2, 2, 1, 0.5)]
    )


def test_only_mislabelled_row_is_flagged_as_suspect(spark, tmp_path):
    data_dir = write_test_tables(
        tmp_path, mail_bodies=[("win free prize cash, win cash", "0")]
    )
    suspect_labels_df = studies.suspect_corpus_labels(spark, data_dir).drop("margin")
    assert_rows_equal(
        suspect_labels_df, [("win free prize cash win cash", 0, ["mail_bodies"])]
    )


def test_version_correcting_nine_predictions_has_z_score_of_three(spark, tmp_path):
    inbox = [
        *((coins(100 + n), "spam") for n in range(9)),
        *[("meeting agenda", "ham")] * 5,
    ]
    data_dir = write_test_tables(
        tmp_path, [("ann", coins(n), "spam") for n in range(30)], inbox
    )
    comparison_df = retraining.weekly_version_comparison(spark, data_dir)
    assert_rows_equal(comparison_df, [(at().date(), 10, 1, 0, 9, 3.0, "new")])


def test_labelling_queue_prioritises_frequent_uncertain_texts(spark, tmp_path):
    inbox = [
        *[("utterly unfamiliar wording", None)] * 4,
        *[("win free prize cash today", None)] * 9,
        ("strange unheard phrasing", None),
        ("somebody labelled this one", "ham"),
        ("meeting agenda notes h1", None),
    ]
    queue_df = feedback.queue_texts_for_labelling(
        spark, write_test_tables(tmp_path, inbox=inbox)
    )
    assert_rows_equal(
        queue_df.select("rank", "message_id", "messages"),
        [(1, 0, 4), (2, 13, 1), (3, 4, 9)],
    )


def test_retired_version_is_not_promoted_despite_higher_accuracy(
    spark, workspace, tmp_path
):
    reported_spam = [(coins(n), "spam") for n in range(40)]
    data_dir = write_test_tables(
        tmp_path, [("ann", *row) for row in reported_spam], reported_spam
    )
    registry = ModelRegistry(workspace)
    retraining.promote_candidate_model(spark, data_dir, workspace)
    with stopped_at("retirements"):
        releases.retire_and_rescore(spark, 2, "poisoned", data_dir, workspace)
    assert (registry.live_version(), registry.retired()) == (1, {})

    path_args = ["--data-dir", data_dir, "--workspace", workspace.root]
    main(["retire_and_rescore", "--version", "2", "--reason", "poisoned", *path_args])
    assert_rows_equal(
        workspace.read("overturned_verdicts/v2"), [(n, None, 1, 0) for n in range(40)]
    )
    promotion_df = retraining.promote_candidate_model(spark, data_dir, workspace)
    assert_rows_equal(promotion_df, [(1, 40, 0, True), (2, 40, 40, False)])
    assert (registry.promotions(), registry.retired()) == ([1, 2, 1], {2: "poisoned"})
    assert (registry.resolve(), registry.resolve(2)) == (1, 2)


def test_retiring_always_leaves_an_unretired_version_live(spark, workspace, tmp_path):
    registry = ModelRegistry(workspace)
    model = inputs.train_source_model(spark, write_test_tables(tmp_path))
    assert [registry.register(model, key) for key in "abcd"] == [1, 2, 3, 4]
    with pytest.raises(RetirementError, match="successor"):
        registry.retire(1, "none is live")
    for version in (1, 2, 3):
        registry.promote(version)
    registry.retire(2, "no longer live")
    registry.retire(3, "live")
    for successor in (None, 1, 2):
        with pytest.raises(RetirementError, match="successor"):
            registry.retire(1, "the last", successor)
    with pytest.raises(UnknownModelError):
        registry.retire(1, "the last", successor=5)
    with pytest.raises(RetirementError, match="retired: no longer live"):
        registry.promote(2)
    assert set(registry.retired()) == {2, 3}
    registry.retire(1, "the last", successor=4)
    assert registry.promotions() == [1, 2, 3, 1, 4]
