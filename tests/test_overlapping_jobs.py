"""Tests that concurrent jobs sharing a workspace do not lose each other's updates."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Barrier
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows_equal, stopped_at
from textsieve.operators.classifier import train_classifier
from textsieve.runtime import dataframe_from_rows
from textsieve.sources import folders, ledger
from textsieve.sources.catalog import CorpusTable
from textsieve.sources.ledger import CorpusLedger
from textsieve.sources.models import ModelCard, ModelRegistry, load_model, save_model

FIRST = "the first message"
SECOND = "the second message"
THIRD = "the third message"


@contextmanager
def overtaken(by, at, owner=DataFrameWriter, step="parquet"):
    """Run ``by`` to completion just before the first ``owner.step`` call on a path containing ``at``."""
    original, pending = getattr(owner, step), [by]

    def inject_concurrent_job(receiver, path, *args, **kwargs):
        if pending and at in path:
            pending.pop()()
        return original(receiver, path, *args, **kwargs)

    with patch.object(owner, step, inject_concurrent_job):
        yield
    assert not pending


def admit(workspace, dataset_id, text):
    schema = "origin string, dataset_id long, text string, label string"
    incoming_df = dataframe_from_rows(
        workspace.spark, [("contributions", dataset_id, text, "spam")], schema
    )
    return CorpusLedger(workspace).admit(f"admit {dataset_id}", incoming_df)


def withdraw(workspace, dataset_id):
    withdrawn_df = dataframe_from_rows(
        workspace.spark, [(dataset_id, "poisoned")], ledger.PART_SCHEMAS["withdrawn"]
    )
    return CorpusLedger(workspace).withdraw(f"withdraw {dataset_id}", withdrawn_df)


def assert_corpus(workspace, *texts):
    assert_rows_equal(CorpusTable(workspace).read(), [(text, 1) for text in texts])


@pytest.fixture(scope="module")
def models(spark):
    corpus_df = dataframe_from_rows(
        spark, [("win", 1), ("agenda", 0)], "text string, label int"
    )
    return [train_classifier(corpus_df, smoothing=n) for n in (1.0, 2.0)]


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    barrier = Barrier(8, timeout=60)

    def try_claim(worker_id, claim_id):
        barrier.wait()
        return folders.claim(spark, f"{tmp_path}/{claim_id}", f"job-{worker_id}")

    with ThreadPoolExecutor(8) as pool:
        acquired = pool.map(
            lambda worker_id: [try_claim(worker_id, n) for n in range(20)], range(8)
        )
        assert list(map(sum, zip(*acquired))) == [1] * 20


@pytest.mark.parametrize("part", ["/origins", "/corpus", "/log"])
def test_concurrent_admissions_both_commit(workspace, part):
    admit(workspace, 1, FIRST)
    with overtaken(lambda: admit(workspace, 2, SECOND), at=part):
        admit(workspace, 3, THIRD)
    assert_corpus(workspace, FIRST, SECOND, THIRD)
    log_rows = CorpusLedger(workspace).log().orderBy("change").drop("change").collect()
    assert log_rows == [(f"admit {n}", 1, 0, 0) for n in (1, 2, 3)]


def test_admission_does_not_restore_concurrently_withdrawn_dataset(workspace):
    admit(workspace, 1, FIRST)
    with overtaken(lambda: withdraw(workspace, 1), at="/log"):
        admit(workspace, 1, SECOND)
    assert_corpus(workspace)


def test_withdrawal_removes_rows_concurrently_added_to_its_dataset(workspace):
    admit(workspace, 1, FIRST)
    with overtaken(lambda: admit(workspace, 1, SECOND), at="/log"):
        withdraw(workspace, 1)
    assert_corpus(workspace)
    reverted_df = CorpusLedger(workspace).undone_texts()
    assert_rows_equal(reverted_df, [(text, 1, None, 1) for text in (FIRST, SECOND)])


def test_commit_retries_on_conflict_after_final_check(workspace):
    with overtaken(lambda: admit(workspace, 2, SECOND), "/outcome", ledger, "claim"):
        admit(workspace, 1, FIRST)
    assert_corpus(workspace, FIRST, SECOND)


def test_catalog_points_to_latest_commit_despite_out_of_order_updates(workspace):
    with overtaken(
        lambda: admit(workspace, 2, SECOND), "/corpus", CorpusTable, "point_at"
    ):
        admit(workspace, 1, FIRST)
    assert_corpus(workspace, FIRST, SECOND)


def test_commit_preserves_concurrently_published_sources(spark, workspace):
    sources_df = dataframe_from_rows(spark, [(SECOND, 1)], "text string, label int")
    with overtaken(lambda: CorpusTable(workspace).publish(sources_df), at="/log"):
        admit(workspace, 1, FIRST)
    assert_corpus(workspace, FIRST, SECOND)


def test_commit_fails_without_changes_after_max_attempts(workspace, monkeypatch):
    monkeypatch.setattr(ledger, "MOST_ATTEMPTS", 1)
    with overtaken(lambda: admit(workspace, 2, SECOND), at="/log"):
        with pytest.raises(ledger.CorpusCommitConflictError, match="admit 1"):
            admit(workspace, 1, FIRST)
    assert_rows_equal(
        CorpusLedger(workspace).origins().select("text", "published_label"),
        [(SECOND, 1)],
    )


@pytest.mark.parametrize("rival, versions", [(1, [1, 2]), (0, [1])])
def test_concurrent_stores_create_one_version_per_distinct_model(
    workspace, models, rival, versions
):
    registry = ModelRegistry(workspace)

    def store_model(index):
        registry.log_runs(
            "job", [registry.store(models[index], ModelCard(f"corpus {index}"))]
        )

    with overtaken(lambda: store_model(rival), at="/versions/"):
        store_model(0)
    with overtaken(lambda: store_model(rival), at="/runs/"):
        store_model(0)
    cards_df = registry.cards().select("model_version", "origin")
    assert_rows_equal(
        cards_df, [(version, f"corpus {version - 1}") for version in versions]
    )
    assert all(
        registry.load(n).fingerprint() == models[n - 1].fingerprint() for n in versions
    )
    assert_rows_equal(registry.runs().select("model_version"), [(1,), (rival + 1,)] * 2)


def test_concurrent_metric_upserts_are_all_preserved(spark, workspace):
    table = ModelRegistry(workspace).metrics("audit", "correct int")

    def upsert_metric(*row):
        table.upsert(
            dataframe_from_rows(spark, [row], "model_version int, correct int")
        )

    with overtaken(lambda: upsert_metric(2, 20), at="/audit/"):
        upsert_metric(1, 10)
    assert_rows_equal(table.read(), [(1, 10), (2, 20)])


def test_interrupted_registration_reuses_its_version_on_retry(workspace, models):
    registry = ModelRegistry(workspace)
    with stopped_at(registry.root):
        registry.register(models[0], "a")
    assert registry.register(models[1], "b") == 2 and registry.versions() == {2: "b"}
    assert registry.register(models[0], "a") == 1


def test_revising_version_does_not_affect_existing_readers(workspace, models):
    registry = ModelRegistry(workspace)
    registry.register(models[0], "week", ModelCard("early"))
    snapshot_df = registry.cards().select("origin")
    assert registry.register(models[1], "week", ModelCard("late"), revise=True) == 1
    assert_rows_equal(snapshot_df, [("early",)])
    assert_rows_equal(registry.cards().select("origin"), [("late",)])
    assert registry.load(1).fingerprint() == models[1].fingerprint()


def test_concurrent_saves_keep_both_models_and_latest_is_loaded(
    spark, tmp_path, models
):
    path = str(tmp_path)
    with overtaken(lambda: save_model(spark, models[1], path), at="save="):
        save_model(spark, models[0], path)
    loaded = (load_model(spark, folder) for folder in (f"{path}/save=1", path))
    assert [model.fingerprint() for model in loaded] == [
        model.fingerprint() for model in models
    ]
