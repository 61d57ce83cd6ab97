"""Test tables, the catalog and the model registry, including recovery from interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from textsieve.operators.classifier import train_classifier
from textsieve.plans.inputs import MODEL_FOLDER, get_or_create_serving_model
from textsieve.runtime import dataframe_from_rows, materialize
from textsieve.sources.catalog import CorpusTable
from textsieve.sources.ledger import CorpusLedger
from textsieve.sources.models import (
    DamagedModelError,
    ModelRegistry,
    UnknownModelError,
    load_model,
    save_model,
)
from textsieve.sources.upserts import AppendTable, UpsertTable
from textsieve.sources.workspace import Workspace

SCHEMA = "key string, n bigint"


@pytest.fixture
def frame(spark):
    return lambda *rows, schema=SCHEMA: dataframe_from_rows(spark, rows, schema)


def simulate_incomplete_write(folder):
    """Remove the _SUCCESS marker to simulate a write interrupted just before completion."""
    (Path(folder) / "_SUCCESS").unlink()


def test_append_is_idempotent_and_incomplete_commits_are_ignored(workspace, frame):
    table = AppendTable(workspace, "table", SCHEMA)
    assert_rows_equal(table.read(), [])
    for commit, row in [(0, ("a", 1)), (1, ("b", 2)), (1, ("b", 2)), (2, ("c", 3))]:
        table.append(frame(row), commit)
    simulate_incomplete_write(workspace.path("table/commit=2"))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert_rows_equal(table.read(before=1), [("a", 1)])


@pytest.mark.parametrize("compact_after", [2, 64])
def test_upsert_keeps_latest_row_per_key_and_applies_tombstones(
    workspace, frame, compact_after
):
    table = UpsertTable(
        workspace,
        "table",
        SCHEMA,
        ["key"],
        present="n IS NOT NULL",
        compact_after=compact_after,
    )
    table.upsert(frame(("a", 5), ("b", 5), (None, 5), ("c", 5)))
    table.upsert(frame(("a", 1), ("b", None), ("c", None)))
    table.upsert(frame((None, 2), ("c", 3)))
    assert_rows_equal(table.read(), [("a", 1), (None, 2), ("c", 3)])


@pytest.mark.parametrize("compact_after", [2, 64])
def test_aggregating_upsert_applies_each_commit_once(workspace, frame, compact_after):
    table = UpsertTable(
        workspace,
        "table",
        SCHEMA,
        ["key"],
        combine={"n": "sum"},
        compact_after=compact_after,
    )
    for commit in (0, 1, 1, 2, 3, 3):
        table.upsert(frame(("a", 10**commit)), commit)
    assert_rows_equal(table.read(), [("a", 1111)])


def test_compaction_interval_grows_with_table_size(workspace, frame):
    table = UpsertTable(workspace, "table", SCHEMA, ["key"], compact_after=1)
    for n in range(8):
        table.upsert(frame((str(n), n)))
    assert AppendTable(workspace, "table/snapshots", SCHEMA).commits() == [0, 1, 3, 7]
    assert_rows_equal(table.read(), [(str(n), n) for n in range(8)])


def test_write_overwrites_table_but_not_unrelated_files(workspace, frame):
    workspace.write("table", frame(("a", 1)), partition_by=["key"])
    simulate_incomplete_write(workspace.path("table"))
    assert_rows_equal(workspace.write("table", frame(("b", 2))), [("b", 2)])
    existing_file = Path(workspace.path("downloads/spam.csv"))
    existing_file.parent.mkdir()
    existing_file.write_text("text,label\n")
    with pytest.raises(FileExistsError):
        workspace.write("downloads", frame(("a", 1)))
    assert existing_file.exists()


def test_publish_creates_external_table_without_changing_current_database(
    spark, tmp_path, frame
):
    table = CorpusTable(Workspace(spark, str(tmp_path / "it's here"), "published"))
    for label in (0, 1):
        table.publish(frame(("text", label), schema="text string, label int"))
        assert_rows_equal(spark.table("published.cleaned_corpus"), [("text", label)])
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"
    assert spark.catalog.currentDatabase() == "default"


def test_publishing_never_drops_a_managed_table(spark, workspace, frame):
    corpus_df = frame(("text", 0), schema="text string, label int")
    table = CorpusTable(workspace)
    spark.sql(f"CREATE DATABASE {workspace.database}")
    corpus_df.write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not an external table"):
        table.publish(corpus_df)
    assert_rows_equal(table.read(), [("text", 0)])


def test_failed_merge_leaves_corpus_unchanged(spark, workspace, frame):
    a, b, c = (letter * 11 for letter in "abc")
    ledger = CorpusLedger(workspace)
    origin_exprs = ["'mine' AS origin", "bigint(NULL) AS dataset_id"]
    ledger.table.publish(frame((a, 0), (b, 1), schema="text string, label int"))
    failing_df = spark.range(9).selectExpr(
        f"'{a}' AS text", "int(raise_error('stop')) AS label"
    )
    with pytest.raises(Exception, match="stop"):
        ledger.admit("failing", failing_df.selectExpr("*", *origin_exprs))
    assert_rows_equal(ledger.table.read(), [(a, 0), (b, 1)])
    valid_df = frame((a, 1), (b, 0), (c, 0), (c, 0), schema="text string, label int")
    ledger.admit("working", valid_df.selectExpr("*", *origin_exprs))
    assert_rows_equal(ledger.table.read(), [(a, 1), (b, 1), (c, 0)])


def test_load_model_rejects_corrupted_and_non_model_tables(spark, workspace, frame):
    model = train_classifier(
        frame(("win", 1), ("agenda", 0), schema="text string, label int")
    )
    save_model(spark, model, workspace.path("saved"))
    # Deliberately corrupt a copy of the saved model.
    workspace.write(
        "changed", workspace.read("saved").withColumn("idf", F.reverse("idf"))
    )
    workspace.write("foreign", frame(("a", 1)))
    for name, reason in [
        ("changed", "changed after"),
        ("foreign", "not a saved model"),
    ]:
        with pytest.raises(DamagedModelError, match=reason):
            load_model(spark, workspace.path(name))


def test_interrupted_save_keeps_previous_serving_model(spark, workspace, frame):
    corpus_df = frame(("win", 1), ("agenda", 0), schema="text string, label int")
    first, second, third = (
        train_classifier(corpus_df, smoothing=n) for n in (1.0, 2.0, 3.0)
    )
    path = workspace.path(MODEL_FOLDER)
    save_model(spark, first, path)
    save_model(spark, second, path)
    simulate_incomplete_write(f"{path}/save=2")
    assert (
        get_or_create_serving_model("no tables needed", workspace).fingerprint()
        == first.fingerprint()
    )
    save_model(spark, third, path)
    assert load_model(spark, path).fingerprint() == third.fingerprint()
    assert load_model(spark, f"{path}/save=1").fingerprint() == first.fingerprint()


def test_registry_registers_loads_and_promotes_versions(workspace, frame):
    corpus_df = frame(("win", 1), ("agenda", 0), schema="text string, label int")
    first = train_classifier(corpus_df)
    second = train_classifier(corpus_df, smoothing=2.0)
    registry = ModelRegistry(workspace)
    with pytest.raises(UnknownModelError, match="no model in"):
        registry.load()
    assert [registry.register(first, "a"), registry.register(second, "b")] == [1, 2]
    assert registry.register(second, "a") == 1
    assert registry.load(1).fingerprint() == first.fingerprint()
    assert registry.load().fingerprint() == second.fingerprint() != first.fingerprint()
    with pytest.raises(UnknownModelError, match="no model version 3"):
        registry.promote(3)

    assert registry.live_version() is None
    registry.promote(1)
    registry.promote(2)
    assert registry.live_version() == 2
    simulate_incomplete_write(workspace.path("models/stages/changes/commit=1"))
    assert registry.live_version() == 1


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.rglob("rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.rglob("rdd-*")) > before
    assert Workspace(spark).root.startswith(str(checkpoint_dir))
