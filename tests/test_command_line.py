"""Tests for running jobs from the command line."""

import json
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, at
from textsieve.cli import main
from textsieve.functions.hashing import is_training
from textsieve.jobs import all_jobs
from textsieve.plans.inputs import build_source_corpus
from textsieve.sources.datasets import RFC_4180
from textsieve.sources.models import load_model


def test_every_job_has_help_text_and_readme_entry(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in all_jobs().items():
        with pytest.raises(SystemExit):
            main([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
        assert f"`{name}`" in readme


def test_error_lists_all_missing_options(capsys):
    with pytest.raises(SystemExit):
        main(["stage_and_train_classifier"])
    assert "required: --data-dir, --workspace" in capsys.readouterr().err


def test_writes_output_and_rejects_existing_path(spark, odd_dir, tmp_path):
    command = [
        "class_metrics",
        "--data-dir",
        odd_dir,
        "--output",
        str(tmp_path / "result"),
    ]
    main(command)
    assert_matches_sql(spark.read.parquet(command[-1]), "class_metrics", odd_dir)
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_options_are_passed_to_job(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    options = [
        "--data-dir",
        odd_dir,
        "--baseline-end",
        "2025-03-01",
        "--output",
        output,
    ]
    main(["daily_score_drift", *options])
    assert_rows_equal(
        spark.read.parquet(output).select("day"), [(at(54).date(),), (at(55).date(),)]
    )


def test_trains_on_and_scores_custom_csv_files(spark, tmp_path, capsys):
    # Synthetic messages.
    spam = "".join(f'spam,"Win a FREE prize, number {n}"\n' for n in range(30))
    ham = "".join(f'"Agenda for\nmeeting {n}",0\n' for n in range(30, 60))
    (tmp_path / "sms.csv").write_text(f"v1,v2\n{spam}")
    (tmp_path / "mails.csv").write_text(f"Body,Label\n{ham}")
    specs = [
        {"name": "sms", "columns": {"v2": "text", "v1": "label"}},
        {
            "name": "mails",
            "columns": {"Body": "text", "Label": "label"},
            "options": RFC_4180,
        },
        {"name": "absent", "columns": {}},
    ]
    specs_with_paths = [
        spec | {"path": str(tmp_path / f"{spec['name']}.csv")} for spec in specs
    ]
    (tmp_path / "datasets.json").write_text(json.dumps(specs_with_paths))
    storage_args = ["--workspace", str(tmp_path / "out"), "--database", "own_files"]
    main(
        [
            "land_and_train",
            "--specs",
            str(tmp_path / "datasets.json"),
            *storage_args,
            "--table",
            "mail",
        ]
    )

    assert "rows_loaded" in capsys.readouterr().out
    assert spark.table("own_files.mail").count() == 60
    metrics_df = spark.read.parquet(str(tmp_path / "out" / "metrics"))
    assert_rows_equal(
        metrics_df.select("accuracy", "spam_precision", "spam_recall", "auc"),
        [(1, 1, 1, 1)],
    )
    status_df = spark.read.parquet(str(tmp_path / "out" / "landing_status")).drop(
        "reason"
    )
    assert_rows_equal(
        status_df, [("sms", "landed"), ("mails", "landed"), ("absent", "unreadable")]
    )

    (tmp_path / "new.csv").write_text("id,Body\n1,A FREE prize!\n2,Meeting agenda\n")
    scoring_specs = [
        {"name": "new", "path": str(tmp_path / "new.csv"), "columns": {"Body": "text"}}
    ]
    (tmp_path / "new.json").write_text(json.dumps(scoring_specs))
    counts_path = str(tmp_path / "counts")
    main(
        [
            "score_datasets",
            "--specs",
            str(tmp_path / "new.json"),
            *storage_args,
            "--output",
            counts_path,
        ]
    )
    assert_rows_equal(spark.read.parquet(counts_path), [("new", 2, 1)])
    scored_df = spark.read.parquet(str(tmp_path / "out/scored/new")).select(
        "id", "text", "prediction"
    )
    assert_rows_equal(
        scored_df, [("1", "A FREE prize!", 1), ("2", "Meeting agenda", 0)]
    )


def test_training_settings_are_passed_to_job(spark, odd_dir, tmp_path):
    storage_args = [
        "--data-dir",
        odd_dir,
        "--workspace",
        str(tmp_path),
        "--database",
        "tuned",
    ]
    training_args = ["--num-features", "64", "--train-fraction", "0.5"]
    main(
        [
            "train_from_landed_sources",
            *storage_args,
            *training_args,
            "--label-patterns",
            "sms_messages=.",
        ]
    )
    model = load_model(spark, str(tmp_path / "model"))
    corpus_df = spark.table("tuned.cleaned_corpus")
    assert model.featurizer.num_features == 64
    assert model.training_rows == corpus_df.filter(is_training(fraction=0.5)).count()
    default_corpus_df = build_source_corpus(spark, odd_dir)
    assert (
        corpus_df.filter("label = 1").count()
        > default_corpus_df.filter("label = 1").count()
    )
