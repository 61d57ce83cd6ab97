"""Run one job. `textsieve JOB --help` explains the job and its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime, timezone
from fractions import Fraction
from pathlib import Path

from pyspark.sql import SparkSession

from textsieve import jobs
from textsieve.plans.releases import adopt_and_score, retire_and_rescore
from textsieve.plans.scoring import score_datasets
from textsieve.plans.training import land_and_train, train_from_sources
from textsieve.settings import TrainingSettings
from textsieve.sources.datasets import SourceSpec
from textsieve.sources.workspace import CORPUS_TABLE, Workspace

# Jobs with inputs beyond the standard tables: datasets listed in a JSON file, or a saved model.
DATASET_JOBS = (
    land_and_train,
    train_from_sources,
    score_datasets,
    adopt_and_score,
    retire_and_rescore,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"textsieve {job.__name__}").getOrCreate()
    if "workspace" in options:
        catalog_names = options.pop("database"), options.pop("table")
        options["workspace"] = Workspace(spark, options["workspace"], *catalog_names)
    if "label_patterns" in options:
        settings_kwargs = {
            field.name: options.pop(field.name) for field in fields(TrainingSettings)
        }
        settings_kwargs["label_patterns"] = dict(settings_kwargs["label_patterns"])
        options["settings"] = TrainingSettings(**settings_kwargs)
    result_df = job(spark, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="textsieve", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*DATASET_JOBS, *jobs.all_jobs().values()):
        subparser = subparsers.add_parser(
            job.__name__,
            help=jobs.get_job_summary(job).replace("%", "%%"),
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, skipping unsupported parameters."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    default_kwargs = {"default": default, "help": "default: %(default)s"}
    if parameter.name == "data_dir":
        parser.add_argument(
            flag, required=True, help="the folder that holds the input tables"
        )
    elif parameter.name == "specs":
        parser.add_argument(
            flag, required=True, type=_specs, help="a JSON file of the datasets"
        )
    elif parameter.name == "workspace":
        parser.add_argument(
            flag, required=True, help="the folder for all that the job stores"
        )
        parser.add_argument(
            "--database", help="the catalog database of the published corpus"
        )
        parser.add_argument(
            "--table", default=CORPUS_TABLE, help="its name; default: %(default)s"
        )
    elif parameter.name == "model_path":
        parser.add_argument(
            flag, required=True, help="the folder of a saved MLlib pipeline"
        )
    elif parameter.name in ("version", "reason"):
        parser.add_argument(flag, required=True, type=parameter.annotation)
    elif parameter.name == "successor":
        parser.add_argument(
            flag, type=int, help="default: the version that was live before"
        )
    elif parameter.name == "dataset_ids":
        parser.add_argument(
            flag, type=int, nargs="+", default=(), help="instead of a review"
        )
    elif isinstance(default, TrainingSettings):
        _add_settings(parser, default)
    elif parameter.name == "interval":
        parser.add_argument(
            flag, help='keep running, with a batch every "1 minute" for instance'
        )
    elif isinstance(default, datetime):
        parser.add_argument(flag, type=_instant, **default_kwargs)
    elif isinstance(default, tuple):
        parser.add_argument(flag, type=type(default[0]), nargs="+", **default_kwargs)
    elif isinstance(default, (int, float, Fraction)):
        parser.add_argument(flag, type=type(default), **default_kwargs)


def _add_settings(parser: argparse.ArgumentParser, defaults: TrainingSettings) -> None:
    for name, default in vars(defaults).items():
        flag = "--" + name.replace("_", "-")
        if name == "label_patterns":
            pair_kwargs = {
                "nargs": "*",
                "metavar": "SOURCE=PATTERN",
                "type": lambda s: s.split("=", 1),
            }
            parser.add_argument(
                flag, default=default, help="what spam labels contain", **pair_kwargs
            )
        else:
            default_kwargs = {"default": default, "help": "default: %(default)s"}
            parser.add_argument(flag, type=type(default), **default_kwargs)


def _specs(path: str) -> list[SourceSpec]:
    return [
        SourceSpec(**entry)
        for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
