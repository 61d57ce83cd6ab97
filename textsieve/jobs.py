"""Registry of jobs by name and category, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from textsieve.plans import (
    corpus,
    features,
    feedback,
    ingest,
    monitoring,
    provenance,
    quality,
    releases,
    retraining,
    scoring,
    studies,
    threats,
    training,
)
from textsieve.streaming import corpus as live_corpus
from textsieve.streaming import feedback as live_feedback
from textsieve.streaming import monitoring as live_monitoring
from textsieve.streaming import scoring as live_scoring

Job = Callable[..., DataFrame]

MODULES_BY_CATEGORY = {
    "Ingest": [ingest],
    "Corpus": [corpus],
    "Features": [features],
    "Training": [training, studies],
    "Scoring": [scoring],
    "Contributions and retraining": [retraining, provenance, feedback],
    "Versions and releases": [releases],
    "Model quality": [quality],
    "Usage and drift": [monitoring],
    "Threats": [threats],
    "Streams": [live_corpus, live_scoring, live_feedback, live_monitoring],
}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions with signature ``(spark, data_dir, ...) -> DataFrame``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def get_category_jobs(category: str) -> dict[str, Job]:
    return {
        name: job
        for module in MODULES_BY_CATEGORY[category]
        for name, job in get_module_jobs(module).items()
    }


def all_jobs() -> dict[str, Job]:
    return {
        name: job
        for category in MODULES_BY_CATEGORY
        for name, job in get_category_jobs(category).items()
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
