"""Model persistence and a versioned model registry."""

import itertools
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from textsieve.functions.labels import CLASSES
from textsieve.operators.classifier import SpamModel
from textsieve.operators.features import Featurizer
from textsieve.runtime import dataframe_from_rows
from textsieve.sources.folders import (
    claim_number,
    list_committed_folders,
    list_committed_numbers,
    is_committed,
    mark_committed,
    reserve_number,
    write_parquet,
)
from textsieve.sources.upserts import AppendTable, UpsertTable
from textsieve.sources.workspace import Workspace

# A model is saved as one Parquet row. Registered models also store their version and model card.
MODEL_SCHEMA = (
    "num_features int, stop_words array<string>, training_rows bigint, idf array<double>,"
    " log_prior array<double>, log_likelihood array<double>, fingerprint string"
)
CARD_SCHEMA = (
    "model_version int, origin string, corpus_rows bigint, test_digest bigint,"
    " label_patterns map<string, string>, train_fraction double, seed int, smoothing double"
)
RUN_SCHEMA = "job string, step int, model_version int, is_new boolean, origin string, corpus_rows bigint"
STAGE_SCHEMA = "stage string, version int"
RETIREMENT_SCHEMA = "model_version int, reason string"


class UnknownModelError(LookupError):
    """Raised when the requested model or model version does not exist."""


class DamagedModelError(ValueError):
    """Raised when a stored model is invalid or was modified after it was saved."""


class RetirementError(ValueError):
    """Raised when promoting a retired version, or when a retirement would leave no live version."""


class ModelCard(NamedTuple):
    """Model lineage. ``origin`` is the training corpus name or the path it was imported from.

    ``test_digest`` identifies the corpus's held-out test set. Unknown fields are None.
    """

    origin: str | None = None
    corpus_rows: int | None = None
    test_digest: int | None = None
    label_patterns: Mapping[str, str] | None = None
    train_fraction: float | None = None
    seed: int | None = None
    smoothing: float | None = None


class Run(NamedTuple):
    """A training or import run and the model version that it created or reused."""

    model_version: int
    is_new: bool
    origin: str | None
    corpus_rows: int | None


def save_model(spark: SparkSession, model: SpamModel, path: str) -> None:
    """Save the model, atomically replacing any existing model at ``path``.

    Each save writes a new ``save=<number>`` folder, and readers load the latest committed one. They
    therefore see the previous model while the write is in progress or if it fails.
    """
    _save_row(spark, _as_row(model), MODEL_SCHEMA, path)


def _save_row(spark: SparkSession, row: tuple, schema: str, path: str) -> None:
    save_number = reserve_number(spark, path, "save=")
    write_parquet(
        dataframe_from_rows(spark, [row], schema), f"{path}/save={save_number}"
    )


def has_model(spark: SparkSession, path: str) -> bool:
    return is_committed(spark, _latest_save_path(spark, path))


def _latest_save_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed save folder, or else ``path``, which may itself be a save."""
    saves = list_committed_numbers(spark, path, "save=")
    return f"{path}/save={saves[-1]}" if saves else path


def _as_row(model: SpamModel) -> tuple:
    return (
        model.featurizer.num_features,
        list(model.featurizer.stop_words),
        model.training_rows,
        model.idf,
        model.log_prior,
        model.log_likelihood.ravel(),
        model.fingerprint(),
    )


def load_model(spark: SparkSession, path: str) -> SpamModel:
    """Load the model at ``path`` and verify its parameters against the saved fingerprint, if any."""
    if not is_committed(spark, folder := _latest_save_path(spark, path)):
        raise UnknownModelError(f"There is no saved model at {path}")
    rows = spark.read.schema(MODEL_SCHEMA).parquet(folder).take(2)
    if len(rows) != 1 or rows[0].log_likelihood is None:
        raise DamagedModelError(f"The table at {path} is not a saved model")
    (row,) = rows
    model = SpamModel(
        featurizer=Featurizer(row.num_features, tuple(row.stop_words)),
        idf=np.array(row.idf),
        log_prior=np.array(row.log_prior),
        log_likelihood=np.array(row.log_likelihood).reshape(len(CLASSES), -1),
        training_rows=row.training_rows,
    )
    if row.fingerprint not in (None, model.fingerprint()):
        raise DamagedModelError(f"The model at {path} was changed after it was saved")
    return model


class ModelRegistry:
    """A registry of model versions, numbered from 1 and stored in ``v<number>-<key>`` folders.

    Registration is idempotent: an existing key returns its version, so a restarted job creates no
    duplicates. :meth:`store` uses the model fingerprint as the key, so identical models share a
    version regardless of which job trained them. A version number is reserved for its key before
    anything is written, so concurrent jobs never collide and an interrupted job reuses its number
    when rerun.
    """

    def __init__(self, workspace: Workspace, name: str = "models"):
        self.spark = workspace.spark
        self.root = workspace.path(f"{name}/versions")
        self._workspace = workspace
        self._name = name
        self._stages = self.table("stages", STAGE_SCHEMA, ["stage"])
        self._retirements = self.table(
            "retirements", RETIREMENT_SCHEMA, ["model_version"]
        )
        self._runs = AppendTable(workspace, f"{name}/runs", RUN_SCHEMA, shared=True)

    def versions(self) -> dict[int, str]:
        """Return a mapping of stored versions to their keys, in ascending version order."""
        folders = (
            name.partition("-")
            for name in list_committed_folders(self.spark, self.root, "v")
        )
        return dict(sorted((int(number), key) for number, _, key in folders))

    def register(
        self,
        model: SpamModel,
        key: str,
        card: ModelCard = ModelCard(),
        revise: bool = False,
    ) -> int:
        """Register the model under ``key`` and return its new or existing version.

        An existing version and its model card are replaced only if ``revise`` is set.
        """
        if not re.fullmatch(r"[\w.-]+", key):
            raise ValueError(
                f"A key is made of letters, digits, '_', '.' and '-', not {key!r}"
            )
        versions = self.versions()
        version_by_key = {
            stored_key: version for version, stored_key in versions.items()
        }
        version = version_by_key.get(key) or next(
            number
            for number in itertools.count(1)
            if number not in versions
            and claim_number(self.spark, self.root, number, f"key-{key}")
        )
        if revise or key not in version_by_key:
            row = (*_as_row(model), version, *card)
            schema = f"{MODEL_SCHEMA}, {CARD_SCHEMA}"
            _save_row(self.spark, row, schema, path := self._path(version, key))
            mark_committed(self.spark, path)
        return version

    def store(self, model: SpamModel, card: ModelCard) -> Run:
        key = model.fingerprint()
        is_new = key not in self.versions().values()
        return Run(
            self.register(model, key, card), is_new, card.origin, card.corpus_rows
        )

    def log_runs(self, job: str, runs: Sequence[Run]) -> None:
        rows = [(job, step, *run) for step, run in enumerate(runs)]
        self._runs.append(dataframe_from_rows(self.spark, rows, RUN_SCHEMA).coalesce(1))

    def runs(self) -> DataFrame:
        """Return every logged :class:`Run` with its ``job``, sortable by ``commit`` and ``step``."""
        return self._runs.rows_of(self._runs.commits())

    def cards(self) -> DataFrame:
        """Return each version's model card with its ``num_features`` and ``training_rows``."""
        schema = f"{CARD_SCHEMA}, num_features int, training_rows bigint"
        folders = (self._path(*version) for version in self.versions().items())
        if paths := [_latest_save_path(self.spark, folder) for folder in folders]:
            return self.spark.read.schema(schema).parquet(*paths)
        return dataframe_from_rows(self.spark, [], schema)

    def resolve(self, version: int | None = None) -> int:
        """Return ``version`` if it exists, or the latest non-retired version when given ``None``."""
        versions = list(self.versions())
        if version in versions or (version is None and versions):
            return version or max(versions - self.retired().keys())
        requested = "model" if version is None else f"model version {version}"
        raise UnknownModelError(
            f"There is no {requested} in {self.root}; stored versions: {versions}"
        )

    def load(self, version: int | None = None) -> SpamModel:
        version = self.resolve(version)
        return load_model(self.spark, self._path(version, self.versions()[version]))

    def metrics(self, evaluation: str, metrics_schema: str) -> UpsertTable:
        """Return an evaluation's table of ``metrics_schema`` columns, keyed by ``model_version``."""
        schema = f"model_version int, {metrics_schema}"
        return self.table(f"metrics/{evaluation}", schema, ["model_version"])

    def table(self, name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
        """Return a table stored alongside the model versions that supports concurrent writers."""
        return UpsertTable(
            self._workspace, f"{self._name}/{name}", schema, keys, shared=True
        )

    def live_version(self) -> int | None:
        if not self._stages.has_commits():
            return None
        live_rows = self._stages.read().filter("stage = 'live'").collect()
        return live_rows[0].version if live_rows else None

    def promote(self, version: int) -> None:
        """Promote a version to live. The previous version stays live until the write commits."""
        if version in (retired := self.retired()):
            raise RetirementError(f"Version {version} is retired: {retired[version]}")
        row = ("live", self.resolve(version))
        self._stages.upsert(dataframe_from_rows(self.spark, [row], STAGE_SCHEMA))

    def promotions(self) -> list[int]:
        """Return the versions in promotion order, including repeat promotions."""
        history = self._stages.history().select("commit", "version")
        return [version for _, version in sorted(history.collect())]

    def retire(self, version: int, reason: str, successor: int | None = None) -> None:
        """Retire a version so it is never live or latest again. It can still be loaded by number.

        Unless another version is live, ``successor`` is promoted first. It defaults to the most
        recently live non-retired version. This order ensures that a retired version is never
        served, even if the job is interrupted.
        """
        excluded = {self.resolve(version), *self.retired()}
        if self.live_version() in (None, version):
            candidates = self.promotions() if successor is None else [successor]
            if not (
                eligible := [
                    candidate for candidate in candidates if candidate not in excluded
                ]
            ):
                raise RetirementError(
                    f"Name a successor of version {version} that is not retired"
                )
            self.promote(eligible[-1])
        self._retirements.upsert(
            dataframe_from_rows(self.spark, [(version, reason)], RETIREMENT_SCHEMA)
        )

    def retired(self) -> dict[int, str]:
        """Return a mapping of retired versions to their retirement reasons."""
        return (
            dict(self._retirements.read().collect())
            if self._retirements.has_commits()
            else {}
        )

    def _path(self, version: int, key: str) -> str:
        return f"{self.root}/v{version}-{key}"
