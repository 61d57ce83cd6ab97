"""Manage all corpus updates: ingest contributions and feedback, and apply dataset withdrawals.

Each change writes a new ``provenance/change=<number>`` folder containing its origin records,
revisions or withdrawals, the resulting corpus snapshot and a change log entry. The folder is
visible only once its ``outcome`` is marked as committed, so changes are atomic and nothing is
ever overwritten. The catalog table is then pointed at the new snapshot.

Changes use optimistic concurrency control. The first to commit wins and the others retry from its
result, so changes are serializable. No locks are held, so a failed job cannot leave a stale lock.

A training job publishes a base corpus without origin records. The next change starts from that
corpus and treats every row as source data, and the next ingestion restores the recorded texts.
"""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textsieve.functions.text import text_digest
from textsieve.operators import provenance
from textsieve.operators.cleaning import merge_corpora, merge_into_corpus
from textsieve.operators.provenance import (
    CONTRIBUTED_LABEL,
    ORIGIN_LABEL_COLUMNS,
    SOURCE_LABEL,
)
from textsieve.operators.relational import lookup_join
from textsieve.runtime import dataframe_from_rows, materialize
from textsieve.sources.catalog import CORPUS_FOLDER, CorpusTable
from textsieve.sources.folders import (
    SUCCESS_MARKER,
    list_folder_numbers,
    claim,
    get_commit_time,
    list_committed_numbers,
    reserve_number,
)
from textsieve.sources.workspace import Workspace

LEDGER_FOLDER = "provenance"
RECORD_SCHEMA = (
    "text string, digest binary, origin string, dataset_id bigint, ham_rows bigint,"
    " spam_rows bigint"
)
CORPUS_SCHEMA = ", ".join(
    [
        "text string",
        *(f"{name} int" for name in ("label", "previous_label", *ORIGIN_LABEL_COLUMNS)),
    ]
)

# Schemas of the tables that a change folder may contain.
PART_SCHEMAS = {
    "origins": RECORD_SCHEMA,
    "revised": RECORD_SCHEMA,
    "corrected": "text string, previous_label int, label int",
    "withdrawn": "dataset_id bigint, reason string",
    "undone": "text string, previous_label int, label int, withdrawn_copies bigint",
    # The changed flag lets scans skip files whose texts were unaffected by a small ingestion.
    "corpus": f"{CORPUS_SCHEMA}, changed boolean",
    "log": (
        "name string, inserted bigint, relabelled bigint, deleted bigint, corpus_folder string,"
        " base_finished_at bigint"
    ),
}
CHANGE_TYPE_CONDITIONS = {
    "inserted": "previous_label IS NULL",
    "relabelled": "previous_label <> label",
    "deleted": "label IS NULL",
}

CONFLICT_MARKER = "_OVERTAKEN"
MOST_ATTEMPTS = 20


class CorpusCommitConflictError(RuntimeError):
    """Raised when a change runs out of retries because of concurrent commits."""


class _LedgerState(NamedTuple):
    """The last committed change number (0 if none) and the commit time of the base corpus."""

    last_change: int
    base_finished_at: int | None


class _ChangeLogEntry(NamedTuple):
    """One row of the change log."""

    name: str
    inserted: int
    relabelled: int
    deleted: int
    corpus_folder: str | None
    base_finished_at: int | None


class CorpusLedger:
    """A workspace's corpus and its provenance. ``folder`` is the corpus location, if published."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.table = CorpusTable(workspace)
        self._workspace = workspace
        self._root = workspace.path(LEDGER_FOLDER)
        self._entries: dict[int, _ChangeLogEntry] = {}
        # (before, after) snapshot folders for each change by this instance that deleted no text.
        self._growth: set[tuple[str, str]] = set()

    @property
    def folder(self) -> str | None:
        last_change, base_commit_time = self._state()
        last_entry = self._entry(last_change) if last_change else None
        if last_entry and base_commit_time in (None, last_entry.base_finished_at):
            return last_entry.corpus_folder
        return None if base_commit_time is None else CORPUS_FOLDER

    def admit(self, name: str, rows: DataFrame) -> DataFrame:
        """Ingest and publish raw ``origin``, ``dataset_id``, ``text`` and ``label`` rows.

        No text is deleted, and spam takes precedence over ham. Rows from withdrawn datasets are
        recorded but not published. Returns the corpus with each text's ``previous_label`` and its
        label per origin type.
        """
        return self._change(name, partial(self._admitted, rows))

    def _admitted(
        self, rows: DataFrame, change_dir: str, folder: str | None
    ) -> DataFrame | None:
        existing = self._records()
        candidates = provenance.count_origins(rows)
        if self._numbers("origins"):
            candidates = provenance.find_new_or_updated_records(candidates, existing)
        records, row_count = self._write_counted(change_dir, "origins", candidates)
        if not _is_ledger_snapshot(folder):
            records = records.unionByName(existing.drop("change"))
            row_count = None
        elif row_count == 0:
            return None
        incoming = provenance.as_labelled_rows(self.unwithdrawn(records, "digest"))
        merge = (
            partial(merge_into_corpus, most_rows=row_count) if folder else merge_corpora
        )
        return merge(self._corpus(folder), incoming, labels=ORIGIN_LABEL_COLUMNS)

    def withdraw(self, name: str, datasets: DataFrame) -> DataFrame:
        """Permanently withdraw each ``dataset_id``, record its ``reason`` and return the corpus.

        A text or spam label is removed only if no other origin has it. No text is ever added.
        """
        return self._change(name, partial(self._withdrawn, datasets))

    def _withdrawn(
        self, datasets: DataFrame, change_dir: str, folder: str | None
    ) -> DataFrame | None:
        existing = self.withdrawn_datasets()
        grouped = datasets.dropna(subset=["dataset_id"]).groupBy("dataset_id")
        pending = grouped.agg(F.min("reason").alias("reason")).join(
            existing, "dataset_id", "anti"
        )
        withdrawals, row_count = self._write_counted(change_dir, "withdrawn", pending)
        if not _is_ledger_snapshot(folder) or row_count == 0:
            return None
        # Withdrawals only affect contributed texts. Filtering on this flag lets the scan skip the rest.
        before = self._corpus(folder).withColumn(
            "contributed", F.isnotnull(CONTRIBUTED_LABEL)
        )
        corpus = provenance.remove_withdrawn_datasets(
            before, self._records(), withdrawals, withdrawals.unionByName(existing)
        )
        self._write(
            change_dir,
            "undone",
            corpus.filter("contributed AND NOT label <=> previous_label"),
        )
        return corpus

    def revise_feedback(self, name: str, reports: DataFrame) -> DataFrame:
        """Replace users' earlier reports with their latest ones and return the corpus.

        ``reports`` holds each message's raw ``text`` and the ``label`` from its latest report, if
        any. It must include every reported message for each text it contains; other texts are
        unchanged. A text or spam label is removed only if no other origin has it.
        """
        return self._change(
            name, partial(self._revised, reports), needs_recorded_texts=True
        )

    def _revised(
        self, reports: DataFrame, change_dir: str, folder: str
    ) -> DataFrame | None:
        changed_records = provenance.revised_records(reports, self._records())
        revisions = self._write(change_dir, "revised", changed_records)
        if revisions.isEmpty():
            return None
        corpus = provenance.apply_revisions(self._corpus(folder), revisions)
        self._write(
            change_dir, "corrected", corpus.filter("NOT label <=> previous_label")
        )
        return corpus

    def unwithdrawn(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Filter out rows from withdrawn datasets. ``spread_by`` splits skewed join keys."""
        if not self._numbers("withdrawn"):
            return rows
        if rows.isStreaming:
            return rows.join(self.withdrawn_datasets(), "dataset_id", "anti")
        flagged = provenance.mark_withdrawn(rows, self.withdrawn_datasets(), spread_by)
        return flagged.filter("NOT withdrawn").select(*rows.columns)

    def origins(self) -> DataFrame:
        """Return all origin records with a ``withdrawn`` flag and the text's ``published_label``."""
        records = materialize(provenance.current_records(self._records()))
        published = self._corpus(self.folder).select(
            text_digest("text").alias("digest"), F.col("label").alias("published_label")
        )
        flagged = provenance.mark_withdrawn(records, self.withdrawn_datasets())
        return lookup_join(
            flagged, materialize(published), ["digest"], "dataset_id", "left"
        ).select(
            "text",
            "origin",
            "dataset_id",
            *provenance.CLASS_COUNT_COLUMNS,
            "withdrawn",
            "published_label",
        )

    def withdrawal_impact(self) -> DataFrame:
        """Compute the impact on the corpus of withdrawing each remaining dataset individually."""
        records = self.unwithdrawn(self._records(), "digest")
        return provenance.withdrawal_impact(self._corpus(self.folder), records)

    def withdrawn_datasets(self) -> DataFrame:
        return self._read("withdrawn").drop("change")

    def last_withdrawal(self) -> int | None:
        """Return the number of the latest change that withdrew at least one dataset."""
        if not self._numbers("withdrawn"):
            return None
        return self._read("withdrawn").agg(F.max("change")).first()[0]

    def undone_texts(self) -> DataFrame:
        """Return the latest record for each text deleted or relabelled by a withdrawal."""
        return self._latest_of_each_text("undone")

    def corrected_texts(self) -> DataFrame:
        """Return the latest record for each corpus text changed by a feedback revision."""
        return self._latest_of_each_text("corrected")

    def changed_texts(self, earlier: DataFrame, later: DataFrame) -> DataFrame | None:
        """Return the texts that differ between two ``table`` snapshots, with ``previous_label``.

        Returns None unless the snapshots are exactly one change apart, and that change was made by
        this instance and deleted no text.
        """
        before = _get_snapshot_folder(earlier)
        after = _get_snapshot_folder(later)
        if (before, after) not in self._growth:
            return None
        stored = self.spark.read.schema(PART_SCHEMAS["corpus"]).parquet(
            self._workspace.path(after)
        )
        return stored.filter("changed").select("text", "label", "previous_label")

    def log(self) -> DataFrame:
        """Return each ``change`` number with its ``name`` and text counts per change type."""
        return self._read("log").select("change", "name", *CHANGE_TYPE_CONDITIONS)

    def _entry(self, number: int) -> _ChangeLogEntry:
        """Return a committed change's log entry. Entries are immutable, so they are cached."""
        if number not in self._entries:
            self._entries[number] = _ChangeLogEntry(
                *self._read("log", [number]).drop("change").collect()[0]
            )
        return self._entries[number]

    def _records(self) -> DataFrame:
        records = self._read("origins")
        if not self._numbers("revised"):
            return records
        return provenance.active_records(records, self._read("revised"))

    def _latest_of_each_text(self, part: str) -> DataFrame:
        rows = self._read(part)
        latest = F.max_by(F.struct(*rows.drop("text", "change").columns), "change")
        return (
            rows.groupBy("text").agg(latest.alias("latest")).select("text", "latest.*")
        )

    def _corpus(self, folder: str | None) -> DataFrame:
        """Read the corpus in ``folder`` with ``previous_label`` reset to the current label."""
        if folder is None:
            return dataframe_from_rows(self.spark, [], CORPUS_SCHEMA)
        corpus = self.spark.read.schema(CORPUS_SCHEMA).parquet(
            self._workspace.path(folder)
        )
        label_columns = (
            ["previous_label"]
            if _is_ledger_snapshot(folder)
            else ["previous_label", SOURCE_LABEL]
        )
        return corpus.withColumns(dict.fromkeys(label_columns, F.col("label")))

    def _change(
        self,
        name: str,
        apply_change: Callable[[str, str | None], DataFrame | None],
        needs_recorded_texts: bool = False,
    ) -> DataFrame:
        """Run ``apply_change`` and commit the result, retrying on concurrent commits.

        The callback takes the change folder and the current corpus folder, and returns the new
        corpus, or None if it is unchanged.
        """
        for _ in range(MOST_ATTEMPTS):
            start, folder = self._state(), self.folder
            if needs_recorded_texts and not _is_ledger_snapshot(folder):
                input_schema = (
                    "origin string, dataset_id bigint, text string, label string"
                )
                self.admit(
                    "recorded texts", dataframe_from_rows(self.spark, [], input_schema)
                )
                continue
            number = reserve_number(self.spark, self._root, "change=")
            change_dir = f"{LEDGER_FOLDER}/change={number}"
            counts = dict.fromkeys(CHANGE_TYPE_CONDITIONS, 0)
            corpus = apply_change(change_dir, folder)
            if self._state() != start:
                continue
            if corpus is not None:
                corpus, counts = self._write_corpus(change_dir, corpus)
                previous_folder = folder
                folder = f"{change_dir}/corpus"
                if _is_ledger_snapshot(previous_folder) and not counts["deleted"]:
                    self._growth.add((previous_folder, folder))
            entry = _ChangeLogEntry(
                name,
                *map(counts.get, CHANGE_TYPE_CONDITIONS),
                folder,
                start.base_finished_at,
            )
            self._write(
                change_dir,
                "log",
                dataframe_from_rows(self.spark, [entry], PART_SCHEMAS["log"]),
            )
            if self._keep(number, start):
                self._entries[number] = entry
                self._show(number, folder)
                return self._corpus(folder) if corpus is None else corpus
        raise CorpusCommitConflictError(
            f"The change {name!r} was overtaken {MOST_ATTEMPTS} times"
        )

    def _write_corpus(
        self, change_dir: str, corpus: DataFrame
    ) -> tuple[DataFrame, dict[str, int]]:
        """Write a corpus snapshot and return it with row counts per change type.

        Counts are observed in the final stage of the write, where retried tasks count only once.
        """
        observation = Observation()
        counts = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in CHANGE_TYPE_CONDITIONS.items()
        )
        retained = corpus.observe(observation, *counts).filter("label IS NOT NULL")
        flagged = retained.withColumn("changed", F.expr("NOT label <=> previous_label"))
        stored = self._write(change_dir, "corpus", flagged).drop("changed")
        return stored, dict.fromkeys(CHANGE_TYPE_CONDITIONS, 0) | observation.get

    def _keep(self, number: int, start: _LedgerState) -> bool:
        """Try to commit a staged change. Return False if it conflicts with one since ``start``.

        An outcome can be claimed only once. The outcomes of concurrent changes are claimed first,
        so each of them is either already visible in the ledger state or can never commit.
        """

        def claim_outcome(change_number: int, marker: str) -> bool:
            return claim(
                self.spark, f"{self._root}/change={change_number}/outcome", marker
            )

        if self._state() != start:
            return False
        for other_number in list_folder_numbers(self.spark, self._root, "change="):
            if other_number > start.last_change and other_number != number:
                claim_outcome(other_number, CONFLICT_MARKER)
        return self._state() == start and claim_outcome(number, SUCCESS_MARKER)

    def _show(self, number: int, folder: str | None) -> None:
        """Point the catalog table at a change's snapshot, then at the latest if there is a newer one."""
        if folder:
            self.table.point_at(folder)
        if (latest := self._state().last_change) != number:
            self._show(latest, self.folder)

    def _state(self) -> _LedgerState:
        base_commit_time = get_commit_time(
            self.spark, self._workspace.path(CORPUS_FOLDER)
        )
        return _LedgerState(max(self._kept_changes(), default=0), base_commit_time)

    def _kept_changes(self) -> set[int]:
        return set(list_committed_numbers(self.spark, self._root, "change=", "outcome"))

    def _write(self, change_dir: str, part: str, rows: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(PART_SCHEMAS[part]).fields
        typed = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )
        return self._workspace.write(f"{change_dir}/{part}", typed)

    def _write_counted(
        self, change_dir: str, part: str, rows: DataFrame
    ) -> tuple[DataFrame, int]:
        """Write the rows and return the stored data with the row count observed during the write."""
        observation = Observation()
        stored = self._write(
            change_dir, part, rows.observe(observation, F.count("*").alias("rows"))
        )
        return stored, observation.get.get("rows", 0)

    def _numbers(self, part: str) -> list[int]:
        """Return the numbers of the committed changes that wrote ``part``."""
        committed = self._kept_changes()
        return [
            n
            for n in list_committed_numbers(self.spark, self._root, "change=", part)
            if n in committed
        ]

    def _read(self, part: str, numbers: list[int] | None = None) -> DataFrame:
        schema = f"{PART_SCHEMAS[part]}, change bigint"
        if folders := [
            f"{self._root}/change={n}/{part}" for n in numbers or self._numbers(part)
        ]:
            number = F.regexp_extract(
                "_metadata.file_path", rf"change=(\d+)/{part}/[^/]*$", 1
            )
            rows = self.spark.read.schema(PART_SCHEMAS[part]).parquet(*folders)
            return rows.withColumn("change", number.cast("long"))
        return dataframe_from_rows(self.spark, [], schema)


def _get_snapshot_folder(corpus: DataFrame) -> str | None:
    """Return the snapshot folder that ``corpus`` reads, even if the table has since been repointed."""
    input_file = min(corpus.inputFiles(), default="")
    match = re.search(rf"({LEDGER_FOLDER}/change=\d+/corpus)/[^/]*$", input_file)
    return match[1] if match else None


def _is_ledger_snapshot(folder: str | None) -> bool:
    """Return whether ``folder`` was written by a ledger change, and so has every recorded text."""
    return folder not in (None, CORPUS_FOLDER)
