"""Detect benchmark items in documents, including variants with different numbers, names and units.

Both sides are split into word n-grams (windows), once literally and once as templates with typed
placeholders, and joined on the window hash. :mod:`textsieve.llm.alignment` then validates the
slots and counts the matched words of each candidate.

Benchmarks repeat their prompts, so documents are joined to passages rather than items. Repeatedly
dropping an item's rarest windows yields increasingly common passages, which are deduplicated
across items. Each passage is indexed only by its own rarest windows. This causes no false
negatives, because the rarest window that a document shares with an item maps to a passage that
contains all the others. A prompt costs one row per window, however many items contain it.

An item's most common passage is its root. Roots and whole items are matched first, and intermediate
passages only where their root did not match. A document that fits the template of a thousand items
therefore counts as one leak of that template, even if it shares names and numbers with some items.

A size-capped Bloom filter discards nearly all corpus windows before the join. A benchmark that
exceeds its capacity only raises the false positive rate, so the result is the same at any size.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm import templates
from textsieve.llm.alignment import Document, Item, Overlap
from textsieve.llm.batches import map_batches, map_rows, slice_bounds
from textsieve.llm.rows import filter_by_keys, text_or_empty
from textsieve.llm.templates import OCCURRENCES_TYPE, Sightings
from textsieve.operators.relational import lookup_join, salted_join
from textsieve.runtime import materialize

FILTER_BITS_PER_WINDOW = 256
# A filter of 2 ** 28 bits takes 32 MB.
FILTER_ADDRESS_BITS = range(12, 29)
# Each window row takes about 100 bytes.
BROADCAST_WINDOWS = 500_000

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
TEXTS_SCHEMA = (
    f"key {KEY_TYPE}, n_words int, n_tokens int, sightings {OCCURRENCES_TYPE}"
)
PASSAGES_SCHEMA = f"passage binary, root binary, n_words int, item {KEY_TYPE}, level long, rarest array<long>"
LEAKS_SCHEMA = (
    f"key {KEY_TYPE}, item_id long, passage binary, n_items long, start_word int,"
    " matched_words int, share double, altered boolean"
)


@dataclass(frozen=True)
class Settings:
    """Window size and thresholds for contamination matching.

    An item shorter than a window forms a single window, so any item with a word is searched for.
    A template window needs a slot and ``min_literal_words`` non-slot words. An item has leaked if
    at least ``min_words`` of its words, or a ``min_share`` fraction of them, match literally.
    Matches that rely on templates must meet both thresholds.
    """

    window_words: int = 8
    min_literal_words: int = 3
    min_words: int = 13
    min_share: float = 0.5

    def is_leak(self, overlap: Overlap, n_words: int) -> bool:
        literal_threshold, template_threshold = sorted(
            [min(self.min_words, n_words), self.min_share * n_words]
        )
        return (
            overlap.literal_words >= literal_threshold
            or overlap.matched_words >= template_threshold
        )


class WindowFilter:
    """A Bloom filter with two probes, addressed by the high and middle bits of a window hash."""

    SHIFTS = (36, 8)

    def __init__(self, windows: DataFrame):
        address_bits = (windows.count() * FILTER_BITS_PER_WINDOW).bit_length()
        n_bits = 1 << min(
            max(address_bits, FILTER_ADDRESS_BITS[0]), FILTER_ADDRESS_BITS[-1]
        )
        probes = ", ".join(
            f"shiftrightunsigned(window, {s}) & {n_bits - 1}" for s in self.SHIFTS
        )
        words = (
            windows.selectExpr(f"explode(array({probes})) AS bit")
            .groupBy(F.expr("int(bit DIV 64) AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        bitset = np.zeros(n_bits // 64, "<i8")
        bitset[words["word"].to_numpy()] = words["bits"].to_numpy()
        self._bytes = bitset.view(np.uint8)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        first_probe_hits = np.flatnonzero(self._is_set(hashes >> self.SHIFTS[0]))
        return first_probe_hits[
            self._is_set(hashes[first_probe_hits] >> self.SHIFTS[1])
        ]

    def _is_set(self, addresses: np.ndarray) -> np.ndarray:
        bit = addresses.view(np.int64) & 8 * len(self._bytes) - 1
        return (self._bytes.take(bit >> 3) >> (bit & 7).astype(np.uint8) & 1).view(bool)


def _extract_windows(
    table: DataFrame, extractor: templates.WindowExtractor
) -> DataFrame:
    """Return one row per ``key`` and ``text`` row, with the windows that ``extractor`` retains."""

    def extract_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        for batch in batches:
            for batch_slice in itertools.starmap(
                batch.slice, slice_bounds(batch["text"])
            ):
                yield batch_slice["key"], *extractor.cut(batch_slice["text"])

    return materialize(map_batches(table, extract_from_batches, TEXTS_SCHEMA))


def _select_keyed_texts(table: DataFrame, id_column: str) -> DataFrame:
    text = text_or_empty()
    key_fields = F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias(
        "text_hash"
    )
    return table.select(F.struct(*key_fields).alias("key"), text.alias("text"))


def _distinct_windows(texts: DataFrame) -> DataFrame:
    return texts.selectExpr(
        "key", "explode(array_distinct(sightings.windows)) AS window"
    )


def _row_to_item(row: dict) -> Item:
    return Item(
        row["n_words"], Sightings.of(row["sightings"]), dict(row["shared"] or ())
    )


class BenchmarkIndex:
    """A reusable search index over the ``item_id`` and ``text`` rows of a benchmark.

    Items are deduplicated by text, keeping the lowest id. Null and empty texts match nothing.
    """

    def __init__(self, benchmark: DataFrame, settings: Settings = Settings()):
        self._settings = settings
        window_args = settings.window_words, settings.min_literal_words
        items_by_text = benchmark.groupBy(text_or_empty().alias("text"))
        texts = _select_keyed_texts(
            items_by_text.agg(F.min("item_id").alias("item_id")), "item_id"
        )
        items = _extract_windows(texts, templates.WindowExtractor(*window_args))
        windows = _distinct_windows(items)
        window_counts = materialize(windows.groupBy("window").count())
        shared_windows = lookup_join(
            windows, window_counts.filter("count > 1"), ["window"], "key"
        ).groupBy("key")
        count_map = F.map_from_entries(
            F.collect_list(F.struct("window", "count"))
        ).alias("shared")
        self._items = materialize(
            items.join(shared_windows.agg(count_map), "key", "left").withColumnRenamed(
                "key", "item"
            )
        )
        self._passages = materialize(
            map_rows(self._items, partial(_passages, settings), PASSAGES_SCHEMA)
        )
        width_exprs = (
            f"collect_set(least({n}, {window_args[0]}))"
            for n in ("n_words", "n_tokens")
        )
        filter_args = WindowFilter(window_counts).passing, *map(
            frozenset, items.selectExpr(*width_exprs).first()
        )
        self._cutter = templates.WindowExtractor(*window_args, *filter_args)

    def members(self) -> DataFrame:
        """Return each ``passage`` paired with every ``item_id`` that contains it."""
        return self._passages.selectExpr("passage", "item.doc_id AS item_id")

    def scan(self, docs: DataFrame) -> DataFrame:
        """Extract candidate windows in one pass. Every row keeps its ``key``; few have windows."""
        return _extract_windows(_select_keyed_texts(docs, "doc_id"), self._cutter)

    def leaks(self, scanned: DataFrame) -> DataFrame:
        """Return the rows of :func:`find_leaks`, identified by document ``key``."""
        candidate_docs = scanned.filter("size(sightings.windows) > 0").select(
            "key", "sightings"
        )
        windows = _distinct_windows(candidate_docs)
        inverted_index = self._entrances()
        is_first_pass = F.expr("passage = root OR level = 1")
        leaks = self._verified(
            candidate_docs,
            _join(windows, inverted_index.filter(is_first_pass), "window"),
        )
        if (intermediate := inverted_index.filter(~is_first_pass)).isEmpty():
            return leaks
        leaks = materialize(leaks)
        roots = materialize(intermediate.select("window", "root").distinct())
        candidate_roots = _join(windows, roots, "window")
        matched_roots = leaks.selectExpr("key", "passage AS root")
        unmatched = materialize(
            candidate_roots.join(matched_roots, ["key", "root"], "anti")
        )
        return leaks.union(
            self._verified(
                candidate_docs, _join(unmatched, intermediate, "window", "root")
            )
        )

    def _entrances(self) -> DataFrame:
        """Build an inverted index of passages by their rarest windows, using the shortest item.

        The root comes from the longest item, so it also meets the other items' leak thresholds.
        """
        passages = self._passages.groupBy("passage").agg(
            F.min(F.struct("n_words", "item", "level", "rarest")).alias("shortest"),
            F.max_by("root", "n_words").alias("root"),
            F.count("*").alias("n_items"),
        )
        passage_columns = (
            "passage",
            "root",
            "n_items",
            "shortest.item",
            "shortest.level",
        )
        return materialize(
            passages.selectExpr("explode(shortest.rarest) AS window", *passage_columns)
        )

    def _verified(self, candidate_docs: DataFrame, matches: DataFrame) -> DataFrame:
        """Verify matches. A task reads each document's windows once, then streams its candidates."""
        candidate_set = F.collect_set(F.struct("passage", "level", "n_items")).alias(
            "candidates"
        )
        pairs = materialize(matches.groupBy("key", "item").agg(candidate_set))
        candidates = salted_join(pairs, self._items, ["item"], "key")
        documents = candidate_docs.join(pairs, "key", "semi").dropDuplicates(["key"])
        combined = candidates.unionByName(documents, allowMissingColumns=True)
        sorted_rows = combined.repartition("key").sortWithinPartitions(
            "key", F.isnotnull("item")
        )
        return map_rows(
            sorted_rows, partial(_verify_candidates, self._settings), LEAKS_SCHEMA
        )


def _join(windows: DataFrame, stored: DataFrame, *on: str) -> DataFrame:
    return lookup_join(windows, stored, on, "key", broadcast_limit=BROADCAST_WINDOWS)


def _passages(settings: Settings, rows: Iterator[dict]) -> Iterator[tuple]:
    """Yield each item's passages that are long enough to meet its leak threshold."""
    for row in rows:
        item, root = _row_to_item(row), None
        for level in np.unique(item.holders)[::-1].tolist():
            word_count = int(item.words_in(item.holders >= level).sum())
            if settings.is_leak(Overlap(word_count, word_count, 0), item.n_words):
                passage = item.passage_digest(level)
                root = root or passage
                rarest_windows = item.own.windows[item.holders == level]
                yield passage, root, item.n_words, row["item"], level, np.unique(
                    rarest_windows
                )


def _verify_candidates(settings: Settings, rows: Iterator[dict]) -> Iterator[tuple]:
    for key, doc_rows in itertools.groupby(rows, lambda row: row["key"]):
        document = Document(Sightings.of(next(doc_rows)["sightings"]))
        for row in doc_rows:
            item = _row_to_item(row)
            for passage, level, n_items in map(dict.values, row["candidates"]):
                n_literal, n_matched, start_word = overlap = document.overlap(
                    item, level
                )
                if settings.is_leak(overlap, item.n_words):
                    match_stats = (
                        start_word,
                        n_matched,
                        n_matched / item.n_words,
                        n_matched > n_literal,
                    )
                    yield key, row["item"]["doc_id"], passage, n_items, *match_stats


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked item, or ``passage`` shared by ``n_items`` items.

    ``item_id`` identifies the shortest of those items, with ties broken by lowest id, and
    :meth:`BenchmarkIndex.members` lists them all. Each row has the ``start_word`` in the document,
    that item's ``matched_words`` and their ``share``, and whether any were ``altered``. Slot values
    must be consistent within an item, or within each contiguous span of a passage. Duplicate
    document rows count once.
    """
    index = BenchmarkIndex(benchmark, settings)
    return index.leaks(index.scan(docs)).select("key.doc_id", "*").drop("key")


def assess_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_leaks`` and the best-matching item for each row.

    The best match has the highest ``share``; ties prefer a literal match, then the lowest id.
    Duplicate rows are preserved, null and empty texts are never flagged, and other columns are
    ignored. An empty benchmark flags nothing, and empty ``docs`` return no rows. Each text is
    searched whole, using tens of times its size in memory.
    """
    index = BenchmarkIndex(benchmark, settings)
    scanned = index.scan(docs)
    best_match = F.min(
        F.struct((-F.col("share")).alias("order"), "altered", "item_id", "share")
    )
    leaks_by_doc = index.leaks(scanned).groupBy("key")
    summary = materialize(
        leaks_by_doc.agg(F.count("*").alias("n_leaks"), best_match.alias("best"))
    )
    rows = materialize(
        scanned.select("key", F.monotonically_increasing_id().alias("row"))
    )
    return lookup_join(rows, summary, ["key"], "row", "left").selectExpr(
        "key.doc_id",
        "n_leaks IS NOT NULL AS contaminated",
        "coalesce(n_leaks, 0) AS n_leaks",
        "best.item_id",
        "coalesce(best.share, 0) AS share",
        "coalesce(best.altered, false) AS altered",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the rows that contain no leaked benchmark item, preserving all columns."""
    index = BenchmarkIndex(benchmark, settings)
    return filter_by_keys(docs, index.leaks(index.scan(docs)).select("key"), "anti")
