"""Array expressions over text spans that run in time linear in the number of spans.

A span is a struct with a ``kind``, a ``start`` and an exclusive ``end``, in code points.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK = 256
TEXT_BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of non-negative ``numbers`` under ``combine``, with a leading zero.

    ``aggregate`` copies its accumulator at each step, so the scan runs within blocks and then
    across them.
    """

    def scan_sequential(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)).cast("array<int>"),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def scan_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(SCAN_BLOCK))
        blocks = F.transform(
            starts, lambda start: scan_sequential(F.slice(values, start, SCAN_BLOCK))
        )
        return let(blocks, merge_blocks)

    def merge_blocks(blocks: Column) -> Column:
        def apply_prefixes(prefixes: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: F.transform(
                    F.slice(block, 1, SCAN_BLOCK),
                    lambda value: combine(prefixes[i], value),
                ),
            )

        totals = F.transform(blocks, lambda block: F.element_at(block, -1))
        return F.flatten(let(scan_sequential(totals), apply_prefixes))

    return let(numbers, scan_blocks)


def prefix_max_ends(spans: Column) -> Column:
    """Return the running maximum ``end`` before each sorted span and after the last one."""
    return scan(F.transform(spans, lambda span: span["end"]), F.greatest)


def redact(text: Column, spans: Column) -> Column:
    """Replace each sorted span with ``[KIND]``, merging overlapping spans into one placeholder.

    String indexing gets slower as the offset grows, so the text is split into blocks.
    """

    def replace_spans(state: Column) -> Column:
        blocks, max_ends = state["blocks"], state["done"]

        def render_segment(span: Column, i: Column) -> Column:
            first, last = (
                (offset / TEXT_BLOCK).cast("int")
                for offset in (max_ends[i], span["start"])
            )
            block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            prefix = F.substring(
                block_text, max_ends[i] % TEXT_BLOCK + 1, span["start"] - max_ends[i]
            )
            segment = F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= max_ends[i], segment)

        suffix = F.substring(text, F.element_at(max_ends, -1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}+"), 0)
    state = F.struct(blocks.alias("blocks"), prefix_max_ends(spans).alias("done"))
    return F.when(F.size(spans) > 0, let(state, replace_spans)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
