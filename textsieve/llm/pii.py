"""PII detection using only SQL expressions: a single projection, no Python UDFs and no shuffle.

Strict rules produce the base spans, which are always kept. Looser generators add candidates that
may overlap the base spans and each other: obfuscated addresses, national phone numbers, and card
numbers next to other digits. Boosted trees score each candidate on its format and context, and
candidates that meet the calibrated threshold for their kind are accepted.

The patterns use possessive quantifiers and restrict where a match can start, so that Java's regex
engine neither overflows the stack nor takes quadratic time on a very long run of characters.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm import spans
from textsieve.llm.boosting import BoostedTrees, fit_boosted_trees
from textsieve.llm.rows import text_or_empty, unique_column_name

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 32

# Maximum number of labelled candidates collected to the driver to fit the trees.
MAX_FIT_CANDIDATES = 50_000
CALIBRATION_FOLDS = 3
TARGET_PRECISION = 0.97
MIN_THRESHOLD = 0.5

DIGITS_SQL = "regexp_replace(c.value, '[^0-9]', '')"
LUHN_CHECK_SQL = f"luhn_check({DIGITS_SQL})"
VALID_OCTETS_SQL = (
    "forall(regexp_extract_all(c.value, '[0-9]+', 0),"
    " part -> part RLIKE '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$')"
)


class CandidateGenerator(NamedTuple):
    """Emits the leftmost matches of ``pattern`` as candidates, or as base spans given a ``rule``."""

    kind: str
    pattern: str
    rule: str | None = None


_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", VALID_OCTETS_SQL
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({DIGITS_SQL}) BETWEEN 12 AND 19 AND {LUHN_CHECK_SQL}",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({DIGITS_SQL}) BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]{{1,64}}+{_AT}"
        rf"(?:[\p{{L}}0-9-]{{1,63}}+{_DOT}){{1,4}}\p{{L}}{{2,12}}+(?![\p{{L}}0-9])",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w.])[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{4}(?:[ ./-][0-9]{4}){3}(?![0-9])"),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+?1[ .-])?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone", r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[ ./-]{1,3}[0-9]{2,8}){1,4}(?![0-9])"
    ),
)

# Every generator requires one of these to match, so most texts can be skipped.
PREFILTER_PATTERN = (
    r"(?i)[0-9@:]|[\[({]at[\])}]| at [\p{L}-]{1,63}+(?: dot |\.\p{L}| ?[\[({]dot)"
)

# Keywords in four languages that precede PII, or numbers that only resemble it.
CONTEXT_CUES = {
    "phone_cue": "call|phone|tel|tél|fax|mobil|móvil|cell|whatsapp|anruf|appel|llam|reach",
    "card_cue": "card|visa|amex|karte|carte|tarjeta|charge|paid|payment",
    "mail_cue": "mail|write|contact|kontakt|courriel|correo|send|reach",
    "host_cue": r"ip\b|host|server|client|login|logged|address|adresse|connect",
    "other_cue": (
        "order|invoice|isbn|version|build|serial|sku|part|ref|ticket|track|total|score|year|page"
        "|bestell|rechnung|commande|facture|pedido|factura"
    ),
}

# SQL expressions over the candidate ``c``: format features first, then context features.
FEATURES = {
    "generator": "c.generator",
    "characters": "length(c.value)",
    "digits": f"length({DIGITS_SQL})",
    "groups": "regexp_count(c.value, '[0-9]+')",
    "first_group": "length(regexp_extract(c.value, '[0-9]+', 0))",
    "first_digit": f"ascii({DIGITS_SQL})",
    "luhn": LUHN_CHECK_SQL,
    "octets_fit": VALID_OCTETS_SQL,
    "brackets": r"c.value RLIKE r'[\[({]'",
    "dots": r"regexp_count(c.value, r'\.')",
    "dashes": "regexp_count(c.value, '-')",
    "spaces": "regexp_count(c.value, ' ')",
    "colons": "regexp_count(c.value, ':')",
    "double_colon": "contains(c.value, '::')",
    "at_sign": "contains(c.value, '@')",
    "spelled_dot": r"c.value RLIKE r'(?i)\bdot\b'",
    "usual_domain": r"c.value RLIKE r'(?i)\b(com|org|net|edu|gov|io|de|fr|es|uk)$'",
    "dated": r"c.value RLIKE r'^(19|20)\d\d\D|\D(19|20)\d\d$'",
    "digits_before": r"c.before RLIKE r'[0-9][ .,/:)-]?\z'",
    "digits_after": "c.after RLIKE '^[ .,/:-]?[0-9]'",
    **{
        name: rf"lower(c.before) RLIKE r'\b({words})'"
        for name, words in CONTEXT_CUES.items()
    },
}


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees over :data:`FEATURES`, with a probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def _extract_matches(text: Column, generator_index: int, pattern: str) -> Column:
    """Return the matches of ``pattern`` with their offsets and surrounding context.

    Both are derived from the matches and the gaps between them, because indexing into the text
    itself would take time proportional to the offset.
    """
    context_size = F.lit(CONTEXT_CHARS)

    def concat_slice(parts: Column, start: Column, end: Column) -> Column:
        start = F.greatest(start, F.lit(0))
        return F.array_join(F.slice(parts, start + 1, end - start), "")

    def locate_matches(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]
        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def build_candidates(state: Column) -> Column:
            ends = state["ends"]
            return F.transform(
                values,
                lambda value, i: F.struct(
                    (ends[i + 1] - F.length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    F.lit(generator_index).alias("generator"),
                    value.alias("value"),
                    F.right(
                        concat_slice(state["tails"], i + 1 - context_size, i + 1),
                        context_size,
                    ).alias("before"),
                    F.left(
                        concat_slice(state["heads"], i, i + context_size), context_size
                    ).alias("after"),
                ),
            )

        def left_context(_: Column, i: Column) -> Column:
            return F.right(F.concat_ws("", F.get(values, i - 1), gaps[i]), context_size)

        def right_context(_: Column, i: Column) -> Column:
            return F.left(
                F.concat_ws("", gaps[i + 1], F.get(values, i + 1)), context_size
            )

        contexts = F.transform(values, left_context).alias("tails"), F.transform(
            values, right_context
        ).alias("heads")
        ends = spans.scan(offset_deltas, lambda acc, x: acc + x).alias("ends")
        return spans.let(F.struct(ends, *contexts), build_candidates)

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return spans.let(
            F.struct(values.alias("values"), gaps.alias("gaps")), locate_matches
        )

    return spans.let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def _candidates(text: Column) -> Column:
    candidates = F.concat(
        *(_extract_matches(text, i, g.pattern) for i, g in enumerate(GENERATORS))
    )
    return F.coalesce(F.when(text.rlike(PREFILTER_PATTERN), candidates), F.array())


_IS_BASE = (
    f"c.generator IN ({', '.join(str(i) for i, g in enumerate(GENERATORS) if g.rule)})"
)
_KIND = f"array({', '.join(repr(g.kind) for g in GENERATORS)})[c.generator]"
_FEATURE_VECTOR = f"array({', '.join(f'double({sql})' for sql in FEATURES.values())})"


def fit_span_model(
    examples: DataFrame,
    target_precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_FIT_CANDIDATES,
) -> SpanModel:
    """Fit the model on texts with ground-truth ``spans``; only exact matches count as positives.

    At most ``max_candidates`` candidates are sampled by hash. Those from two thirds of the texts
    train the trees. The rest are held out to find the lowest threshold per kind that meets
    ``target_precision``; a kind that never meets it falls back to its base rule.
    """
    text = text_or_empty()
    candidates = examples.select(
        F.xxhash64(text).alias("text_hash"),
        "spans",
        F.explode(_candidates(text)).alias("c"),
    ).filter(f"NOT {_IS_BASE}")
    label_sql = (
        f"exists(spans, s -> s.kind = {_KIND} AND s.start = c.start AND s.end = c.end)"
    )
    sample = (
        candidates.selectExpr(
            "xxhash64(text_hash, c) AS draw",
            f"pmod(text_hash, {CALIBRATION_FOLDS}) = 0 AS held_out",
            f"{_KIND} AS kind",
            f"coalesce({label_sql}, false) AS label",
            f"{_FEATURE_VECTOR} AS features",
        )
        .orderBy("draw")
        .limit(max_candidates)
        .collect()
    )
    features = np.array([row.features for row in sample]).reshape(-1, len(FEATURES))
    labels = np.array([row.label for row in sample], bool)
    held_out = np.array([row.held_out for row in sample], bool)
    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    scores = trees.probability(features)
    thresholds = {}
    for kind in PII_KINDS:
        mask = held_out & np.array([row.kind == kind for row in sample], bool)
        thresholds[kind] = _min_threshold_for_precision(
            scores[mask], labels[mask], target_precision
        )
    return SpanModel(trees, thresholds)


def _min_threshold_for_precision(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(MIN_THRESHOLD, 1, 0.01).round(2).tolist():
        accepted_labels = labels[scores >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return threshold
    return 2.0


def with_pii_spans(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``spans``, with fields ``kind``, ``start``, ``end``, ``score`` and ``base``.

    Spans are sorted by start, then by kind in :data:`PII_KINDS` order. Non-base candidates already
    covered by earlier spans are dropped. Null or empty texts have no spans. All rows are preserved,
    and empty input returns no rows. Long texts are not chunked; memory grows with the match count.
    """
    rule_cases = (
        f"WHEN {i} THEN IF({g.rule}, 1D, -1D)"
        for i, g in enumerate(GENERATORS)
        if g.rule
    )
    trees_sql = model.trees.to_sql([f"x[{i}]" for i in range(len(FEATURES))])
    probability_sql = f"transform(array({_FEATURE_VECTOR}), x -> {trees_sql})[0]"
    score_sql = f"CASE c.generator {' '.join(rule_cases)} ELSE {probability_sql} END"
    thresholds_sql = ", ".join(
        f"{0 if g.rule else model.thresholds[g.kind]}D" for g in GENERATORS
    )
    candidates_col = unique_column_name(docs, "_candidates")
    scored = F.expr(
        f"transform({candidates_col}, c -> named_struct('start', c.start, 'later', NOT {_IS_BASE},"
        f" 'shorter', -c.end, 'end', c.end, 'kind', {_KIND}, 'score', {score_sql},"
        f" 'threshold', array({thresholds_sql})[c.generator]))"
    )
    accepted = F.sort_array(F.filter(scored, lambda c: c["score"] >= c["threshold"]))
    candidates_df = docs.withColumn(
        candidates_col, _candidates(text_or_empty(text_col))
    )
    return candidates_df.withColumn(
        "spans", spans.let(accepted, _resolve_overlaps)
    ).drop(candidates_col)


def _resolve_overlaps(accepted: Column) -> Column:
    """Drop covered non-base spans. Expects spans sorted by start, base first, then longest first."""

    def drop_covered(max_ends: Column) -> Column:
        return F.filter(accepted, lambda c, i: ~c["later"] | (c["end"] > max_ends[i]))

    def with_sort_key(c: Column) -> Column:
        kind_order = F.array_position(F.array(*map(F.lit, PII_KINDS)), c["kind"])
        fields = [c[name].alias(name) for name in ("kind", "start", "end", "score")]
        span = F.struct(*fields, (~c["later"]).alias("base"))
        return F.struct(
            c["start"].alias("start"), kind_order.alias("order"), span.alias("span")
        )

    sorted_entries = F.sort_array(
        F.transform(
            spans.let(spans.prefix_max_ends(accepted), drop_covered), with_sort_key
        )
    )
    return F.transform(sorted_entries, lambda entry: entry["span"])


def redact_pii(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Apply :func:`with_pii_spans` and replace each span in the text with ``[KIND]``."""
    spans_df = with_pii_spans(docs, model, text_col)
    return spans_df.withColumn(text_col, spans.redact(F.col(text_col), F.col("spans")))
