"""Regex scanning for keys, tokens and passwords, with a trigram prefilter to keep many rules cheap.

For every few megabytes of text, each task builds an inverted index of the trigrams that the rules
require. Each rule queries the posting lists for candidate texts and runs its regex only on those.
A rule with no required trigram, such as any run of hex digits, scans every text.
The index is local to the task, so there is no shuffle and frequent trigrams cause no key skew.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm import spans
from textsieve.llm.batches import with_computed_columns
from textsieve.llm.rows import text_or_empty, unique_column_name
from textsieve.llm.trigrams import TrigramIndex, build_trigram_query

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"


class Rule(NamedTuple):
    """Accepts leftmost matches of ``pattern`` whose ``group`` meets ``min_length`` and ``is_valid``."""

    kind: str
    pattern: str
    base: bool = False
    group: int = 0
    min_length: int = 1
    is_valid: Callable[[str], bool] = bool


def _private_key_pattern() -> str:
    r"""Build the regex for a private key in PEM, OpenSSH, SSH2 or OpenPGP armour.

    Any content matches between the BEGIN and END markers, regardless of quoting, escaping or
    indentation. A key missing either marker is matched by its structure: headers and Base64
    lines, separated by whitespace, ``\n``, line-break tags, quotes or comment markers.
    """
    label = r" [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)? ?-{4,5}"
    begin_marker = f"-{{4,5}} ?BEGIN{label}"
    end_marker = f"-{{4,5}} ?END{label}"
    sep = r"""(?:[\s"',#>*]|\\++[rnt\r\n]|<br ?/?>|&#1[03];|%0[AD]|(?<=\s)(?:\+|//)(?=\s))"""
    base64 = r"(?:[A-Za-z0-9+/=]|\\/)"
    header = r"[A-Z][A-Za-z-]{2,20}: [^\r\n\\]{0,200}"
    body = r"(?:(?!-{4,5} ?(?:BEGIN|END) )[\s\S]){0,100000}+"
    body_without_end = rf"(?:{sep}++{header})*+(?:{sep}*+{base64}{{16,}}+)*+(?:{sep}++{base64}++(?! \w))?"
    body_without_begin = (
        rf"(?<![\w+/=])(?:{base64}{{40,}}+{sep}++){{1,200}}+{base64}*+{sep}*+"
    )
    return f"{begin_marker}(?:{body}{end_marker}|{body_without_end})|{body_without_begin}{end_marker}"


def _passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Three generic rules, followed by the published formats of common credentials.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        base=True,
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Rule("hex", r"[0-9a-f]{24,}", base=True),
    Rule("session", r"\bASIA[A-Z0-9]{16}\b"),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("gitlab", r"\bglpat-[\w-]{20,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("npm", r"\bnpm_[A-Za-z0-9]{36}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *(?:bearer|basic) +[\w.~+/=-]{12,}"),
    Rule("url", r"(?<=\w)://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
    Rule("pem", _private_key_pattern()),
)

# Account identifiers that may accompany a secret.
ACCOUNT_RULES = (
    Rule("email", r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Rule("card", r"\d(?<!\d\d)(?:[ -]?\d){11,18}(?!\d)", is_valid=_passes_luhn),
)


class Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = [
            (r, re.compile(r.pattern, re.ASCII), build_trigram_query(r.pattern))
            for r in rules
        ]
        self._trigrams = set().union(*(query.trigrams() for _, _, query in self._rules))

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the spans for each text, sorted by start offset and then by rule order."""
        index = TrigramIndex(texts, self._trigrams)
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in strings]
        for rule, pattern, query in self._rules:
            for row in index.candidates(query).tolist():
                spans_by_row[row].extend(
                    {
                        "kind": rule.kind,
                        "start": m.start(),
                        "end": m.end(),
                        "base": rule.base,
                    }
                    for m in pattern.finditer(strings[row])
                    if len(m[rule.group] or "") >= rule.min_length
                    and rule.is_valid(m[rule.group])
                )
        return [
            sorted(row_spans, key=lambda span: span["start"])
            for row_spans in spans_by_row
        ]


def with_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    output_col: str = "spans",
) -> DataFrame:
    """Add or replace a column of spans: ``kind``, ``start``, exclusive ``end`` and a ``base`` flag.

    Offsets count code points in the full text, and spans from different rules may overlap. Null or
    empty texts have no spans. All rows are preserved, and empty input returns no rows. Long texts
    are not chunked; memory use is a few tens of times the text size.
    """
    scanner = Scanner(rules)
    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        lambda texts: [scanner.scan(texts)],
        f"{output_col} {SPANS_TYPE}",
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Replace each secret with ``[KIND]``, preserving all rows and columns. Null texts stay null."""
    spans_col = unique_column_name(docs, "_spans")
    spans_df = with_secrets(docs, rules, text_col, spans_col)
    return spans_df.withColumn(
        text_col, spans.redact(F.col(text_col), F.col(spans_col))
    ).drop(spans_col)
