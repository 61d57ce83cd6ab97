"""Test PII and secret detection against reference regexes. All values here are synthetic."""

import base64
import hashlib
import io
import itertools
import json
import random
import re
from contextlib import redirect_stdout

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    load_sample_documents,
    write_data,
)
from tests.support import assert_rows_equal, rows
from textsieve.llm import pii, queries, secret_scan, spans, trigrams
from textsieve.llm.pii_examples import generate_synthetic_examples
from textsieve.runtime import dataframe_from_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(match):
    doubled = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and sum(doubled) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(extract_digits(m)) <= 15,
    ),
}
REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
FRAGMENTS = [
    *" .-+@():=\"'\n😀éK",
    *("a", "b.c", "x@y.zz", "1", "25", "256", "0001", "10.0.0.1", "+1 ", "555-0100"),
    *(
        "4111 1111 1111 1111",
        "378282246310005",
        "token",
        "PassWord",
        "api_key",
        "ſecret",
    ),
    *("AKIA", "ABCDEFGH", "deadbeef", "0123456789ab"),
]


def generate_mixed_texts(count):
    rng = random.Random(5)
    return [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))))
        for n in range(count)
    ]


def assert_base_spans(result_df, docs, rules):
    def build_expected_row(doc_id, text):
        matches = [
            (match.start(), rule_index, kind, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match)
        ]
        digest = hash_spans([span[3] for span in sorted(matches)])
        expected_spans[doc_id, digest] = {span[3] for span in matches}
        return (
            doc_id,
            *(sum(span[2] == kind for span in matches) for kind in rules),
            digest,
        )

    def hash_spans(span_strings):
        return hashlib.sha256(",".join(span_strings).encode()).hexdigest()

    expected_spans, table = {}, result_df.toArrow()
    assert_rows_equal(
        table.drop_columns("spans"), itertools.starmap(build_expected_row, docs)
    )
    assert all(
        expected_spans[row[0], row[-2]] <= set(row[-1].split(","))
        for row in rows(table)
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_synthetic_examples(spark))


@pytest.mark.parametrize(
    "query, rules",
    [
        (queries.find_personal_data, REFERENCE_PII_RULES),
        (queries.scan_secrets, REFERENCE_SECRET_RULES),
    ],
)
def test_base_spans_match_reference_regexes(spark, sample_dir, tmp_path, query, rules):
    many_spans_doc = (8, "😀 a@b.cc 1.2.3.4, token=abcdef " * 1_500)
    docs = [
        *EDGE_CASE_DOCUMENTS,
        many_spans_doc,
        *generate_mixed_texts(1_000),
        *load_sample_documents(spark, sample_dir),
    ]
    assert_base_spans(query(spark, write_data(spark, tmp_path, docs)), docs, rules)


def test_long_runs_avoid_stack_overflow_and_catastrophic_backtracking(spark, model):
    cases = [("", "aa"), ("", "77"), ("", "1 "), ("x@", "a."), ("+", "1-")]
    texts = (f"{prefix}{fragment * 150_000} @" for prefix, fragment in cases)
    spans_df = pii.with_pii_spans(make_documents_df(spark, enumerate(texts)), model)
    base_counts_df = spans_df.selectExpr(
        "doc_id", "size(filter(spans, span -> span.base))"
    )
    assert_rows_equal(base_counts_df, [(0, 0), (1, 0), (2, 0), (3, 1), (4, 0)])


def test_tree_model_is_accurate_on_holdout_set(spark, model):
    holdout_df = generate_synthetic_examples(spark, 1_500, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    predictions_df = pii.with_pii_spans(holdout_df, model).selectExpr(
        "size(truth) > 0 AS personal",
        "size(spans) > 0 AS flagged",
        "exists(spans, s -> exists(truth, t -> t.start = s.start AND t.end = s.end)) AS exact",
    )
    recall, false_positive_fraction = predictions_df.selectExpr(
        "count_if(exact) / count_if(personal)",
        "count_if(flagged AND NOT personal) / count(*)",
    ).first()
    assert recall > 0.9 and false_positive_fraction < 0.03


def test_tree_model_sql_matches_python_probabilities(spark, model):
    features = np.random.default_rng(1).choice(
        [0.0, 1, 2, 4, 10, 16, 52], (200, len(pii.FEATURES))
    )
    features_df = dataframe_from_rows(
        spark, enumerate(features), "n int, x array<double>"
    )
    sql_expr = model.trees.to_sql([f"x[{i}]" for i in range(len(pii.FEATURES))])
    assert_rows_equal(
        features_df.selectExpr("n", sql_expr),
        enumerate(model.trees.probability(features)),
    )


def test_context_window_includes_adjacent_matches(spark):
    text = "😀 " + " ".join(f"{n}{'x' * (n % 40)}" for n in range(30, 50))
    (matches,) = (
        spark.range(1).select(pii._extract_matches(F.lit(text), 0, "[0-9]{2}")).first()
    )
    assert len(matches) == 20
    for match in matches:
        assert (match.before, match.after) == (
            text[: match.start][-32:],
            text[match.end :][:32],
        )


def test_redacts_pii_based_on_format_and_context(spark, model):
    cases = {
        "😀 call 415-555-0134 today": "😀 call [PHONE] today",
        "order 415-555-0134 shipped": "order 415-555-0134 shipped",
        "orders 415-555-0134, 415-555-0199": "orders 415-555-0134, 415-555-0199",
        "call 415-555-0134, 415-555-0199": "call [PHONE], [PHONE]",
        "mail jane [at] example [dot] com.": "mail [EMAIL].",
        "card 4111 1111 1111 1111 12/29": "card [CARD] 12/29",
        "192.0.2.17 4111111111111111": "[IP] [CARD]",
        "host 192[.]0[.]2[.]7, or 192.0.2.8": "host [IP], or [IP]",
        "+1 (415) 555-0134 and x@example.org": "[PHONE] and [EMAIL]",
        "on 2024-03-15 at 10:30:15, from 1990-2005": "on 2024-03-15 at 10:30:15, from 1990-2005",
        "": "",
        None: None,
    }
    redacted_df = pii.redact_pii(
        make_documents_df(spark, enumerate(cases), clashing=True), model
    )
    expected = [(n, text, "mine") for n, text in enumerate(cases.values())]
    assert_rows_equal(redacted_df.select("doc_id", "text", "_candidates"), expected)
    assert pii.with_pii_spans(make_documents_df(spark, []), model).isEmpty()


def test_pii_detection_plan_has_no_python_udf_or_shuffle(spark, sample_dir, model):
    with redirect_stdout(io.StringIO()) as plan:
        pii.with_pii_spans(
            queries.read(spark, sample_dir, "documents"), model
        ).explain()
    assert not re.search("Python|Arrow|Exchange", plan.getvalue())


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 600])
def test_scan_accumulates_across_block_boundaries(spark, count):
    numbers = F.expr(f"slice(sequence(1, 600), 1, {count})")
    (totals,) = (
        spark.range(1).select(spans.scan(numbers, lambda acc, x: acc + x)).first()
    )
    assert totals == list(itertools.accumulate(range(count + 1)))


def test_redacts_known_credentials_and_preserves_other_columns(spark):
    cases = {
        f"😀 ghp_{'A1z' * 12} and xoxb-{'12' * 6}.": "😀 [GITHUB] and [SLACK].",
        "see https://jane:hunter22@example.com/": "see https[URL]example.com/",
        f'token = "{"ab" * 20}" ok': '[ASSIGN]" ok',
        f"-----BEGIN PRIVATE KEY-----\n{'Qx' * 32}\nQQ==\n-----END PRIVATE KEY-----!": "[PEM]!",
        "token: abc, a secret place": "token: abc, a secret place",
        None: None,
    }
    docs_df = make_documents_df(spark, enumerate(cases), clashing=True)
    redacted_df = secret_scan.redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(n, text, "mine") for n, text in enumerate(cases.values())]
    assert_rows_equal(redacted_df.select("doc_id", "text", "spans"), expected)
    assert secret_scan.redact_secrets(make_documents_df(spark, [])).isEmpty()


def test_redaction_preserves_surrounding_text_in_long_document(spark):
    gaps = ["é😀\n"[n % 3] * (n * 37 % 1_100) for n in range(4_000)]
    docs_df = make_documents_df(spark, [(1, f" AKIA{'Z' * 16} ".join(gaps))])
    assert secret_scan.redact_secrets(docs_df).first().text == " [ACCESS] ".join(gaps)


def reference_redact(text, rules=secret_scan.RULES):
    (detected_spans,) = secret_scan.Scanner(rules).scan(pa.array([text]))
    for span in reversed(detected_spans):
        text = f"{text[: span['start']]}[{span['kind']}]{text[span['end'] :]}"
    return text


CREDENTIALS = {
    "session": ("ASIA" + "Z9" * 8, "ASIA" + "Z9" * 7),
    "github": ("github_pat_" + "Zq" * 11, "ghp_" + "Zq" * 17),
    "gitlab": ("glpat-" + "Zq" * 10, "glpat-" + "Zq" * 9),
    "slack": ("xoxp-" + "Zq" * 5, "xoxo-" + "Zq" * 5),
    "stripe": ("sk_live_" + "Zq" * 8, "sk_test_" + "Zq" * 8),
    "google": ("AIza" + "Zq_-9" * 7, "AIza" + "Zq" * 17),
    "npm": ("npm_" + "Zq" * 18, "npm_install"),
    "jwt": ("eyJZqZqZqZq.eyJZqZqZqZq.ZqZqZqZq", "eyJZqZqZqZq.ZqZqZqZq.ZqZqZqZq"),
    "bearer": ("Authorization: Bearer " + "Zq" * 6, "Authorization: Bearer <yours>"),
    "url": ("://jane:ZqZq@", "://example.com:80/@"),
    "pem": ("-----BEGIN EC PRIVATE KEY-----", "-----BEGIN PUBLIC KEY-----"),
    "email": ("jane.doe@example.com", "jane@localhost"),
    "card": ("4111 1111 1111 1111", "4111 1111 1111 1112"),
}


@pytest.mark.parametrize(
    "rule", secret_scan.RULES[3:] + secret_scan.ACCOUNT_RULES, ids=CREDENTIALS
)
def test_additional_rules_match_valid_format_and_ignore_near_misses(rule):
    valid, near_miss = CREDENTIALS[rule.kind]
    prefix = "ftp" if rule.kind == "url" else "é "
    assert reference_redact(prefix + valid, [rule]) == f"{prefix}[{rule.kind}]"
    assert reference_redact(prefix + near_miss, [rule]) == prefix + near_miss


KEY_LINES = re.findall(
    ".{1,64}", base64.b64encode(random.Random(1).randbytes(199)).decode()
)
HEADERS = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""]
KEY_FORMATTERS = [
    "\n".join,
    "\r\n    ".join,
    "\n# ".join,
    "<br>".join,
    '\\n" +\n  "'.join,
    lambda lines: json.dumps("\n".join(lines))[1:-1].replace("/", "\\/"),
    lambda lines: json.dumps(json.dumps("\n".join(lines))[1:-1])[1:-1],
]


@pytest.mark.parametrize("quote", KEY_FORMATTERS)
def test_redacts_quoted_and_truncated_private_keys(quote):
    for key_type, headers in [("PRIVATE KEY", []), ("PGP PRIVATE KEY BLOCK", HEADERS)]:
        begin_marker = f"-----BEGIN {key_type}-----"
        end_marker = f"-----END {key_type}-----"
        full_key = [begin_marker, *headers, *KEY_LINES, end_marker]
        for lines in (full_key, full_key[:-1], [*KEY_LINES, end_marker]):
            assert (
                reference_redact(f"key: ({quote(lines)}) and so on")
                == "key: ([pem]) and so on"
            )


def test_scans_repeated_key_fragments_in_linear_time():
    prefix = "-----BEGIN PRIVATE KEY-----"
    suffix = " . -----END PRIVATE KEY-----"
    for run in [
        "Q" * 300_000,
        f"{'Q' * 50}\n" * 2_000,
        prefix * 10_000,
        "\\" * 300_000,
    ]:
        assert reference_redact(f"{prefix}! {run}! -----END {suffix}").endswith(suffix)


def candidates(pattern, texts):
    query = trigrams.build_trigram_query(pattern)
    index = trigrams.TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
    return index.candidates(query).tolist()


def test_trigram_index_prunes_texts_unless_rule_has_no_trigrams():
    texts = ["", "pass", "word", "my PASSWORD", "api-key", "apikey", "api_key"]
    assert candidates(secret_scan.RULES[0].pattern, texts) == [3, 5, 6]
    assert candidates("[0-9a-f]{24,}", texts) == list(range(7))
    full_scan_kinds = [
        r.kind
        for r in secret_scan.RULES
        if not trigrams.build_trigram_query(r.pattern).trigrams()
    ]
    assert full_scan_kinds == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(r"a B ab abc é [ab] [^a] [a-c] . \b \w (?=a)".split()),
    lambda parts: st.one_of(
        st.lists(parts, min_size=2, max_size=4).map("".join),
        st.tuples(parts, parts).map("(?:%s|%s)".__mod__),
        st.tuples(parts, st.sampled_from(["?", "*", "+", "{2}", "{2,4}"])).map(
            "(?:%s)%s".__mod__
        ),
        parts.map("(?i:%s)".__mod__),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", "b", "B", "abc", "é", " "], k=n % 7))
        for n in range(200)
    ]
    matching = {n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)}
    assert matching <= set(candidates(pattern, texts))
