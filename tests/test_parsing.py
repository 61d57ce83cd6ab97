"""Tests for parsing CSV and JSON string columns, using the standard library as the reference."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_BODIES
from tests.support import assert_rows_equal
from textsieve.functions.requests import (
    is_strict_json,
    parse_body,
    extract_request_text,
)
from textsieve.runtime import dataframe_from_rows
from textsieve.sources.deliveries import parse_csv_cells


def parse_csv_contents(spark, contents):
    return parse_csv_cells(
        dataframe_from_rows(
            spark, enumerate(contents), "file_id bigint, content string"
        )
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip(spark, quoting, line_end):
    rng = random.Random(1)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        '\\"',
        "é",
        "#",
        "\t",
        "\u2028",
    ]
    header = ["first", "", 'a "b", c']
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in header]
        for _ in range(400)
    ]
    content = io.StringIO()
    csv.writer(content, quoting=quoting, lineterminator=line_end).writerows(
        [header, *records]
    )
    column_names = ["first", "_c1", 'a "b", c']
    expected = [
        (0, position, column_names[position], value or None)
        for record in records
        for position, value in enumerate(record)
    ]
    assert_rows_equal(parse_csv_contents(spark, [content.getvalue()]), expected)


def test_short_long_and_blank_records(spark):
    cells_df = parse_csv_contents(spark, ["\na,b\r\n\r\n1\n2,3,4\n,\n"]).select(
        "column_name", "value"
    )
    expected = [
        ("a", "1"),
        ("b", None),
        ("a", "2"),
        ("b", "3"),
        ("a", None),
        ("b", None),
    ]
    assert_rows_equal(cells_df, expected)


def test_files_without_records_produce_no_cells(spark):
    assert_rows_equal(
        parse_csv_contents(spark, [None, "", "\n\r\n", "a,b", "a,b\n"]), []
    )


def test_long_field_is_not_truncated(spark):
    value = 'say "hi",\n' * 200_000
    escaped = value.replace('"', '""')
    assert_rows_equal(
        parse_csv_contents(spark, [f'text\n"{escaped}"\n']), [(0, 0, "text", value)]
    )


def test_malformed_quoting_does_not_affect_other_files(spark):
    # The first two files are intentionally malformed.
    cells_df = parse_csv_contents(
        spark, ['a,b\n"never closed,1\n2,3', 'a,b\nx"y,"z"w\n', "a\nfine"]
    )
    assert_rows_equal(cells_df.filter("file_id = 2"), [(2, 0, "a", "fine")])
    assert cells_df.count() > 1


def plain_request_text(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        request = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    text = request.get("text") if isinstance(request, dict) else None
    return text if isinstance(text, str) else None


def test_only_strict_json_objects_with_string_text_field_are_valid(spark):
    # Synthetic request bodies crafted to get past a lenient parser.
    bodies = [
        *EDGE_CASE_BODIES,
        '{"text": "a"}{"text": "b"}',
        '{"text": "a"}, "b"',
        '{"text": "a"},"0"]',
        '{"text": "a",}',
        '{text: "a"}',
        '{"text": "a"} // comment',
        '{"text": "raw\nbreak"}',
        '{"text": "bad \\x escape"}',
        '{"text": "a", "n": NaN}',
        '{"text": "a", "n": 007}',
        '{"text": "a", "n": 1e999, "m": 123456789012345678901234567890123456789012}',
        '{"te\\u0078t": "escaped name"}',
        '{"text": ["a"]}',
        '{"text": true}',
        '[{"text": "a"}]',
        '"text"',
        "null",
    ]
    body = F.col("body")
    parsed = parse_body(body)
    requests_df = dataframe_from_rows(spark, enumerate(bodies), "id int, body string")
    texts_df = requests_df.select(
        "id", F.when(is_strict_json(body, parsed), extract_request_text(parsed))
    )
    assert_rows_equal(texts_df, enumerate(map(plain_request_text, bodies)))
