"""Test base license phrases against a naive word search and fuzzy notices against edit distance."""

import itertools
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    load_sample_documents,
    write_data,
)
from tests.support import assert_rows_equal, rows
from textsieve.llm import licenses, queries

BASE_LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def plain_base(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (i, label)
        for phrase, label in BASE_LICENSE_LABELS.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


@pytest.mark.parametrize("with_rows", [True, False])
def test_base_phrase_positions_match_naive_search(
    spark, sample_dir, tmp_path, with_rows
):
    rng = random.Random(4)
    fragments = [
        "MIT ",
        "License",
        "apache_",
        "general\npublic-",
        "GNU ",
        " ",
        " ",
        "é",
        "😀.",
    ]
    random_rows = [
        (2_000 + n, "".join(rng.choices(fragments, k=n % 40))) for n in range(600)
    ]
    doc_rows = [
        *EDGE_CASE_DOCUMENTS,
        *random_rows,
        *load_sample_documents(spark, sample_dir),
    ] * with_rows
    table = queries.scan_licenses(
        spark, write_data(spark, tmp_path, doc_rows)
    ).toArrow()
    assert_rows_equal(table.select(range(6)), itertools.starmap(plain_base, doc_rows))
    for base_labels, labels, score in rows(
        table.select(["base_labels", "labels", "score"])
    ):
        assert not base_labels or set(base_labels.split(",")) <= set(labels.split(","))
        assert 0 <= score <= 1 and bool(score) == bool(labels)


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_seeded_search_finds_all_matches_within_max_edits(max_edits):
    phrase = "general public license"
    rng = random.Random(max_edits)
    search = licenses.NoticeSearch([licenses.Notice("gpl", phrase, max_edits)])
    for _ in range(200):
        # Introduce random typos.
        chars = list(phrase)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", " ", "é"])
        prefix = rng.choice(["", "a", "see the"])
        suffix = rng.choice(["", "v3"])
        words = f"{prefix} {''.join(chars)} {suffix}".split()
        ngrams = (
            words[a:b] for a, b in itertools.combinations(range(len(words) + 1), 2)
        )
        min_distance = min(edit_distance(" ".join(ngram), phrase) for ngram in ngrams)
        actual_edits = [notice["edits"] for notice in search.scan(" ".join(words))[1]]
        assert actual_edits == [min_distance] * (min_distance <= max_edits)


def test_returns_closest_notice_with_original_text_offsets(spark):
    cases = {
        "😀 Released UNDER  the M1T-Licence!": [("mit", "UNDER  the M1T-Licence", 2)],
        "Licensed under CC BY-NC 4.0.": [("cc-by-nc", "Licensed under CC BY-NC", 0)],
        "Licensed under CC BY-ND": [("cc-by-nd", "Licensed under CC BY-ND", 0)],
        "© Tous droits reserves": [("proprietary", "Tous droits reserves", 2)],
        "please submit license plates": [],
    }
    result_rows = licenses.with_notices(
        make_documents_df(spark, enumerate(cases), clashing=True)
    ).collect()
    assert cases == {
        row.text: [(n.label, row.text[n.start : n.end], n.edits) for n in row.notices]
        for row in result_rows
    }


@pytest.fixture(scope="module")
def labels_of():
    search = licenses.NoticeSearch(licenses.NOTICES)
    return lambda text: ",".join(
        sorted({notice["label"] for notice in search.scan(text)[1]})
    )


@pytest.mark.parametrize(
    "text, labels",
    [
        ("under the MPL license", "mpl"),
        ("under the site license", ""),
        ("undr the LGPL licence", "lgpl"),
        ("we offer general public licence", "gpl"),
        ("a federal public license", ""),
        ("Creative Commons Attribution 4.0", "cc-by"),
        ("Creative Commons Attribution-NoDerivatives 4.0", "cc-by-nd"),
        ("Creative Comons Attribution Non-Commercial Share-Alike", "cc-by-nc-sa"),
        ("Creative Commons Attribution-NonCommercial-NoDerivs 3.0", "cc-by-nc-nd"),
        ("CC BY-NC-ND", "cc-by-nc-nd"),
        ("Licensed under CC BY-NC-ND 4.0", "cc-by-nc-nd"),
        ("SPDX-License-Identifier: BSD-3-Clause", "bsd"),
        ("SPDX-License-Identifier: AGPL-3.0-only", "agpl"),
        ("SPDX-License-Identifier: CC-BY-NC-SA-4.0", "cc-by-nc-sa"),
    ],
)
def test_label_reflects_license_name_and_all_terms(labels_of, text, labels):
    assert labels_of(text) == labels


def test_notices_are_unambiguous_and_short_names_require_exact_match(labels_of):
    for label, phrase, _, _ in licenses.NOTICES:
        text = re.sub(r"[\[\]]", "", phrase)
        expected = {
            label,
            *(
                base_label
                for base, base_label in BASE_LICENSE_LABELS.items()
                if base in text
            ),
        }
        assert labels_of(text) == ",".join(sorted(expected))
    for name, pos, letter in itertools.product(
        ["mit", "gpl", "bsd"], range(3), "aelpst"
    ):
        for variant in (name[:pos] + letter + name[pos + skip :] for skip in (0, 1)):
            assert labels_of(
                f"under the {variant} license"
            ) == licenses.SPDX_FAMILIES.get(variant, "")
