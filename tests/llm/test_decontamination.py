"""Test decontamination on injected leaks, re-parameterised synthetic questions and near misses."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    load_sample_documents,
    write_data,
)
from tests.support import assert_rows_equal, rows
from textsieve.llm import decontamination, queries
from textsieve.runtime import dataframe_from_rows

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and {b} walks {m} {unit} to the school. How much farther"
    " does {c} walk than {d} on the way there and back again?"
)
ORIGINAL_SLOT_VALUES = dict(
    a="Tom", b="Ann", c="Tom", d="Ann", n="3", m="1.5", unit="km"
)
PASSAGE = generate_text(1, 40)
BENCHMARK = [
    (1, QUESTION_TEMPLATE.format(**ORIGINAL_SLOT_VALUES)),
    (2, PASSAGE),
    (7, PASSAGE),
    (3, "Which river flows through old Prague?"),
    (4, "too short"),
    (5, None),
    (6, ""),
    (None, generate_text(2, 20)),
    (8, "Who painted Guernica?"),
    (9, "How many feet are in 12 miles?"),
    (10, "What is the sum of the first 7 odd numbers?"),
    (11, "Zugzwang"),
]


def benchmark(spark):
    return dataframe_from_rows(spark, BENCHMARK, "item_id bigint, text string")


def make_question(**overrides):
    return QUESTION_TEMPLATE.format(**ORIGINAL_SLOT_VALUES | overrides)


def test_finds_literal_and_template_leaks_and_ignores_near_misses(spark):
    words = PASSAGE.split()
    variant = make_question(
        a="Maria", c="Maria", b="Li", d="Li", n="1,200", m="twelve", unit="miles"
    )
    cases = [
        (make_question(), (1, False)),
        (make_question().upper(), (1, False)),
        (make_question().lower().replace(" ", "\n "), (1, False)),
        (variant, (1, True)),
        (f"{variant} {make_question(a='Bo', c='Bo', n='9', m='8')}", (1, True)),
        (f"{generate_text(3, 30_000)} {PASSAGE}", (2, False)),
        (" ".join(words[5:18]), (2, False)),
        (" ".join([*words[:10], "inserted", *words[10:20]]), (2, False)),
        ("which river flows through old prague", (3, False)),
        (generate_text(2, 20), (None, False)),
        # Short items and multi-word slots, one of which merges with the preceding name.
        ("Which river flows through old Vienna?", (3, True)),
        ("too short", (4, False)),
        ("who painted Guernica", (8, False)),
        ("How many feet are in 15 miles?", (9, True)),
        ("What is the sum of the first twenty five odd numbers?", (10, True)),
        ("zugzwang!", (11, False)),
        (
            f"Question: {make_question(a='Li', c='Li', b='Mary Ann', d='Mary Ann', n='9')}",
            (1, True),
        ),
        # Not leaks: inconsistent slot values, a different kind of unit, and insufficient overlap.
        (
            make_question(a="Al", b="Bo", c="Cy", d="Di", n="7", m="8", unit="feet"),
            None,
        ),
        (
            make_question(a="Al", b="Al", c="Al", d="Al", n="7", m="8", unit="feet"),
            None,
        ),
        (
            make_question(a="Al", b="Bo", c="Al", d="Bo", unit="kg").partition("How")[
                0
            ],
            None,
        ),
        (" ".join(words[5:17]), None),
        ("Which river flows through old towns? Who painted Picasso? too", None),
    ]
    doc_rows = enumerate(
        f"{generate_text(10, 9)} {text} {generate_text(11, 9)}" for text, _ in cases
    )
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, doc_rows), benchmark(spark)
    )
    expected = [(n, *leak) for n, (_, leak) in enumerate(cases) if leak]
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "altered"), expected)


def test_drops_only_contaminated_rows(spark):
    fragment_rows = [(20, PASSAGE[:70]), (21, PASSAGE[70:140])]
    leaked_rows = [(6, PASSAGE), (None, PASSAGE), *[(9, make_question())] * 300]
    docs = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, *fragment_rows, *leaked_rows], clashing=True
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark(spark))
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [*EDGE_CASE_DOCUMENTS, *fragment_rows]
    )


@pytest.mark.parametrize("pairs, items", [(EDGE_CASE_DOCUMENTS, []), ([], BENCHMARK)])
def test_empty_corpus_or_benchmark_flags_nothing(spark, tmp_path, pairs, items):
    data_dir = write_data(spark, tmp_path, pairs, benchmark=items)
    result_df = queries.flag_benchmark_leaks(spark, data_dir)
    assert_rows_equal(result_df, [(i, False, 0, None, 0.0, False) for i, _ in pairs])


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_flags_only_documents_with_13_gram_overlap(
    spark, sample_dir, monkeypatch, large_benchmark
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[i:] for i in range(13))))

    if large_benchmark:
        monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
        monkeypatch.setattr(decontamination, "FILTER_ADDRESS_BITS", range(12, 16))
    items = rows(spark.read.parquet(f"{sample_dir}/benchmark.parquet").select("text"))
    item_ngrams = set().union(*(extract_ngrams(text) for (text,) in items))
    expected = [
        (i, bool(extract_ngrams(text) & item_ngrams))
        for i, text in load_sample_documents(spark, sample_dir)
    ]
    assert any(flag for _, flag in expected)
    result_df = queries.flag_benchmark_leaks(spark, sample_dir)
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)


@pytest.fixture
def join_rows(monkeypatch):
    """Record the output row count of each join on document windows."""

    def join_and_count(*args):
        row_counts.append((joined_df := original_join(*args)).count())
        return joined_df

    original_join = decontamination._join
    row_counts = []
    monkeypatch.setattr(decontamination, "_join", join_and_count)
    return row_counts


def test_groups_items_with_same_template_into_one_passage(spark, join_rows):
    def make_random_question():
        a, b = rng.sample(["Al", "Bo", "Cy", "Di", "Ed", "Flo"], 2)
        return make_question(
            a=a, c=a, b=b, d=b, n=rng.randrange(20), m=rng.randrange(20, 40)
        )

    rng = random.Random(3)
    items = sorted({make_random_question() for _ in range(1_500)})
    texts = sorted({make_random_question() for _ in range(100)} - set(items))
    benchmark_df = dataframe_from_rows(
        spark, enumerate(items), "item_id bigint, text string"
    )
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    multi_item_df = leaks_df.filter("n_items > 1").select("doc_id", "n_items", "share")
    assert_rows_equal(multi_item_df, [(n, len(items), 1.0) for n in range(len(texts))])
    assert sum(join_rows) < 60 * len(texts)


def test_shared_prompt_forms_one_passage_without_join_explosion(spark, join_rows):
    prompt = f"Read {generate_text(5, 19)}"
    suffix = f"Answer {generate_text(6, 9)}"
    zeros = "0 " * 200
    items = [
        (n, f"{prompt} q{n} {generate_text(n, 20 + n % 30)} r{n} {suffix}")
        for n in range(90, 590)
    ]
    benchmark_df = dataframe_from_rows(
        spark, [*items, (1, zeros)], "item_id bigint, text string"
    )
    doc_rows = [(n, f"{generate_text(n, 30)} {prompt}") for n in range(1_000, 1_200)]
    doc_rows += [(1, "0 " * 500_000), (2, "0 " * 12), (3, items[7][1])]
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, doc_rows), benchmark_df
    )
    assert sum(join_rows) < 20 * len(doc_rows)
    expected = [(n, 90, 500, 20) for n in range(1_000, 1_200)]
    expected += [(1, 1, 1, 200), (3, 97, 1, 59), (3, 90, 500, 30)]
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "n_items", "matched_words"), expected
    )


def test_breaks_ties_by_literal_match_then_lowest_id(spark):
    items = [
        (1, "How many feet are in 12 miles?"),
        (3, generate_text(1, 20)),
        (2, generate_text(2, 20)),
    ]
    text = (
        f"How many feet are in 15 miles? {generate_text(1, 20)} {generate_text(2, 20)}"
    )
    benchmark_df = dataframe_from_rows(spark, items, "item_id bigint, text string")
    result_df = decontamination.assess_contamination(
        make_documents_df(spark, [(0, text)]), benchmark_df
    )
    assert_rows_equal(result_df, [(0, True, 3, 2, 1.0, False)])


SLOTS = {
    "number": ["3", "7", "two"],
    "name": ["Al", "Bo", "Cy"],
    "length": ["km", "feet"],
}
SLOT_KIND_BY_WORD = {word: kind for kind, words in SLOTS.items() for word in words}
SHORT_WINDOW_SETTINGS = decontamination.Settings(
    window_words=4, min_literal_words=2, min_words=7
)


def reference_template(words):
    """Return (symbol, sorted words, word index range) for each template token."""
    tokens = []
    for i, word in enumerate(words):
        kind = SLOT_KIND_BY_WORD.get(word, word)
        extends_previous = (
            tokens and kind in ("number", "name") and kind == tokens[-1][0]
        )
        start = tokens.pop()[2][0] if extends_previous else i
        tokens.append((kind, tuple(sorted(words[start : i + 1])), range(start, i + 1)))
    return tokens


def runs(sequence, width):
    return [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]


def reference_windows(item):
    """Yield (symbols, word index range, token offset) per window. The offset is None if literal."""
    tokens = reference_template(item)
    for i, words in enumerate(runs(item, min(4, len(item)))):
        yield words, range(i, i + len(words)), None
    for i, window_tokens in enumerate(runs(tokens, min(4, len(tokens)))):
        symbols, _, words = zip(*window_tokens)
        if 1 <= sum(symbol in SLOTS for symbol in symbols) <= len(window_tokens) - 2:
            yield symbols, range(words[0].start, words[-1].stop), i


def reference_is_leak(item, windows, doc):
    def count_matched_words(candidates):
        symbols = [token[0] for token in doc_tokens]
        covered, use_counts = set(), Counter()
        for window, span, offset in (
            window for window in windows if window in candidates
        ):
            use_counts[window] += 1
            if use_counts[window] <= runs(
                doc if offset is None else symbols, len(window)
            ).count(window):
                covered |= set(span)
        return len(covered)

    item_tokens = reference_template(item)
    doc_tokens = reference_template(doc)
    alignments = defaultdict(list)
    candidates = literal_windows = {window for window in windows if window[2] is None}
    gaps = set(range(len(item))).difference(*(span for _, span, _ in windows))
    for window in set(windows) - literal_windows:
        symbols, span, offset = window
        for doc_offset, doc_symbols in enumerate(
            runs([token[0] for token in doc_tokens], len(symbols))
        ):
            if doc_symbols == symbols:
                alignments[
                    doc_offset - offset, sum(gap < span.start for gap in gaps)
                ].append(window)
    for (shift, _), aligned in alignments.items():
        positions = {
            offset + k for symbols, _, offset in aligned for k in range(len(symbols))
        }
        endpoints = min(positions), max(positions)
        unambiguous = (
            p
            for p in positions
            if p not in endpoints or len(doc_tokens[p + shift][1]) == 1
        )
        binding_pairs = itertools.combinations(
            {(*item_tokens[p][:2], doc_tokens[p + shift][1]) for p in unambiguous}, 2
        )
        if not any(
            a[1] == b[1] or (a[2] == b[2] and a[0] == "name") for a, b in binding_pairs
        ):
            candidates = candidates | set(aligned)
    thresholds = min(7, len(item)), len(item) / 2
    return count_matched_words(literal_windows) >= min(
        thresholds
    ) or count_matched_words(candidates) >= max(thresholds)


def test_random_cases_match_brute_force_reference(spark):
    def perturb(words):
        substitutions = {
            word: rng.choice(SLOTS[kind]) for word, kind in SLOT_KIND_BY_WORD.items()
        }
        noise_rate = rng.choice([0, 0, 0.1, 0.3])
        return [
            (
                rng.choice(vocabulary)
                if rng.random() < noise_rate
                else substitutions.get(w, w)
            )
            for w in words
        ]

    rng = random.Random(6)
    vocabulary = [*SLOT_KIND_BY_WORD, *generate_text(7, 12).split()]
    prompts = [[], [], *(rng.choices(vocabulary, k=k) for k in (5, 9))]
    items = [
        rng.choice(prompts) + rng.choices(vocabulary, k=3 + n % 16) for n in range(60)
    ]
    docs = [perturb(rng.choice(items))[rng.randrange(3) :] for _ in range(400)]
    docs = [
        [*rng.choices(vocabulary, k=2), *words[: rng.randint(3, 30)]] for words in docs
    ]
    windows_by_item = [list(reference_windows(item)) for item in items]
    item_counts = Counter(
        symbols
        for windows in windows_by_item
        for symbols in {window[0] for window in windows}
    )
    passages = [
        (i, [window for window in windows if item_counts[window[0]] >= min_count])
        for i, windows in enumerate(windows_by_item)
        for min_count in {item_counts[window[0]] for window in windows}
    ]
    expected_pairs = {
        (d, i)
        for (d, doc), (i, passage) in itertools.product(enumerate(docs), passages)
        if reference_is_leak(items[i], passage, doc)
    }
    benchmark_df = dataframe_from_rows(
        spark, enumerate(map(" ".join, items)), "item_id bigint, text string"
    )
    index = decontamination.BenchmarkIndex(benchmark_df, SHORT_WINDOW_SETTINGS)
    leaks = index.leaks(
        index.scan(make_documents_df(spark, enumerate(map(" ".join, docs))))
    ).collect()
    members = rows(index.members())
    expanded_pairs = {
        (r.key.doc_id, item)
        for r in leaks
        for passage, item in members
        if passage == r[2]
    }
    assert sum(leak.altered for leak in leaks) > 50 and any(
        leak.n_items > 1 for leak in leaks
    )
    assert (
        {(leak.key.doc_id, leak.item_id) for leak in leaks}
        <= expected_pairs
        <= expanded_pairs
    )
    assert 100 < len({d for d, _ in expected_pairs}) < 350
