"""End-to-end pipeline tests. The toxic term, credentials and benchmark item are synthetic."""

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    n_chars,
    generate_text,
    tokenizer_file,
    write_data,
)
from tests.support import assert_rows_equal, stopped_at
from textsieve.llm import bpe, queries, toxicity

BENCHMARK_ITEM = generate_text(1, 30)


def test_resumed_pipeline_applies_each_stage_once(spark, tmp_path, monkeypatch):
    labelled_docs = [
        (n, f"{generate_text(n, 30)} {'grobnik' * (n % 4 == 0)}", "en")
        for n in range(100, 500)
    ]
    labels = [(i, None, int("grobnik" in text)) for i, text, _ in labelled_docs]
    original_text = generate_text(2, 3_000)
    sensitive_text = f"{generate_text(3, 20)} jane@example.com password=made-up-1 end"
    injected_docs = [
        (10, f"{generate_text(4, 2_000)} grobnik"),
        (11, original_text),
        (12, original_text.upper()),
        (13, f"{original_text} more"),
        (14, f"{generate_text(5, 50)} {BENCHMARK_ITEM} {generate_text(6, 50)}"),
        (15, sensitive_text),
    ]
    docs = [*EDGE_CASE_DOCUMENTS, *injected_docs, *labelled_docs]
    data_dir = write_data(spark, tmp_path / "data", docs, labels, [(1, BENCHMARK_ITEM)])
    stages_dir = str(tmp_path / "stages")
    with stopped_at("/decontamination/"):
        corpus_pipeline.run(spark, data_dir, stages_dir)
    monkeypatch.delattr(toxicity, "drop_toxic")
    tokens_df = corpus_pipeline.run(spark, data_dir, stages_dir)

    expected_docs = [
        *{row for row in EDGE_CASE_DOCUMENTS if row[0] not in (2, 3)},
        (11, original_text),
        (15, f"{generate_text(3, 20)} [EMAIL] [ASSIGN] end"),
        *((i, text) for i, text, _ in labelled_docs if "grobnik" not in text),
    ]
    decoded_df = bpe.decode_ids(tokens_df, tokenizer_file(queries.RANKS_FILE))
    expected = [(i, (text or "").encode(), n_chars(text)) for i, text in expected_docs]
    assert_rows_equal(decoded_df.select("doc_id", "decoded", "n_chars"), expected)
    schema = queries.read(spark, data_dir, "documents").schema
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(f"{stages_dir}/{name}/attempt-1").schema == schema


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data(spark, tmp_path, [])).isEmpty()
