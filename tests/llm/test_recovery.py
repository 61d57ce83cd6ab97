"""Test that query results are unchanged when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext

from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text, write_data
from tests.support import assert_rows_equal, rows
from textsieve.llm import merkle, negatives, queries, storage, vector_blocks

BENCHMARK_ITEM = generate_text(1, 30)
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((100 + n, f"{generate_text(2, 2_000)} ending{n}") for n in range(10)),
    (200, f"{generate_text(3, 40)} {BENCHMARK_ITEM}"),
]
PAGES = [(n, "http://example.com", f"<p>page {n % 7}</p>") for n in range(40)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("recovery")
    return write_data(
        spark, base_dir, DOCUMENTS, benchmark=[(1, BENCHMARK_ITEM)], pages=PAGES
    )


def prove_documents(spark, data_dir):
    docs_df = queries.read(spark, data_dir, "documents")
    return merkle.write_manifest(
        docs_df, storage.new_scratch_dir(spark, "manifest")
    ).proofs()


def mine_pages(spark, data_dir):
    embeddings_df = queries.read(spark, data_dir, "pages").selectExpr(
        "page_id AS vec_id",
        "page_id % 3 AS label",
        "array(sin(vec_id), cos(vec_id)) AS embedding",
    )
    vectors_df = vector_blocks.quantise(embeddings_df)
    index = vector_blocks.write_blocks(
        vectors_df, storage.new_scratch_dir(spark, "vectors")
    )
    return negatives.mine_hard_negatives(vectors_df, index)


def fail_first_attempt(map_in_arrow, marker_dir):
    """Wrap ``mapInArrow`` so each task's first attempt fails after yielding one batch.

    The failure occurs after the task has written its files, and is recorded in ``marker_dir``.
    """

    def patched(df, transform, schema):
        def failing_transform(batches):
            task_context = TaskContext.get()
            for batch in transform(batches):
                yield batch
                if task_context.attemptNumber() == 0:
                    (marker_dir / str(task_context.taskAttemptId())).touch()
                    raise ConnectionError("This task's executor is lost")

        return map_in_arrow(df, failing_transform, schema)

    return patched


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_pages,
        queries.pack_token_ids,
        queries.pack_sequences,
        queries.group_near_duplicates,
        queries.flag_benchmark_leaks,
        prove_documents,
        mine_pages,
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(
    spark, data_dir, query, monkeypatch, tmp_path
):
    baseline_df = query(spark, data_dir)
    expected = rows(baseline_df)
    df_class = type(baseline_df)
    monkeypatch.setattr(
        df_class, "mapInArrow", fail_first_attempt(df_class.mapInArrow, tmp_path)
    )
    assert_rows_equal(query(spark, data_dir), expected)
    assert any(tmp_path.iterdir())
