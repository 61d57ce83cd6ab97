"""Test the van Emde Boas layout and Merkle manifests against pure-Python references."""

import hashlib
import itertools
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    n_chars,
)
from tests.support import assert_rows_equal
from textsieve.llm import merkle, veb
from textsieve.runtime import dataframe_from_rows


def reference_layout(depth, index, levels, arity):
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    subtrees = range(index * arity**top_levels, (index + 1) * arity**top_levels)
    subtree_layouts = (
        reference_layout(depth + top_levels, i, levels - top_levels, arity)
        for i in subtrees
    )
    return [
        *reference_layout(depth, index, top_levels, arity),
        *itertools.chain(*subtree_layouts),
    ]


@pytest.mark.parametrize(
    "levels, arity", [(1, 3), (2, 3), (5, 3), (9, 3), (8, 2), (3, 7)]
)
def test_node_addresses_match_recursive_layout(levels, arity):
    address_by_node = {
        node: address
        for address, node in enumerate(reference_layout(0, 0, levels, arity))
    }
    for depth in range(levels):
        actual = veb.node_address(depth, np.arange(arity**depth), levels, arity)
        assert actual.tolist() == [
            address_by_node[depth, index] for index in range(arity**depth)
        ]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof as (left siblings, right siblings) steps."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for leaf, proof in enumerate(proofs):
            group, offset = divmod(leaf // span, arity)
            proof.append(
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :]))
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


def reference_manifest(doc_rows, arity=3):
    """Yield (row, leaf, subroot, root, proof) for each row."""

    def sort_key(row):
        source_key = row[1] is not None, (row[1] or "").encode()
        return source_key, row[0] is not None, row[0] or 0, plain_leaf(row)

    source_groups = [
        list(group)
        for _, group in itertools.groupby(
            sorted(doc_rows, key=sort_key), lambda r: r[1]
        )
    ]
    trees = [
        reference_tree(list(map(plain_leaf, group)), arity) for group in source_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, trees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            yield row, plain_leaf(row), subroot, root, proof + subroot_proof


def reference_root_from_proof(leaf, proof):
    for left_siblings, right_siblings in proof:
        leaf = digest(left_siblings, leaf, right_siblings)
    return leaf


def make_manifest_input_df(spark, doc_rows):
    reordered = [
        (i, text, lang, source, size) for i, source, lang, size, text in doc_rows
    ]
    extra_cols = (F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        dataframe_from_rows(spark, reordered, DOCUMENTS_SCHEMA)
        .repartition(3)
        .select("*", *extra_cols)
    )


# Source sizes cover a single row, exactly full blocks and tiers, one row over, and a hot key.
ROW_COUNT_BY_SOURCE = {
    "one": 1,
    "": 2,
    "nine": 9,
    "ten": 10,
    "é": 81,
    "😀": 82,
    "￿": 4,
    "hot": 300,
    "Z": 3,
}
DOCUMENT_ROWS = [
    *((i, None, None, n_chars(text), text) for i, text in EDGE_CASE_DOCUMENTS),
    *(
        (1_000 * (source_index + 1) + n, source, "en", 3, f"a\n{n}")
        for source_index, (source, size) in enumerate(ROW_COUNT_BY_SOURCE.items())
        for n in range(size)
    ),
    *[(77, "hot", "de", 6, "a\ncopy")] * 200,
]


@pytest.mark.parametrize(
    "table, arity, block_height",
    [
        (DOCUMENT_ROWS, 3, 2),
        (DOCUMENT_ROWS, 3, 8),
        (DOCUMENT_ROWS, 2, 4),
        (DOCUMENT_ROWS[:1], 3, 8),
    ],
)
def test_proofs_match_reference_tree(spark, tmp_path, table, arity, block_height):
    docs = make_manifest_input_df(spark, table)
    manifest = merkle.write_manifest(
        docs, str(tmp_path), arity=arity, block_height=block_height
    )
    expected = [
        (*row[:2], leaf, subroot, root, digest(*itertools.chain(*proof)), root, True)
        for row, leaf, subroot, root, proof in reference_manifest(table, arity)
    ]
    verified_df = manifest.verify(docs).withColumn(
        "proof", merkle.proof_digest(F.col("proof"))
    )
    assert_rows_equal(verified_df, expected)
    assert manifest.root == expected[0][4]


def test_copied_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    merkle.write_manifest(
        make_manifest_input_df(spark, DOCUMENT_ROWS),
        str(tmp_path / "made"),
        block_height=3,
    )
    manifest = merkle.Manifest(
        spark, str(shutil.copytree(tmp_path / "made", tmp_path / "copy"))
    )

    # Simulate tampering: set an empty text to null, change a source and delete a row.
    changes = {
        DOCUMENT_ROWS[1]: (2, None, None, 0, None),
        DOCUMENT_ROWS[3]: (4, "moved", None, 3, "One"),
        DOCUMENT_ROWS[10]: None,
    }
    added = [(99, "new", None, 0, ""), DOCUMENT_ROWS[-1]]
    tampered_rows = [
        *filter(None, (changes.get(row, row) for row in DOCUMENT_ROWS)),
        *added,
    ]
    expected = [
        (
            leaf,
            changes[row] and reference_root_from_proof(plain_leaf(changes[row]), proof),
        )
        for row, leaf, _, _, proof in reference_manifest(DOCUMENT_ROWS)
        if row in changes
    ]
    failed_df = manifest.verify(make_manifest_input_df(spark, tampered_rows)).filter(
        "NOT verified"
    )
    assert_rows_equal(failed_df.select("leaf", "folded_root"), expected)
    unlisted = [
        (*row[:2], plain_leaf(row), 1) for row in [*added, *changes.values()] if row
    ]
    assert_rows_equal(
        manifest.unlisted(make_manifest_input_df(spark, tampered_rows)), unlisted
    )
    missing = [*((row, 1) for row in changes), (DOCUMENT_ROWS[-1], 2)]
    missing_df = manifest.missing(
        make_manifest_input_df(spark, tampered_rows[: -len(added) - 2])
    )
    assert_rows_equal(
        missing_df, [(*row[:2], plain_leaf(row), count) for row, count in missing]
    )
    roots_df = manifest.proofs().select(
        merkle.compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    assert_rows_equal(roots_df, [(manifest.root,)] * len(DOCUMENT_ROWS))


def test_empty_table_has_no_root(spark, tmp_path):
    manifest = merkle.write_manifest(make_manifest_input_df(spark, []), str(tmp_path))
    assert (
        manifest.root is None
        and manifest.verify(make_manifest_input_df(spark, DOCUMENT_ROWS[:2])).isEmpty()
    )
    assert manifest.audit(None).isEmpty()


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    manifest_dir = tmp_path_factory.mktemp("published")
    return (
        manifest_dir,
        merkle.write_manifest(
            make_manifest_input_df(spark, DOCUMENT_ROWS),
            str(manifest_dir),
            block_height=3,
        ).root,
    )


def test_audit_accepts_only_published_root(spark, published):
    manifest_dir, root = published
    manifest = merkle.Manifest(spark, str(manifest_dir))
    assert_rows_equal(manifest.audit(root), [])
    assert_rows_equal(manifest.audit(digest("another dataset")), [("head", None, None)])


def make_tampered_manifest(spark, source_dir, target_dir, transforms):
    """Copy a manifest and corrupt the given tables by applying ``transforms``."""
    shutil.copytree(source_dir, target_dir)
    for name, transform in transforms.items():
        transform(spark.read.parquet(f"{source_dir}/{name}")).write.parquet(
            f"{target_dir}/{name}", "overwrite"
        )
    return merkle.Manifest(spark, str(target_dir))


def test_audit_detects_row_deleted_from_dataset_and_manifest(
    spark, published, tmp_path
):
    manifest_dir, root = published
    transforms = {"entries": lambda df: df.filter("NOT doc_id <=> 5030")}
    manifest = make_tampered_manifest(
        spark, manifest_dir, tmp_path / "copy", transforms
    )
    remaining_df = make_manifest_input_df(
        spark, [row for row in DOCUMENT_ROWS if row[0] != 5030]
    )
    assert manifest.verify(remaining_df).filter("NOT verified").isEmpty()
    assert_rows_equal(manifest.audit(root), [("row_blocks/tier=0", "é", 1)])


def test_audit_reports_every_corrupted_location(spark, published, tmp_path):
    def corrupt_entries(df):
        malformed_digest = F.expr(
            "CASE doc_id WHEN 3000 THEN X'00' WHEN 4 THEN NULL ELSE digest END"
        )
        return df.union(df.filter("doc_id = 5060")).withColumn(
            "digest", malformed_digest
        )

    corrupted_nodes = F.expr(
        "IF(tree.source = 'ten', overlay(nodes, X'FFFF', 40), nodes)"
    )
    transforms = {
        "entries": corrupt_entries,
        "row_blocks/tier=0": lambda df: df.withColumn("nodes", corrupted_nodes),
        "subroots": lambda df: df.filter("NOT subtree.source <=> 'Z'"),
    }
    corrupted_blocks = [("é", 2), ("nine", 0), (None, 0), ("ten", 0)]
    source_faults = [("subroots", "Z", None), ("source_blocks/tier=0", None, 0)]
    faults_df = make_tampered_manifest(
        spark, published[0], tmp_path / "copy", transforms
    ).audit(published[1])
    assert_rows_equal(
        faults_df,
        [
            *(("row_blocks/tier=0", *block) for block in corrupted_blocks),
            *source_faults,
        ],
    )


def test_diffs_releases_using_only_manifests(spark, tmp_path):
    def write_release(name, doc_rows, block_height=2):
        manifest_dir = str(tmp_path / name)
        return merkle.write_manifest(
            make_manifest_input_df(spark, doc_rows),
            manifest_dir,
            block_height=block_height,
        )

    def diff_rows(new_rows, old_rows):
        counts = Counter(new_rows)
        counts.subtract(old_rows)
        return [
            (*row[:2], plain_leaf(row), delta) for row, delta in counts.items() if delta
        ]

    # Delete one row (shifting its source's blocks), update one, duplicate one and insert one.
    hot_rows = sorted(row for row in DOCUMENT_ROWS if row[1] == "hot")
    unchanged_rows = [
        row
        for row in DOCUMENT_ROWS
        if row not in (hot_rows[100], hot_rows[5]) and row[1] != "one"
    ]
    updated_rows = [
        *unchanged_rows,
        (*hot_rows[5][:4], "edited"),
        DOCUMENT_ROWS[0],
        (None, "new", None, None, None),
    ]
    first = write_release("first", DOCUMENT_ROWS)
    second = write_release("second", updated_rows)
    empty = write_release("empty", [])
    assert_rows_equal(
        second.changes_since(first), diff_rows(updated_rows, DOCUMENT_ROWS)
    )
    assert_rows_equal(empty.changes_since(second), diff_rows([], updated_rows))
    assert first.changes_since(first).isEmpty()
    with pytest.raises(ValueError, match="block_height"):
        first.changes_since(write_release("higher", [], block_height=3))

    ids = [hot_rows[7][0], DOCUMENT_ROWS[-1][0], 10**15]
    proofs_df = first.proofs(
        dataframe_from_rows(spark, [(i, 0) for i in ids * 2], "doc_id long, digest int")
    )
    roots_df = proofs_df.select(
        "doc_id", "leaf", merkle.compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    reference_rows = (
        (row[0], leaf, root)
        for row, leaf, _, root, _ in reference_manifest(DOCUMENT_ROWS)
    )
    assert_rows_equal(roots_df, [row for row in reference_rows if row[0] in ids])
