"""Tests for the Merkle tree manifest. All tampered and forged rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from pollcrew.llm.manifest import TOP_TREE, Manifest, postorder_position, write_manifest
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, make_arrow_table, make_dataframe
from tests.support import to_multiset, frame, get_executed_plan

# Covers a skewed source, sizes around each power of 16, and enough sources for a two-level top tree.
SOURCE_SIZES = {
    "hot": 4097,
    None: 257,
    "": 256,
    "-": 17,
    "1:a": 16,
    "～": 2,
    "🙂": 1,
} | dict.fromkeys("abcdefghijkl", 1)


def make_corpus() -> list[tuple]:
    rows = [
        (f"text {n}", "en", source, n)
        for source, size in SOURCE_SIZES.items()
        for n in range(size)
    ]
    rows += [
        (text, None, "odd", None) for text in [*EDGE_CASE_TEXTS, "long " * 200_000]
    ]
    return [(index * 7919 % 10_007 - 5000, *row) for index, row in enumerate(rows)]


def traverse_postorder(
    levels: list[list[str]], level: int, index: int = 0
) -> list[str]:
    children = (
        range(16 * index, min(16 * index + 16, len(levels[level - 1]))) if level else ()
    )
    return [
        node
        for child in children
        for node in traverse_postorder(levels, level - 1, child)
    ] + [levels[level][index]]


def expected_proofs(rows: list[tuple]):
    _, entries = by_hand.build_manifest(make_arrow_table("documents", rows).to_pylist())
    return to_multiset(
        (row["doc_id"], by_hand.leaf_hash(row), subroot, proof)
        for row, subroot, proof in entries
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory) -> Manifest:
    folder = str(tmp_path_factory.mktemp("manifest") / "corpus [1]")
    write_manifest(make_dataframe(spark, "documents", make_corpus()), folder)
    return Manifest(spark, folder)


def test_log_stores_trees_in_postorder_regardless_of_builder_levels(
    spark, manifest, tmp_path
):
    *trees, top_tree = by_hand.build_manifest(
        make_arrow_table("documents", make_corpus()).to_pylist()
    )[0]
    expected = to_multiset(
        (tree_index, position, digest)
        for tree_index, levels in [*enumerate(trees), (TOP_TREE, top_tree)]
        for position, digest in enumerate(traverse_postorder(levels, len(levels) - 1))
    )
    rebuilt_manifest = write_manifest(
        make_dataframe(spark, "documents", make_corpus()[::-1]),
        str(tmp_path / "wider"),
        builder_levels=3,
    )
    assert (
        to_multiset(manifest.log()) == to_multiset(rebuilt_manifest.log()) == expected
    )
    assert manifest.root == rebuilt_manifest.root == top_tree[-1][0]


def test_postorder_position_supports_trees_beyond_32_bits(spark):
    num_leaves = F.lit(16**10)
    root, first_child = (
        postorder_position(F.lit(level), F.lit(0), num_leaves) for level in (10, 9)
    )
    assert spark.range(1).select(root, first_child).first() == (
        (16**11 - 1) // 15 - 1,
        (16**10 - 1) // 15 - 1,
    )


def test_proofs_contain_sibling_hashes_from_leaf_to_root(spark, manifest):
    expected = expected_proofs(make_corpus())
    assert to_multiset(manifest.proofs()) == expected
    sample_ids = [row[0] for row in make_corpus()[::400]]
    requested_df = frame(spark, doc_id=[*sample_ids, *sample_ids, None, 10**9])
    assert to_multiset(manifest.proofs(requested_df)) == to_multiset(
        row for row in expected if row[0] in sample_ids
    )


def test_modifying_any_field_fails_verification_for_that_row_only(spark, manifest):
    rows = make_corpus()
    for index, field, value in [
        (0, 1, "Text 0"),
        (1, 1, None),
        (2, 2, "de"),
        (3, 3, "a"),
        (4, 4, 5),
        (5, 0, 10**9),
    ]:
        rows[index] = (*rows[index][:field], value, *rows[index][field + 1 :])
    result_df = manifest.verify(make_dataframe(spark, "documents", rows))
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    assert len(results_by_id) == len(rows) and "Python" not in get_executed_plan(
        result_df
    )
    assert {doc_id for doc_id, row in results_by_id.items() if not row.verified} == {
        row[0] for row in rows[:6]
    }
    tampered_row = make_arrow_table("documents", rows[:1]).to_pylist()[0]
    assert results_by_id[rows[0][0]].folded_root == by_hand.compute_root_from_proof(
        by_hand.leaf_hash(tampered_row), results_by_id[rows[0][0]].proof
    )
    assert (
        results_by_id[10**9].proof is None and results_by_id[10**9].folded_root is None
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "alone")],
        [
            (None, None),
            (None, "no id"),
            *[(2, "twice", "en", "a")] * 20,
            (2, "else"),
            (2, "", "en", "a"),
        ],
    ],
    ids=["empty", "one", "repeated"],
)
def test_edge_case_tables_verify_against_their_own_manifest(spark, tmp_path, rows):
    docs_df = make_dataframe(spark, "documents", rows)
    manifest = write_manifest(docs_df, str(tmp_path / "manifest"))
    top_tree = by_hand.build_manifest(make_arrow_table("documents", rows).to_pylist())[
        0
    ][-1]
    assert manifest.root == (top_tree[-1][0] if rows else None)
    assert to_multiset(manifest.proofs()) == expected_proofs(rows)
    assert [row.verified for row in manifest.verify(docs_df).collect()] == [True] * len(
        rows
    )


def test_write_manifest_raises_if_manifest_exists(spark, manifest):
    with pytest.raises(FileExistsError):
        write_manifest(make_dataframe(spark, "documents", []), manifest.folder)
