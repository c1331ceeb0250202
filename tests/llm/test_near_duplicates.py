"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from casemart import workspace
from casemart.definitions import sql_for
from casemart.llm import near_duplicates
from casemart.llm.components import label_components
from casemart.llm.minhash import MinHash
from casemart.llm.near_duplicates import group_near_duplicates
from casemart.llm.queries import near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    index_by_doc_id,
    make_document,
    make_documents,
    generate_text,
    table,
    words_of,
)


def find_connected_components(vertices, edges):
    labels = {vertex: vertex for vertex in vertices}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                vertex: low if label == high else label
                for vertex, label in labels.items()
            }
    return labels


def compare_all_pairs(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(text, lower=True)
        shingles[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    non_empty_ids = [doc_id for doc_id in shingles if shingles[doc_id]]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(non_empty_ids, 2)
    )
    labels = find_connected_components(
        shingles,
        [
            (a, b)
            for a, b, n in overlaps
            if 100 * n >= 75 * (len(shingles[a]) + len(shingles[b]) - n)
        ],
    )
    return {i: (i, len(shingles[i]), labels[i], labels[i] == i) for i in shingles}


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_and_edge_case_groups_match_brute_force_and_reference_sql(
    spark, mixed_corpus, mixed_texts
):
    actual = near_duplicate_groups(spark, mixed_corpus)
    assert index_by_doc_id(actual) == compare_all_pairs(mixed_texts)
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{mixed_corpus}/documents.parquet/*.parquet"
        ).create_view("documents")
        assert_same_rows(
            actual, connection.sql(sql_for(near_duplicate_groups)).to_arrow_table()
        )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_text(400).split()
    at_threshold = (words[:34], words[:44])
    below_threshold = (words[100:133], words[100:144])
    chain = [words[start : start + 60] for start in range(340, 199, -7)]
    rows = index_by_doc_id(
        group_near_duplicates(
            table(
                spark,
                make_documents(
                    map(" ".join, [*at_threshold, *below_threshold, *chain])
                ),
            )
        )
    )
    assert [rows[i].component_id for i in sorted(rows)] == [
        0,
        0,
        2,
        3,
        *[4] * len(chain),
    ]


@pytest.mark.parametrize("broadcast_bytes", [workspace.BROADCAST_BYTES, 0])
def test_splitting_large_buckets_into_blocks_preserves_groups(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    base_text = generate_text(150)
    shared_prefix = generate_text(60, 1)
    texts = [apply_random_edits(base_text, rng.randint(1, 9), rng) for _ in range(150)]
    texts += [apply_random_edits(text, 2, rng) for text in texts[:40]]
    texts += [
        f"{shared_prefix} {generate_text(rng.randint(5, 40), i)}" for i in range(2, 80)
    ] + [generate_text(30, 99)] * 130
    rng.shuffle(texts)
    actual = group_near_duplicates(table(spark, make_documents(texts)), block_docs=8)
    assert index_by_doc_id(actual) == compare_all_pairs(dict(enumerate(texts)))


@pytest.fixture
def placements(monkeypatch):
    """Record the number of document-to-tile assignments made by each bucket search."""
    counts = []
    assign_tiles = near_duplicates._tiles_of_buckets

    def count_assignments(*tables):
        assignments = assign_tiles(*tables)
        counts.append(assignments.count())
        return assignments

    monkeypatch.setattr(near_duplicates, "_tiles_of_buckets", count_assignments)
    return counts


def test_large_near_duplicate_group_skips_pairwise_block_comparison(spark, placements):
    rng = random.Random(2)
    base_text = generate_text(150)
    actual = group_near_duplicates(
        table(
            spark,
            make_documents(apply_random_edits(base_text, 1, rng) for _ in range(600)),
        ),
        block_docs=16,
    )
    assert {row.component_id for row in actual.collect()} == {0} and placements == [0]


@pytest.mark.parametrize(
    ("bare_template", "groups"),
    [([], 600), ([generate_text(84)], 1)],
    ids=["unlinked", "linked by one"],
)
def test_templated_pages_skip_pairwise_block_comparison(
    spark, placements, bare_template, groups
):
    pages = [f"{generate_text(84)} {generate_text(20, i)}" for i in range(1, 601)]
    actual = group_near_duplicates(
        table(spark, make_documents(pages + bare_template)), block_docs=16
    )
    assert len({row.component_id for row in actual.collect()}) == groups
    # Comparing all block pairs would assign each page to about 38 tiles. A few pages also collide in small buckets.
    assert placements[0] < len(pages) / 5


def test_null_ids_stay_ungrouped_and_duplicate_ids_count_as_one_document(spark):
    text_a = generate_text(20, 1)
    text_b = generate_text(20, 2)
    rows = [
        make_document(*row)
        for row in [
            (None, text_a),
            (1, text_a),
            (5, text_a),
            (5, text_b),
            (9, text_b),
            (9, text_b),
        ]
    ]
    actual = (
        group_near_duplicates(table(spark, rows))
        .orderBy("doc_id")
        .drop("n_shingles")
        .collect()
    )
    assert actual == [
        (None, None, True),
        (1, 1, True),
        (5, 1, False),
        (5, 1, False),
        (9, 1, False),
        (9, 1, False),
    ]


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.75, 0.995, 1.0), (0.5, 0.0, 0.001)]
)
def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs(
    similarity, least, most
):
    minhash = MinHash(miss_probability=0.01, band_rows=7)
    n_pairs = 20_000
    mismatches = (
        np.random.default_rng(0).random((n_pairs, minhash.hashes)) >= similarity
    )
    signatures = np.vstack([np.zeros(minhash.hashes, bool), mismatches])
    assert (
        least
        <= len(
            minhash.prune(signatures, np.zeros(n_pairs, int), np.arange(1, n_pairs + 1))
        )
        / n_pairs
        <= most
    )


def test_labels_components_of_long_shuffled_path_and_star_graph(spark):
    path = random.Random(3).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((2**62, leaf) for leaf in range(1000, 1100)),
        (5000, 5001),
        (5001, 5000),
    ]
    actual = label_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        find_connected_components(
            {vertex for edge in edges for vertex in edge}, edges
        ).items()
    )


def test_outliers_of_large_group_are_not_compared_with_every_block(spark, placements):
    rng = random.Random(4)
    base_text = generate_text(120)
    texts = [apply_random_edits(base_text, rng.randint(1, 7), rng) for _ in range(800)]
    actual = group_near_duplicates(table(spark, make_documents(texts)), block_docs=16)
    assert index_by_doc_id(actual) == compare_all_pairs(dict(enumerate(texts)))
    # Comparing all block pairs would assign each text to about 50 tiles.
    assert placements[0] < 5 * len(texts)
