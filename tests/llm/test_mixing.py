"""Test source targets against iterative redistribution, and budget fitting against a brute-force subset search."""

from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm.mixing import cycled_weights, fit_budget, mix_documents, plan_mix
from casemart.llm.queries import source_mix
from tests.comparing import assert_same_rows
from tests.lakes import read_rows
from tests.llm.documents import (
    index_by_doc_id,
    make_document,
    make_edge_case_documents,
    table,
    words_of,
)
from tests.plans import get_physical_plan


def redistribute_capped_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle((5, 2, 1)))), {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if targets[name] > 2 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


@pytest.mark.parametrize("corpus", ["mixed_corpus", "medium_lake"])
def test_targets_follow_weights_and_selection_is_optimal(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    rows = index_by_doc_id(source_mix(spark, data_dir))
    sources = {}
    for doc in read_rows(data_dir, "documents"):
        row = rows[doc["doc_id"]]
        assert row.size == len(words_of(doc["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sources.setdefault(doc["source"], []).append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in sources.items()
    }
    for name, target in redistribute_capped_targets(sizes).items():
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            for row in sources[name]
        )
        reachable = 1 << round(target) // sizes[name] * sizes[name]
        for row in sources[name]:
            reachable |= reachable << row.size
        min_error = min(
            abs(total - round(target))
            for total, bit in enumerate(f"{reachable:b}"[::-1])
            if bit == "1"
        )
        assert abs(sum(row.taken for row in sources[name]) - round(target)) == min_error


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=5),
    st.floats(0, 1),
)
def test_knapsack_matches_brute_force(histogram, fraction):
    lengths, counts = np.array(list(histogram.items())).T
    budget = int(fraction * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget)
    totals = [
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    ]
    assert ((0 <= selected) & (selected <= counts)).all()
    assert lengths @ selected == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


@pytest.mark.parametrize(
    "histogram, budget, nearest",
    [
        ({100: 500, 200_000: 1}, 210_000, 210_000),
        ({999: 2000, 1000: 2000}, 999_000 + 7, 999_000 + 7),
        ({100: 10**9, 200: 10**9, 200_001: 1}, 10**11 + 30, 10**11 + 1),
    ],
)
def test_backtracks_when_proportional_allocation_is_suboptimal(
    histogram, budget, nearest
):
    lengths, counts = np.array(list(histogram.items())).T
    selected = fit_budget(lengths, counts, budget)
    assert (
        lengths @ selected == nearest and ((0 <= selected) & (selected <= counts)).all()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 300_000), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_matches_brute_force_for_long_documents(histogram, fraction):
    lengths, counts = np.array(list(histogram.items())).T
    budget = int(fraction * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget)
    totals = [
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    ]
    assert ((0 <= selected) & (selected <= counts)).all()
    assert lengths @ selected == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(7, 20_000, 3)
    counts = 10**11 // lengths
    budget = int(lengths @ counts) // 3 + 1
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget and selected / counts == pytest.approx(
        1 / 3, rel=1e-3
    )


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark, like_a_cluster):
    docs = table(
        spark,
        [
            make_document(i, f"a b {i}", source="hot" if i % 4 else "unweighted")
            for i in range(400)
        ],
    )
    weights = spark.createDataFrame([("hot", 1.0)], "source string, weight double")
    plan = plan_mix(docs, weights, 0.5).toArrow()
    assert_same_rows(plan_mix(docs.repartition(5), weights, 0.5), plan)
    sampled_ids = {row["doc_id"] for row in plan.to_pylist() if row["copies"]}
    reseeded_ids = {
        row.doc_id for row in mix_documents(docs, weights, 0.5, seed=1).collect()
    }
    assert (
        len(sampled_ids) == len(reseeded_ids) == 200
        and sampled_ids != reseeded_ids
        and all(i % 4 for i in sampled_ids | reseeded_ids)
    )


def test_upsamples_duplicate_rows_to_exact_budget(spark):
    weights = spark.createDataFrame([("web", 1.0)], "source string, weight double")
    mixed = mix_documents(table(spark, [make_document(None, "a b")] * 10), weights, 1.5)
    assert sorted(row["copy"] for row in mixed.collect()) == list(range(1, 16))


@pytest.mark.parametrize("repeats", [0, 30])
def test_mix_matches_plan_and_shuffles_texts_only_for_duplicate_rows(
    spark, like_a_cluster, repeats
):
    equal_length_rows = [
        make_document(None if i % 3 else 100 + i, f"a b {i}") for i in range(60)
    ]
    docs = table(
        spark,
        make_edge_case_documents() + equal_length_rows + equal_length_rows[:repeats],
    )
    weights = cycled_weights(docs, (5, 2, 1))
    planned_copies = Counter()
    for row in plan_mix(docs, weights, 0.8).collect():
        planned_copies[row.doc_id, row.source, row.size] += row.copies
    mixed = mix_documents(docs, weights, 0.8)
    assert ("hashpartitioning" in get_physical_plan(mixed)) == (repeats > 0)
    assert (
        Counter(
            (row.doc_id, row.source, len(words_of(row.text))) for row in mixed.collect()
        )
        == planned_copies
    )
