"""Tests that spatial searches and graph operators match brute-force results on adversarial inputs."""

import numpy as np
import pytest

from casemart.operators import neighbours
from casemart.operators.graphs import connected_components, find_roots
from casemart.plans.geography.neighbourhoods import (
    nearest_sites,
    outbreak_clusters,
    spread_chains,
)
from casemart.plans.geography.spread import case_centre_track
from casemart.plans.models.expectations import continent_from_coordinates
from tests.comparing import assert_same_rows, select, run_reference_sql
from tests.lakes import country, report, write_lake

NEAREST_TRAINING_SITE_SQL = """
WITH labelled AS (
    SELECT site_id, continent,
           CASE WHEN continent IS NULL THEN 'unknown' WHEN site_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
    FROM globe_sites LEFT JOIN countries USING (country)
),
nearest AS (
    SELECT d.site_id, first(continent ORDER BY distance_km, other_id) AS predicted
    FROM (FROM site_distances UNION ALL SELECT site_id, site_id, 0 FROM globe_sites) d
    JOIN labelled ON labelled.site_id = other_id AND split = 'train'
    GROUP BY ALL
)
SELECT * FROM labelled LEFT JOIN nearest USING (site_id)
"""


@pytest.fixture(scope="module")
def crowded_lake(tmp_path_factory):
    rng = np.random.default_rng(5)

    def make_cluster(lat, long, spread, site_count):
        return rng.uniform(-spread, spread, (site_count, 2)) + (lat, long)

    positions = np.vstack(
        [
            make_cluster(48, 11, 0.001, 500),
            # Dense clusters whose nearest sites are just under and just over 25 km apart.
            *[
                make_cluster(lat, 30 + offset, 0.01, 120)
                for lat, offset in ((0, 0), (0.1765, 0.1765), (-0.1785, -0.1785))
            ],
            make_cluster(-20, 180, 0.6, 150),
            np.column_stack([rng.uniform(89.5, 90, 80), rng.uniform(-180, 180, 80)]),
            np.column_stack([np.full(300, -5.0), np.arange(300) * 0.2 - 100]),
            np.mgrid[60:61:0.125, 0:2:0.25].reshape(2, -1).T,
            np.zeros((60, 2)),
            make_cluster(0, 0, 1, 100) * (90, 180),
        ]
    )
    positions[:, 1] = (positions[:, 1] + 180) % 360 - 180
    rows = []
    for i, ((lat, long), uuid) in enumerate(
        zip(positions, rng.permutation(len(positions)))
    ):
        day_offset = i if lat == -5 else int(rng.integers(30))
        site = {"country": f"Land {i % 60}", "lat_": lat, "long_": long}
        rows.append(report(int(uuid), day_offset, int(rng.integers(200)), **site))
    countries = [
        country(f"Land {i}", continent=f"Continent {i % 6}") for i in range(0, 60, 7)
    ]
    return write_lake(
        tmp_path_factory.mktemp("crowded"), observations=rows, countries=countries
    )


@pytest.mark.parametrize(
    "query",
    [nearest_sites, outbreak_clusters, spread_chains],
    ids=lambda query: query.__name__,
)
def test_spatial_search_matches_brute_force(
    spark, crowded_lake, like_a_cluster, monkeypatch, query
):
    monkeypatch.setattr(neighbours, "_BROADCAST_BOXES", 10)
    assert_same_rows(query(spark, crowded_lake), run_reference_sql(query, crowded_lake))


@pytest.mark.parametrize(
    "lake", ["crowded_lake", "awkward_lake", "medium_lake", "empty_lake"]
)
def test_predicts_continent_from_nearest_training_site(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    assert_same_rows(
        continent_from_coordinates(spark, data_dir),
        select(NEAREST_TRAINING_SITE_SQL, data_dir),
    )


def test_spatial_queries_handle_antipodal_sites(spark, tmp_path):
    rows = [
        report(2 * side + day, day, 5 * day, lat_=0.0, long_=180.0 * side)
        for side in (0, 1)
        for day in (0, 1)
    ]
    data_dir = write_lake(tmp_path, observations=rows)
    antipodal_distance_km = pytest.approx(20015.0868)
    assert [tuple(row) for row in sorted(nearest_sites(spark, data_dir).collect())] == [
        (0, 1, 2, antipodal_distance_km, 5),
        (2, 1, 0, antipodal_distance_km, 5),
    ]
    assert case_centre_track(spark, data_dir).drop("week_start").collect() == [
        (10, None, None)
    ]
    assert (
        continent_from_coordinates(spark, data_dir)
        .select("split", "predicted")
        .collect()
        == [("unknown", None)] * 2
    )


def test_connected_components_merge_across_multiple_block_levels(spark):
    vertices = np.random.default_rng(2).permutation(512).tolist()
    paths = [vertices[:400], vertices[400:510], vertices[510:]]
    edges = spark.createDataFrame(
        [edge for path in paths for edge in zip(path, path[1:])], "a bigint, b bigint"
    )
    actual = dict(
        connected_components(edges, id_bits=9, block_bits=3, growth_bits=2).collect()
    )
    assert actual == {vertex: min(path) for path in paths for vertex in path}


def test_find_roots_handles_deep_chain_and_wide_tree(spark):
    chain = [(node, node - 1 if node else None) for node in range(300)]
    wide_tree = [(1000, None), *[(node, 1000) for node in range(1001, 1100)]]
    actual = find_roots(
        spark.createDataFrame(chain + wide_tree, "node bigint, parent bigint")
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 1000, int(node > 1000)) for node, _ in wide_tree
    ]
    assert sorted(actual.collect()) == expected
