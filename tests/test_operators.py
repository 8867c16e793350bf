"""Test distributed operators against brute-force results on skewed data with many ties."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.neighbours import nearest_neighbours
from ledgerloom.operators.order_statistics import group_quantile, with_ranks
from ledgerloom.operators.overlap import find_overlapping_sets
from ledgerloom.operators.skew import with_group_aggregates, with_previous
from ledgerloom.sources.literals import literal_table
from tests.building import collect_sorted_rows


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float | None]]:
    rng = random.Random(0)
    return {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-20, 20) for _ in range(501)],
        "narrow": [1 + rng.random() * 1e-12 for _ in range(200)],
        "crowded": [0.4 + rng.randrange(3_000) * 1e-9 for _ in range(4_000)],
        "tied": [
            rng.choice([None, 0.0, 0.4, 0.4, 0.4, rng.random()]) for _ in range(900)
        ],
        "pair": [-1.0, 2.0],
        "single": [0.3, None],
        "only nulls": [None, None],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (name, index, x)
        for name, members in groups.items()
        for index, x in enumerate(members)
    ]
    return literal_table(spark, rows, "name string, id int, x double")


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.9, 1.0])
def test_quantiles_are_exact(values, groups, fraction):
    actual = group_quantile(values, ["name"], "x", fraction, "quantile").collect()
    assert len(actual) == len(groups)
    for name, quantile, row_count in actual:
        non_null = [x for x in groups[name] if x is not None]
        assert row_count == len(groups[name])
        if non_null:
            assert quantile == pytest.approx(
                np.quantile(non_null, fraction), rel=1e-14, abs=0
            )
        else:
            assert quantile is None


def test_ranks_are_exact(values, groups):
    actual = with_ranks(values, ["name"], "x", spread_by="id").collect()
    assert len(actual) == values.count()
    for row in actual:
        non_null = [x for x in groups[row.name] if x is not None]
        if row.x is None:
            assert row.smaller is None
        else:
            assert row.smaller == sum(x < row.x for x in non_null)
            assert row.equal == non_null.count(row.x)
            assert (row.value_count, row.row_count) == (
                len(non_null),
                len(groups[row.name]),
            )


def test_group_aggregates_are_joined_to_each_row_once(values, groups):
    size = F.count("*").alias("size")
    result = with_group_aggregates(
        values, ["name"], [size], "id", having=F.col("size") > 2
    )
    expected = [
        (name, index, len(members))
        for name, members in groups.items()
        for index in range(len(members))
        if len(members) > 2
    ]
    assert collect_sorted_rows(result, "name", "id", "size") == sorted(
        expected, key=repr
    )


def test_previous_row_is_found_across_bucket_boundaries(spark):
    times = {"hot": sorted(random.Random(1).sample(range(500), 120)), "lone": [7]}
    events = [(key, t) for key in times for t in times[key]]
    df = literal_table(spark, events, "key string, t int")
    result = with_previous(df, ["key"], ["t"], F.floor(F.col("t") / 10), ["t"])
    expected = [
        (key, t, prev_t) for key in times for prev_t, t in pairwise([None, *times[key]])
    ]
    assert collect_sorted_rows(result, "key", "t", "previous.t") == sorted(
        expected, key=repr
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    shuffled = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled),
        *[(n, 999) for n in range(500, 700)],
    ]
    edges += [(5, 4), (4, 5), (2000, 2000), (None, 3)]
    result = connected_components(literal_table(spark, edges, "a int, b int"), "a", "b")
    members = {0: range(40), 100: shuffled, 500: [*range(500, 700), 999]}
    assert sorted(collect_sorted_rows(result)) == sorted(
        (n, min_id) for min_id in members for n in members[min_id]
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        literal_table(spark, [], "a int, b int"), "a", "b"
    ).isEmpty()


@pytest.mark.parametrize("crowd", [2, 8, 1_000])
def test_overlap_search_is_exact_for_any_frequency_threshold(spark, crowd):
    rng = random.Random(3)
    sets = {
        set_id: {0, *rng.sample(range(1, 4), rng.randint(0, 3))} for set_id in range(60)
    }
    for set_id in range(30):
        sets[set_id] |= set(rng.sample(range(4, 400), rng.choice([1, 5, 40, 150])))
    rows = [(set_id, element) for set_id in sets for element in sets[set_id]]
    memberships = literal_table(spark, rows + rows[:50], "owner int, element int")
    ids_by_size = sorted(sets, key=lambda set_id: (len(sets[set_id]), set_id))
    expected = [
        (a, len(sets[a]), b, len(sets[b]), overlap_size)
        for a, b in combinations(ids_by_size, 2)
        if (overlap_size := len(sets[a] & sets[b])) >= 3
        and overlap_size * 100 >= 20 * len(sets[a])
    ]
    result = find_overlapping_sets(memberships, "owner", ["element"], 3, 20, crowd)
    assert sorted(collect_sorted_rows(result)) == sorted(expected)


def test_nearest_neighbours_has_high_recall(spark):
    rng = np.random.default_rng(4)
    cluster = rng.normal(0.2, 0.02, (1_500, 4))
    duplicates = np.ones((1_500, 4))
    vectors_by_group = {
        "large": np.vstack([rng.uniform(-1, 1, (1_500, 4)), cluster, duplicates]),
        "three": rng.uniform(-1, 1, (3, 4)),
        "alone": np.zeros((1, 4)),
    }
    rows = [
        (name, n, *point)
        for name, vectors in vectors_by_group.items()
        for n, point in enumerate(vectors)
    ]
    schema = "name string, id int, a double, b double, c double, d double"
    points = literal_table(spark, rows, schema)
    neighbours = defaultdict(list)
    for name, n, *neighbour in nearest_neighbours(
        points, "name", "id", "abcd", 5
    ).collect():
        neighbours[name, n].append(neighbour)

    hits = []
    for name, n, *point in rows:
        exact_distances = np.linalg.norm(vectors_by_group[name] - point, axis=1)
        nearest = np.sort(exact_distances)[1:6]
        ranked = sorted(neighbours[name, n])
        assert [rank for rank, _, _ in ranked] == list(range(1, len(nearest) + 1))
        assert (
            len({n, *[neighbour_id for _, neighbour_id, _ in ranked]})
            == len(ranked) + 1
        )
        assert ranked == sorted(ranked, key=lambda entry: (entry[2], entry[1]))
        assert all(
            math.isclose(distance, exact_distances[neighbour_id])
            for _, neighbour_id, distance in ranked
        )
        hits += [distance <= nearest[-1] + 1e-12 for _, _, distance in ranked]
    assert np.mean(hits) >= 0.97
