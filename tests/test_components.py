"""Tests for connected components against a brute-force graph search."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from netcensus.functions.columns import create_small_dataframe
from netcensus.operators.components import connected_components, with_component
from tests.support.brute_force import components
from tests.support.tables import collect_sorted_rows

_rng = random.Random(3)
GRAPHS = {
    "empty": [],
    "ascending chain": list(pairwise(range(3000))),
    "shuffled chain": list(pairwise(_rng.sample(range(-1500, 1500), 3000))),
    "star around its largest node": [(leaf, 5000) for leaf in range(2000)],
    "sparse": [tuple(_rng.sample(range(3000), 2)) for _ in range(1800)] * 2,
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_components_match_brute_force(spark, as_if_large, shape):
    edges_df = create_small_dataframe(spark, GRAPHS[shape], "a bigint, b bigint")
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        components(GRAPHS[shape]).items()
    )


def test_string_nodes_across_multiple_arrow_batches(spark, configure):
    edges = [(f"né{a}", f"né{b}") for a, b in GRAPHS["sparse"]]
    edges_df = create_small_dataframe(spark, edges, "a string, b string")
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        components(edges).items()
    )


def test_isolated_node_is_its_own_component(spark):
    edges_df = create_small_dataframe(spark, [(3, 1), (2, 2)], "a bigint, b bigint")
    labelled_df = with_component(spark.range(4), "id", edges_df, "component")
    assert collect_sorted_rows(labelled_df) == [(0, 0), (1, 1), (2, 2), (3, 1)]
