"""Comparing the documents of a key in parts, against all pairs, on sets made up for the test."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from strata.llm import shingle_links


def sets_of_near_copies() -> dict[int, set[int]]:
    """Copies of one set with up to 30 % of it exchanged, a few copies of those, and two unrelated sets."""
    rng = np.random.default_rng(8)
    base = list(range(100))
    sets = []
    for edits in range(31):
        copy = set(base) - set(rng.choice(100, edits, replace=False).tolist()) | {1000 * (edits + 1) + k for k in range(edits)}
        sets += [copy, copy - {min(copy)}] if edits % 5 == 0 else [copy]
    return dict(enumerate([*sets, {7}, set(range(5000, 5400))]))


def groups(nodes: dict[int, int], links: list[tuple[int, int]]) -> set[frozenset[int]]:
    """The nodes that hang together by their component and ``links`` between components."""
    nodes = dict(nodes)
    for one, other in links:
        old, new = nodes.get(one, one), nodes.get(other, other)
        nodes = {node: new if component == old else component for node, component in nodes.items()}
    return {frozenset(node for node in nodes if nodes[node] == component) for component in nodes.values()}


@pytest.mark.parametrize("part", [1 << 20, 900])
def test_parts_find_every_link(spark, part):
    sets = sets_of_near_copies()
    known = {node: 0 if node in (0, 1, 2, 3) else node for node in sets}
    found = spark.createDataFrame([(node, 0) for node in (0, 1, 2, 3)], "node long, component long")
    shared = spark.createDataFrame([(key, node, len(sets[node])) for key in (5, 6) for node in sets], "key long, node long, size long")
    table = spark.createDataFrame([(node, sorted(values)) for node, values in sets.items()], "node long, shingles array<long>")
    apart = shingle_links.still_apart(shared, found)
    assert {tuple(row) for row in apart.select("key", "main").distinct().collect()} == {(5, len(sets) - 1), (6, len(sets) - 1)}
    links = [tuple(row) for row in shingle_links.links_in_tiles(apart, table, 80, part).collect()]
    similar = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert groups(known, links) == groups(known, similar)
    assert len(groups(known, links)) > 10


def test_components_of_a_long_chain(spark):
    links = spark.range(100).selectExpr("id AS node", "id + 1 AS other")
    found = shingle_links.components(links)
    assert {tuple(row) for row in found.collect()} == {(node, 0) for node in range(101)}
    # The planner's size estimate must not grow with the number of rounds.
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 40


def test_keys_with_the_same_nodes_count_as_one(spark):
    keys = {7: (1, 2), 8: (1, 2), 9: (1, 2, 3), 10: (3,), 11: (2, 3)}
    indexed = spark.createDataFrame([(node, key) for key, nodes in keys.items() for node in nodes], "node long, key long")
    found = {(row.key, row.node, row.n) for row in shingle_links.shared_keys(indexed).collect()}
    assert found == {(7, 1, 4), (7, 2, 4), (9, 1, 3), (9, 2, 3), (9, 3, 3), (11, 2, 2), (11, 3, 2)}


def test_rows_are_found_by_their_bits(spark):
    rows = spark.range(5000).selectExpr("struct(id % 7 - 3 AS file, id AS row) AS place", "id")
    wanted = rows.where("id % 50 = 0").select("place")
    found = {row.id for row in shingle_links.likely_in(rows, wanted).collect()}
    assert found >= set(range(0, 5000, 50)) and len(found) <= 105
    assert shingle_links.likely_in(rows, wanted.limit(0)).count() == 0


def test_nodes_with_many_common_keys_ask_few_hubs(spark):
    held = np.random.default_rng(9).random((60, 100)) < 0.5
    rows = [(key, int(node), int(nodes.sum())) for key, nodes in enumerate(held) for node in np.flatnonzero(nodes)]
    rows += [(100, 7, 2), (100, 200, 2)]
    pairs = {tuple(row) for row in shingle_links.hub_pairs(spark.createDataFrame(rows, "key long, node long, n long")).collect()}
    assert len(pairs) <= 200
    assert (200, 7) in pairs and len({node for node, _ in pairs}) >= 99
