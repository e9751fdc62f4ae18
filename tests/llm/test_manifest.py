"""The Merkle manifest against a tree built by hand, on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and each node's siblings, from the lowest level up."""
    siblings, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            for slot, members in enumerate(groups[at : at + fanout]):
                for i in members:
                    siblings[i] += run[:slot] + run[slot + 1 :]
            above.append(digest(*run))
            merged.append(sum(groups[at : at + fanout], []))
        nodes, groups = above, merged
    return nodes[0], siblings


def expected(rows: list[tuple], fanout: int) -> Counter:
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0] is not None, row[0] or 0, leaf_of(row), row[0]))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    found = {name: climb([leaf for _, _, leaf, _ in sorted(trees[name], key=lambda r: r[:3])], fanout) for name in names}
    root, upper = climb([found[name][0] for name in names], fanout)
    result = Counter()
    for name, above in zip(names, upper, strict=True):
        subroot, siblings = found[name]
        for (_, _, leaf, doc), own in zip(sorted(trees[name], key=lambda r: r[:3]), siblings, strict=True):
            result[doc, leaf, subroot, root, digest(*own, *above)] += 1
    return result


@pytest.mark.parametrize("fanout", [3, 16])
def test_manifest_equals_a_tree_built_by_hand(spark, fanout):
    rows = [(i, "big", "en", i, f"Text {i}", "x", 1) for i in range(60)]
    rows += [(100, "alone", None, None, None, None, None), (101, None, "fr", 2, "é\n" * 9000, "x", 1), (102, None, "fr", 0, "", "x", 1)]
    rows += [(None, "-", "en", 1, "a", "x", 1), (None, "-", "en", 1, "a", "x", 1), (7, "-", "en", 1, "b", "x", 1), (7, "-", "en", 1, "c", "x", 1)]
    rows += [(200 + i, source, "de", 3, "abc", "x", 1) for i, source in enumerate(("é", "Z", "a", ""))]
    proved = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), fanout=fanout)
    found = proved.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")), manifest.fold(F.col("leaf"), F.col("path"))
    ).collect()
    assert Counter(tuple(row[:5]) for row in found) == expected(rows, fanout)
    assert all(row[5] == row.root for row in found)


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = spark.createDataFrame([(i, "s", "en", 1, "a", "x", 1) for i in range(20)], SCHEMA)
    row = manifest.manifest(rows).where("doc_id = 3").select("root", manifest.fold(F.lit(digest("other")), F.col("path")).alias("folded")).first()
    assert row.root != row.folded


def test_manifest_of_no_rows_and_of_one(spark):
    rows = spark.createDataFrame([(1, "s", "en", 1, "a", "x", 1)], SCHEMA)
    assert manifest.manifest(rows.limit(0)).count() == 0
    row = manifest.manifest(rows).first()
    assert row.leaf == row.subroot == row.root and row.path == []
