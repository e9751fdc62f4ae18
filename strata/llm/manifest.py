"""A Merkle manifest of a table: one root that vouches for every row, and each row's way up to it.

Rows are the leaves of one tree for each group; the groups' roots are the leaves of a last tree. A
level is built by a slot pivot: conditional aggregates spread the children of each parent into as many
columns as the fanout, and the hash of these columns side by side is the parent. The same columns
without a child's own slot are its siblings, so proofs are read off the levels from the top down, and
no task holds more than a parent with its children.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.order import number_rows
from strata.session import require_checkpoint_root

PATH = "array<struct<before:string,after:string>>"


def encoded(value: Column) -> Column:
    """A value that can't be mistaken for another one beside it: its length in bytes, a colon and its text; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """The hash of a row's values."""
    return F.sha2(F.concat(*map(encoded, values)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """The hash of all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def build_levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of parents over ``nodes`` (tree, place, size, digest, item), lowest first, and each tree's root.

    A parent row holds its children, digest and item, in ``slot_0``, ``slot_1`` and so on; ``size`` is
    the number of nodes that its tree has on the children's level. A tree of one node is its own root.
    """
    levels, roots = [], nodes.where("size = 1").select("tree", "digest")
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        slots = [
            F.max(F.when(F.col("place") % fanout == k, F.struct("digest", "item"))).alias(f"slot_{k}") for k in range(fanout)
        ]
        parents = nodes.where("size > 1").groupBy("tree", "size", F.expr(f"place div {fanout}").alias("place")).agg(*slots)
        children = [F.coalesce(F.col(f"slot_{k}.digest"), F.lit("")) for k in range(fanout)]
        levels.append(parents.withColumn("digest", F.sha2(F.concat(*children), 256)).checkpoint())
        nothing = F.lit(None).cast(nodes.schema["item"].dataType).alias("item")
        nodes = levels[-1].select("tree", "place", F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"), "digest", nothing)
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "digest"))
        most = -(-most // fanout)
    return levels, roots


def proofs(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """digest, item and ``path`` of each of ``nodes``, and ``root``, that of its tree.

    ``tops`` holds the root of each tree and the path that leads on from there (tree, root, path).
    """
    above = None
    for parents in reversed(levels):
        known = parents.where(F.col("size") <= fanout).join(tops, "tree")
        if above is not None:
            higher = above.select("tree", "place", "root", "path")
            known = known.unionByName(parents.where(F.col("size") > fanout).join(higher, ["tree", "place"]), allowMissingColumns=True)
        slots = F.array(*[F.col(f"slot_{k}") for k in range(fanout)])
        spread = known.select("tree", "place", "root", "path", slots.alias("slots"), F.posexplode(slots).alias("slot", "child"))
        digests = F.col("slots.digest")
        others = F.struct(
            F.array_join(F.slice(digests, F.lit(1), F.col("slot")), "").alias("before"),
            F.array_join(F.slice(digests, F.col("slot") + 2, F.lit(fanout)), "").alias("after"),
        )
        above = spread.where("child IS NOT NULL").select(
            "tree",
            (F.col("place") * fanout + F.col("slot")).alias("place"),
            "child.digest",
            "child.item",
            "root",
            F.concat(F.array(others), "path").alias("path"),
        )
    alone = nodes.where("size = 1").join(tops, "tree").select("digest", "item", "root", "path")
    return alone if above is None else above.select("digest", "item", "root", "path").unionByName(alone)


def manifest(
    rows: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "source",
    order: str = "doc_id",
    keep: Sequence[str] = (),
    fanout: int = 16,
) -> DataFrame:
    """Each row's ``order`` and ``keep`` columns with ``leaf``, ``subroot``, ``root`` and ``path``.

    ``leaf`` is the hash of ``columns``. The rows of a ``group`` ascend by ``order`` (nulls first, ties by
    leaf) in a tree whose root is ``subroot``; these, by group (null first), make the tree of ``root``.
    ``path`` holds the siblings before and after the row's node on each level, so ``fold(leaf, path)``
    gives the root. Equal rows are leaves of their own; an empty table gives no rows; a text counts
    whole, whatever its length; other columns have no part in it.
    """
    require_checkpoint_root(rows.sparkSession)
    item = F.struct(F.col(order), *[F.col(name) for name in keep if name != order])
    leaves = rows.select(encoded(F.col(group)).alias("tree"), item.alias("item"), row_digest(*map(F.col, columns)).alias("digest"))
    nodes = number_rows(leaves, [F.col(f"item.`{order}`").asc_nulls_first(), F.col("digest")], ["tree"]).checkpoint()
    levels, subroots = build_levels(nodes, fanout)

    named = F.when(F.col("tree") != "-", F.substr("tree", F.instr("tree", ":") + 1))
    groups = subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("item"), "digest", named.alias("name"))
    groups = number_rows(groups, [F.col("name").asc_nulls_first()]).drop("name").checkpoint()
    upper, roots = build_levels(groups, fanout)
    root = (roots.first() or {"digest": None})["digest"]

    end = roots.select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    tops = proofs(groups, upper, end, fanout).select(F.col("item").alias("tree"), F.col("digest").alias("root"), "path").checkpoint()
    proved = proofs(nodes, levels, tops, fanout)
    return proved.select("item.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.lit(root).cast("string").alias("root"), "path")
