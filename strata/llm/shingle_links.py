"""Groups of documents linked by the similarity of their shingle sets, given keys that similar sets share.

Sharing a key only makes a candidate: links are confirmed on the full sets. A key's documents are
compared with a hub among them, so a group of n copies costs n comparisons. Keys whose documents are then
still in several groups are looked at again: shingles that no other of these documents has bound what
one can share with another, exactly, and rule out most. What is left is compared in tiles: the documents
of a key are cut into parts of bounded size, every two parts meet in a task, and only links come out.
Equal sets are one node throughout.

A row is told apart by its place, the file and the number of the row in it, so a doc_id may be null or
repeated. Rows that lie in no Parquet file are written to one first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import Words, lower_ascii, mix, slices, split_words
from strata.session import in_files, require_checkpoint_root

_STEP = np.uint64(0x9FB21C651E98DF25)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes = words.hashes()
    rolled = hashes[: max(0, len(hashes) - width + 1)].copy()
    for k in range(1, width):
        rolled = mix(rolled * _STEP + hashes[k : k + len(rolled)])
    for start, stop in zip(words.starts, words.starts[1:], strict=False):
        if stop - start >= width:
            yield np.unique(rolled[start : stop - width + 1])
        else:
            whole = np.full(min(1, stop - start), stop - start, dtype=np.uint64)
            for value in hashes[start:stop]:
                whole = mix(whole * _STEP + value)
            yield whole


def with_places(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` and ``place`` of each row of ``documents``, which is read from Parquet files and nothing else."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return documents.select(place.alias("place"), *columns)


def sketches(documents: DataFrame, width: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """node, place, doc_id, n_shingles, a 128-bit digest of the set (a, b) and its index keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, firsts, seconds, keys = [], [], [], []
                for shingles in shingle_sets(split_words(lower_ascii(part.column("text"))), width):
                    sizes.append(len(shingles))
                    firsts.append(int(shingles.sum(dtype=np.uint64)) - (1 << 63))
                    seconds.append(int(mix(shingles ^ _STEP).sum(dtype=np.uint64)) - (1 << 63))
                    keys.append(keys_of(shingles).view(np.int64) if len(shingles) else [])
                columns = {name: part.column(name) for name in ("node", "place", "doc_id")}
                columns |= {name: pa.array(values, pa.int64()) for name, values in zip(("n_shingles", "a", "b"), (sizes, firsts, seconds), strict=True)}
                yield pa.record_batch(columns | {"keys": pa.array(keys, pa.list_(pa.int64()))})

    rows = with_places(documents, "doc_id", "text")
    rows = rows.select(F.monotonically_increasing_id().alias("node"), "place", F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "node long, place struct<file:long,row:long>, doc_id long, n_shingles long, a long, b long, keys array<long>"
    return rows.mapInArrow(sketch, schema)


def likely_in(rows: DataFrame, wanted: DataFrame, n_bits: int = 1 << 25) -> DataFrame:
    """The ``rows`` whose place is in ``wanted``, and few others, found where they are read.

    A bit for each hashed place, 4 MB in all, goes to every task, so texts that nobody wants are not sent for a join.
    """
    bit = F.pmod(F.xxhash64("place"), F.lit(n_bits)) + 1
    bits = wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substr("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    near = rows.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "bucket")
    return near.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def full_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """node and full shingle set of the ``wanted`` rows (node, place)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=2 << 20):
                sets = [s.view(np.int64) for s in shingle_sets(split_words(lower_ascii(part.column("text"))), width)]
                yield pa.record_batch([part.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    rows = likely_in(with_places(documents, "text"), wanted).join(wanted, "place").select("node", "text")
    return rows.mapInArrow(collect, "node long, shingles array<long>")


def shared_keys(indexed: DataFrame) -> DataFrame:
    """key, node and n for the keys of ``indexed`` (node, key) that several nodes hold, one key for each set of nodes.

    Near copies share dozens of keys, which all lead to the same pairs. ``n`` counts the nodes over all of these keys.
    Most keys have one node only, so keys are sent once, and what is left of them after that is little.
    """
    of_key = Window.partitionBy("key")
    holders = {"n": F.count("*").over(of_key), "least": F.min("node").over(of_key), "others": F.bit_xor(F.xxhash64("node")).over(of_key)}
    held = indexed.withColumns(holders).where("n > 1")
    return held.groupBy("node", "least", "others").agg(F.min("key").alias("key"), F.sum("n").alias("n")).select("key", "node", "n")


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Nodes of ``shared`` (key, node, n) with the hubs of some of their keys, as node and other.

    The hub is the node that shares most with others, counted over all of its keys: among edited copies
    of a text that is the one with the fewest edits, which most of them are close to. Near copies hold hundreds
    of keys in nearly the same company, so a node asks one key for each order of magnitude of ``n``, the widest
    there: a large group adds a few rows for each node, and small groups still meet.
    """
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = shared.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    widest = shared.groupBy("node", F.floor(F.log2("n"))).agg(F.max(F.struct("n", "key")).alias("widest")).select("node", "widest.key")
    pairs = widest.join(hubs, "key").select("node", F.col("hub.node").alias("other"))
    return pairs.where("node <> other").distinct()


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (node, other) whose sets share at least ``percent`` of their union."""
    ours = sets.select("node", F.col("shingles").alias("ours"))
    theirs = sets.select(F.col("node").alias("other"), F.col("shingles").alias("theirs"))
    shared = F.size(F.array_intersect("ours", "theirs"))
    return (
        pairs.join(theirs, "other")
        .join(ours, "node")
        .select("node", "other", shared.alias("shared"), (F.size("ours") + F.size("theirs")).alias("sizes"))
        .where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent)
        .select("node", "other")
    )


def components(links: DataFrame) -> DataFrame:
    """node and ``component``, the smallest node that it reaches over ``links`` (node, other), for every linked node.

    In each round a node takes the smallest label among its neighbours and then that label's own label,
    which shortens long chains; rounds end when no label changes.
    """
    ways = F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in (("node", "other"), ("other", "node"), ("node", "node"), ("other", "other"))])
    near = in_files(links.select(F.inline(ways)).distinct())
    labels = in_files(near.groupBy("node").agg(F.min("other").alias("component")))
    while True:
        theirs = labels.select(F.col("node").alias("other"), "component")
        own = F.max(F.when(F.col("node") == F.col("other"), F.col("component")))
        least = near.join(theirs, "other").groupBy("node").agg(F.min("component").alias("other"), own.alias("before"))
        labels = in_files(least.join(theirs, "other").select("node", "component", (F.col("component") < F.col("before")).alias("moved")))
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")


def still_apart(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``shared`` (key, node, size) whose key holds several components of ``found``, with ``component`` and ``main``.

    ``main`` is the key's component with most shingles.
    """
    labelled = shared.join(found, "node", "left").select("key", "node", "size", F.coalesce("component", "node").alias("component"))
    held = labelled.groupBy("key", "component").agg(F.sum("size").alias("volume"))
    keys = held.groupBy("key").agg(F.count("*").alias("components"), F.max(F.struct("volume", "component")).alias("main"))
    return labelled.join(keys.where("components > 1").select("key", F.col("main.component").alias("main")), "key")


def without_loners(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``apart`` (key, node) whose node shares enough shingles with others to be linked at all."""
    own = sets.join(apart.select("node").distinct(), "node").select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # a shingle's only node is its least and its greatest one
    single = own.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"), F.min("size").alias("size")).where("node = last")
    alone = single.groupBy("node", "size").agg(F.count("*").alias("alone"))
    loners = alone.where((F.col("size") - F.col("alone")) * 100 < F.col("size") * percent)
    return apart.join(loners.select("node"), "node", "left_anti")


def differences(rows: np.ndarray, codes: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of everything in which the sets (``codes`` by ``rows``) differ from what most of them hold."""
    held = np.bincount(codes)
    usual = np.flatnonzero(held * 2 > n_rows)
    rank = np.full(len(held), -1)
    rank[usual] = np.arange(len(usual))
    places = rank[codes]
    lacks = np.ones((n_rows, len(usual)), dtype=bool)  # at most two cells for each shingle of the input
    lacks[rows[places >= 0], places[places >= 0]] = False
    lacking, missing = np.nonzero(lacks)
    return np.concatenate([rows[places < 0], lacking]), np.concatenate([codes[places < 0], usual[missing]])


def linked_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Links (node, other) that join different components of a tile's nodes; not more than it has nodes.

    Two sets differ in as many shingles as their differences from any third set do. Near copies differ little from
    what most of the tile holds, so only these differences are compared, through an index of who has each.
    """
    tile = tile.combine_chunks()
    lists = tile.column("shingles").chunk(0)
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    rows, codes = differences(np.repeat(np.arange(len(sizes)), sizes), codes, len(sizes))
    n_differences = np.bincount(rows, minlength=len(sizes))
    holders = rows[np.argsort(codes, kind="stable")]
    ends = np.cumsum(np.bincount(codes, minlength=1))
    by_row = codes[np.argsort(rows, kind="stable")]
    row_ends = np.cumsum(n_differences)
    component = tile.column("component").to_numpy().copy()
    found = []
    for at in np.flatnonzero(component != tile.column("main").to_numpy()):
        own = by_row[row_ends[at] - n_differences[at] : row_ends[at]]
        same = np.zeros(len(sizes), dtype=np.int64)
        for code in own:
            same[holders[ends[code - 1] if code else 0 : ends[code]]] += 1
        shared = (sizes + sizes[at] - (n_differences + n_differences[at] - 2 * same)) // 2
        near = shared * 100 >= (sizes + sizes[at] - shared) * percent
        for other in np.flatnonzero(near & (component != component[at])):
            if component[other] != component[at]:
                found.append((component[at], component[other]))
                component[component == component[other]] = component[at]
    return pa.table({"node": pa.array([a for a, _ in found], pa.int64()), "other": pa.array([b for _, b in found], pa.int64())})


def links_in_tiles(apart: DataFrame, sets: DataFrame, percent: int, part: int = 1 << 20) -> DataFrame:
    """Links between components (node, other) that the nodes of one key of ``apart`` make, each pair compared on its full sets.

    A group of near copies shares dozens of keys, so keys with the same main component are taken together. Its own
    nodes need no comparison among themselves: the others meet all. Both sides are dealt into parts, and a task gets
    one part of each. Their number grows with the square root of the shingles, so that a larger group spreads over more
    tasks while its sets are still sent few times; no part is meant to hold more than ``part`` shingles.
    """
    nodes = apart.select("main", "node", "component", "size").distinct()
    other = F.when(F.col("component") != F.col("main"), F.col("size")).otherwise(0)
    totals = nodes.groupBy("main").agg(*[
        F.greatest(F.lit(1), F.ceil(F.sum(size) / part), F.ceil(F.sqrt(F.sum(size) * 64 / part))).cast("int").alias(name)
        for name, size in (("others", other), ("everyone", F.col("size")))
    ])
    place = F.xxhash64("node")
    low, high = F.pmod(place, "others").cast("int").alias("low"), F.pmod(F.xxhash64(place), "everyone").cast("int").alias("high")
    dealt = nodes.join(totals, "main").select("main", "node", "component", "others", "everyone", low, high)
    met = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda k: F.struct(k.alias("low"), F.col("high").alias("high")))
    meets = F.transform(F.sequence(F.lit(0), F.col("everyone") - 1), lambda k: F.struct(F.col("low").alias("low"), k.alias("high")))
    tile = F.when(F.col("component") == F.col("main"), met).otherwise(F.array_union(met, meets))
    tiles = dealt.select("main", "node", "component", F.explode(tile).alias("tile")).join(sets, "node")
    return tiles.groupBy("main", "tile").applyInArrow(lambda tile: linked_in_tile(tile, percent), "node long, other long")


def group_documents(documents: DataFrame, width: int, percent: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """place, doc_id, n_shingles, component_id and kept for each row of ``documents``, read from Parquet files.

    Documents are linked if their sets of ``width``-word shingles share at least ``percent`` of their
    union; ``keys_of`` gives the keys of a set, of which linked sets share one.
    """
    require_checkpoint_root(documents.sparkSession)
    sketched = sketches(documents, width, keys_of).checkpoint()
    some = sketched.where("n_shingles > 0")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "node", "place")
    groups = some.groupBy("a", "b").agg(F.min(order).alias("first"), F.max("n_shingles").alias("size")).withColumn("node", F.col("first.node")).checkpoint()

    indexed = some.select("node", "keys").join(groups.select("node"), "node").select("node", F.explode("keys").alias("key"))
    shared = in_files(shared_keys(indexed).join(groups.select("node", "size"), "node"))

    wanted = groups.join(shared.select("node").distinct(), "node").select("node", "first.place").checkpoint()
    sets = full_sets(documents, wanted, width).checkpoint()
    found = components(confirm(hub_pairs(shared), sets, percent))
    # keys with the same main component are compared together, so they go on as one
    apart = still_apart(shared, found).select(F.col("main").alias("key"), "node", "size").distinct().checkpoint()
    if not apart.isEmpty():
        apart = still_apart(without_loners(apart, sets, percent), found).checkpoint()
    if not apart.isEmpty():
        more = components(links_in_tiles(apart, sets, percent)).select(F.col("node").alias("component"), F.col("component").alias("joined"))
        found = found.unionByName(more.select(F.col("component").alias("node"), "component")).distinct()
        found = found.join(more, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))

    labelled = groups.join(found, "node", "left").select("a", "b", "first", F.coalesce("component", "node").alias("component"))
    least = labelled.groupBy("component").agg(F.min("first").alias("least"))
    firsts = labelled.join(least, "component").select("a", "b", F.col("least").alias("first"))
    kept = F.col("first.node") == F.col("node")
    grouped = some.join(firsts, ["a", "b"]).select("place", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), kept.alias("kept"))
    alone = sketched.where("n_shingles = 0").select("place", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return grouped.unionByName(alone)
