"""Connected components of items linked through shared attribute values.

Items and values form a bipartite graph given as ``(item, value)`` edges. Each
item starts labelled with its own id; every round a value takes the smallest
label of its items and every item the smallest label of its values, then each
item jumps to its label's label, which shortens long chains. Rounds repeat until
no label changes. The final label is the smallest item id of the component.

Each round is two aggregations and joins; labels are written to the session's
checkpoint folder every round so the plan (and recovery after a lost executor)
does not grow with the number of rounds. A value shared by many items is one row
after the aggregation, so a hot value does not collect its items into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import in_files


def connected_components(edges: DataFrame, item: str = "item", value: str = "value") -> DataFrame:
    """``(item, component)`` for every item of ``edges``; component is the smallest
    item id reachable through shared values."""
    links = in_files(edges.select(F.col(item).alias("item"), F.col(value).alias("value")).distinct())
    labels = in_files(links.select("item").distinct().withColumn("label", F.col("item")))
    while True:
        value_labels = links.join(labels, "item").groupBy("value").agg(F.min("label").alias("vlabel"))
        spread = (
            links.join(value_labels, "value")
            .groupBy("item")
            .agg(F.min("vlabel").alias("spread"))
        )
        stepped = labels.join(spread, "item", "left").select(
            "item", F.least("label", F.coalesce("spread", "label")).alias("label")
        )
        parent = stepped.select(F.col("item").alias("label"), F.col("label").alias("grand"))
        jumped = in_files(stepped.join(parent, "label", "left").select(
            "item", F.least("label", F.coalesce("grand", "label")).alias("label")
        ))
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "item")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def asset_identity_groups(register: DataFrame) -> DataFrame:
    """Assets linked by an equal non-null ip or an equal hostname, grouped: each
    asset with its group's smallest asset_id and the group's size."""
    own = register.select("asset_id", F.concat(F.lit("id:"), F.col("asset_id").cast("string")).alias("value"))
    hosts = register.where(F.col("hostname").isNotNull()).select(
        "asset_id", F.concat(F.lit("host:"), F.col("hostname")).alias("value")
    )
    ips = register.where(F.col("ip").isNotNull()).select(
        "asset_id", F.concat(F.lit("ip:"), F.col("ip")).alias("value")
    )
    edges = own.unionByName(hosts).unionByName(ips)
    groups = connected_components(edges, item="asset_id", value="value")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("item").alias("asset_id"), F.col("component").alias("group_id"), "group_size"
    )
