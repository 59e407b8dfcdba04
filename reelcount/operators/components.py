"""Connected components of a bipartite membership graph, with Spark joins.

Items (for example movie ids) belong to groups (for example a title and year
they were listed under). Two items are connected when they share a group, and
chains of shared groups connect too. The job never builds item pairs: each
round sends every group the smallest label of its members and every item takes
the smallest label of its groups. The item that an old label names takes the
smaller label too, and then every item jumps to its label's own label, so long
chains settle in a number of rounds that grows with their length's logarithm.
Rounds stop when no label changes. Each round's labels are written as a table in the
shared work folder, which cuts the lineage; the previous round's table is
removed once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.session import materialize, remove_materialized


def connected_components(memberships: DataFrame, item: str = "item", group: str = "group") -> DataFrame:
    """``(item, component)`` with ``component`` the smallest item it is connected to.

    ``memberships`` holds (item, group) rows; items need an order (numbers or
    strings). Items listed with a null group are their own component.
    """
    edges = materialize(
        memberships.select(F.col(item).alias("item"), F.col(group).alias("grp")).distinct(), "components-members"
    )
    # Only groups with two or more distinct items link anything; every other
    # item is its own component and never enters the rounds. The test is an
    # aggregate (smallest and largest member), so a huge group costs one
    # partial row per task.
    grouped = edges.where(F.col("grp").isNotNull())
    spans = grouped.groupBy("grp").agg(F.min("item").alias("lo"), F.max("item").alias("hi"))
    linking = spans.where(F.col("lo") != F.col("hi")).select("grp")
    linked = materialize(grouped.join(linking, "grp"), "components-edges")
    items = edges.select("item").distinct()
    labels = materialize(linked.select("item").distinct().withColumn("label", F.col("item")), "components-labels")

    settled = False
    while not settled:
        group_min = linked.join(labels, "item").groupBy("grp").agg(F.min("label").alias("glabel"))
        via_groups = linked.join(group_min, "grp").groupBy("item").agg(F.min("glabel").alias("glabel"))
        # The group's label is never above the item's own, as the item is a member.
        merged = materialize(
            labels.join(via_groups, "item").select("item", F.col("label").alias("old"), F.col("glabel").alias("label")),
            "components-labels",
        )
        named = merged.where("label < old").groupBy(F.col("old").alias("item")).agg(F.min("label").alias("passed"))
        lowered = merged.join(named, "item", "left").select("item", "old", F.least("label", "passed").alias("label"))
        parent = lowered.select(F.col("item").alias("label"), F.col("label").alias("plabel"))
        # Each label names an item, so each row finds its parent.
        jumped = materialize(
            lowered.join(parent, "label").select("item", "old", F.least("label", "plabel").alias("label")),
            "components-labels",
        )
        # Each item carries its label from the start of the round, so the test
        # for a settled round reads only the table just written.
        settled = jumped.where(F.col("label") != F.col("old")).isEmpty()
        remove_materialized(labels)
        remove_materialized(merged)
        labels = jumped.select("item", "label")
    resolved = items.join(labels, "item", "left").select("item", F.coalesce("label", "item").alias("label"))
    return resolved.select(F.col("item").alias(item), F.col("label").alias("component"))
