"""Connected components of a graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewatch.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: node, component.

    ``links`` has two columns of nodes.  Every round hangs the larger neighbours of a node, then
    the node and its smaller ones, under the smallest node around; long chains shorten by
    halves, and the rounds end when each node hangs directly under the smallest of all.
    """
    high, low = F.greatest(*links.columns), F.least(*links.columns)
    edges = stored(links.select(high.alias("high"), low.alias("low")).where("high > low").distinct(), "components")
    seen = None
    while seen != (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()):
        seen = now
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
            edges.select(F.col("low"), F.col("high"))
        )
        least = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("top"))
        edges = around.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("top").alias("low")).distinct()
        tops = edges.groupBy("high").agg(F.min("low").alias("top"))
        below = edges.join(tops, "high")
        edges = stored(
            below.select(F.col("low").alias("high"), F.col("top").alias("low")).where("high > low")
            .union(tops).distinct(),
            "components",
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
