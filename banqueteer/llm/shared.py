"""What several corpus operators need: stored intermediates and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banqueteer.sources.sinks import stored

__all__ = ["connected_components", "local_roots", "stored", "text_batches"]


def text_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that hands whole texts to Python a thousand at a time.

    Spark's default of 10,000 rows takes tens of megabytes several times over
    where rows are documents. Any other setting of the session stays.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if conf.get(name) == "10000":
        conf.set(name, "1000")
    return df


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by the pairs (a, b), the smallest node each one reaches."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if np.array_equal(low, high):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root[root], root):
            root = root[root]


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has a link, named by its smallest node.

    ``edges`` has two columns of one ordered type. Returns ``node`` and
    ``component``; links of a node to itself and links with a null are ignored.
    Each pass hangs a node's neighbours under its smallest neighbour and then
    skips one step up, so chains shorten geometrically. Links stay distributed.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("up")).distinct(),
        "links",
    )
    while True:
        top = links.groupBy("node").agg(F.min("up").alias("top"))
        ends = F.array(F.struct(F.col("node"), F.col("top").alias("up")),
                       F.struct(F.col("up").alias("node"), F.col("top").alias("up")))
        short = links.join(top, "node").select(F.inline(ends)).where("node != up").distinct()
        above = short.groupBy("node").agg(F.min("up").alias("next")).withColumnRenamed("node", "up")
        links = stored(
            short.join(above, "up", "left").select("node", F.coalesce("next", "up").alias("up")).distinct(),
            "links",
        )
        parents = links.groupBy("node").agg(F.count("*").alias("n"))
        crowded = parents.where("n > 1").select("node")
        chained = links.join(parents.select(F.col("node").alias("up")), "up", "left_semi").select("node")
        if crowded.unionAll(chained).isEmpty():
            return links.select("node", F.col("up").alias("component"))
