"""Near-duplicate vectors found by a forest of random-projection trees."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banqueteer.llm.shared import connected_components, local_roots, stored

_SAMPLE = 20_000


@dataclass
class Tree:
    """Recursive splits at the median of a random direction; vectors near a split go down both sides."""

    spill: float
    splits: dict[int, tuple[np.ndarray, float]] = field(default_factory=dict)

    def grow(self, sample: np.ndarray, most: float, random: np.random.Generator, node: int = 1) -> None:
        """Split until a node holds at most ``most`` sampled vectors or doesn't get smaller."""
        if len(sample) <= most:
            return
        direction = random.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        along = sample @ direction
        middle = float(np.median(along))
        sides = sample[along <= middle + self.spill], sample[along >= middle - self.spill]
        if max(map(len, sides)) > 0.9 * len(sample):
            return
        self.splits[node] = direction, middle
        for side, rows in enumerate(sides):
            self.grow(rows, most, random, 2 * node + side)

    def leaves(self, vectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The leaves with the rows that fall into each."""
        out, todo = [], [(1, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node not in self.splits or not len(rows):
                out.append((node, rows))
                continue
            direction, middle = self.splits[node]
            along = vectors[rows] @ direction
            todo += (2 * node, rows[along <= middle + self.spill]), (2 * node + 1, rows[along >= middle - self.spill])
        return out


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _placeable(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors of any length, cut or filled up to ``width``; this never moves two of one length further apart."""
    out, lengths = np.zeros((len(vectors), width)), vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        out[rows, :length] = _unit(vectors.iloc[rows])[:, :width]
    return out


def _first_shared(a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Whether ``leaf`` is the smallest leaf that both rows of each pair fall into; -1 fills a row's end."""
    earlier = (a[:, :, None] == b[:, None, :]) & ((a >= 0) & (a < leaf))[:, :, None]
    return ~earlier.any(axis=(1, 2))


def _comparing(least: float):
    """Links between the vectors of one leaf, or between two blocks of a crowded one."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", ignore_index=True)
        vectors, weight = _unit(group["vector"]), group["copies"].to_numpy()
        widest = max(map(len, group["leaves"]))
        leaves = np.array([[*x, *[-1] * (widest - len(x))] for x in group["leaves"]], np.int64)
        block, leaf = group["block"].to_numpy(), int(group["leaf"].iat[0])
        crossing = group["one"].iat[0] != group["other"].iat[0]
        links, ends = np.zeros(len(group), np.int64), []
        for begin in range(0, len(group), 512):
            near = vectors[begin:begin + 512] @ vectors.T >= least
            a, b = np.nonzero(near)
            a += begin
            mine = (a < b) & ((block[a] != block[b]) if crossing else True)
            a, b = a[mine], b[mine]
            for i in range(0, len(a), 100_000):
                x, y = a[i:i + 100_000], b[i:i + 100_000]
                new = _first_shared(leaves[x], leaves[y], leaf)
                np.add.at(links, x[new], weight[y[new]])
                np.add.at(links, y[new], weight[x[new]])
            ends.append(np.unique(np.stack([b, local_roots(len(group), a, b)[b]]), axis=1))
        a, b = np.concatenate(ends, axis=1)
        root = local_roots(len(group), a, b)
        ids = group["vec_id"].to_numpy()
        out = pd.DataFrame({"vec_id": ids, "n_links": links, "root": ids[root]})
        return out[(links > 0) | (root != np.arange(len(group)))]

    return compare


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least_cosine: float = 0.98, trees: int = 4, leaf_size: int = 1_000,
                           spill: float = 0.03, seed: int = 7) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine`` and group what links reach.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable) and ``kept``, true for one
    vector of each component.

    Each tree halves the space at random directions. It is fitted on a sample of
    at most 20,000 vectors; then every vector is sent to its leaves, and to both
    sides of a split that it lies within ``spill`` of. Vectors are compared in
    double precision within a leaf, so links are exact; a pair is missed only if
    every tree parts it. A leaf with more than ``leaf_size`` * 4 vectors of a
    label is compared in blocks of that size, each pair of blocks in its own task.
    Equal vectors are compared once and count as many as they are.

    Vectors of different lengths are never compared. Those that are null, zero, or
    hold a null or non-finite component link with nothing, as do those without a
    label or id.
    Rows that repeat a vec_id count as one vector each. An empty table gives no rows.
    """
    kind = F.concat(F.size(vector_col).cast("string"), F.lit(" "), F.col(label_col).cast("string"))
    table = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), kind.alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                         & finite & F.exists("vector", lambda x: x != 0))
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    alone = table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                         F.lit(True).alias("kept"))
    if usual is None:
        return alone
    width = usual["size"]
    distinct = stored(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(_SAMPLE).select("label", "vector").toPandas()
    # A leaf is small enough when its most frequent label is; labels are never compared with each other.
    largest = sample["label"].value_counts(normalize=True).iloc[0]
    random, forest = np.random.default_rng(seed), []
    for _ in range(trees):
        forest.append(Tree(spill))
        forest[-1].grow(_placeable(sample["vector"], width), leaf_size / largest * len(sample) / total, random)

    @F.pandas_udf("array<long>")
    def leaves(vectors: pd.Series) -> pd.Series:
        found: list[list[int]] = [[] for _ in range(len(vectors))]
        if len(vectors):
            unit = _placeable(vectors, width)
            for number, tree in enumerate(forest):
                for leaf, members in tree.leaves(unit):
                    for row in members:
                        found[row].append(number << 56 | leaf)
        return pd.Series(found)

    placed = stored(distinct.withColumn("leaves", leaves("vector")), "leaves")
    members = placed.withColumn("leaf", F.explode("leaves"))
    blocks = members.groupBy("label", "leaf").agg(F.ceil(F.count("*") / (4 * leaf_size)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
        F.least("block", i).alias("one"), F.greatest("block", i).alias("other")))
    found = stored(
        members.join(blocks, ["label", "leaf"]).withColumn("block", own).select("*", F.inline(pairs))
        .groupBy("label", "leaf", "one", "other")
        .applyInPandas(_comparing(least_cosine), "vec_id long, n_links long, root long"),
        "vector-links",
    )
    linked = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    groups = connected_components(found.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    kinds = (
        distinct.join(linked, "vec_id", "left").join(groups, "vec_id", "left")
        .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    )
    return (
        table.join(kinds, ["label", "vector"], "left")
        .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
                F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
