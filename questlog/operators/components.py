"""Connected components of links between rows, and the durable steps they need."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.session import shared_dir, ship_package


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    The files outlive lost executors. Spark removes them with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The tree root of every node."""
    found = parent[nodes]
    while True:
        above = parent[found]
        if np.array_equal(above, found):
            return found
        found = above


def unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees of each pair; the smallest node of a tree stays its root."""
    while len(left):
        a, b = roots(parent, left), roots(parent, right)
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Replace the links of each batch by as few that connect the same nodes."""
    for batch in batches:
        ends = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
        nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
        parent = np.arange(len(nodes))
        unite(parent, at[: len(ends[0])], at[len(ends[0]) :])
        top = roots(parent, parent)
        low = top != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[low]), pa.array(nodes[top[low]])], ["a", "b"])


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    ``links`` holds two ``bigint`` columns. Returns ``node, component``. Links are
    first thinned to spanning trees inside each task. Then each round connects
    all larger, and in turn all smaller, neighbours of a node to its smallest one,
    until every node hangs on the smallest of its component. Nothing is gathered
    in the driver but the count and checksum that tell when links stop changing.
    """
    ship_package(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b")
    edges = settled(edges.mapInArrow(_forest, "a bigint, b bigint").distinct())
    before = _checksum(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = settled(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select("v", "m")
        large = large.where("v <> m").distinct()
        small = settled(large.groupBy("v").agg(F.min("m").alias("m")))
        moved = large.withColumnRenamed("m", "u").join(small, "v")
        edges = settled(
            small.select(F.col("v").alias("a"), F.col("m").alias("b"))
            .union(moved.where("u <> m").select(F.col("u").alias("a"), F.col("m").alias("b")))
            .distinct()
        )
        now = _checksum(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
