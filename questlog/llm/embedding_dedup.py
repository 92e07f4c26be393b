"""Near copies among embeddings, found by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.common import split_buckets, whole_runs
from questlog.operators.components import components, roots, settled, unite
from questlog.session import ship_package


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, d = x.shape
    half = 1
    while half < d:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, d)


def polytope_codes(unit: np.ndarray, tables: int, seed: int = 1) -> np.ndarray:
    """Bucket codes ``[row, table, probe]`` of unit vectors.

    A pseudo-random rotation is three rounds of random signs and a Hadamard
    transform. Its hash is the nearest of the axes and their opposites. A table
    joins two rotations; its further probes take the second nearest axis of either.
    """
    n, d = unit.shape
    padded = np.zeros((n, 1 << max(1, (d - 1).bit_length())))
    padded[:, :d] = unit
    d = padded.shape[1]
    rng, rows = np.random.default_rng(seed), np.arange(n)
    codes = np.empty((n, tables, 3), np.int64)
    for t in range(tables):
        best, second = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], d)) / np.sqrt(d)
            size = np.abs(turned)
            for found in (best, second):
                axis = size.argmax(1)
                found.append(2 * axis + (turned[rows, axis] < 0))
                size[rows, axis] = -1
        for p, (a, b) in enumerate([(best[0], best[1]), (second[0], best[1]), (best[0], second[1])]):
            codes[:, t, p] = (t * 2 * d + a) * 2 * d + b
    return codes


def _hashed(tables: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            lengths = vectors.value_lengths().to_numpy()
            for d in np.unique(lengths):
                some = batch.filter(pa.array(lengths == d))
                x = some.column("embedding").flatten().to_numpy().reshape(-1, d)
                unit = x / np.abs(x).max(1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                codes = polytope_codes(unit, tables).reshape(len(x), -1)
                lists = [
                    pa.ListArray.from_arrays(np.arange(0, a.size + 1, a.shape[1], dtype=np.int32), a.ravel()) for a in (unit, codes)
                ]
                yield pa.RecordBatch.from_arrays([some.column("node"), some.column("copies"), some.column("field"), *lists], ["node", "copies", "field", "unit", "codes"])

    return run


def _compare(least: float):
    """Links inside each bucket: counts for each node, and a tree that connects them.

    Two vectors can share several buckets; only the one with the smallest code counts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, 1 << 14):
            rows = rows.combine_chunks()
            key, node, copies, code, part, diagonal = (rows.column(c).to_numpy() for c in ("key", "node", "copies", "code", "part", "diagonal"))
            units, codes = (rows.column(c).chunk(0) for c in ("unit", "codes"))
            values, ends, all_codes = units.flatten().to_numpy(), np.append(0, np.cumsum(units.value_lengths().to_numpy())), codes.flatten().to_numpy()
            all_codes = all_codes.reshape(len(key), -1, 3)
            n_links, parent = np.zeros(len(key), np.int64), np.arange(len(key))
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            for a, b in zip(first, np.append(first[1:], len(key))):
                if b - a < 2:
                    continue
                x = values[ends[a] : ends[b]].reshape(b - a, -1)
                left, right = np.nonzero(np.triu(x @ x.T >= least, 1))
                left, right = left + a, right + a
                new = (diagonal[left] | (part[left] != part[right])) & (code[left] == code[right])
                left, right = left[new], right[new]
                for at in range(0, len(left), 1 << 17):
                    i, j = left[at : at + (1 << 17)], right[at : at + (1 << 17)]
                    mine, theirs, now = all_codes[i], all_codes[j], code[i][:, None]
                    met = np.zeros(len(i), bool)
                    for p in range(3):
                        for q in range(3):
                            met |= ((mine[:, :, p] == theirs[:, :, q]) & (mine[:, :, p] < now)).any(1)
                    i, j = i[~met], j[~met]
                    np.add.at(n_links, i, copies[j])
                    np.add.at(n_links, j, copies[i])
                    unite(parent, i, j)
            some = n_links > 0
            top = roots(parent, parent)
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[top[some]]), pa.array(n_links[some])], ["a", "b", "n"])

    return run


def near_vectors(vectors: DataFrame, least: float = 0.98, *, tables: int = 10, block_rows: int = 1024) -> DataFrame:
    """Link vectors (``vec_id, embedding, label``) of one label with a cosine of at least ``least``.

    Equal vectors are merged first. The rest are hashed into buckets
    (``polytope_codes``), and all pairs that share a bucket are verified in double
    precision; large buckets are compared block by block. Vectors of different
    length never link, and neither do those that are null, empty or zero, hold null or
    non-finite components, or have no label or id.

    Returns one row for each vector: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is its own). Rows that repeat an id and vector count as copies.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding", "label")
    good = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    good &= F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    usable = vectors.where(good).withColumn("embedding", F.col("embedding").cast("array<double>"))
    groups = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    groups = settled(groups)
    field = F.xxhash64("label", F.size("embedding")).alias("field")
    hashed = groups.select("node", "copies", field, "embedding").repartition("node").mapInArrow(
        _hashed(tables), "node bigint, copies bigint, field bigint, unit array<double>, codes array<bigint>"
    )
    spread = hashed.select("*", F.explode("codes").alias("code")).withColumn("bucket", F.xxhash64("field", "code"))
    keyed = split_buckets(settled(spread), block_rows).drop("bucket", "field")
    found = settled(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(least), "a bigint, b bigint, n bigint"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    reach = components(found.select("a", "b"))
    classes = groups.join(counts, "node", "left").join(reach, "node", "left")
    classes = classes.select(
        F.col("label").alias("l"),
        F.col("embedding").alias("e"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    same = (F.col("label") == F.col("l")) & (F.col("embedding").cast("array<double>") == F.col("e")) & F.col("vec_id").isNotNull()
    return vectors.join(classes, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
