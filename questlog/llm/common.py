"""What the corpus operators share: range lookup, and buckets cut into tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.operators.components import settled


def range_of(key: Column, splits: Sequence[int]) -> Column:
    """Number of ascending ``splits`` at or below ``key``, by binary search in the row."""
    if not splits:
        return F.lit(0)
    bounds = F.array(*[F.lit(s).cast("bigint") for s in splits])
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(splits).bit_length()))])

    def step(at: Column, width: Column) -> Column:
        return F.when(F.coalesce(F.get(bounds, at + width - 1) <= key, F.lit(False)), at + width).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def split_buckets(rows: DataFrame, block_rows: int) -> DataFrame:
    """Make the pairs inside every ``bucket`` (a bigint) comparable in tasks of bounded size.

    Adds ``key, part, diagonal``. Rows to compare meet under one key. A bucket of at
    most ``block_rows`` rows has one key. A larger one is dealt into blocks by ``node``,
    and each pair of blocks has a key of its own, so that each pair of rows still
    meets exactly once: rows of one part only where ``diagonal`` is true.
    """
    sizes = rows.groupBy(F.col("bucket").alias("b")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
    sizes = settled(sizes.select("b", F.ceil(F.col("n") / block_rows).cast("int").alias("parts")))
    dealt = rows.join(sizes, F.col("bucket") == F.col("b"), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = dealt.withColumn("other", other).withColumn("diagonal", F.col("part") == F.col("other"))
    pair = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.withColumn("key", F.when(F.col("parts") == 1, F.col("bucket")).otherwise(pair)).drop("b", "parts", "other")


def whole_runs(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Tables of rows sorted by ``key``, about ``most`` rows long, that split no run of equal keys."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= most:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held)
