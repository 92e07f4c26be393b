"""Per-session order, numbering and recent context, without hot-session tasks.

Sessions are very uneven: one live session can hold a large share of all rows.
A window partitioned by session alone would put that session in one task, so the
helpers here split each session into blocks of consecutive positions:

* ``running_count`` numbers rows (or counts flagged rows) in session order. Block
  sizes come from a map-side-combined aggregate, block starts from a window over
  that small table, and the position inside a block from a window bounded by the
  block size.
* ``recent_entries`` attaches the previous ``n`` entries of a ranked sequence to
  every row with a window of ``n`` rows inside blocks of ranks, each of which also
  gets the last rows of the block before it.

Null session keys form one session of their own; all joins are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 50_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed["_r_" + k])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*["_r_" + k for k in keys])


def running_count(
    df: DataFrame,
    session: str,
    major: Sequence[str],
    minor: str,
    out: str,
    *,
    flag: Column | None = None,
    inclusive: bool = True,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the number of rows of the session up to this one in
    ``(major..., minor)`` order, counting only rows where ``flag`` is true when given.

    ``minor`` must be an integer column that is unique within ``(session, major...)``;
    blocks are ranges of ``block`` consecutive ``minor`` values. With ``inclusive``
    false, the current row is not counted.
    """
    weight = F.lit(1) if flag is None else F.when(flag, 1).otherwise(0)
    return running_sums(df, session, major, minor, [(out, weight.cast("bigint"), inclusive)], block=block)


def running_sum(
    df: DataFrame,
    session: str,
    major: Sequence[str],
    minor: str,
    value: Column,
    out: str,
    *,
    inclusive: bool = True,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` (nulls as 0) over the session's rows
    in ``(major..., minor)`` order, up to this row (or before it, with ``inclusive``
    false). Same blocking scheme as ``running_count``."""
    return running_sums(df, session, major, minor, [(out, value, inclusive)], block=block)


def running_sums(
    df: DataFrame,
    session: str,
    major: Sequence[str],
    minor: str,
    specs: Sequence[tuple[str, Column, bool]],
    *,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Several running sums in one pass: ``specs`` holds ``(out, value, inclusive)``.

    Rows are shuffled once by (session, major..., block); in-block sums and block
    totals come from windows over that shuffle, block starts from a window over
    the per-block table (``block`` times smaller than the data), joined back.
    """
    staged = df.withColumn("_blk", F.floor(F.col(minor) / block))
    zeros = []
    for i, (_, value, _) in enumerate(specs):
        zero = F.lit(0).cast(df.select(value.alias("_v")).schema["_v"].dataType)
        zeros.append(zero)
        staged = staged.withColumn(f"_w{i}", F.coalesce(value, zero))
    keys = [session, *major, "_blk"]
    in_block = Window.partitionBy(*keys)
    local = staged
    for i, (_, _, inclusive) in enumerate(specs):
        frame = in_block.orderBy(minor).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        local = local.withColumn(f"_n{i}", F.sum(f"_w{i}").over(in_block)).withColumn(
            f"_r{i}", F.coalesce(F.sum(f"_w{i}").over(frame), zeros[i])
        )
    sizes = local.groupBy(*keys).agg(*[F.first(f"_n{i}").alias(f"_n{i}") for i in range(len(specs))])
    by_block = Window.partitionBy(session).orderBy(*[F.col(c).asc_nulls_first() for c in [*major, "_blk"]])
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *keys, *[F.coalesce(F.sum(f"_n{i}").over(before), zeros[i]).alias(f"_s{i}") for i in range(len(specs))]
    )
    out = _null_safe_join(local, starts, keys)
    for i, (name, _, _) in enumerate(specs):
        out = out.withColumn(name, F.col(f"_s{i}") + F.col(f"_r{i}"))
    helpers = ["_blk"] + [f"{p}{i}" for i in range(len(specs)) for p in ("_w", "_n", "_r", "_s")]
    return out.drop(*helpers)


def recent_entries(
    df: DataFrame,
    groups: Sequence[str],
    rank: str,
    entry: Column,
    n: int,
    out: str,
    *,
    inclusive: bool = False,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the ``entry`` of the ``n`` rows before this one in its group, oldest
    first; with ``inclusive`` this row is the last of them.

    ``rank`` numbers the rows of a group without gaps. They are dealt into blocks
    of ``block`` ranks, and the last rows of a block also go to the next one as its
    past, so one shuffle and a window of ``n`` rows do, however large a group is.
    """
    home = F.floor(F.col(rank) / block)
    reach = F.floor((F.col(rank) + n) / block)
    dealt = df.withColumn("_home", home).withColumn("_blk", F.explode(F.sequence(home, reach)))
    past = Window.partitionBy(*groups, "_blk").orderBy(rank)
    past = past.rowsBetween(1 - n, 0) if inclusive else past.rowsBetween(-n, -1)
    return dealt.withColumn(out, F.collect_list(entry).over(past)).filter("_home = _blk").drop("_home", "_blk")


def last_before(
    df: DataFrame,
    session: str | Sequence[str],
    major: Sequence[str],
    minor: str,
    value: Column,
    out: str,
    *,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the strictly earlier rows of
    the session in ``(major..., minor)`` order, or null.

    Inside a block of ``minor`` values a bounded window finds it; across blocks it
    is carried from a per-block table that is ``block`` times smaller than the data.
    """
    groups = [session] if isinstance(session, str) else list(session)
    staged = df.withColumn("_blk", F.floor(F.col(minor) / block)).withColumn("_v", value)
    keys = [*groups, *major, "_blk"]
    in_block = Window.partitionBy(*keys).orderBy(minor)
    staged = staged.withColumn("_in", F.last("_v", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, -1)))
    staged = staged.withColumn("_last", F.last("_v", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    # Block tails come from the same shuffled rows as the in-block lookups.
    tails = staged.groupBy(*keys).agg(F.first("_last").alias("_t"))
    by_block = Window.partitionBy(*groups).orderBy(*[F.col(c).asc_nulls_first() for c in [*major, "_blk"]])
    carried = tails.select(
        *keys, F.last("_t", ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("_c")
    )
    joined = _null_safe_join(staged, carried, keys)
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_c"))).drop("_blk", "_v", "_in", "_last", "_c")


def number_in_order(df: DataFrame, order: Sequence, out: str) -> DataFrame:
    """Number rows from 1 in a total ``order`` without a single-partition window.

    The rows are range-partitioned and sorted; each row's index inside its sorted
    partition comes from ``monotonically_increasing_id`` (partition index in the
    upper bits). The stamped rows are written once to the shared folder, so the
    per-partition counts and the numbering read the same ids; the rows of earlier
    partitions are then added from a table with one row per partition, whose size
    is bounded by the partition count and is broadcast.
    """
    from questlog.session import materialize

    ordered = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    numbered = ordered.join(F.broadcast(starts), "_part")
    return numbered.withColumn(out, (F.col("_start") + F.col("_idx") + 1).cast("bigint")).drop(
        "_mid", "_part", "_idx", "_start"
    )
