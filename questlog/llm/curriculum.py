"""A training mix in which each source has a target share and a weight that changes over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.operators.components import settled

#: Weights of the sources in code point order, repeated from the start.
WEIGHTS = (5, 2, 1)

#: (time, weight) knots of each tier: heavy sources fade, light ones come in late.
SCHEDULES = {5: ((0.0, 1.2), (0.6, 1.0), (1.0, 0.6)), 2: ((0.0, 1.0), (1.0, 1.0)), 1: ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5))}

MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def fill_targets(sizes: Mapping, weights: Mapping, most: int = MOST_REPEATS) -> dict:
    """Share the words of all sources by weight, none above ``most`` times its own size.

    What a full source can't take goes to the others, again by weight.
    """
    target, left, rest = {}, float(sum(sizes.values())), {s for s in sizes if sizes[s]}
    while rest:
        unit = left / sum(weights[s] for s in rest)
        full = {s for s in rest if unit * weights[s] > most * sizes[s]}
        target |= {s: float(most * sizes[s]) for s in full} or {s: unit * weights[s] for s in rest}
        left -= sum(target[s] for s in full)
        rest = rest - full if full else set()
    return {s: target.get(s, 0.0) for s in sizes}


def _pieces(knots: Sequence[tuple[float, float]]) -> list[tuple[float, float, float, float, float]]:
    """(share of demand before, start, length, weight there, weight at its end) of each stretch, for a whole demand of 1."""
    found, area = [], 0.0
    for (t, w), (u, v) in zip(knots, knots[1:]):
        found.append((area, t, u - t, w, v))
        area += (u - t) * (w + v) / 2
    return [(a / area, t, d, w / area, v / area) for a, t, d, w, v in found]


def _time_of(share: Column, pieces: Column) -> Column:
    """When the demand of a source reaches ``share``: the inverse of the integrated weight."""
    at = F.element_at(F.filter(pieces, lambda p: p["before"] <= share), -1)
    rise = (at["last"] - at["first"]) / at["length"]
    need = share - at["before"]
    speed = F.sqrt(F.greatest(F.lit(0.0), at["first"] * at["first"] + 2 * rise * need))
    return F.least(F.lit(1.0), at["start"] + F.coalesce(F.try_divide(2 * need, at["first"] + speed), F.lit(0.0)))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    schedules: Mapping[int, Sequence[tuple[float, float]]] = SCHEDULES,
    *,
    buckets_log2: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Say how often and when training takes each document (``doc_id, text, source``).

    Every source gets a target in words (``fill_targets``). Its documents lie on a
    line in an order fixed by ``seed``; the mix takes the line over and over until
    the target is reached, a document in whole or not at all, so a source misses
    its target by half a document at most. The place that a taken document has in
    the demand of its source, put through the inverse of the source's integrated
    weight schedule, is its training position from 0 to 1.

    Returns ``doc_id, size, source_size, target, taken, positions``, sorted by first
    position, those never taken last. Running sums work on blocks of a source, so a
    large source has no task of its own. Only one row for each source comes to the
    driver. Null texts have size 0, null sources form one source, ranked last.
    """
    sized = settled(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("bucket", F.shiftright("place", 64 - buckets_log2))
    )
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    ranked = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ranked)}
    targets = fill_targets(totals, weight)
    plan = docs.sparkSession.createDataFrame(
        [(s, totals[s], targets[s], _pieces(schedules[weight[s]])) for s in ranked],
        "source string, source_size bigint, target double, "
        "pieces array<struct<before: double, start: double, length: double, first: double, last: double>>",
    )
    blocks = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("block_start")
    )
    block = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size")
    placed = (
        sized.withColumn("end", F.sum("size").over(block.rowsBetween(Window.unboundedPreceding, 0)))
        .join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("middle", F.col("block_start") + F.col("end") - F.col("size") / 2)
        .drop("s")
        .join(F.broadcast(plan.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
    )
    offsets = F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda k: k * F.col("source_size") + F.col("middle"))
    taken = F.when(F.col("size") > 0, F.filter(offsets, lambda at: at < F.col("target"))).otherwise(F.array().cast("array<double>"))
    return (
        placed.withColumn("positions", F.transform(taken, lambda at: _time_of(at / F.col("target"), F.col("pieces"))))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.size("positions") * F.col("size")).cast("bigint").alias("taken"),
            "positions",
        )
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )


def in_training_order(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as training reads them: once for each position, sorted by it.

    Documents without words are never read. Rows that share an id are read
    together at each of its positions.
    """
    when = placed.where(F.size("positions") > 0).select(F.col("doc_id").alias("id"), "positions").dropDuplicates(["id"])
    rows = docs.select("doc_id", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    rows = rows.join(when, F.col("doc_id").eqNullSafe(F.col("id")))
    return rows.select("id", "row", F.explode("positions").alias("at")).orderBy("at", "id").select("row.*")
