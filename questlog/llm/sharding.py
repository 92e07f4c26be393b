"""Shards of near equal size, cut at quantiles of a size-weighted sample of keys."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.llm.common import range_of
from questlog.operators.components import settled

#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def shard_by_size(
    docs: DataFrame, shards: int = 40, *, ranges: int = 256, samples_per_range: int = 32, whole_group: float = 0.05
) -> DataFrame:
    """Put every document (``doc_id, text``) into one of ``shards`` shards of near equal bytes.

    Records are ordered by a hash of their text, so equal texts lie together. A
    sample of ``ranges * samples_per_range`` keys, drawn with chances in
    proportion to record size, gives the boundaries of the ranges. A text that
    fills much of the sample gets a range of its own, and every range that turns
    out over twice the mean is subdivided, by text or, where it holds one text only,
    by document. Running sums inside the
    ranges, on top of the exact sizes of the ranges before, then cut the order
    into shards. Copies of one text stay in one shard unless together they hold
    more than ``whole_group`` of a shard.

    Returns ``doc_id, size, text_crc32, shard, slot``: ``slot`` numbers the
    records of a shard from 0 without gaps. A null text counts as empty, null and
    repeated ids are records like any other, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = settled(
        docs.select(
            "doc_id",
            (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    chance = (F.pmod(F.xxhash64("key", "doc_id", F.lit(1)), F.lit(1 << 40)) + 1) / float(1 << 40)
    # That many keys are drawn on average, and no more if the table grows.
    drawn = sized.where(-F.log(chance) / F.col("size") * max(1, total) < ranges * samples_per_range)
    sample = sorted(r["key"] for r in drawn.select("key").collect())
    heavy = [k for k, n in Counter(sample).items() if 2 * n > samples_per_range]
    splits = sorted({*sample[samples_per_range::samples_per_range], *heavy, *(k + 1 for k in heavy if k < 2**63 - 1)})

    # Written out, so that later steps don't carry the long expression for the range.
    ranged = settled(sized.withColumn("range", range_of(F.col("key"), splits)))
    # One row for each range: their number is bounded by the sample.
    fill = ranged.groupBy("range").agg(F.sum("size").alias("filled"), (F.min("key") == F.max("key")).alias("one_text"))
    mean = max(1, total // (len(splits) + 1))
    parts = F.when(F.col("filled") > 2 * mean, F.floor(F.col("filled") / mean) + 1).otherwise(1)
    share_by = F.when(F.col("one_text"), F.xxhash64("doc_id", "key", "size")).otherwise(F.xxhash64("key"))
    placed = ranged.join(F.broadcast(fill), "range").withColumn("part", F.pmod(share_by, parts)).drop("filled", "one_text")

    totals = placed.groupBy("range", "part").agg(F.sum("size").alias("n_bytes"), F.count(F.lit(1)).alias("n_rows"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "range",
        "part",
        F.coalesce(F.sum("n_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("rows_before"),
    )
    part = Window.partitionBy("range", "part")
    order = part.orderBy("key", "doc_id")
    copies = Window.partitionBy("range", "part", "key")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    share = max(1.0, total / shards)
    ranked = (
        placed.withColumn("end", end)
        .withColumn("row", F.row_number().over(order))
        .withColumn("group_bytes", F.sum("size").over(copies))
        .withColumn("group_end", F.max("end").over(copies))
        .join(F.broadcast(starts), ["range", "part"])
    )
    together = F.col("group_bytes") <= whole_group * share
    middle = F.when(together, F.col("group_end") - F.col("group_bytes") / 2).otherwise(F.col("end") - F.col("size") / 2)
    ranked = settled(
        ranked.select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.floor((F.col("bytes_before") + middle) / share), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("row") - 1).alias("rank"),
        )
    )
    firsts = ranked.groupBy("shard").agg(F.min("rank").alias("first"))
    return ranked.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).cast("bigint").alias("slot")
    )
