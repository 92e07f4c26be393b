"""Texts rearranged so that a model learns to fill in their middle, and their way back."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.session import ship_package

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of each block that the tree counts as one.
BLOCK = 512


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Which bytes of a UTF-8 text begin a unit: a ``char`` (code point), ``word`` or ``line``.

    A word takes the white space after it, and the first one also what stands before it.
    """
    if unit == "char":
        return (data & 0xC0) != 0x80
    ends = data == 10 if unit == "line" else (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.append(True, ends[:-1])[: len(data)]
    if unit == "word":
        begins &= ~ends
        if begins.any():
            begins[np.argmax(begins)] = False
        begins[:1] = True
    return begins


class UnitTree:
    """A Fenwick tree over fixed blocks of a text's bytes that counts units and code points.

    Entry ``i`` covers as many blocks up to the ``i``-th as its lowest set bit says.
    """

    def __init__(self, data: np.ndarray, unit: str):
        self.units, self.chars = unit_starts(data, unit), unit_starts(data, "char")
        blocks = np.arange(0, len(data), BLOCK)
        each = [np.add.reduceat(x, blocks, dtype=np.int64) if len(data) else blocks for x in (self.units, self.chars)]
        before = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(each, axis=1)], axis=1)
        entry = np.arange(len(blocks) + 1)
        self.tree = (before - before[:, entry & (entry - 1)]).T.tolist()
        self.total, self.length = before[:, -1].tolist(), len(data)

    def cut_after(self, count: int) -> tuple[int, int]:
        """The byte and the code point at which the text has had ``count`` whole units."""
        if count >= self.total[0]:
            return self.length, self.total[1]
        block, chars, left = 0, 0, count
        for step in reversed(range(len(self.tree).bit_length())):
            ahead = block + (1 << step)
            if ahead < len(self.tree) and self.tree[ahead][0] <= left:
                block = ahead
                left -= self.tree[ahead][0]
                chars += self.tree[ahead][1]
        start = block * BLOCK
        at = start + int(np.flatnonzero(self.units[start : start + BLOCK])[left]) if count else 0
        return at, chars + int(np.count_nonzero(self.chars[start:at])) if count else 0


def _rearranged(unit: str, spm_share: int, plain_share: int):
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def one(text: bytes, first: int, second: int, plain: int, spm: int) -> tuple:
        tree = UnitTree(np.frombuffer(text, np.uint8), unit)
        n = tree.total[0]
        if not text or plain % 100 >= 100 - plain_share or any(m in text for m in marks):
            return n, "plain", None, None, text
        low, high = sorted((first % (n + 1), second % (n + 1)))
        (a, prefix_chars), (b, until) = tree.cut_after(low), tree.cut_after(high)
        prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
        if spm % 100 < spm_share:
            return n, "spm", prefix_chars, until - prefix_chars, suffix + prefix + middle
        return n, "psm", prefix_chars, until - prefix_chars, prefix + suffix + middle

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = some.column("text").cast(pa.binary()).to_pylist()
                draws = some.column("draws").to_pylist()
                n, form, prefix, middle, output = zip(*(one(t, *d) for t, d in zip(texts, draws)))
                columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
                columns += [pa.array(output, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def rearrange_texts(docs: DataFrame, *, seed: int = 1, unit: str = "char", spm_share: int = 20, plain_share: int = 10) -> DataFrame:
    """Cut every whole text (``doc_id, text``) in three and put its middle last.

    Two draws for each document, by ``seed`` and id, say after how many of its units
    prefix and middle end. A form ``psm`` has prefix, suffix and middle, each after its
    mark; ``spm`` (``spm_share`` percent) begins with the suffix. ``plain_share`` percent
    stay as they are (``plain``), as do empty texts and those that hold a mark.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``: ``n`` counts units,
    the sizes count code points and are null for plain texts. A null text counts as
    empty, and a null id draws like an empty one. Rows with one id draw alike.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)])
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), draws.alias("draws"))
    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(_rearranged(unit, spm_share, plain_share), schema)


def restored_text(form: Column, output: Column) -> Column:
    """The exact text that ``rearrange_texts`` made ``output`` from."""
    suffix, middle, prefix = (F.instr(output, m) for m in (SUFFIX, MIDDLE, PREFIX))

    def part(start: Column, end: Column) -> Column:
        return F.substring(output, start + 3, end - start - 3)

    last = F.substring(output, middle + 3, F.length(output))
    return (
        F.when(form == "psm", F.concat(part(prefix, suffix), last, part(suffix, middle)))
        .when(form == "spm", F.concat(part(prefix, middle), last, part(suffix, prefix)))
        .otherwise(output)
    )
