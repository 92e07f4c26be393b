"""Near copies by SimHash: fingerprints of word shingles that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.common import split_buckets, whole_runs
from questlog.operators.components import components, roots, settled, unite
from questlog.session import ship_package

BITS = 64
#: For each byte value, its eight bits in the eight bytes of a word: adding such words counts bits.
SPREAD = np.array([sum(1 << 8 * b for b in range(8) if v >> b & 1) for v in range(256)], np.uint64)


def shingle_hashes(text: bytes, words: int, seed: int = 42) -> list[int]:
    """XXH64 of every run of ``words`` words, joined by spaces; of all words if there are fewer."""
    found = text.split()
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(found), seed)] if found else []
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[: -words] + 1])
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[words - 1 :].tolist())]


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros(BITS, np.int64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    for at in range(0, len(octets), 1 << 20):
        for byte in range(8):
            spread = SPREAD[octets[at : at + (1 << 20), byte]]
            # A byte of a sum holds up to 255.
            sums = np.add.reduceat(spread, np.arange(0, len(spread), 255))
            counts[8 * byte : 8 * byte + 8] += sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(batch.column("text")).cast(pa.binary())
            found = np.zeros(batch.num_rows, np.uint64)
            for i, text in enumerate(texts):
                if hashes := shingle_hashes(text.as_py() or b"", words):
                    found[i] = majority_bits(np.array(hashes, np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return run


def _beyond(one: np.ndarray, two: np.ndarray, far: np.ndarray, radius: int) -> np.ndarray:
    """Where the counters stand above ``radius``."""
    if radius == 3:
        return far
    return far | (two & one if radius == 2 else two if radius == 1 else two | one)


def _pairs_within(key: np.ndarray, bits: np.ndarray, part: np.ndarray, diagonal: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in one run of equal keys whose fingerprints differ in at most ``radius`` bits.

    The fingerprints of a run stand in columns of 64: word ``b`` of a column holds
    bit ``b`` of all of them. Each row is held against a column at once; two
    words count the differences of all 64 up to three, a third notes those beyond
    the radius. Columns in which all are beyond it are abandoned.
    """
    rows = np.arange(len(key))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.append(first, len(key)))
    run = np.repeat(np.arange(len(first)), size)
    within = rows - first[run]
    column = np.concatenate([[0], np.cumsum(-(-size // 64))])
    at = column[run] + within // 64
    lane = (within % 64).astype(np.uint64)
    starts = np.flatnonzero(within % 64 == 0)
    planes = [np.bitwise_or.reduceat((bits >> np.uint64(b) & np.uint64(1)) << lane, starts) for b in range(BITS)]
    filled = np.bitwise_or.reduceat(np.uint64(1) << lane, starts)
    # Each row meets the columns of its run from its own on.
    later = column[run + 1] - at
    step = max(1, 1_000_000 // max(1, int(later.max(initial=1))))
    for low in range(0, len(rows), step):
        n = later[low : low + step]
        row = np.repeat(rows[low : low + step], n)
        col = at[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        one, two, far = np.zeros(len(row), np.uint64), np.zeros(len(row), np.uint64), ~filled[col]
        for b in range(BITS):
            differs = planes[b][col] ^ (np.uint64(0) - (bits[row] >> np.uint64(b) & np.uint64(1)))
            carry = one & differs
            one ^= differs
            far |= two & carry
            two ^= carry
            if b % 8 == 7:
                live = _beyond(one, two, far, radius) != ~np.uint64(0)
                row, col, one, two, far = (x[live] for x in (row, col, one, two, far))
        near = ~_beyond(one, two, far, radius)
        lanes = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, place = np.nonzero(lanes)
        left, right = row[hit], starts[col[hit]] + place
        keep = (left < right) & (diagonal[left] | (part[left] != part[right]))
        yield left[keep], right[keep]


def _links(radius: int):
    """Spanning trees of the links inside each run of equal keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, 1 << 16):
            columns = [rows.column(c).to_numpy() for c in ("key", "node", "bits", "part", "diagonal")]
            shared = np.append(columns[0][1:] == columns[0][:-1], False)
            shared[1:] |= shared[:-1]
            key, node, bits, part, diagonal = (x[shared] for x in columns)
            parent = np.arange(len(key))
            if len(key):
                for left, right in _pairs_within(key, bits.view(np.uint64), part, diagonal, radius):
                    unite(parent, left, right)
            top = roots(parent, parent)
            low = top != np.arange(len(key))
            yield pa.RecordBatch.from_arrays([pa.array(node[low]), pa.array(node[top[low]])], ["a", "b"])

    return run


def near_copies(
    docs: DataFrame, words: int = 3, radius: int = 3, *, blocks: int = 5, block_rows: int = 4096
) -> DataFrame:
    """Group documents (``doc_id, text``) whose SimHash fingerprints differ in at most ``radius`` (0 to 3) bits.

    A fingerprint has the bits set in over half of the hashes of all runs of
    ``words`` words, A-Z in lower case, repeats included. Of ``blocks`` blocks of
    bits, fingerprints within the radius share ``blocks - radius`` whole ones, so
    equal fingerprints are first merged and the rest are compared bit-sliced inside
    the buckets of every such choice of blocks. A bucket of over ``block_rows``
    fingerprints is compared block against block in tasks of their own; no link is
    left out.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id reachable over links. Texts without words have fingerprint 0. A null text
    counts as empty. A row without an id gets the component of its fingerprint, null
    if no row with an id has it. Rows that repeat an id stay.
    """
    ship_package(docs.sparkSession)
    marked = settled(docs.select("doc_id", "text").mapInArrow(_fingerprints(words), "doc_id bigint, bits bigint"))
    nodes = settled(marked.groupBy("bits").agg(F.min("doc_id").alias("node")))

    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in some) for some in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    buckets = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    keyed = nodes.where("node is not null").select("node", "bits", F.explode(buckets).alias("bucket"))
    keyed = split_buckets(keyed, block_rows).select("key", "node", "bits", "part", "diagonal")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(radius), "a bigint, b bigint")
    # Written first, so that no task runs two Python workers at once.
    reach = components(settled(links))
    classes = nodes.join(reach, "node", "left").select(F.col("bits").alias("b"), F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes, F.col("bits") == F.col("b")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
