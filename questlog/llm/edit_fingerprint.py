"""Fingerprints of texts that agree in as many places as the texts are alike under edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.common import range_of, split_buckets, whole_runs
from questlog.operators.components import components, roots, settled, unite
from questlog.session import materialize, ship_package, shuffles_released

SYMBOLS = np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+-", np.uint8)
#: Places sampled from a walk, and how many of them make a band.
PLACES, BAND = 128, 4
#: Bands searched at a time; the disk holds the buckets of only so many.
BANDS_AT_ONCE = 8
#: The shared random steps repeat after so many time steps.
PERIOD = 4096

_rng = np.random.default_rng(11)
#: A symbol for each code point of the basic plane; others take the last one's.
CLASS = _rng.integers(0, 64, 1 << 16).astype(np.int32)


def _waits() -> np.ndarray:
    """Steps that a walk stays on a character, by symbol and time of arrival.

    At each time a symbol lets go with chance 1/2, the same in every text, so two
    walks on equal characters at one time go on together.
    """
    leaves = _rng.random((64, PERIOD)) < 0.5
    leaves[:, -1] = True
    waits, left = np.empty((64, PERIOD), np.int64), np.ones(64, np.int64)
    for t in reversed(range(PERIOD)):
        left = np.where(leaves[:, t], 1, left + 1)
        waits[:, t] = left
    return waits.ravel()


WAITS = _waits()
#: For each place, ever earlier times. The first below a walk's length is the time sampled from it: it is
#: spread evenly over the walk, and is the same for two walks unless one ends before it.
TIMES = np.floor(2.0**40 * np.cumprod(_rng.random((PLACES, 160)), axis=1)).astype(np.int64)


def walk(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk over many texts in step, each a stretch of ``symbols`` entered at its time ``begin``.

    Returns the times of arrival at each character, text after text, where each
    text's begin, and when each walk ends.
    """
    order = np.argsort(-lengths, kind="stable")
    offsets = np.cumsum(lengths) - lengths
    arrivals = np.empty(int(lengths.sum()), np.int32)
    at, to, now = starts[order], offsets[order], begin[order].copy()
    alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    for i, n in enumerate(alive.tolist()):
        time = now[:n]
        arrivals[to[:n] + i] = time
        time += WAITS[symbols[at[:n] + i] * PERIOD + time % PERIOD]
    ends = np.empty_like(now)
    ends[order] = now
    return arrivals, offsets, ends


def sample(end: int, arrivals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """What a walk of length ``end`` stands on at its sampled times; blanks for an empty text."""
    if not end:
        return np.full(PLACES, ord("."), np.uint8)
    times = TIMES[np.arange(PLACES), (TIMES >= end).sum(1)]
    return SYMBOLS[symbols[np.searchsorted(arrivals, times, side="right") - 1]]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of places that agree, if any whole band does, else 0: the banding finds candidates, all places verify them."""
    same = a == b
    return float(same.mean()) if same.reshape(-1, BAND).all(1).any() else 0.0


def _compare(texts: list[str], guests: list[bool]) -> Iterator[tuple]:
    """Result columns for each text that the next one follows; guests only follow."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    symbols = CLASS[np.minimum(codes, len(CLASS) - 1)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    arrivals, starts, ends = walk(symbols, np.cumsum(lengths) - lengths, lengths, np.zeros(len(texts), np.int64))
    own = [sample(e, arrivals[s : s + n], symbols[s : s + n]) for s, n, e in zip(starts, lengths, ends)]
    # The edited text keeps its walk up to the cut and goes on over the next text.
    keep = lengths[:-1] - lengths[:-1] // 4
    heads = np.minimum(lengths[:-1] // 4, lengths[1:])
    cut = np.where(keep < lengths[:-1], arrivals[np.minimum(starts[:-1] + keep, max(0, len(arrivals) - 1))] if len(arrivals) else 0, ends[:-1])
    tails, tail_starts, tail_ends = walk(symbols, starts[1:], heads, cut)
    for i, text in enumerate(texts[:-1]):
        if guests[i]:
            continue
        s, k, h, t = starts[i], keep[i], heads[i], tail_starts[i]
        times = np.concatenate([arrivals[s : s + k], tails[t : t + h]])
        stands = np.concatenate([symbols[s : s + k], symbols[starts[i + 1] : starts[i + 1] + h]])
        edited = sample(tail_ends[i], times, stands)
        digest = hashlib.sha256((text[:k] + texts[i + 1][:h]).encode()).hexdigest()
        yield (len(text), digest, own[i].tobytes().decode(), edited.tobytes().decode(), likeness(own[i], edited), likeness(own[i], own[i + 1]))


SCHEMA = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _fingerprints(most_chars: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, guests, unpacker = [], [], [], zstandard.ZstdDecompressor()

        def out() -> pa.RecordBatch:
            types = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            own = pa.array([i for i, guest in zip(ids[:-1], guests) if not guest], pa.int64())
            columns = list(zip(*_compare(texts, guests))) or [()] * 6
            return pa.RecordBatch.from_arrays([own, *map(pa.array, columns, types)], [c.split()[0] for c in SCHEMA.split(", ")])

        size = 0
        for batch in batches:
            for i, packed, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "packed", "guest"))):
                text = unpacker.decompress(packed).decode()
                ids.append(i)
                texts.append(text)
                guests.append(guest)
                size += len(text)
                if size > most_chars and len(texts) > 1:
                    yield out()
                    ids, texts, guests = ids[-1:], texts[-1:], guests[-1:]
                    size = len(text)
        if len(texts) > 1:
            yield out()

    return run


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for their way through the network."""
    packer = zstandard.ZstdCompressor(3)
    for batch in batches:
        packed = pa.array([packer.compress(text.as_buffer()) for text in batch.column("text").cast(pa.binary())], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), packed], ["doc_id", "key", "packed"])


def fingerprint_edits(docs: DataFrame, *, stretches: int = 256, most_chars: int = 1 << 22) -> DataFrame:
    """Fingerprint every text (``doc_id, text``) before and after an edit.

    A random walk, driven by shared random steps, turns a text into a longer one in
    such a way that a few insertions, deletions or changes leave most places equal;
    the fingerprint samples symbols at shared times of the walk. The edit replaces the
    last quarter of a text (rounded down) by as many first characters of the next
    document's, or all it has. Documents follow by id, nulls first, then by a hash of the
    text; the first comes after the last.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint``, and
    ``near_edited`` and ``near_next``: the ``likeness`` of the fingerprint to those of
    the edited text and of the next document. A null text counts as empty; the
    fingerprints of empty texts equal each other and are unlike all others.

    Documents are dealt in stretches of consecutive ids; the first one of each
    stretch also goes to the stretch before, so each text crosses the network once.
    """
    ship_package(docs.sparkSession)
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    shares = [i / stretches for i in range(1, stretches)]
    splits = sorted({int(s) for s in docs.stat.approxQuantile("doc_id", shares, 0.2 / stretches)})
    stretch = range_of(order, splits)
    firsts = docs.groupBy(stretch.alias("s")).agg(F.min(order).alias("first")).orderBy("s").collect()
    before = F.lit(None).cast("int")
    for earlier, row in zip([firsts[-1:][0], *firsts] if firsts else [], firsts):
        before = F.when(order == row["first"], earlier["s"]).otherwise(before)
    own = F.struct(stretch.alias("stretch"), F.lit(False).alias("guest"))
    guest = F.when(before.isNotNull(), F.struct(before.alias("stretch"), F.lit(True).alias("guest")))
    text = F.coalesce("text", F.lit(""))
    packed = docs.select("doc_id", F.xxhash64(text).alias("key"), text.alias("text")).mapInArrow(_packed, "doc_id bigint, key bigint, packed binary")
    dealt = packed.select("*", F.explode(F.array_compact(F.array(own, guest))).alias("to"))
    dealt = dealt.select("doc_id", "key", "packed", "to.*").repartition("stretch")
    dealt = dealt.sortWithinPartitions("stretch", "guest", F.col("doc_id").asc_nulls_first(), "key")
    return dealt.select("doc_id", "packed", "guest").mapInArrow(_fingerprints(most_chars), SCHEMA)


def _pairs(key: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with equal (sorted) keys, about ``most`` at a time."""
    later = np.searchsorted(key, key, side="right") - np.arange(len(key)) - 1
    total = np.cumsum(later)
    low = 0
    while low < len(key):
        high = max(low + 1, int(np.searchsorted(total, total[low] - later[low] + most, side="right")))
        n = later[low:high]
        left = np.repeat(np.arange(low, low + len(n)), n)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        low = high


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    """The places of each fingerprint, from three bytes for every four of them."""
    octets = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, 3).astype(np.uint32)
    four = octets[:, :1] << 16 | octets[:, 1:2] << 8 | octets[:, 2:]
    return (four >> np.array([18, 12, 6, 0], np.uint32) & 63).astype(np.uint8).reshape(-1, PLACES)


def _links(least_likeness: float):
    """Spanning trees of the near copies inside each run of equal keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, 1 << 16):
            key, node, part, diagonal = (rows.column(c).to_numpy() for c in ("key", "node", "part", "diagonal"))
            places, parent = _unpack(rows.column("packed")), np.arange(len(key))
            for left, right in _pairs(key, 1 << 17):
                # Pairs that are linked already need no comparison.
                apart = (diagonal[left] | (part[left] != part[right])) & (roots(parent, left) != roots(parent, right))
                left, right = left[apart], right[apart]
                near = np.count_nonzero(places[left] == places[right], axis=1) >= least_likeness * PLACES
                unite(parent, left[near], right[near])
            top = roots(parent, parent)
            low = top != np.arange(len(key))
            yield pa.RecordBatch.from_arrays([pa.array(node[low]), pa.array(node[top[low]])], ["a", "b"])

    return run


def _bucket_links(some: DataFrame, bands: range, least_likeness: float, block_rows: int) -> DataFrame:
    """Links between fingerprints (``node, packed``) that meet in the buckets of ``bands``."""
    codes = [F.conv(F.hex(F.substring("packed", 3 * i + 1, 3)), 16, 10).cast("bigint") + (i << 24) for i in bands]
    banded = some.select("node", F.explode(F.array(*codes)).alias("bucket"))
    # Fingerprints go only where others do. No bucket has more than its band's share of all rows.
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    keyed = split_buckets(materialize(banded.join(shared.hint("merge"), "bucket"), "banded"), block_rows)
    keyed = keyed.join(some, "node").select("key", "node", "packed", "part", "diagonal")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(least_likeness), "a bigint, b bigint")
    # Written first, so that no task runs two Python workers at once.
    return settled(links)


def group_near_copies(prints: DataFrame, least_likeness: float = 0.5, *, block_rows: int = 4096) -> DataFrame:
    """Add ``class_id`` to fingerprints (``doc_id, fingerprint`` and any others): the group of near copies.

    Two texts are linked if their ``likeness`` is at least ``least_likeness``: they
    share a whole band, and that share of all places. Equal fingerprints are merged
    first; the rest meet in the buckets of all their bands, a few bands at a time. A
    bucket of over ``block_rows`` fingerprints is compared block against block in tasks
    of their own; no link is left out.

    A class is named by the smallest id reachable over links. A row without an id gets
    the class of its fingerprint, null if no row with an id has it.
    """
    ship_package(prints.sparkSession)
    with shuffles_released(prints.sparkSession):
        prints = materialize(prints, "fingerprints")
        nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
        # Only empty texts have blanks. The symbols are those of Base64 but for one.
        packed = F.unbase64(F.translate("fingerprint", "-", "/")).alias("packed")
        some = nodes.where("node is not null and fingerprint not like '.%'").select("node", packed)
        parts = [range(i, i + BANDS_AT_ONCE) for i in range(0, PLACES // BAND, BANDS_AT_ONCE)]
        reach = components(reduce(DataFrame.union, [_bucket_links(some, bands, least_likeness, block_rows) for bands in parts]))
    classes = nodes.join(reach, "node", "left").select(F.col("fingerprint").alias("f"), F.coalesce("component", "node").alias("class_id"))
    return prints.join(classes, F.col("fingerprint") == F.col("f")).select(*prints.columns, "class_id")
