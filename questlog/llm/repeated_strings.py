"""Strings that a corpus has held before, found on Burrows-Wheeler transforms, and texts without them.

Two equal strings of ``least`` bytes have the same smallest hash of ``ANCHOR``-byte
strings inside them. Texts are therefore cut into pieces whose windows share that
key; only pieces whose key occurs again are compared, those of one key together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.common import whole_runs
from questlog.operators.components import settled
from questlog.session import ship_package

ANCHOR = 32
#: Bytes of text that a task works on at a time; their hashes fit a processor's cache.
STRETCH = 1 << 16
#: Bytes of pieces that a task remembers, so as to send each of them once.
REMEMBERED = 1 << 25
_ODD = np.uint64(0x9E3779B97F4A7C15)


def anchors(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on."""
    found, size = (data.astype(np.uint64) + np.uint64(1)) * _ODD, 1
    while size < ANCHOR:
        found = found[:-size] * _ODD + found[size:]
        found ^= found >> np.uint64(31)
        size *= 2
    return found * _ODD


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` neighbours from each place on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true flags."""
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def pieces(data: np.ndarray, lengths: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of every longest run with one key, and that key, for texts that lie one after another."""
    if len(data) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = least_of(anchors(data), least - ANCHOR + 1).view(np.int64)
    inside = (np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data)) >= least)[: len(keys)]
    goes_on = inside[:-1] & inside[1:] & (keys[:-1] == keys[1:])
    first = np.flatnonzero(inside & ~np.append(False, goes_on))
    return first, np.flatnonzero(inside & ~np.append(goes_on, False)), keys[first]


def stretches(rows: Iterable[tuple], least: int) -> Iterator[list[tuple]]:
    """Deal texts (the last value of each row) in lots of about ``STRETCH`` bytes.

    A longer text is cut in stretches that share no window. Each comes as its row
    without the text, its start and its bytes.
    """
    lot, size = [], 0
    for *row, text in rows:
        for start in range(0, max(1, len(text) - least + 1), STRETCH):
            lot.append((row, start, text[start : start + STRETCH + least - 1]))
            size += len(lot[-1][2])
            if size >= STRETCH:
                yield lot
                lot, size = [], 0
    if lot:
        yield lot


def _table_rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            some = batch.slice(at, 1000)
            yield from zip(*(some.column(c).to_pylist() for c in names))


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))


def key_places(data: np.ndarray, lengths: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the keys of windows stand in texts that lie one after another, and those keys.

    A place is one if a window that holds it has no smaller hash.
    """
    if len(data) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, width = anchors(data), least - ANCHOR + 1
    keys = least_of(hashes, width)
    keys[np.repeat(np.cumsum(lengths), lengths)[: len(keys)] - np.arange(len(keys)) < least] = 0
    edge = np.zeros(width - 1, np.uint64)
    greatest = ~least_of(~np.concatenate([edge, keys, edge]), width)
    at = np.flatnonzero(hashes == greatest)
    return at, hashes[at].view(np.int64)


def _keys(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """How often each document has a key; stretches that repeat one without another between count it twice."""
    for lot in stretches(_table_rows(batches, "doc", "text"), least):
        data, lengths = _joined([text for _, _, text in lot])
        at, keys = key_places(data, lengths, least)
        doc = np.searchsorted(np.cumsum(lengths), at, side="right")
        goes_on = (keys[1:] == keys[:-1]) & (doc[1:] == doc[:-1])
        kept = ~np.concatenate([[False] * min(2, len(at)), goes_on[1:] & goes_on[:-1]])
        doc, keys = doc[kept], keys[kept]
        order = np.lexsort((keys, doc))
        doc, keys = doc[order], keys[order]
        new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (keys[1:] != keys[:-1]))[: len(keys)])
        times = np.diff(np.append(new, len(keys)))
        ids = np.array([row[0] for row, _, _ in lot], np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(ids[doc[new]]), pa.array(times)], ["key", "doc", "n"])


FOUND = "key bigint, doc bigint, twin bigint, start bigint, stop bigint, piece binary"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [*[pa.int64()] * 5, pa.binary()]
    names = [c.split()[0] for c in FOUND.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)], names)


def _cut(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Pieces with repeated keys, for texts in the order of the corpus.

    What a task still remembers is not sent again: later copies are spans without a piece.
    Windows with very frequent keys are pieces of their own, under the hash of all their bytes.
    """
    seen, held = {}, 0
    for lot in stretches(_table_rows(batches, "doc", "twin", "wanted", "frequent", "text"), least):
        data, lengths = _joined([text for _, _, text in lot])
        first, last, keys = pieces(data, lengths, least)
        wanted, frequent = (np.unique(np.array([k for row, _, _ in lot for k in row[i] or ()], np.int64)) for i in (2, 3))
        some = np.isin(keys, wanted)
        first, last, keys = first[some], last[some], keys[some]
        split = np.isin(keys, frequent)
        if split.any():
            single = np.repeat(first[split] - np.cumsum(np.append(0, last[split] - first[split] + 1))[:-1], last[split] - first[split] + 1)
            single += np.arange(len(single))
            hashes, own = anchors(data), np.zeros(len(single), np.uint64)
            for at in [*range(0, least - ANCHOR, ANCHOR), least - ANCHOR]:
                own = own * _ODD + hashes[single + at]
            first, last, keys = (np.concatenate([x[~split], y]) for x, y in ((first, single), (last, single), (keys, own.view(np.int64))))
            order = np.argsort(first)
            first, last, keys = first[order], last[order], keys[order]
        texts = np.searchsorted(np.cumsum(lengths), first, side="right")
        before = np.cumsum(lengths) - lengths
        whole, out, again = data.tobytes(), [], np.zeros(len(data) + 1, np.int64)
        if held > REMEMBERED:
            seen, held = {}, 0
        for a, b, key, text in zip(first.tolist(), (last + least).tolist(), keys.tolist(), texts.tolist()):
            (doc, twin, *_), start, _ = lot[text]
            start += a - int(before[text])
            piece = whole[a:b]
            earlier = seen.setdefault(piece, (doc, twin, start))
            if earlier == (doc, twin, start):
                out.append((key, doc, twin, start, start + b - a, piece))
                held += b - a
            else:
                again[a] += 1
                again[b] -= 1
        yield _batch(out)
        yield _batch(list(_spans(np.cumsum(again[:-1]) > 0, before, [(*row[:2], start) for row, start, _ in lot])))


def _spans(covered: np.ndarray, before: np.ndarray, places: list[tuple]) -> Iterator[tuple]:
    """Covered bytes of texts that lie one after another, as spans of the documents that have them.

    Their key is the document, which spreads them.
    """
    covered, cuts = covered.copy(), np.zeros(len(covered) + 1, bool)
    cuts[before] = True
    starts = np.flatnonzero(covered & (cuts[:-1] | ~np.append(False, covered[:-1])))
    ends = np.flatnonzero(covered & (cuts[1:] | ~np.append(covered[1:], False))) + 1
    for a, b, at in zip(starts.tolist(), ends.tolist(), (np.searchsorted(before, starts, side="right") - 1).tolist()):
        doc, twin, start = places[at]
        start += a - int(before[at])
        yield doc, doc, twin, start, start + b - a, None


def rotation_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of a text in the order of their first ``depth`` symbols or more; symbols have nine bits."""
    word, size = np.zeros(len(symbols), np.int64), 7
    for i in range(size):
        word = word << 9 | np.roll(symbols, -i)
    order = np.argsort(word)
    slots, sorted_keys = np.arange(len(symbols)), word[order]
    rank = np.empty(len(symbols), np.int64)
    while True:
        new = np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(slots)]
        # Equal rotations have the rank of their first slot.
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        alone = new & np.append(new[1:], True)[: len(slots)]
        slots = slots[~alone]
        if size >= depth or not len(slots):
            return order
        at = order[slots]
        keys = rank[at] * len(symbols) + rank[(at + size) % len(symbols)]
        by = np.argsort(keys)
        order[slots], sorted_keys = at[by], keys[by]
        size *= 2


def prefix_groups(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rotations, and which of them differ from the one before in their first ``least`` symbols.

    Intervals of rotations that begin alike are widened breadth first: each symbol that
    stands before some of them gives the interval that begins with it. Where such an
    interval ends for the first time, the common prefix is as long as the string before
    it was widened. So common prefixes come by increasing length, up to ``least``.
    """
    order, n = rotation_order(symbols, least), len(symbols)
    transform = symbols[order - 1]
    back = np.empty(n, np.int64)
    back[np.argsort(transform, kind="stable")] = np.arange(n)
    # Stretches of one symbol are looked at as a whole.
    changes = np.append(True, transform[1:] != transform[:-1])
    stretch, start = np.cumsum(changes) - 1, np.flatnonzero(changes)
    end, symbol = np.append(start[1:], n) - 1, transform[start]
    column = np.argsort(symbol, kind="stable")
    before, after = np.full(len(start), -1), np.full(len(start), n)
    same = symbol[column[1:]] == symbol[column[:-1]]
    before[column[1:][same]], after[column[:-1][same]] = column[:-1][same], column[1:][same]
    differs = np.zeros(n + 1, bool)
    differs[[0, n]] = True
    low, high = np.array([0]), np.array([n - 1])
    for _ in range(least):
        from_, to = stretch[low], stretch[high]
        size = to - from_ + 1
        at = np.repeat(from_ - np.cumsum(size) + size, size) + np.arange(size.sum())
        first, last = before[at] < np.repeat(from_, size), after[at] > np.repeat(to, size)
        first = np.sort(back[np.maximum(start[at], np.repeat(low, size))[first]])
        last = np.sort(back[np.minimum(end[at], np.repeat(high, size))[last]])
        new = ~differs[last + 1]
        low, high = first[new], last[new]
        differs[high + 1] = True
        if not len(low):
            break
    return order, differs[:-1]


def repeated_windows(texts: list[bytes], places: np.ndarray, least: int) -> np.ndarray:
    """Which bytes of joined texts, each with a zero after it, are in windows that also lie at a smaller place.

    ``places`` numbers the bytes of all texts in the order of the corpus.
    """
    data = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(lengths) - 1
    symbols = data.astype(np.int64) + 1
    symbols[ends] = 0
    order, differs = prefix_groups(symbols, least)
    inside = np.repeat(ends, lengths)[order] - order >= least
    group, at = np.cumsum(differs)[inside], order[inside]
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    later = at[places[at] > np.repeat(np.minimum.reduceat(places[at], start), np.diff(np.append(start, len(group))))] if len(at) else at
    change = np.zeros(len(data) + 1, np.int64)
    change[later] += 1
    change[later + least] -= 1
    return np.cumsum(change[:-1]) > 0


def _compare(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Spans of the pieces of each key that lie earlier in the corpus, too."""
    small = (batch.slice(at, 1000) for batch in batches for at in range(0, batch.num_rows, 1000))
    for table in whole_runs(small, 1000):
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("doc", "twin", "start", "stop", "piece", "key"))), key=lambda r: r[:3])
        out, seen, sizes = [], {}, {}
        for doc, twin, start, stop, piece, key in rows:
            if piece is None or seen.setdefault(piece, (doc, twin, start, key)) != (doc, twin, start, key):
                if piece is None or seen[piece][:3] != (doc, twin, start):
                    out.append((key, doc, twin, start, stop, None))
            else:
                sizes[key] = sizes.get(key, 0) + 1
        alone = [piece for piece, place in seen.items() if sizes[place[3]] == 1]
        data, lengths = _joined(alone)
        at, _ = key_places(data, lengths, least)
        # A piece repeats a window of its own only if its key stands in it twice.
        times = np.bincount(np.searchsorted(np.cumsum(lengths), at, side="right"), minlength=len(alone))
        differ = {piece for piece, n in zip(alone, times.tolist()) if n < 2}
        compared = [(piece, place) for piece, place in seen.items() if piece not in differ]
        if compared:
            texts, places = zip(*compared)
            documents = {d: i for i, d in enumerate(sorted({p[:2] for p in places}))}
            lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
            before = np.cumsum(lengths) - lengths
            origin = np.array([(documents[p[:2]] << 40) + p[2] for p in places]) - before
            covered = repeated_windows(list(texts), np.repeat(origin, lengths) + np.arange(lengths.sum()), least)
            out += _spans(covered, before, [p[:3] for p in places])
        yield _batch(out)


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans, which may overlap."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            out = []
            for twin, text, spans in zip(*(some.column(c).to_pylist() for c in ("twin", "text", "found"))):
                kept, merged, end = [], [], 0
                for a, b in sorted((s["start"], s["stop"]) for s in spans or () if s["twin"] == twin):
                    if merged and a <= end:
                        merged[-1]["stop"] = end = max(end, b)
                    else:
                        kept.append(text[end:a])
                        merged.append({"start": a, "stop": b})
                        end = b
                out.append((len(text), merged, b"".join([*kept, text[end:]])))
            sizes, spans, kept = zip(*out)
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
            )


def _repeated_keys(keys: DataFrame, most_rows: int) -> DataFrame:
    """For each document the keys that occur more than once, and those of them with over ``most_rows`` occurrences.

    Fewer than a thousand keys can hold over a thousandth of all rows each. They are
    broadcast, and their rows stay spread; the others are joined by key.
    """
    counts = settled(keys.groupBy("key").agg(F.sum("n").alias("times")).where("times > 1"))
    share = (counts.agg(F.sum("times")).first()[0] or 0) // 1000
    hot = counts.where(F.col("times") > share).select(F.col("key").alias("hot"), F.col("times").alias("hot_times"))
    rest = counts.where(F.col("times") <= share).select(F.col("key").alias("to"), "times")
    rows = keys.join(F.broadcast(hot), F.col("key") == F.col("hot"), "left")
    rows = rows.withColumn("to", F.when(F.col("hot").isNull(), F.col("key")).otherwise(F.xxhash64("key", "doc")))
    rows = rows.join(rest, "to", "left").withColumn("all", F.coalesce("hot_times", "times")).where(F.col("all").isNotNull())
    frequent = F.collect_list(F.when(F.col("all") > most_rows, F.col("key")))
    return settled(rows.groupBy("doc").agg(F.collect_list("key").alias("wanted"), frequent.alias("frequent")))


def remove_repeats(docs: DataFrame, least: int = 100, *, most_rows: int = 1 << 14) -> DataFrame:
    """Remove from every text (``doc_id, text``) the strings of ``least`` bytes that the corpus has held before.

    A string has been held before if it also starts in a document with a smaller id or
    earlier in the same one. Every byte that such a string covers goes, so the first
    copy of a passage stays. All strings are judged on the texts as they came, and none
    reaches from one document into the next.

    Returns ``doc_id, n_bytes, removed`` (spans of bytes, each as long as possible) and
    ``kept``, the bytes that are left; a cut may split a character. A null text counts as
    empty, and a null id comes before all others. Rows that repeat both id and text are
    one document with one result.

    Pieces under a key that occurs over ``most_rows`` times are compared window by
    window, so that no task gets more than that many different pieces of one key.
    """
    if least <= ANCHOR:
        raise ValueError(f"strings must be longer than {ANCHOR} bytes")
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), F.xxhash64(text).alias("twin"), text.alias("text"))
    keys = rows.select("doc", "text").mapInArrow(partial(_keys, least=least), "key bigint, doc bigint, n bigint")
    wanted = _repeated_keys(keys, most_rows)

    # Both joins read the same shuffled texts. A fixed order makes a task that runs again send the same pieces.
    texts = rows.repartition("doc")
    cut = texts.join(wanted.hint("shuffle_hash"), "doc").sortWithinPartitions("doc", "twin")
    cut = cut.select("doc_id", "doc", "twin", "wanted", "frequent", "text")
    found = cut.mapInArrow(partial(_cut, least=least), FOUND).repartition("key").sortWithinPartitions("key")
    spans = found.mapInArrow(partial(_compare, least=least), FOUND).groupBy("doc").agg(F.collect_list(F.struct("twin", "start", "stop")).alias("found"))
    return texts.join(spans.hint("shuffle_hash"), "doc", "left").select("doc_id", "twin", "text", "found").mapInArrow(
        _without, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"
    )
