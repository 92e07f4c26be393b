"""SentencePiece encoding as a shortest path through a weighted transducer, and decoding."""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from questlog.session import ship_package

SPACE = "▁"
#: Entries that each memory of a task may hold: about 20 MB, as only short texts are kept.
REMEMBERED = 100_000
UNIGRAM, BPE = 1, 2
#: A word with the spaces before it.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


class Transducer:
    """The pieces of a model as arcs from text to ids, each with a cost.

    A text is read from left to right; its encoding is the path of least total cost
    (the tropical semiring adds costs along a path and takes the least of all). In a
    unigram model an arc costs its piece's negative log probability. In a BPE model
    an arc is free after the pieces that may precede it and closed after others: two
    pieces may stand together if merging their joint text gives these two again, and
    only the encoding of a text has all neighbours so, which makes it the one open
    path. Characters without a piece take a path of byte pieces.
    """

    def __init__(self, model: bytes):
        self.model = model
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.bpe = proto.trainer_spec.model_type == BPE
        if not self.bpe and proto.trainer_spec.model_type != UNIGRAM:
            raise ValueError("only unigram and BPE models have pieces to compose")
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.normalise = None
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            self.normalise = SentencePieceProcessor(model_proto=model).normalize
        kinds = [(i, p.piece, p.score, p.type) for i, p in enumerate(proto.pieces)]
        self.ids = {piece: i for i, piece, _, kind in kinds if kind in (NORMAL, USER_DEFINED)}
        self.scores = {piece: score for _, piece, score, kind in kinds if kind in (NORMAL, USER_DEFINED)}
        self.unknown = next(i for i, _, _, kind in kinds if kind == UNKNOWN)
        self.bytes = {int(piece[1:-1], 16): i for i, piece, _, kind in kinds if kind == BYTE}
        self.least = min(self.scores.values()) - 10
        # The arcs that leave a position share their first characters; an empty key holds the id.
        self.arcs: dict = {}
        for piece, i in self.ids.items():
            node = self.arcs
            for c in piece:
                node = node.setdefault(c, {})
            node[""] = i
        surface = [
            bytes([int(piece[1:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(SPACE, " ").encode()
            for _, piece, _, kind in kinds
        ]
        self.sizes = np.array(list(map(len, surface)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(surface), np.uint8)
        self.built: dict[str, tuple] = {}
        self.may_follow: dict[int, bool] = {}
        # Ids of words after a single space, and of stretches with their spaces.
        self.known: dict[str, bytes] = {}
        self.seen: dict[str, bytes] = {}
        self.stretch = self._stretches()

    def _stretches(self) -> re.Pattern | None:
        """Cuts a text into stretches that no piece reaches across, so each can be encoded, and remembered, alone.

        Characters that are neighbours in some piece belong to one class. Spaces go
        with what follows them. None if a piece has a space after other characters.
        """
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            return None
        first: dict[str, str] = {}

        def top(c: str) -> str:
            while first.setdefault(c, c) != c:
                c = first[c]
            return c

        for piece in self.ids:
            for a, b in pairwise(piece.lstrip(SPACE)):
                first[top(a)] = top(b)
        classes = defaultdict(list)
        for c in first:
            classes[top(c)].append(re.escape(c))
        runs = [f"[{''.join(c)}]+" for c in sorted(classes.values(), key=len, reverse=True)]
        return re.compile(f"{SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+", re.DOTALL)

    def merges(self, piece: str) -> tuple[list[tuple[float, str, str]], bool]:
        """How a BPE model builds a piece: before each merge, its cost and the symbols at both ends.

        The neighbours with the best score merge first, from the left among equals.
        Also says whether the whole piece comes out.
        """
        parts, steps = list(piece), []
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores]
            cost, i = min(found, default=(float("inf"), 0))
            steps.append((cost, parts[0], parts[-1]))
            if not found:
                return steps, len(parts) == 1
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def open_after(self, before: str, piece: str) -> bool:
        """Whether no merge joins the end of ``before`` with the start of ``piece`` while each is built."""
        for x in (before, piece):
            if x and x not in self.built:
                self.built[x] = self.merges(x)
        right, complete = self.built[piece]
        if not before or not complete:
            return complete
        left = self.built[before][0]
        i = j = 0
        while True:
            (a, _, end), (b, start, _) = left[i], right[j]
            across = -self.scores[end + start] if end + start in self.scores else float("inf")
            if across < a and across <= b:
                return False
            if a <= b:
                i += 1
            else:
                j += 1
            if i == len(left) or j == len(right):
                return True

    def arcs_from(self, text: str, start: int) -> list[tuple[int, int]]:
        """Id and end of each piece that the text has at ``start``, short ones first; -1 for a character that has none."""
        node, found = self.arcs, []
        for end in range(start, len(text)):
            node = node.get(text[end])
            if node is None:
                break
            if "" in node:
                found.append((node[""], end + 1))
        return found if found and found[0][1] == start + 1 else [(-1, start + 1), *found]

    def cheapest_path(self, text: str) -> list[tuple[int, int]]:
        """The path of least total cost in a unigram model, by the best way to each position."""
        best = [(0.0, 0, 0), *[(float("inf"), 0, 0)] * len(text)]
        for start in range(len(text)):
            for i, end in self.arcs_from(text, start):
                cost = best[start][0] - (self.scores[text[start:end]] if i >= 0 else self.least)
                if cost < best[end][0]:
                    best[end] = cost, i, start
        path, end = [], len(text)
        while end:
            _, i, start = best[end]
            path.append((i, end))
            end = start
        return path[::-1]

    def open_path(self, text: str) -> list[tuple[int, int]]:
        """The one path of a BPE model without closed arcs, trying long pieces first."""
        may_follow, size = self.may_follow, len(text)
        start, before, path, left, dead = 0, 0, [], [], set()
        arcs = self.arcs_from(text, 0)
        while start < size:
            while arcs:
                i, end = arcs.pop()
                pair = before << 32 | i
                free = may_follow.get(pair) if i >= 0 <= before else None
                if free is None:
                    free = self.open_after(text[path[-2][1] if len(path) > 1 else 0 : start], text[start:end])
                    if i >= 0 <= before:
                        may_follow[pair] = free
                if free and end not in dead:
                    path.append((i, end))
                    left.append(arcs)
                    start, before = end, i
                    arcs = self.arcs_from(text, end) if end < size else []
                    break
            else:
                dead.add(start)
                path.pop()
                arcs = left.pop()
                before, start = path[-1] if path else (0, 0)
        if len(may_follow) > REMEMBERED:
            may_follow.clear()
        return path

    @staticmethod
    def remember(known: dict[str, bytes], text: str, ids: bytes) -> bytes:
        """Keep the ids of a short text for the next time."""
        if len(text) <= 32:
            if len(known) > REMEMBERED:
                known.clear()
            known[text] = ids
        return ids

    def stretch_ids(self, text: str) -> bytes:
        """Ids along the best path, as 32-bit integers."""
        found: list[int] = []
        for i, end in self.open_path(text) if self.bpe else self.cheapest_path(text):
            if i >= 0:
                found.append(i)
            elif self.bytes:
                found.extend(self.bytes[b] for b in text[end - 1].encode())
            elif found[-1:] != [self.unknown]:
                found.append(self.unknown)
        return array("i", found).tobytes()

    def word_ids(self, word: str) -> bytes:
        """Ids of a word with the spaces before it."""
        seen, keep = self.seen, self.remember
        stretches = self.stretch.findall(word) if self.stretch else [word]
        return b"".join([seen.get(s) or keep(seen, s, self.stretch_ids(s)) for s in stretches])

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        if not text:
            return b""
        known, own, keep = self.known, self.word_ids, self.remember
        if self.normalise is None and self.stretch and self.prefix and SPACE not in text and "  " not in f" {text} ":
            return b"".join([known.get(w) or keep(known, w, own(SPACE + w)) for w in text.split(" ")])
        text = self.normalise(text) if self.normalise else " " * self.prefix + text
        text = text.replace(" ", SPACE)
        return b"".join([own(w) for w in (WORD.findall(text) if self.stretch else [text])])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids that lie one after another, each up to its end.

        Bytes that make no character become replacement characters.
        """
        sizes = self.sizes[ids]
        after = np.cumsum(sizes)
        letters = self.letters[np.repeat(self.starts[ids] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)].tobytes()
        cuts = np.append(0, after)[ends].tolist()
        texts = [letters[a:b].decode("utf-8", "replace") for a, b in zip([0, *cuts], cuts)]
        return [t[1:] if self.prefix and t[:1] == " " else t for t in texts]


_compiled: dict[bytes, Transducer] = {}


def _encoded(model: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled.get(model) or _compiled.setdefault(model, Transducer(model))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                texts = [t or "" for t in some.column("text").to_pylist()]
                found = [transducer.encode(t) for t in texts]
                ids = np.frombuffer(b"".join(found), np.int32)
                ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                back = [a == b.replace(SPACE, " ") for a, b in zip(transducer.decode(ids, ends[1:]), texts)]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.ListArray.from_arrays(ends, ids), pa.array(back)], ["doc_id", "ids", "restored"])

    return run


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode whole texts (``doc_id, text``) with a SentencePiece model and decode them again.

    Returns ``doc_id, ids`` and ``restored``: whether decoding gives the text back. It
    does unless the model's normaliser changes the text; the sign that the model
    writes for a space counts as one. Null and empty texts have no ids. The model is
    read once, in the driver.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as file:
        model = file.read()
    return docs.select("doc_id", "text").mapInArrow(_encoded(model), "doc_id bigint, ids array<int>, restored boolean")
