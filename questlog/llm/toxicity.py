"""Toxicity scores that see through disguised spelling."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.operators.components import settled
from questlog.session import ship_package

LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœ"
#: Symbols of the language model: 0 stands between words, the last one for any other letter.
SYMBOLS = 64
CODE = {c: i for i, c in enumerate(LETTERS, 1)}

#: Letters that digits and signs stand for.
LEET = {"4": "a", "@": "a", "8": "b", "3": "e", "€": "e", "6": "g", "9": "g", "1": "il", "!": "i", "|": "il", "0": "o", "5": "s", "$": "s", "7": "t", "+": "t", "2": "z"}

_SIGNS = re.escape("".join(LEET))
#: What can be read in more than one way: a sign that stands for a letter, a doubled letter, a gap inside.
AMBIGUOUS = re.compile(rf"[{_SIGNS}]|([^\W\d_])\1|\w[-._*~/ ]+\w")
#: Signs after a word that never stand for a letter of it.
AFTER = ".,;:?!\"')]}>"
#: Numbers, prices and dates, which mean what they say: no letters, but digits.
NUMBER = re.compile(r"(?:[\W_]*\d)+[\W_]*")
#: Two single letters in a row come before any longer run.
SINGLES = re.compile(r" \S \S(?!\S)")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
WORD = re.compile(r"[^\W\d_]+")
#: Cost, in nats, of reading a sign as a letter, a sign or gap as a word's end, a letter written twice as one or
#: one written more often as two.
SWAP, BREAK, TWICE = 1.0, 2.0, 1.5

#: Letters of a word's start that count as a feature of their own.
STEM = 5


class Restorer:
    """Finds the likeliest text behind a disguised one, by a character trigram model."""

    def __init__(self, trigrams: np.ndarray):
        n = trigrams.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
        one = (n.sum((0, 1)) + 1) / (n.sum() + SYMBOLS)
        two = (n.sum(0) + 5 * one) / (n.sum((0, 2))[:, None] + 5)
        self.cost = -np.log((n + 5 * two) / (n.sum(2)[:, :, None] + 5)).astype(np.float32)

    def lattice(self, text: str, whole: bool = False) -> Iterator[list[tuple[str, float]]]:
        """For each character its readings: a letter, a space or nothing, with their costs.

        In a ``whole`` word neither signs nor gaps end it.
        """
        ends = [] if whole else [(" ", BREAK)]
        for i, c in enumerate(text):
            if c in LEET:
                yield [*((x, SWAP) for x in LEET[c]), *ends]
            elif not c.isalpha():
                yield [("", SWAP), *ends] if c in "-._*~/ " else [(" ", 0.0)]
            elif text[i - 1 : i] != c:
                yield [(c, 0.0)]
            elif text[i - 2 : i] == c + c:
                yield [("", 0.0)]
            else:
                yield [("", 0.0), (c, TWICE)] if text[i + 1 : i + 2] == c else [("", TWICE), (c, 0.0)]

    def restore(self, text: str, whole: bool = False) -> str:
        """The cheapest path through the lattice (Viterbi), in lower case."""
        best = {(0, 0): (0.0, None)}
        for readings in self.lattice(text.lower(), whole):
            after: dict = {}
            for (a, b), (cost, path) in best.items():
                for letter, price in readings:
                    if letter:
                        code = 0 if letter == " " else CODE.get(letter, SYMBOLS - 1)
                        state, total, way = (b, code), cost + price + float(self.cost[a, b, code]), (path, letter)
                    else:
                        state, total, way = (a, b), cost + price, path
                    if state not in after or total < after[state][0]:
                        after[state] = (total, way)
            best = after
        _, path = min(((cost + float(self.cost[a, b, 0]), path) for (a, b), (cost, path) in best.items()), key=lambda x: x[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def words(self, token: str) -> list[str]:
        """The words of a token as written and as restored, and the stems of long ones.

        A sign or gap may end a word or belong to it, as in "hat3", so both are tried.
        """
        found = WORD.findall(token)
        if AMBIGUOUS.search(token) and not NUMBER.fullmatch(token):
            found += WORD.findall(self.restore(token))
            bare = token.rstrip(AFTER)
            if not bare.isalpha() and AMBIGUOUS.search(bare):
                joined = self.restore(bare, whole=True)
                found += WORD.findall(joined) + WORD.findall(self.restore(joined))
        return list(dict.fromkeys(found + [w[:STEM] + "*" for w in found if len(w) > STEM]))

    def tokens(self, text: str) -> list[str]:
        """Lower-case tokens of a text; letters spelled out with spaces make one token."""
        text = text.lower()
        return text.split() + (SPACED.findall(text) if SINGLES.search(text) else [])


class Lexicon(dict):
    """Caches what a token stands for: the entries of ``known`` among its words."""

    def __init__(self, restorer: Restorer, known: dict[str, int], most: int = 300_000):
        super().__init__()
        self.restorer, self.known, self.most = restorer, known, most

    def __missing__(self, token: str) -> tuple[int, ...]:
        found = tuple(self.known[w] for w in self.restorer.words(token) if w in self.known)
        if len(self) >= self.most:
            self.clear()
        if len(token) <= 64:
            self[token] = found
        return found

    def count(self, text: str) -> tuple[Counter, int]:
        """How often each entry occurs, and the number of tokens."""
        tokens = self.restorer.tokens(text)
        hits = [found for found in map(self.__getitem__, tokens) if found]
        return Counter(i for found in hits for i in found), len(tokens)


def _trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.array([CODE.get(chr(c), SYMBOLS - 1 if chr(c).isalpha() else 0) for c in range(1 << 16)], np.int32)
    total = np.zeros(SYMBOLS**3, np.int64)

    def add(text: str) -> None:
        x = table[np.minimum(np.frombuffer(text.lower().encode("utf-32-le"), np.uint32), (1 << 16) - 1)]
        total[:] += np.bincount((x[:-2] * SYMBOLS + x[1:-1]) * SYMBOLS + x[2:], minlength=SYMBOLS**3)

    held, size = [""], 0
    for batch in batches:
        for text in batch.column("text").to_pylist():
            held.append(text or "")
            size += len(held[-1])
            if size > 1 << 21:
                add("  ".join([*held, ""]))
                held, size = [""], 0
    add("  ".join([*held, ""]))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["i", "n"])


def fit_restorer(docs: DataFrame) -> Restorer:
    """Count character trigrams over all texts; at most ``SYMBOLS ** 3`` sums reach the driver."""
    ship_package(docs.sparkSession)
    sums = docs.select("text").mapInArrow(_trigrams, "i bigint, n bigint").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
    trigrams = np.zeros(SYMBOLS**3, np.int64)
    trigrams[sums["i"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return Restorer(trigrams)


def _word_counts(restorer: Restorer, known: set[str] | None):
    """Labelled texts of either kind that hold each word; only those of ``known``, if given."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = lru_cache(1 << 16)(restorer.words)
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {w for token in set(restorer.tokens(text or "")) for w in words_of(token)}
                counts[toxic].update(words if known is None else words & known)
        for toxic, found in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64()), pa.array([toxic] * len(found), pa.int32())], ["word", "n", "toxic"])

    return run


def odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log of how much likelier a toxic text holds a word; 0 for words of fewer than two toxic texts."""
    ratio = np.log((toxic + 0.1) / (n_toxic + 1)) - np.log((clean + 0.1 * n_clean / max(1, n_toxic)) / (n_clean + 1))
    return np.where(toxic < 2, 0.0, np.maximum(0.0, ratio))


class Scorer:
    """A logistic model over the toxic words that a text holds."""

    def __init__(self, restorer: Restorer, words: list[str], toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]):
        self.restorer, self.words, self.toxic, self.clean, self.totals = restorer, words, toxic, clean, totals
        self.odds = odds(toxic, clean, *totals)
        self.weights = np.zeros(6)

    def lexicon(self) -> Lexicon:
        return Lexicon(self.restorer, {w: i for i, w in enumerate(self.words)})

    def features(self, lexicon: Lexicon, text: str, label: int | None = None) -> np.ndarray:
        """What is scored. With a label, the text is left out of the counts it was part of."""
        found, n = lexicon.count(text)
        i, times = np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))
        value = self.odds[i]
        if label is not None:
            value = odds(self.toxic[i] - label, self.clean[i] - (1 - label), self.totals[0] - label, self.totals[1] - (1 - label))
        mass = float((value * times).sum())
        return np.array([1.0, value.sum() / 10, np.log1p(mass), 10 * mass / (n + 20), np.log1p(n), value.max(initial=0.0)])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Newton steps on the regularised logistic loss."""
        ridge = np.diag([1e-3, *[1.0] * (x.shape[1] - 1)])
        for _ in range(50):
            p = self.score(x)
            slope = x.T @ (p - y) + ridge @ self.weights
            self.weights -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, slope)


def fit_scorer(docs: DataFrame, labels: DataFrame, *, most_rows: int = 20_000, least_odds: float = 1.0) -> Scorer:
    """Learn from ``labels`` (``doc_id, toxic``), of which at most ``most_rows`` are drawn by a hash of their id.

    The language model counts all ``docs``. Labels other than 0 and 1 are passed over.
    """
    spark = docs.sparkSession
    restorer = fit_restorer(docs)
    drawn = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("id"), "id").limit(most_rows).toPandas()
    drawn = spark.createDataFrame(drawn.drop_duplicates("id"), "id bigint, toxic int")
    drawn = drawn.select(F.col("id").alias("doc_id"), F.col("toxic").alias("label"))
    # No more texts than labels drawn, unless ids repeat; read from the corpus once.
    rows = settled(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("label").alias("toxic")))

    def counted(some: DataFrame, known: set[str] | None) -> DataFrame:
        return some.mapInArrow(_word_counts(restorer, known), "word string, n bigint, toxic int").groupBy("word").agg(F.sum("n").alias("n"))

    toxic = counted(rows.where("toxic = 1"), None).where("n > 1").toPandas().set_index("word")["n"].sort_index()
    clean = counted(rows.where("toxic = 0"), set(toxic.index)).toPandas().set_index("word")["n"].reindex(toxic.index, fill_value=0)
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    totals = sizes.get(1, 0), sizes.get(0, 0)
    keep = odds(toxic.to_numpy(), clean.to_numpy(), *totals) > least_odds
    scorer = Scorer(restorer, list(toxic.index[keep]), toxic.to_numpy()[keep], clean.to_numpy()[keep], totals)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = scorer.lexicon()
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist())
            found = [scorer.features(lexicon, text or "", label).tolist() for text, label in pairs]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("toxic")], ["x", "toxic"])

    seen = rows.mapInArrow(features, "x array<double>, toxic int").toPandas()
    if len(seen):
        scorer.fit(np.stack(seen["x"]), seen["toxic"].to_numpy(np.float64))
    return scorer


def score_toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Score whole texts (``doc_id, text``): ``doc_id, score`` from 0 to 1, higher when toxicity is likelier.

    Null texts count as empty and get the score of a text without words. Without any
    label to learn from, every score is 0.5. Repeated rows repeat in the result.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = scorer.lexicon()
        for batch in batches:
            found = [scorer.features(lexicon, text.as_py() or "") for text in batch.column("text")]
            scores = scorer.score(np.stack(found)) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def keep_clean(docs: DataFrame, scorer: Scorer, least_score: float) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least_score``, decided where they lie."""
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = scorer.lexicon()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):  # small batches keep the way back short of memory
                some = batch.slice(at, 1000)
                found = [scorer.features(lexicon, text.as_py() or "") for text in some.column("text")]
                yield some.filter(pa.array(scorer.score(np.stack(found)) < least_score))

    return docs.mapInArrow(run, docs.schema)
