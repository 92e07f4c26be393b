"""Rearranged texts against a plain cut, whitened vectors against floating-point algebra. All rows are made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from questlog.llm import fill_in_middle, whitening

ODD = [(1, None), (2, ""), (3, " \n\t"), (None, "ciao"), (5, "a <S> b"), (6, "è 漢字 \U0001f600 " * 900), (7, "x" * 70_000), (7, "x" * 70_000)]


def made_texts(n):
    rng = random.Random(6)
    return [(10 + i, "".join(rng.choice("ab è漢\U0001f600<>PSM\n") for _ in range(rng.randrange(2000)))) for i in range(n)]


def plain_cut(doc_id, text, units):
    text = text or ""
    draws = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, plain, spm = (int(draws[i : i + 8], 16) for i in (0, 8, 16, 24))
    found = units(text)
    if not text or plain % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(found), "plain", None, None, text
    low, high = sorted((a % (len(found) + 1), b % (len(found) + 1)))
    prefix, middle, suffix = "".join(found[:low]), "".join(found[low:high]), "".join(found[high:])
    if spm % 100 < 20:
        return len(found), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(found), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


UNITS = {
    "char": list,
    "line": lambda t: re.findall(r"[^\n]*\n|[^\n]+", t),
    "word": lambda t: re.findall(r"^[\t-\r ]*[^\t-\r ]*[\t-\r ]*|[^\t-\r ]+[\t-\r ]*", t) if t else [],
}


@pytest.mark.parametrize("unit", UNITS)
def test_middles_are_cut_where_a_plain_count_says_and_come_back(spark, unit):
    rows = ODD + made_texts(400)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, output string")
    found = fill_in_middle.rearrange_texts(docs, unit=unit).withColumn("back", fill_in_middle.restored_text(F.col("form"), F.col("output"))).collect()

    def key(row):
        return tuple(map(str, row))

    expected = sorted([(i, *plain_cut(i, t, UNITS[unit]), t or "") for i, t in rows], key=key)
    assert sorted((tuple(r) for r in found), key=key) == expected
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_no_texts_give_no_middles(spark):
    assert fill_in_middle.rearrange_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_whitened_vectors_equal_floating_point_algebra(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 12)) @ np.diag(np.linspace(3, 0.2, 12)) @ rng.normal(size=(12, 12)) / 9
    rows = [(i, v.tolist(), "x") for i, v in enumerate([*vectors, *vectors[:200], vectors[0]])]
    odd = [(900_000, None, "x"), (900_001, [None] * 12, "x"), (900_002, [float("nan")] * 12, "x"), (900_003, [float("-inf")] * 12, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, component string")
    found = whitening.whiten_embeddings(table).toPandas()
    assert len(found) == 4 * len(rows) and set(found.n) == {700}
    x = np.floor(256 * vectors)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 5):
        own = found[found.component == k].sort_values("vec_id")
        expected = (x - x.mean(0)) @ axes[:, -k] / np.sqrt(values[-k])
        got = own.whitened.to_numpy()[:700]
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-9)
        assert own.explained.iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        whole = x.astype(int).astype(object)
        assert [int(d) for d in own.deviation[:700]] == ((700 * whole - whole.sum(0)) ** 2).sum(1).tolist()
    assert found.identity_error.max() < 1e-9


def test_repeated_and_missing_variances(spark):
    corners = [[a, b, c, 0.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    table = spark.createDataFrame(list(enumerate(corners + [[0.0]])), "vec_id bigint, embedding array<double>")
    found = whitening.whiten_embeddings(table).toPandas()
    # The fourth dimension never varies, and the short vector ends in zeros.
    assert len(found) == 27 and found.identity_error.max() < 1e-9 and np.allclose(found.explained, 1 / 3)
    for rows in ([], [(1, None)], [(1, [])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        assert whitening.whiten_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).count() == 0


def test_large_entries_stay_exact():
    y = np.array([[2**40, -3], [5, 2**41 + 1]])
    assert whitening.gram(y).tolist() == (y.astype(object).T @ y.astype(object)).tolist()


def test_polynomials_and_roots():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 0]], object)
    assert whitening.polynomial_modulo(matrix, 101) == [0, 3, 97, 1]
    assert [whitening.roots_above([0, 3, -4, 1], at) for at in (-1, 0, 1, 2, 3)] == [3, 2, 1, 1, 0]
    assert [float(r) for r in whitening.largest_roots([0, 3, -4, 1], 4, 4)] == pytest.approx([3, 1])
    assert [float(r) for r in whitening.largest_roots([4, -4, 1], 4, 4)] == [2, 2]
