"""Principal components of embeddings from an exact characteristic polynomial, and whitened vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators.components import settled
from questlog.session import ship_package

#: Decimal digits carried while components are solved for.
DIGITS = 80


def rounded_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, x``: each usable ``embedding`` as whole multiples of ``1 / scale``, rounded down.

    Vectors that are null or hold null, NaN or infinite entries are left out.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("bigint"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", x.alias("x"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of one width; short ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def gram(y: np.ndarray) -> np.ndarray:
    """Exact ``y.T @ y``, in floating point where all sums stay below 2**53."""
    if int(np.abs(y).max(initial=0)) ** 2 * len(y) < 2**53:
        return (y.T.astype(float) @ y.astype(float)).astype(np.int64).astype(object)
    return y.T.astype(object) @ y.astype(object)


def scatter(fit: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number ``n`` and sums ``S`` of the vectors ``x``, and the exact sum of ``(n x - S)(n x - S)'`` over ``n``.

    Each task centres its vectors near the mean before it multiplies them; the driver
    gets one number for each pair of dimensions.
    """
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"))
    total = {r["pos"]: int(r["s"]) for r in sums.collect()}
    sums, n = [total.get(i, 0) for i in range(width)], fit.count()
    middle = np.array([s // n for s in sums], np.int64)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(width)
        found = np.zeros((width, width), object)
        for batch in batches:
            found += gram(_rows(batch.column("x"), width) - middle)
        values = pa.array([Decimal(v) for v in found[upper]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), values], ["i", "j", "v"])

    matrix = np.zeros((width, width), object)
    for i, j, v in fit.mapInArrow(products, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v")).collect():
        matrix[i, j] = matrix[j, i] = int(v)
    rest = np.array([s - n * int(m) for s, m in zip(sums, middle)], object)
    return n, sums, n * matrix - np.outer(rest, rest)


def _is_prime(p: int) -> bool:
    """Whether an odd number below 2**32 is prime; these bases tell for all of them."""
    twos = (p - 1 & 1 - p).bit_length() - 1
    return all(pow(a, p - 1 >> twos, p) == 1 or any(pow(a, p - 1 >> k, p) == p - 1 for k in range(1, twos + 1)) for a in (2, 3, 5, 7))


def primes_over(bound: int) -> list[int]:
    """Primes below 2**31, largest first, whose product is over ``bound``."""
    found, product, p = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(p):
            found.append(p)
            product *= p
        p -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime, constant first.

    Similar eliminations bring the matrix to Hessenberg form, whose leading blocks have
    polynomials that follow from one another.
    """
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        swap = [k + 1, k + 1 + below[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(1)) % p
    polynomials = np.zeros((d + 1, d + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(d):
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        own = (weights[:, None] * polynomials[: k + 1] % p).sum(0)
        polynomials[k + 1] = (np.append(0, polynomials[k, :-1]) - own) % p
    return polynomials[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a whole positive semidefinite matrix, constant first.

    No coefficient is over ``(1 + trace / d) ** d``, so that many primes are taken. Spark
    works on the primes side by side, and remainders combine to the coefficients.
    """
    d = len(matrix)
    primes = primes_over(2 * (2 + int(np.trace(matrix)) // d) ** d)

    def remainders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))], ["p", "c"])

    parts = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(parts)
    found = rows.mapInArrow(remainders, "p bigint, c array<bigint>").collect()
    product = prod(primes)
    weights = [product // r["p"] * pow(product // r["p"], -1, r["p"]) for r in found]
    whole = [sum(w * c for w, c in zip(weights, column)) % product for column in zip(*(r["c"] for r in found))]
    return [c - product if 2 * c > product else c for c in whole]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are over ``at``: as often as the coefficients of the polynomial moved there change sign.

    By Descartes' rule that is exact where all roots are real, and counts repeated ones.
    """
    moved = list(polynomial)
    for low in range(len(moved) - 1):
        for i in range(len(moved) - 2, low - 1, -1):
            moved[i] += at * moved[i + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, trace: int, bits: int = 160) -> list[Fraction]:
    """The largest positive roots, repeated ones as often as they occur, with about ``bits`` bits each.

    Halves intervals that hold a root until they are that narrow.
    """
    degree, found = len(polynomial) - 1, []
    shift = max(0, bits - trace.bit_length())
    scaled = [c << shift * (degree - i) for i, c in enumerate(polynomial)]
    positive = roots_above(polynomial, 0)
    for k in range(min(count, positive)):
        low, high = 0, (trace << shift) + 1
        if found and roots_above(scaled, int(found[-1] * 2**shift) - 1) > k:
            found.append(found[-1])
            continue
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) > k else (low, middle)
        found.append(Fraction(high, 1 << shift))
    return found


def null_vector(matrix: np.ndarray, root: Fraction, others: list[np.ndarray]) -> np.ndarray:
    """Unit vector that ``matrix - root`` maps to nearly nothing, at right angles to ``others``.

    Inverse iteration with ``DIGITS`` digits: each solution of the nearly singular
    system leans further towards that vector.
    """
    d = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        size = Decimal(max(1, int(np.trace(matrix))))
        a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        a[np.arange(d), np.arange(d)] -= Decimal(root.numerator) / Decimal(root.denominator)
        a /= size
        order = np.arange(d)
        for k in range(d):
            top = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, top]], order[[k, top]] = a[[top, k]], order[[top, k]]
            if not a[k, k]:
                a[k, k] = Decimal(10) ** -DIGITS
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= a[k + 1 :, k, None] * a[k, k + 1 :]
        x = np.array([Decimal(1) / (i + 1 + len(others)) for i in range(d)], object)
        for _ in range(4):
            x = x[order]
            for k in range(d):
                x[k + 1 :] -= a[k + 1 :, k] * x[k]
            for k in reversed(range(d)):
                x[k] /= a[k, k]
                x[:k] -= a[:k, k] * x[k]
            x /= max(abs(v) for v in x)
            for other in others:
                x = x - other * (other @ x)
            x /= (x @ x).sqrt()
        return x


@dataclass
class Whitening:
    """What turns a vector into whitened coordinates; ``n`` vectors with sums ``sums`` gave it."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact ``n x - S`` and the whitened coordinates of each row."""
        most = max(map(abs, self.sums), default=0) + self.n * int(np.abs(x).max(initial=0))
        wide = most**2 * max(1, x.shape[1]) >= 2**63
        apart = self.n * (x.astype(object) if wide else x) - np.array(self.sums, object if wide else np.int64)
        return apart, (apart / self.n).astype(float) @ self.axes.T


def fit_whitening(fit: DataFrame, count: int = 4) -> Whitening | None:
    """Leading principal components of distinct whole vectors ``x``; None if there are no vectors.

    Components of no variance are left out, so there may be fewer than ``count``.
    """
    width = fit.agg(F.max(F.size("x"))).first()[0]
    if width is None:
        return None
    n, sums, matrix = scatter(fit, width) if width else (fit.count(), [], np.zeros((0, 0), object))
    trace, axes = int(np.trace(matrix)) if width else 0, []
    roots = largest_roots(characteristic_polynomial(fit.sparkSession, matrix), count, trace) if trace else []
    for root in roots:
        axes.append(null_vector(matrix, root, axes))
    # The matrix is the covariance times n squared.
    deviations = [isqrt(int(root * 2**200)) / 2**100 / n for root in roots]
    rows = [(axis / Decimal(s)).astype(float) for axis, s in zip(axes, deviations)]
    return Whitening(n, sums, np.array(rows).reshape(len(rows), width), [float(root / trace) for root in roots])


def _whitened(model: Whitening):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, white = model.apply(_rows(batch.column("x"), len(model.sums)))
            deviation = [Decimal(int(v)) for v in (apart * apart).sum(1)] if len(model.sums) else [Decimal(0)] * batch.num_rows
            columns = [pa.array(deviation, pa.decimal128(38, 0)), pa.array(white.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *columns], ["vec_id", "deviation", "whitened"])

    return run


SCHEMA = "vec_id bigint, n bigint, deviation decimal(38,0), component int, whitened double, explained double, identity_error double"


def whiten_embeddings(vectors: DataFrame, count: int = 4, scale: int = 256) -> DataFrame:
    """Whitened coordinates of every usable embedding (``vec_id, embedding``), one row for each component.

    Vectors are rounded down to multiples of ``1 / scale``, so all sums are exact. The
    components are those of each distinct vector taken once: their covariance, a whole
    matrix but for a factor, has an exact characteristic polynomial, whose largest
    roots give the variances and by inverse iteration the components.

    Returns ``vec_id, component`` (from 1 by falling variance), ``n`` (distinct vectors),
    ``deviation`` (squared distance of ``n`` times the vector from the sum of all),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``: how far the covariance of the whitened vectors is from the
    identity. Vectors that are null or hold null or non-finite entries are left out;
    shorter vectors than the longest end in zeros. Components without variance have no
    rows, so a table of equal vectors gives none.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = rounded_vectors(vectors, scale)
    fit = settled(usable.select("x").distinct())
    model = fit_whitening(fit, count)
    if model is None or not len(model.axes):
        return spark.createDataFrame([], SCHEMA)
    schema = "vec_id bigint, deviation decimal(38,0), whitened array<double>"
    white = fit.select(F.lit(0).cast("bigint").alias("vec_id"), "x").mapInArrow(_whitened(model), schema)
    found = range(len(model.axes))
    pairs = [(i, j) for i in found for j in found if i <= j]
    moments = white.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(v - (i == j)) for v, (i, j) in zip(moments, pairs))
    rows = usable.mapInArrow(_whitened(model), schema).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.array(*map(F.lit, model.explained)), F.col("at"))
    return rows.select(
        "vec_id", F.lit(model.n).cast("bigint").alias("n"), "deviation", (F.col("at") + 1).alias("component"), "whitened",
        explained.alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
