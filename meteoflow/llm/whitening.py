"""PCA whitening of embeddings by a matrix-free Jacobi-Davidson method.

The covariance is never formed: Spark multiplies it with a few vectors at a time
by passing once over the centred data, for all vectors in one job. Around these
products, the search for leading eigenpairs keeps an orthonormal subspace, takes
the best pairs in it (Rayleigh-Ritz), locks those whose residual has reached
double precision, and widens the subspace by corrections for the others, which
MINRES solves approximately in the space orthogonal to them.

Everything that reaches the driver has the size of the vectors' dimension.
Vectors are used as integers, the floor of 64 times each entry plus a million,
so that counts and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.config import fresh_dir
from meteoflow.llm.corpus import read_corpus

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Larger entries would not stay exact as integers in sums over a task's rows.
LARGEST = 2.0**30
#: Products that one correction takes; exact corrections would not pay.
INNER_STEPS = 6
Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """Leading components of a set of vectors, and what transforms vectors into them."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus their mean; the mean's integer part is taken off exactly."""
        whole, part = np.divmod(self.sums, self.count)
        return (vectors - whole).astype(np.float64) - part / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum of (n * x - S) ** 2 per vector; None if it does not fit 64 bits."""
        whole, part = np.divmod(self.sums, self.count)
        scaled = self.count * (vectors - whole) - part
        if float(np.abs(scaled).max(initial=0)) ** 2 * max(1, scaled.shape[1]) < 2.0**62:
            return (scaled * scaled).sum(axis=1).tolist()
        exact = [sum(int(x) ** 2 for x in row) for row in scaled]
        return [x if x < 1 << 63 else None for x in exact]


def integer_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, x) of the usable rows.

    Left out are rows whose vector is NULL or empty, has a NULL, infinite, NaN or
    extremely large entry (2**30 or more), or another length than most vectors have.
    """
    entry_fits = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)
    usable = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    usable = usable.where((F.size("v") > 0) & F.forall("v", entry_fits))
    lengths = usable.groupBy(F.size("v").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("v") == (usual.length if usual else 0))
    return usable.select("vec_id", F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), -1)


def _added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all vectors: first within each task, then by position."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                value = part(_matrix(batch)).ravel()
                total = value if total is None else total + value
        if total is not None:
            columns = [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["place", "value"])

    parts = vectors.select("x").mapInArrow(add, f"place int, value {kind}")
    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    sums = parts.groupBy("place").agg(F.sum(value).alias("value")).collect()
    return np.array([row.value for row in sorted(sums)])


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``known``."""
    basis = np.hstack(known) if known else new[:, :0]
    kept: list[np.ndarray] = []
    for column in new.T:
        length = np.linalg.norm(column)
        for _ in range(3):
            column = column - basis @ (basis.T @ column)
        if np.linalg.norm(column) > 1e-10 * length > 0:
            kept.append(column / np.linalg.norm(column))
            basis = np.column_stack([basis, kept[-1]])
    return np.column_stack(kept) if kept else new[:, :0]


def minres(product: Product, target: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column, advanced together."""

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b != 0)

    found = np.zeros_like(target)
    ahead = np.linalg.norm(target, axis=0)
    now, before = over(target, ahead), np.zeros_like(target)
    way, way_before = np.zeros_like(target), np.zeros_like(target)
    link, cos, cos_before = np.zeros_like(ahead), np.ones_like(ahead), np.ones_like(ahead)
    sin, sin_before = np.zeros_like(ahead), np.zeros_like(ahead)
    for _ in range(steps):
        following = product(now)
        middle = (now * following).sum(axis=0)
        following = following - middle * now - link * before
        next_link = np.linalg.norm(following, axis=0)
        # Rotate the new column of the tridiagonal matrix into triangular form.
        turned = cos * middle - cos_before * sin * link
        diagonal = np.hypot(turned, next_link)
        above, far_above = sin * middle + cos_before * cos * link, sin_before * link
        cos_before, cos, sin_before, sin = cos, over(turned, diagonal), sin, over(next_link, diagonal)
        way_before, way = way, over(now - far_above * way_before - above * way, diagonal)
        found += cos * ahead * way
        ahead = -sin * ahead
        before, now, link = now, over(following, next_link), next_link
    return found


def leading_eigenpairs(product: Product, size: int, wanted: int, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a positive semidefinite matrix.

    ``product`` multiplies the matrix with the columns of its argument.
    """
    wanted = min(wanted, size)
    space = _orthonormal(np.random.default_rng(1).normal(size=(size, wanted)))
    image = product(space)
    locked, values = space[:, :0], np.zeros(0)
    best, stuck = np.inf, 0
    for _ in range(rounds):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        missing = wanted - len(values)
        off = image[:, :missing] - space[:, :missing] * ritz[:missing]
        off -= locked @ (locked.T @ off)
        largest = max(ritz[0], *values[:1], 0.0)
        error = np.linalg.norm(off, axis=0)
        precise = error <= size * np.finfo(float).eps * largest
        # Rounding in the products may keep residuals just above that bound.
        stuck = stuck + 1 if error.max() > best / 2 else 0
        best = min(best, error.max())
        if stuck >= 2 and best <= 1e-11 * largest:
            precise[:] = True
        done = missing if precise.all() else int(np.argmin(precise))
        if done:
            locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
            space, image, off, ritz = space[:, done:], image[:, done:], off[:, done:], ritz[done:]
            best, stuck = np.inf, 0
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]

        left = wanted - len(values)
        shift, known = ritz[:left], np.hstack([locked, space[:, :left]])
        if space.shape[1] > 4 * wanted:
            space, image = space[:, : 2 * wanted], image[:, : 2 * wanted]

        def corrected(t: np.ndarray) -> np.ndarray:
            t = t - known @ (known.T @ t)
            t = product(t) - shift * t
            return t - known @ (known.T @ t)

        whole = locked.shape[1] + space.shape[1] == size
        new = space[:, :0] if whole else _orthonormal(minres(corrected, -off, INNER_STEPS), locked, space)
        if new.shape[1]:
            space, image = np.hstack([space, new]), np.hstack([image, product(new)])
        else:  # nothing to add: remove what rounding has left in the products
            space = _orthonormal(space, locked)
            image = product(space)
    raise ArithmeticError(f"no convergence after {rounds} rounds; largest residual {best}")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``vectors`` (column x); None if there are none.

    Directions in which the vectors do not vary are no components, so there may
    be fewer than asked for.
    """
    count = vectors.count()
    if not count:
        return None
    sums = _added_up(vectors, lambda x: x.sum(axis=0), "long").astype(np.int64)
    size = len(sums)
    fit = Whitening(count, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    trace = float(_added_up(vectors, lambda x: (fit.centred(x) ** 2).sum(keepdims=True))[0]) / count
    if not trace:
        return fit

    def product(block: np.ndarray) -> np.ndarray:
        def multiplied(x: np.ndarray) -> np.ndarray:
            centred = fit.centred(x)
            return centred.T @ (centred @ block)

        return _added_up(vectors, multiplied).reshape(block.shape) / count

    values, found = leading_eigenpairs(product, size, components)
    varies = values > 1e-12 * trace
    fitted = Whitening(count, sums, found[:, varies], values[varies], values[varies] / trace)

    def covariance(x: np.ndarray) -> np.ndarray:
        white = fitted.whitened(x)
        return white.T @ white

    covariances = _added_up(vectors, covariance).reshape(2 * [int(varies.sum())]) / count
    fitted.identity_error = float(np.abs(covariances - np.eye(len(covariances))).max())
    return fitted


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, with the quality of the fit.

    ``integer_vectors`` says which rows are usable; rows with equal ids each give
    their own. Without usable rows, or if all are equal, the result is empty.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    spark = rows.sparkSession
    path = fresh_dir(spark, "whitening")
    integer_vectors(rows).write.parquet(path)
    vectors = spark.read.parquet(path)
    fit = fit_whitening(vectors, components)
    if fit is None or not len(fit.eigenvalues):
        return spark.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = len(fit.eigenvalues)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                x, rows = _matrix(part), np.repeat(np.arange(len(part)), number)
                columns = [
                    part.column("vec_id").take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(rows), fit.count)),
                    pa.array(fit.deviations(x), pa.int64()).take(pa.array(rows)),
                    pa.array(fit.whitened(x).ravel()),
                    pa.array(np.tile(fit.explained, len(part))),
                    pa.array(np.full(len(rows), fit.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    return vectors.mapInArrow(project, schema)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of a folder's embeddings."""
    return whiten(read_corpus(spark, folder, "embeddings"))
