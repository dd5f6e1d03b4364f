"""Whitened principal components of embeddings, found by contour integration.

Spark gathers the mean and the covariance of all distinct vectors; both are as
small as a vector is long. The largest eigenvalues are then enclosed in an
interval. Solving the covariance, shifted by points on a circle around that
interval, projects random vectors onto the components inside, and a
Rayleigh-Ritz step separates them. The signs of the pivots of a shifted matrix
(its inertia) say how many eigenvalues lie above the shift, which sets the
interval's ends and proves that no component is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.workspace import new_work_dir

COMPONENTS = 4
GRID = 256  # vectors are compared and measured on a grid of this many steps per unit
NODES = 8  # on the upper half of the circle
TURNS = 30
SEED = 3
RESULT = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def complete(vector: Column) -> Column:
    """Whether a vector is not null and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``matrix``."""
    work = matrix.copy()
    for place in range(len(work) - 2):
        mirror = work[place + 1 :, place].copy()
        length = np.linalg.norm(mirror)
        if length:
            mirror[0] += np.copysign(length, mirror[0])
            mirror /= np.linalg.norm(mirror)
            work[place + 1 :] -= 2 * np.outer(mirror, mirror @ work[place + 1 :])
            work[:, place + 1 :] -= 2 * np.outer(work[:, place + 1 :] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Inertia: how many eigenvalues of a tridiagonal matrix lie above ``shift``."""
    tiny = np.finfo(float).tiny
    above, pivot = 0, 1.0
    for entry, square in zip(diagonal.tolist(), [0.0, *np.square(side).tolist()]):
        pivot = entry - shift - square / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        above += pivot > 0
    return above


def largest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero to double precision are left out.
    """
    size, scale = len(matrix), float(np.abs(matrix).sum(axis=0).max(initial=0))
    if not scale:
        return np.empty(0), np.empty((size, 0))
    matrix = matrix / scale  # eigenvalues now lie between 0 and 1
    diagonal, side = tridiagonal(matrix)

    def eigenvalue(rank: int) -> float:
        low, high = -1e-9, 1.0 + 1e-9
        while high - low > 1e-12:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, side, middle) >= rank else (low, middle)
        return low

    inside = min(wanted, size)
    last, below = eigenvalue(inside), -1.0
    while inside < size:  # equal eigenvalues stay together
        below = eigenvalue(inside + 1)
        if last - below > 1e-9:
            break
        last, inside, below = below, inside + 1, -1.0
    low = (last + max(below, last - 1.0)) / 2
    high = eigenvalue(1) + last - low
    inside = count_above(diagonal, side, low)

    steps, weights = np.polynomial.legendre.leggauss(NODES)
    turned = (high - low) / 2 * np.exp(-0.5j * np.pi * (steps - 1))
    random, columns = np.random.default_rng(SEED), inside + 8
    while True:
        columns = min(columns, size)
        basis, error = random.standard_normal((size, columns)), np.inf
        for _ in range(TURNS):
            projected = np.zeros_like(basis)
            for arm, weight in zip(turned, weights):
                shifted = ((low + high) / 2 + arm) * np.eye(size) - matrix
                projected += weight / 2 * (arm * np.linalg.solve(shifted, basis.astype(complex))).real
            basis = np.linalg.qr(projected)[0]
            values, mix = np.linalg.eigh(basis.T @ matrix @ basis)  # Rayleigh-Ritz
            basis = basis @ mix
            found = (values > low) & (values < high)
            before, error = error, np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0)
            if found.sum() == inside and error >= before / 2:
                break  # down to rounding
        if found.sum() == inside and error < 1e-12:
            break
        if columns == size:
            raise RuntimeError(f"found {found.sum()} of {inside} components, with an error of {error}")
        columns *= 2
    values, vectors = values[found][::-1][:wanted], basis[:, found][:, ::-1][:, :wanted]
    real = values > size * np.finfo(float).eps
    return values[real] * scale, vectors[:, real]


def _covariance(fit: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the vectors ``x`` of ``fit``, centred at ``mean`` and then expressed by the columns of ``axes``."""
    size = axes.shape[1]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            centred = (batch.column(0).flatten().to_numpy().reshape(-1, len(mean)) - mean) @ axes
            sums += centred.sum(axis=0)
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([sums, products.ravel()])], pa.list_(pa.float64()))], ["sums"])

    entries = fit.mapInArrow(moments, "sums array<double>").select(F.posexplode("sums").alias("place", "sum"))
    total = entries.groupBy("place").agg(F.sum("sum").alias("sum")).toArrow().sort_by("place")["sum"].to_numpy() / n
    # What centring left of the mean is rounding error; it goes too.
    return total[size:].reshape(size, size) - np.outer(total[:size], total[:size])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector of ``vectors`` (``vec_id``, ``embedding``) by its largest principal components, each scaled to variance one.

    Entries become whole steps of 1/256, rounded down. Mean and covariance are
    those of the ``n`` distinct vectors, so copies have no weight. Returns per
    row ``vec_id``; ``n``; ``deviation``, the squared distance from the mean
    times n squared (null beyond 64 bits); ``whitened``, one value per
    component; ``explained``, each component's share of the variance; and
    ``identity_error``, how far the covariance of the whitened distinct
    vectors is from the identity at most.

    Null vectors and those with null or non-finite entries are dropped. Vectors
    of another length have a mean and components of their own. There are fewer
    components than asked for if the vectors vary in fewer directions.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "whitening")
    entries = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("x")).where(complete(F.col("x")) & (F.size("x") > 0))
    rows.select("vec_id", F.transform("x", lambda c: F.floor(GRID * c)).alias("x")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.select("x").distinct().write.parquet(f"{folder}/fit")
    fit = spark.read.parquet(f"{folder}/fit")

    sums = fit.select(F.size("x").alias("size"), F.posexplode("x").alias("place", "entry")).groupBy("size", "place")
    by_size: dict[int, list] = {}
    for row in sums.agg(F.count("*").alias("n"), F.sum(F.col("entry").cast("decimal(20,0)")).alias("sum")).orderBy("size", "place").collect():
        by_size.setdefault(row["size"], []).append((row.n, int(row["sum"])))

    def whitened_rows(size: int) -> DataFrame:
        n, totals = by_size[size][0][0], [total for _, total in by_size[size]]
        own, mean = fit.where(F.size("x") == size), np.array([total / n for total in totals])
        covariance = _covariance(own, n, mean, np.eye(size))
        values, axes = largest_components(covariance, components)
        axes = axes / np.sqrt(values)
        explained = (values / np.trace(covariance)).tolist() if len(values) else []
        identity_error = float(np.abs(_covariance(own, n, mean, axes) - np.eye(len(values))).max(initial=0))

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch.column(1).flatten().to_numpy().reshape(-1, size)
                white = pa.array(list((x - mean) @ axes), pa.list_(pa.float64()))
                if n * float(np.abs(x).max(initial=0)) + max(map(abs, totals)) < (2**62 / size) ** 0.5:
                    deviation = np.square(n * x - np.array(totals)).sum(axis=1).tolist()
                else:
                    exact = [sum((n * c - total) ** 2 for c, total in zip(row, totals)) for row in x.tolist()]
                    deviation = [d if d < 2**63 else None for d in exact]
                same = [pa.array([value] * len(x), kind) for value, kind in ((n, pa.int64()), (explained, pa.list_(pa.float64())), (identity_error, pa.float64()))]
                columns = [batch.column(0), same[0], pa.array(deviation, pa.int64()), white, *same[1:]]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in RESULT.split(", ")])

        return rows.where(F.size("x") == size).mapInArrow(project, RESULT)

    return reduce(DataFrame.unionByName, map(whitened_rows, by_size), spark.createDataFrame([], RESULT))
