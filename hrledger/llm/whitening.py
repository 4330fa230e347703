"""Whitening of embeddings along the leading eigenvectors of their covariance.

The covariance matrix is never built. Each pass over the vectors multiplies it with a narrow block of directions, and a Chebyshev
polynomial of such passes damps all but the leading eigenvectors. QR and a Rayleigh-Ritz step then give their estimates, until the
residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import acosh, isqrt, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrledger.session import new_run_dir

SCALE, SHIFT = 1024, 100_000  # vectors are held as whole numbers, floor(SCALE * entry) + SHIFT, so that their sums are exact
LARGEST = 2.0**40  # larger scaled entries count as this one
GUARD = 4  # directions followed for each component asked for; the more, the fewer passes
RESIDUAL = 2e-14  # of the largest eigenvalue; certifies a component
BOUND_PASSES = 12  # single-direction passes that find where the spectrum begins
MOST_SPREAD = log(1e8)  # between directions in one polynomial, so that rounding can't drown the lesser ones

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, x)``: the usable vectors as whole numbers; all have the commonest length (of equally common ones, the greatest)."""
    scaled = F.transform(vector_column, lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), SCALE * c.cast("double")))) + SHIFT)
    finite = F.forall(vector_column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(finite & (F.size(vector_column) > 0))
    length = usable.groupBy(F.size(vector_column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return usable.where(F.size(vector_column) == (length["d"] if length else 0)).select(F.col(id_column).alias("id"), scaled.alias("x"))


def matrix_of(column: pa.ListArray, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), d)


def summed(table: DataFrame, part: Callable[[np.ndarray], np.ndarray], d: int, few: int) -> np.ndarray:
    """The sum of ``part`` over all blocks of rows of column x. Each task adds up its own, and ``few`` tasks add up theirs."""

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix_of(batch.column(0), d))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    kind = part(np.zeros((1, d), np.int64))

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(p, kind.dtype) for batch in batches for p in batch.column(0).to_pylist()), np.zeros(kind.size, kind.dtype))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    parts = table.select("x").mapInArrow(within, "part binary").repartition(few).mapInArrow(together, "part binary").collect()
    return sum((np.frombuffer(p["part"], kind.dtype) for p in parts), np.zeros(kind.size, kind.dtype)).reshape(kind.shape)


def lowest_eigenvalue(product: Product, d: int) -> float:
    """A lower estimate of the smallest eigenvalue, by a short Lanczos run."""
    basis = [np.random.default_rng(1).standard_normal(d)]
    basis[0] /= np.linalg.norm(basis[0])
    images = []
    for _ in range(min(BOUND_PASSES, d)):
        images.append(product(basis[-1][:, None])[:, 0])
        held = np.array(basis).T
        rest = images[-1] - held @ (held.T @ images[-1])
        rest -= held @ (held.T @ rest)
        left = np.linalg.norm(rest)
        if left <= 1e-10 * np.linalg.norm(images[0]):
            break
        basis.append(rest / left)
    held = np.array(basis[: len(images)])
    values = np.linalg.eigvalsh(held @ np.array(images).T)
    return max(0.0, values[0] - left)


def leading_eigenvectors(product: Product, d: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric positive matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with a block of columns. A vector's sign is such that its largest entry is positive.
    """
    width = min(d, GUARD * k)
    low = lowest_eigenvalue(product, d) if width < d else 0.0
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((d, width)))[0]
    before = np.inf
    while True:
        image = product(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image[:, :k] - q[:, :k] * values[:k], axis=0).max() / max(values[0], 1e-300)
        if width == d or residual <= RESIDUAL or (residual <= 100 * RESIDUAL and residual > before / 2):
            break
        before = residual
        # Damp eigenvalues between low and high; the others grow with the degree.
        high = max(values[-1], low + 1e-6 * values[0])
        half, centre = (high - low) / 2, (high + low) / 2
        degree = int(np.clip(MOST_SPREAD / acosh(max((values[0] - centre) / half, 1.001)), 1, 10))
        ratio = first = half / (values[0] - centre)
        last, now = q, (image - centre * q) * (ratio / half)
        for _ in range(degree - 1):
            new = 1 / (2 / first - ratio)
            last, now = now, (product(now) - centre * now) * (2 * new / half) - ratio * new * last
            ratio = new
        q = np.linalg.qr(now)[0]
    vectors = q[:, :k]
    return values[:k], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8) -> DataFrame:
    """Every usable vector along each of the leading components: ``(id, component, n, deviation, whitened, explained, identity_error)``.

    Vectors are taken as whole numbers x (see ``SCALE``), ``n`` in all with the sums S. ``whitened`` is x - S / n along the component, over
    its standard deviation; ``explained`` is the component's share of all variance. ``deviation`` is the sum of (n * x - S) ** 2, exact, or null
    where that doesn't fit a long. ``identity_error`` is the largest entry by which the covariance of all whitened vectors differs from the identity.

    Vectors that are null, empty, of an unusual length, or hold null or non-finite entries are left out. Repeated rows count as often as they
    occur. Components without variance are left out, so equal vectors, a single one and an empty table give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "whitening")
    whole_numbers(vectors, id_column, vector_column).write.parquet(folder)
    table = spark.read.parquet(folder)
    first = table.select(F.size("x").alias("d")).first()
    schema = T.StructType([
        T.StructField(id_column, vectors.schema[id_column].dataType), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error")),
    ])
    if first is None:
        return spark.createDataFrame([], schema)
    d, n = first["d"], table.count()
    few = isqrt(table.rdd.getNumPartitions()) + 1
    sums = summed(table, lambda x: x.sum(axis=0), d, few)
    mean = sums / n
    variance = summed(table, lambda x: ((x - mean) ** 2).sum(axis=0), d, few).sum() / n

    def product(q: np.ndarray) -> np.ndarray:
        return summed(table, lambda x: (x - mean).T @ ((x - mean) @ q), d, few) / n

    values, axes = leading_eigenvectors(product, d, min(components, d))
    axes, values = axes[:, values > 1e-12 * variance], values[values > 1e-12 * variance]
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    covariance = summed(table, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), d, few) / n
    error = float(np.abs(covariance - np.eye(k)).max())
    explained = values / variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = batch.num_rows
            x = matrix_of(batch.column(1), d)
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(m), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)), deviation.take(pa.array(each)),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error)),
            ], names=schema.names)

    return table.mapInArrow(project, schema)
