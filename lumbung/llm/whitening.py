"""Whitens vectors: their principal components, scaled to unit variance.

The covariance is exact. Entries become integers, whose bits are laid out as planes: bit b
of dimension i over 64 rows is one machine word. The words of two planes ANDed and counted
give the number of rows with both bits set, and these counts, weighted by the bits' values,
sum to the cross-products of the dimensions. Sums are centred as integers too; only the
eigenvectors are floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from lumbung.llm.storage import stored

STEPS = 64
SHIFT = 1_000_000
LARGEST = 2.0**62
PRODUCTS = "size int, i int, j int, product decimal(38,0)"
CO_MOMENTS = "size int, i int, j int, rows long, moment double"
_EXACT = Context(prec=38)


def as_integers(vector: Column) -> Column:
    """Each entry c as floor(64 c) + 1000000; NULL for vectors that are NULL or hold NULL, NaN or infinity."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    # Entries too large for the integers take the largest one.
    scaled = F.transform(entries, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c * STEPS).cast("double"))))
    return F.when(usable, F.transform(scaled, lambda c: c.cast("long") + SHIFT))


def _matrices(batches, column: int = 0) -> Iterator[np.ndarray]:
    """The vectors of each batch as matrices, one for every length that occurs."""
    for batch in batches:
        lists = batch.column(column)
        sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        ends = np.cumsum(sizes)
        for size in np.unique(sizes):
            chosen = np.flatnonzero(sizes == size)
            yield chosen, values[(ends[chosen] - size)[:, None] + np.arange(size)]


def scatter(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of each two columns of the integer matrix `x`, as Python integers."""
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    rows, size = x.shape
    bits = max(1, int(shifted.max(initial=0)).bit_length())
    planes = (shifted.T[:, None, :] >> np.arange(bits, dtype=np.uint64)[:, None]) & np.uint64(1)
    packed = np.packbits(planes.astype(np.uint8).reshape(size * bits, rows), axis=1)
    words = np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)
    counts = np.zeros((size * bits, size * bits), np.int64)
    for plane in range(size * bits):
        counts[plane, plane:] = np.bitwise_count(words[plane:] & words[plane]).sum(axis=1, dtype=np.int64)
    counts = np.triu(counts, 1).T + counts
    # Python integers hold any weight; 64 bits do while the largest sum stays below 2^63.
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    weights = np.array([1 << b for b in range(bits)], dtype=kind)
    per_bit = (counts.reshape(size * bits, size, bits).astype(kind) * weights).sum(axis=2)
    products = (per_bit.reshape(size, bits, size) * weights[:, None]).sum(axis=1).astype(object)
    # Undo the shift: (y + low)(z + low') = yz + y low' + z low + low low'.
    sums, low = shifted.sum(axis=0, dtype=object), low.astype(object)
    return products + np.outer(sums, low) + np.outer(low, sums) + rows * np.outer(low, low)


def _products(batches):
    """Sums of products of a task's vectors; a leading dimension of ones gives the sums and the count."""
    totals: dict[int, np.ndarray] = {}
    for _, x in _matrices(batches):
        x = np.hstack([np.ones((len(x), 1), np.int64), x])
        totals[x.shape[1]] = totals.get(x.shape[1], 0) + scatter(x)
    for size, total in totals.items():
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(i), size - 1, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
            pa.array([Decimal(value) for value in total[i, j]], pa.decimal128(38, 0)),
        ], ["size", "i", "j", "product"])


class Whitening:
    """Components of vectors of one length, from their exact count, sums and sums of products."""

    def __init__(self, products: np.ndarray, components: int):
        self.rows, self.sums = int(products[0, 0]), products[0, 1:]
        centred = self.rows * products[1:, 1:] - np.outer(self.sums, self.sums)
        covariance = np.array([[value / self.rows**2 for value in row] for row in centred.tolist()], dtype=float)
        covariance = covariance.reshape(centred.shape)
        variances, vectors = np.linalg.eigh(covariance)
        variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
        self.explained = variances / np.trace(covariance) if centred.any() else np.full(len(variances), np.nan)
        # Directions without variance can't be scaled to one.
        flat = variances <= len(covariance) * np.finfo(float).eps * max(variances.max(initial=0), 0)
        self.scaled = vectors / np.sqrt(np.where(flat, np.nan, variances))

    def apply(self, x: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Each row's exact squared distance from the mean, times the squared count, and its whitened values."""
        reach = self.rows * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if reach < 2**62 else object
        offsets = self.rows * x.astype(kind) - self.sums.astype(kind)
        largest = max(abs(int(offsets.max(initial=0))), abs(int(offsets.min(initial=0))))
        exact = offsets if largest**2 * max(1, x.shape[1]) < 2**63 else offsets.astype(object)
        return (exact * exact).sum(axis=1).tolist(), (offsets.astype(float) / self.rows) @ self.scaled


def _read_models(products: DataFrame, components: int) -> dict[int, Whitening]:
    models: dict[int, np.ndarray] = {}
    for row in products.toLocalIterator():
        matrix = models.setdefault(row.size, np.zeros((row.size + 1, row.size + 1), object))
        matrix[row.i, row.j] = matrix[row.j, row.i] = int(row.product)
    return {size: Whitening(matrix, components) for size, matrix in models.items()}


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """A model for each length of the distinct integer `vectors` (one column).

    What reaches the driver are the sums of products: half the square of the length.
    """
    sums = vectors.mapInArrow(_products, PRODUCTS).groupBy("size", "i", "j").agg(F.sum("product").alias("product"))
    return _read_models(sums, components)


def identity_errors(vectors: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """How far the measured covariance of the whitened vectors is from the identity, for each length."""

    def co_moments(batches):
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for _, x in _matrices(batches):
            whitened = models[x.shape[1]].apply(x)[1]
            rows, moment = totals.get(x.shape[1], (0, 0))
            totals[x.shape[1]] = rows + len(x), moment + whitened.T @ whitened
        for size, (rows, moment) in totals.items():
            i, j = np.triu_indices(len(moment))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                pa.array(np.full(len(i), rows)), pa.array(moment[i, j]),
            ], ["size", "i", "j", "rows", "moment"])

    # Whitened vectors have mean zero, so their products are centred already. NaN marks flat directions.
    sums = vectors.mapInArrow(co_moments, CO_MOMENTS).where(~F.isnan("moment")).groupBy("size", "i", "j")
    covariance = F.sum("moment") / F.sum("rows")
    errors = sums.agg(F.abs(covariance - (F.col("i") == F.col("j")).cast("int")).alias("error"))
    return {row.size: row.error for row in errors.groupBy("size").agg(F.max("error").alias("error")).collect()}


def whiten(df: DataFrame, vector: str, components: int = 16) -> DataFrame:
    """Adds a struct column `whitening` to the rows of `df` whose vector is usable.

    It holds `n` (distinct vectors, as integers, that the covariance covers), `deviation` (exact
    squared distance from the mean times n squared), `identity_error`, and for each
    component, by falling variance, `whitened` and `explained` (its share of the variance).

    Rows whose vector is NULL or holds NULL, NaN or infinity are left out. Repeated vectors
    count once in the covariance but keep all their rows. Vectors of another length are whitened
    among themselves. Directions without variance have NULL values. A column named
    `whitening` is replaced.
    """
    usable = df.select(F.struct("*").alias("row"), as_integers(F.col(vector)).alias("vector")).where("vector IS NOT NULL")
    distinct = stored(usable.select("vector").distinct(), "vectors")
    models = fit(distinct, components)
    errors = identity_errors(distinct, models)

    def score(batches):
        for batch in batches:
            rows = batch.num_rows
            deviation, whitened = [None] * rows, [None] * rows
            for chosen, x in _matrices([batch], 1):
                exact, values = models[x.shape[1]].apply(x)
                for at, square, value in zip(chosen.tolist(), exact, values.tolist()):
                    deviation[at], whitened[at] = _EXACT.create_decimal(square), [None if v != v else v for v in value]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(deviation, pa.decimal128(38, 0)),
                pa.array(whitened, pa.list_(pa.float64())),
            ], ["row", "vector", "deviation", "whitened"])

    schema = StructType(list(usable.schema)).add("deviation", DecimalType(38, 0)).add("whitened", ArrayType(DoubleType()))
    facts = [
        (size, model.rows, errors.get(size), [None if v != v else float(v) for v in model.explained])
        for size, model in models.items()
    ]
    known = df.sparkSession.createDataFrame(facts, "size int, n long, identity_error double, explained array<double>")
    scored = usable.mapInArrow(score, schema).join(F.broadcast(known), F.size("vector") == F.col("size"))
    kept = [F.col(f"row.`{name}`") for name in df.columns if name != "whitening"]
    return scored.select(*kept, F.struct("n", "deviation", "identity_error", "whitened", "explained").alias("whitening"))
