"""Whitening of embeddings from an exact covariance.

Entries become whole numbers of fixed precision. Each dimension is shifted to
start at zero, and the bits of its values are packed across rows, one word for 64
rows. The cross-product of two dimensions is then a weighted sum of popcounts of
ANDed words, exact whatever the number of rows or their order. Spark adds up the
counts of all tasks; only sums per pair of dimensions reach the driver, which
centres them as integers and takes the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fixed-point steps per unit, and the number that stands for zero.
SCALE, ZERO = 64, 1_000_000
#: Fixed-point values are held within this distance of zero, so that sums of them stay exact.
LARGEST = 2**52
#: Components whose variance is a smaller share of the total than this are rounding noise and left out.
LEAST_SHARE = 1e-13
_ROWS = 4096  # rows turned into bit planes at once
_LIMB = 16  # popcounts are added up within weights of so many bits


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int
    low: list[int]  # least fixed-point value per dimension
    high: list[int]
    sums: list[int]
    components: np.ndarray  # unit eigenvectors as columns, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of each component in the total variance
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def _fixed(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a batch that can take part, and their fixed-point values; only rows of ``width`` entries if given."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    size = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    width = width or (int(size[size > 0][0]) if (size > 0).any() else 0)
    rows = np.flatnonzero(size == width) if width else np.zeros(0, np.int64)
    values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
    whole = np.isfinite(values).all(axis=1)  # null entries read as NaN
    with np.errstate(over="ignore"):
        x = np.floor(np.clip(SCALE * values[whole], -LARGEST, LARGEST)).astype(np.int64) + ZERO
    return rows[whole], x


def _bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, least, largest and summed value per length of vector and dimension."""
    for batch in batches:
        lengths = pc.unique(pc.list_value_length(batch.column(0)).drop_null()).to_pylist()
        for width in filter(None, lengths):
            for at in range(0, len(batch), _ROWS):
                x = _fixed(batch.column(0).slice(at, _ROWS), width)[1]
                if len(x):
                    # The sum of 4096 values under 2**53 can pass 2**63, so it is split in two halves.
                    halves = (x >> 26).sum(axis=0), (x & (2**26 - 1)).sum(axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(width, width)), pa.array(np.arange(width)), pa.array(np.full(width, len(x))),
                         pa.array(x.min(axis=0)), pa.array(x.max(axis=0)), *map(pa.array, halves)],
                        names=["width", "dim", "n", "low", "high", "upper", "lower"])


def bit_planes(y: np.ndarray, bits: list[int]) -> np.ndarray:
    """Bits of the columns of ``y``, lowest first, packed across rows into words of 64."""
    planes = np.concatenate([(y[:, d, None] >> np.arange(b)) & 1 for d, b in enumerate(bits)], axis=1).astype(np.uint8)
    packed = np.packbits(planes, axis=0)
    packed = np.pad(packed, ((0, -len(packed) % 8), (0, 0)))
    return np.ascontiguousarray(packed.T).view(np.uint64)


def _cross_products(low: list[int], bits: list[int]):
    """A task's products of each two dimensions, as sums per weight of 2**(16 * limb)."""
    dim = np.repeat(np.arange(len(bits)), bits)
    weight = np.concatenate([np.arange(b) for b in bits]) if len(dim) else np.zeros(0, np.int64)
    limbs = 2 * max(bits, default=0) // _LIMB + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((limbs, len(bits), len(bits)), np.int64)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                x = _fixed(batch.column(0).slice(at, _ROWS), len(bits))[1]
                planes = bit_planes(x - np.array(low), bits)
                for p in range(len(dim)):
                    ones = np.bitwise_count(planes[p] & planes[p:]).sum(axis=1, dtype=np.int64)
                    ones[1:] <<= dim[p + 1:] == dim[p]  # two planes of one dimension meet twice in its square
                    both = weight[p] + weight[p:]
                    np.add.at(total, (both // _LIMB, dim[p], dim[p:]), ones << (both % _LIMB))
        limb, i, j = np.nonzero(total)
        if len(i):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (i, j, limb, total[limb, i, j])], names=["i", "j", "limb", "total"])

    return run


def fit(vectors: DataFrame, vector: str = "embedding") -> Whitening | None:
    """Whitening of all vectors of a column; None if there is none to fit on.

    Null vectors and those with null or non-finite entries take no part. If the
    lengths differ, only the commonest counts (of equally common ones the longest).
    """
    values = vectors.select(vector)
    found = (values.mapInArrow(_bounds, "width long, dim long, n long, low long, high long, upper long, lower long").groupBy("width", "dim")
             .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
                  *(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("upper", "lower"))))
    dims = found.withColumn("best", F.expr("max(struct(n, width)) OVER ()")).filter("width = best.width").orderBy("dim").collect()
    if not dims:
        return None
    n, low, high = dims[0].n, [d.low for d in dims], [d.high for d in dims]
    sums = [int(d.upper) * 2**26 + int(d.lower) for d in dims]
    products = (values.mapInArrow(_cross_products(low, [(h - l).bit_length() for l, h in zip(low, high)]), "i long, j long, limb long, total long")
                .groupBy("i", "j", "limb").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    exact = np.zeros((len(dims), len(dims)), object)
    for r in products:
        exact[r.i, r.j] += int(r.total) << (_LIMB * r.limb)
    covariance = np.zeros(exact.shape)
    above = [s - n * l for s, l in zip(sums, low)]
    for i in range(len(dims)):
        for j in range(i, len(dims)):
            covariance[i, j] = covariance[j, i] = (n * exact[i, j] - above[i] * above[j]) / n**2  # integers until the last step
    variances, components = np.linalg.eigh(covariance)
    total = np.trace(covariance)
    kept = np.flatnonzero(variances > LEAST_SHARE * total)[::-1]
    variances, components = variances[kept], components[:, kept]
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, low, high, sums, components, variances, variances / total if total else variances, float(error))


def whitened(vectors: DataFrame, fitted: Whitening | None, components: int = 32, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, deviation, whitened`` for each vector that could take part in a fit.

    ``whitened`` holds the vector's first ``components`` components, each with
    variance one over the fitted vectors; components without variance don't exist.
    ``deviation`` is the exact squared distance from the mean, with all entries
    multiplied by the number of fitted vectors. Repeated rows are kept.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    n, low, width = fitted.n, np.array(fitted.low), len(fitted.low)
    above = [s - n * l for s, l in zip(fitted.sums, fitted.low)]
    scaled = fitted.components[:, :components] / np.sqrt(fitted.variances[:components])
    mean = np.array([a / n for a in above])
    reach = max(h - l for l, h in zip(fitted.low, fitted.high)) + 1
    # Sums of squares and products fit in 64 bits unless the values or the table are huge.
    exact = np.int64 if width * reach * max(reach, *above) < 2**62 else object
    squares = sum(a * a for a in above)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = _fixed(batch.column(1), width)
            y = x - low
            whole = y.astype(exact)
            own, shared = (whole * whole).sum(axis=1).astype(object), (whole * np.array(above, exact)).sum(axis=1).astype(object)
            deviation = n * n * own - 2 * n * shared + squares
            values = (y - mean) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array([int(d) if abs(d) < 10**38 else None for d in deviation], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * scaled.shape[1]), pa.array(values.ravel()))],
                names=["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(run, schema)
