"""Embedding whitening from exact cross-products of whole-number vectors.

The cross-products come from bits: within a block of rows, each dimension is
shifted to start at zero and cut into bit planes, and every plane is packed
across the rows into 64-bit words. The number of rows in which two planes are
both set, weighted by the planes' places, adds up to the exact cross-product of
two dimensions. The covariance stays a whole number until it has been centred,
so a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

WHITENED = "deviation string, whitened array<double>"
# A component whose variance is a smaller share of all variance than this is rounding noise.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: ``components`` holds one unit vector per column, by falling variance."""

    n: int
    base: np.ndarray
    """A vector near the data, from which ``sums`` counts."""
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: list[float]
    identity_error: float


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def cross_products(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and pairwise sums of products over the rows of a whole-number matrix, as Python integers."""
    count, width = rows.shape
    low = rows.min(axis=0)
    shifted = (rows - low).astype(np.uint64).T
    bits = int(shifted.max()).bit_length()
    words = np.zeros((bits, width, -(-count // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((shifted >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1)
        words[bit, :, : packed.shape[1]] = packed
    planes = words.view(np.uint64)
    weights = 1 << np.arange(bits, dtype=np.int64)

    products = np.zeros((width, width), object)
    for one in range(width):
        for bit in range(bits):
            both = np.bitwise_count(planes[:, one:] & planes[bit, one]).sum(axis=2, dtype=np.int64)
            products[one, one:] += (weights @ both).astype(object) << bit
    products += np.triu(products, 1).T
    sums = (weights @ np.bitwise_count(planes).sum(axis=2, dtype=np.int64)).astype(object)
    # Undo the shift.
    low = low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + count * np.outer(low, low)
    return sums + count * low, products


def fit(vectors: DataFrame, most_components: int = 16) -> Whitening | None:
    """Principal components of the different vectors in column ``vector`` (array<long>).

    Each vector counts once, however often it occurs. Those of another length
    than most (the greater length if there are equally many), empty ones and null
    ones take no part. Components without variance are left out; None if there is
    no component at all. Entries must stay below 2^40 in absolute value. Only one
    number per pair of dimensions reaches the driver.
    """
    different = materialize(vectors.where(F.size("vector") > 0).select("vector").distinct())
    lengths = different.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.min("vector").alias("base"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None:
        return None
    n, width, base = usual["n"], usual["length"], np.array(usual["base"], np.int64)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            if batch.num_rows:
                more = cross_products(_matrix(batch["vector"], width) - base)
                sums, products = sums + more[0], products + more[1]
        one, other = np.triu_indices(width)
        places = [np.concatenate([one, np.arange(width)]), np.concatenate([other, np.full(width, -1)])]
        totals = pa.array([str(total) for total in [*products[one, other], *sums]])
        yield pa.RecordBatch.from_arrays([*[pa.array(place, pa.int32()) for place in places], totals], ["one", "other", "total"])

    parts = different.where(F.size("vector") == width).mapInArrow(partial, "one int, other int, total string")
    totals = parts.groupBy("one", "other").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    sums, products = np.zeros(width, object), np.zeros((width, width), object)
    for one, other, total in totals:
        if other < 0:
            sums[one] = int(total)
        else:
            products[one, other] = products[other, one] = int(total)

    centred = n * products - np.outer(sums, sums)
    trace = int(np.trace(centred))
    if trace == 0:
        return None
    # Dividing whole numbers rounds once.
    covariance = (centred / (n * n)).astype(float)
    variances, components = np.linalg.eigh(covariance)
    falling = [place for place in np.argsort(-variances, kind="stable")[:most_components] if variances[place] * n * n > LEAST_SHARE * trace]
    variances, components = variances[falling], components[:, falling]
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(falling))).max()
    explained = [float(variance / (trace / (n * n))) for variance in variances]
    return Whitening(n, base, sums, components, variances, explained, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one value per component) of every vector the model fits.

    ``deviation`` is the exact sum over dimensions of (n * x - sum of x)^2, as text of
    digits, since it can outgrow every number type. Repeated rows each get a row;
    null vectors and those of another length get none; other columns are ignored.
    """
    width, directions = len(model.base), model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = _matrix(batch["vector"], width) - model.base
            if model.n * int(np.abs(near).max()) + int(np.abs(model.sums).max()) >= 2**31 / width**0.5:  # the squares would not fit
                near = near.astype(object)
            apart = model.n * near - model.sums.astype(near.dtype)
            deviation = pa.array([str(total) for total in (apart * apart).sum(axis=1)])
            whitened = (apart / model.n).astype(float) @ directions
            ends = np.arange(len(near) + 1, dtype=np.int32) * directions.shape[1]
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, values], ["vec_id", "deviation", "whitened"])

    key = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.where(F.size("vector") == width).select("vec_id", "vector").mapInArrow(project, f"vec_id {key}, {WHITENED}")
