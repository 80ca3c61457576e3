"""Whitening of vectors by their leading principal components, found by slicing the spectrum.

Entries are rounded to whole numbers, whose sums are exact. Spark sums the
covariance matrix; its size depends on the dimension alone. Its
eigenvalues are then found one by one. The signs of the pivots of a shifted
matrix tell how many eigenvalues exceed the shift. Such counts isolate each
leading eigenvalue, Rayleigh quotient iteration goes on from there, and two more
counts, just above and just below the value found, certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A vector's entries become floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Rows with a larger entry take no part, so that a vector's squares add up within 64 bits.
LARGEST = 2.0**15


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDLᵀ form.

    The largest entry left is the next pivot, alone or with its mirror image in
    a block of two, which has one positive and one negative eigenvalue.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while n := len(rest):
        alone = int(np.argmax(np.abs(np.diag(rest))))
        apart = np.abs(rest - np.diag(np.diag(rest)))
        i, j = divmod(int(np.argmax(apart)), n)
        if abs(rest[alone, alone]) >= 0.64 * apart[i, j]:
            chosen = [alone]
            above += rest[alone, alone] > 0
            if rest[alone, alone] == 0:
                return above
        else:
            chosen = [i, j]
            above += 1
        kept = np.delete(np.arange(n), chosen)
        side = rest[np.ix_(kept, chosen)]
        rest = rest[np.ix_(kept, kept)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _refined(matrix: np.ndarray, shift: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, orthogonal to the ``known`` ones (columns)."""
    n, size = len(matrix), np.abs(matrix).max()

    def apart(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - known @ (known.T @ v)
        return v / np.linalg.norm(v)

    vector = apart(np.cos(np.arange(n) * 1.7 + 0.3))
    for step in range(50):
        try:
            vector = apart(np.linalg.solve(matrix - shift * np.eye(n), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += np.spacing(size) * n
            continue
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 4 * n * np.finfo(float).eps * size:
            break
        if step >= 2:  # the vector has turned towards its own eigenvalue
            shift = value
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and unit eigenvectors as columns.

    Fewer if the others are zero. Of each vector the largest entry is positive.
    """
    n = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    slack = 64 * n * np.finfo(float).eps * top
    values, vectors = [], np.zeros((n, 0))
    for number in range(1, min(count, count_above(matrix, slack) if top else 0) + 1):
        low, high = 0.0, values[-1] + slack if values else top + slack
        while True:
            # narrow the slice until only this eigenvalue, or ones equal to it, are inside
            while count_above(matrix, low) - count_above(matrix, high) > 1 and high - low > slack:
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
            value, vector = _refined(matrix, (low + high) / 2, vectors)
            certain = count_above(matrix, value - slack) >= number > count_above(matrix, value + slack)
            if certain or high - low <= slack:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values), vectors


def _summed(partials: DataFrame) -> np.ndarray:
    """Element-wise sum of the arrays in column ``partial``, one per task."""
    places = partials.select(F.posexplode("partial")).groupBy("pos").agg(F.sum("col").alias("total"))
    return np.array([row.total for row in places.orderBy("pos").collect()])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of every row along the leading principal components.

    ``vectors`` has vec_id and embedding. One row per vector and component:
    vec_id, component (from 1), n (vectors in the fit), deviation (the vector's
    squared distance from the mean times n squared, exact), whitened, explained
    (the component's share of all variance) and identity_error (how far the
    whitened rows' own covariance is from the identity).

    Rows whose vector is null, holds null, non-finite or huge entries, or has
    another dimension than most take no part. Repeated rows all count. Directions
    without variance are no components, so equal vectors give no rows at all.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))
    rows = vectors.where(F.col("embedding").isNotNull() & ~bad)
    most = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = most["size"] if most else 0
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE) + OFFSET)
    rows = rows.where(F.size("embedding") == size).select("vec_id", numbers.alias("numbers"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, np.int64)
        for batch in batches:
            found += np.append(_matrix(batch["numbers"], size).sum(axis=0), batch.num_rows)
        yield pa.RecordBatch.from_pydict({"partial": [found]})

    *total, n = (int(x) for x in _summed(rows.select("numbers").mapInArrow(sums, "partial array<bigint>")))
    # n * x - total = n * (x - middle) - rest, in which no term is large
    middle = np.array([x // n for x in total])
    rest = np.array([x % n for x in total])

    def covariance(rows: DataFrame, along: np.ndarray) -> np.ndarray:
        """Covariance, divided by n, of the centred rows' coordinates ``along`` some directions (columns)."""
        many = along.shape[1]

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((many, many))
            for batch in batches:
                places = ((_matrix(batch["numbers"], size) - middle) - rest / n) @ along
                found += places.T @ places
            yield pa.RecordBatch.from_pydict({"partial": [found.ravel()]})

        return _summed(rows.select("numbers").mapInArrow(products, "partial array<double>")).reshape(many, many) / n

    spread = covariance(rows, np.eye(size))
    values, directions = leading_components(spread, components)
    along = directions / np.sqrt(values)
    error = float(np.abs(covariance(rows, along) - np.eye(len(values))).max()) if len(values) else 0.0
    explained = values / np.trace(spread) if len(values) else values
    remainder = sum(int(x) ** 2 for x in rest)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(values)
        for batch in batches:
            near = _matrix(batch["numbers"], size) - middle
            # rest has up to as many digits as n: its halves are multiplied apart
            parts = zip((near**2).sum(axis=1).tolist(), (near @ (rest >> 16)).tolist(), (near @ (rest & 0xFFFF)).tolist())
            far = [Decimal(n * n * square - 2 * n * ((high << 16) + low) + remainder) for square, high, low in parts]
            each = np.repeat(np.arange(batch.num_rows), many)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"].take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), batch.num_rows)),
                    "n": pa.array(np.full(len(each), n)),
                    "deviation": pa.array(far, pa.decimal128(38, 0)).take(pa.array(each)),
                    "whitened": pa.array(((near - rest / n) @ along).ravel()),
                    "explained": pa.array(np.tile(explained, batch.num_rows)),
                    "identity_error": pa.array(np.full(len(each), error)),
                }
            )

    return rows.mapInArrow(projected, schema)
