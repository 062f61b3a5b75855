"""Whitening of embeddings by an incremental eigendecomposition.

1. Each task keeps the eigenvalues and eigenvectors of the scatter of the rows it has read,
   centred on their mean. New directions come in as rank-one updates, which solve the
   secular equation after deflating directions that don't change. A batch of rows is first
   brought to as many rows as there are dimensions, with the same scatter.
2. The tasks' spectra are merged in a tree: one takes in the other's eigenvectors, and the
   difference of the means, by the same updates.
3. A Rayleigh-Ritz step over all rows removes what rounding has left: the covariance is
   summed in the coordinates of the merged eigenvectors, and solved there.

Vectors are put on an integer grid first, so that their sums are exact and don't depend on
the order of rows. What leaves a task, and what reaches the driver, has the size of one
covariance matrix.

Vectors that are null or hold null or non-finite entries are left out, and so are those that
don't have the commonest number of dimensions. Repeated rows count as often as they occur.
A component without variance gets whitened values of 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanstar.session import materialize

COMPONENTS = 8
# Integer grid of the entries: floor(GRID_SCALE * entry) + GRID_OFFSET.
GRID_SCALE, GRID_OFFSET = 1024, 100_000
# Partial results that one task merges.
MERGED_TOGETHER = 16
# Components with a smaller share of the variance count as constant.
LEAST_SHARE = 1e-13

_EPS = np.finfo(np.float64).eps


class Spectrum:
    """Eigenvalues (rising) and eigenvectors of the scatter of ``n`` rows around their mean."""

    def __init__(self, width: int) -> None:
        self.n, self.mean = 0, np.zeros(width)
        self.values, self.vectors = np.zeros(width), np.eye(width)

    def add_rows(self, rows: np.ndarray) -> None:
        mean = rows.mean(axis=0)
        self.absorb(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merge(self, other: Spectrum) -> None:
        self.absorb(other.n, other.mean, (other.vectors * np.sqrt(other.values)).T)

    def absorb(self, n: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """Take in ``n`` rows with this mean and the scatter ``directions.T @ directions``."""
        shift = np.sqrt(self.n * n / (self.n + n)) * (mean - self.mean)
        for v in (*directions, shift):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, v)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs, rising, of ``vectors @ diag(values) @ vectors.T + outer(v, v)``."""
    z = vectors.T @ v
    size = np.sqrt(z @ z)
    if not size:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    tiny = 8 * _EPS * max(values[-1], size * size)
    # Deflation: of equal eigenvalues only the last one needs to change, after a rotation.
    for i in np.flatnonzero(np.diff(values) <= tiny):
        r = np.hypot(z[i], z[i + 1])
        if r:
            c, s = z[i + 1] / r, z[i] / r
            vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
            z[i], z[i + 1] = 0, r
    changed = np.flatnonzero(np.abs(z) * size > tiny)
    if not len(changed):
        return values, vectors
    values[changed], turn = _secular(values[changed], z[changed])
    vectors[:, changed] = vectors[:, changed] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _secular(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``diag(d) + outer(z, z)``, d rising without ties and z without zeros.

    Root i of 1 + sum(z**2 / (d - x)) lies between d[i] and d[i + 1]. It is found as a
    distance from the closer of the two, which keeps small differences exact.
    """
    k, square = len(d), z * z
    gap = np.diff(np.append(d, d[-1] + square.sum()))
    distance = d[:, None] - d[None, :]
    right = 1 + square @ (1 / (distance - gap / 2)) < 0
    right[-1] = False
    nearest = np.arange(k) + right
    distance = d[:, None] - d[nearest][None, :]
    low, high = np.where(right, -gap, 0.0), np.where(right, 0.0, gap)
    for _ in range(56):
        middle = (low + high) / 2
        above = 1 + square @ (1 / _nonzero(distance - middle)) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    root = (low + high) / 2
    away = _nonzero(distance - root)
    # The z for which the computed roots are exact gives orthogonal eigenvectors.
    others = np.abs(d[:, None] - d[None, :]) + np.eye(k)
    exact = np.sign(z) * np.exp((np.log(np.abs(away)).sum(axis=1) - np.log(others).sum(axis=1)) / 2)
    turn = exact[:, None] / away
    return d[nearest] + root, turn / np.sqrt((turn * turn).sum(axis=0))


def _nonzero(x: np.ndarray) -> np.ndarray:
    return np.where(x == 0, np.finfo(np.float64).tiny, x)


def on_grid(vector: Column, scale: int = GRID_SCALE, offset: int = GRID_OFFSET) -> Column:
    """An array of numbers as an array of whole numbers; null if an entry is null or not finite."""
    wide = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(wide, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(wide, lambda c: (F.floor(c * scale) + offset).cast("long")))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.asarray(batch.column("x").flatten(), np.int64).reshape(-1, width)


def _merged(parts: DataFrame, merge: Callable[[list[bytes]], bytes]) -> bytes:
    """One state from a (state binary) row per task, merged in a tree."""

    def together(table: pa.Table) -> pa.Table:
        return pa.table({"state": pa.array([merge(table["state"].to_pylist())], pa.binary())})

    parts = materialize(parts)
    while (n := parts.count()) > MERGED_TOGETHER:
        groups = F.pmod(F.xxhash64("state"), F.lit(n // MERGED_TOGETHER))
        parts = materialize(parts.groupBy(groups.alias("part")).applyInArrow(together, "state binary"))
    return merge([row["state"] for row in parts.collect()])


def _summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all rows of an array that ``part`` gives for each batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(batch)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"state": pa.array([total.tobytes()], pa.binary())})

    merge = lambda states: sum(np.frombuffer(s) for s in states).tobytes()
    return np.frombuffer(_merged(rows.mapInArrow(add, "state binary"), merge))


def merged_spectrum(rows: DataFrame, width: int) -> tuple[Spectrum, np.ndarray]:
    """The spectrum of all (x) rows and their exact sums."""
    shape = [("n", "i8"), ("sums", "i8", width), ("mean", "f8", width), ("values", "f8", width), ("vectors", "f8", (width, width))]

    def pack(s: Spectrum, sums: np.ndarray) -> bytes:
        return np.array([(s.n, sums, s.mean, s.values, s.vectors)], shape).tobytes()

    def unpack(state: bytes) -> tuple[Spectrum, np.ndarray]:
        row, s = np.frombuffer(state, shape)[0], Spectrum(width)
        s.n, s.mean, s.values, s.vectors = int(row["n"]), row["mean"], row["values"], row["vectors"]
        return s, row["sums"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sums = Spectrum(width), np.zeros(width, np.int64)
        for batch in batches:
            if len(batch):
                x = _matrix(batch, width)
                sums += x.sum(axis=0)
                found.add_rows(x.astype(np.float64))
        if found.n:
            yield pa.RecordBatch.from_pydict({"state": pa.array([pack(found, sums)], pa.binary())})

    def merge(states: list[bytes]) -> bytes:
        (first, sums), *rest = [unpack(s) for s in sorted(states)]
        for other, more in rest:
            first.merge(other)
            sums = sums + more
        return pack(first, sums)

    return unpack(_merged(rows.mapInArrow(read, "state binary"), merge))


_RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of (vec_id, embedding) rows.

    One row per vector and component, from 1 by falling variance. ``whitened`` has mean 0 and
    variance 1 over the ``n`` vectors, and no two components are correlated; the largest
    departure from that is ``identity_error``. ``explained`` is the component's share of the
    variance. ``deviation`` is the squared distance of n times the grid vector from the sum
    of all, exact; null if it exceeds a long.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, {_RESULT}"
    rows = embeddings.select("vec_id", on_grid(F.col("embedding")).alias("x")).where("size(x) > 0")
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    width = common["width"]
    rows = rows.where(F.size("x") == width)
    spectrum, sums = merged_spectrum(rows.select("x"), width)
    n, mean = spectrum.n, sums / spectrum.n
    basis = np.linalg.qr(spectrum.vectors)[0]

    def projected(batch: pa.RecordBatch) -> np.ndarray:
        y = (_matrix(batch, width) - mean) @ basis
        return (y.T @ y).ravel()

    covariance = _summed(rows.select("x"), projected).reshape(width, width) / n
    values, turn = np.linalg.eigh((covariance + covariance.T) / 2)
    total, top = values.sum(), np.argsort(-values, kind="stable")[:components]
    varied = values[top] > LEAST_SHARE * total
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, values[top], 1)), 0)
    directions = basis @ turn[:, top] * scale
    shares = values[top] / total if total > 0 else np.zeros(len(top))
    k = len(top)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        white = (_matrix(batch, width) - mean) @ directions
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = _summed(rows.select("x"), moments) / n
    white_covariance = found[k:].reshape(k, k) - np.outer(found[:k], found[:k])
    error = float(np.abs(white_covariance - np.diag(varied)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, width)
            off = n * x - sums
            rough = (off.astype(np.float64) ** 2).sum(axis=1)
            deviation = pa.array((off * off).sum(axis=1), pa.int64(), mask=rough >= 2.0**63)
            each = np.repeat(np.arange(len(x)), k)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), n, np.int64)),
                "deviation": deviation.take(pa.array(each)),
                "whitened": pa.array(((x - mean) @ directions).ravel()),
                "explained": pa.array(np.tile(shares, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(project, schema)
