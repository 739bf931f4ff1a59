"""Whitening of embeddings: directions of equal variance without correlation, fitted on every vector.

The covariance is never formed from raw products. Each task keeps an eigendecomposition and updates it with
centred rows, one rank-one change at a time. The new eigenvalues are the roots of a secular equation; rows that
leave an eigenvector alone, and equal eigenvalues, are deflated first. A block of many rows is turned into as many
rows as there are dimensions before, by an orthogonal transformation that keeps its scatter. The spectra of the
tasks are combined in the same way, each eigenpair being one more rank-one change, a few spectra in a task at once.

Rounding errors of the many updates are removed at the end. A Rayleigh-Ritz step projects all rows on the basis
found, sums the small matrix of their products over all tasks, and rotates the basis by its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.session import fresh_path

#: Rows that become one block. Its factorisation costs less than the updates that it saves.
BLOCK_ROWS = 4096
#: Partial results that one task combines.
FAN_IN = 16

_EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, w2: np.ndarray) -> np.ndarray:
    """`d[i] - root[j]` for the roots of 1 + sum(w2 / (d - x)) = 0; `d` ascends strictly, `w2` is positive.

    Each root lies between its pole and the next, or above the last. It is kept as its distance from the nearer
    pole, so differences to all poles are exact even if it almost meets one.
    """
    k = np.arange(len(d))
    gap = np.append(np.diff(d), w2.sum())
    between = d[:, None] - d
    low = 1 + (w2[:, None] / (between - gap / 2)).sum(0) < 0  # the root lies beyond the middle
    from_next = low & (k < len(d) - 1)
    poles = between[:, k + from_next]
    lo = np.where(from_next, -gap / 2, np.where(low, gap / 2, 0.0))
    hi = np.where(from_next, 0.0, np.where(low, gap, gap / 2))
    x, below = (lo + hi) / 2, k[:, None] <= k
    for _ in range(100):
        t = poles - x
        terms = w2[:, None] / t
        f = 1 + terms.sum(0)
        lo, hi = np.where(f < 0, x, lo), np.where(f > 0, x, hi)
        done = (np.abs(f) <= 4 * _EPS * (1 + np.abs(terms).sum(0))) | (hi - lo <= 2 * _EPS * np.abs(x))
        if done.all():
            break
        # Model f by one pole on each side, with the slopes that all poles of that side have together.
        slopes = terms / t
        left = np.where(below, slopes, 0).sum(0)
        right = slopes.sum(0) - left
        p, q = t[k, k], np.append(t[k[1:], k[:-1]], 1.0)
        a, b, c = (p + q) * f - p * q * (left + right), p * q * f, f - p * left - q * right
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        step[-1] = p[-1] * f[-1] / (f[-1] - p[-1] * left[-1])
        new = x + step
        x = np.where(done, x, np.where((new > lo) & (new < hi), new, (lo + hi) / 2))
    return poles - x


class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of a sum of outer products z z'."""

    def __init__(self, size: int):
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, z: np.ndarray) -> None:
        """Add z z'."""
        d, w = self.values, z @ self.vectors
        total = w @ w
        if not total:
            return
        tolerance = 8 * _EPS * max(d[-1], total)
        w[np.abs(w) * np.sqrt(total) <= tolerance] = 0
        active = np.flatnonzero(w)
        for i, j in zip(active, active[1:]):
            if d[j] - d[i] <= tolerance:  # equal eigenvalues: any rotation will do, so one takes all of w
                r = np.hypot(w[i], w[j])
                c, s = w[j] / r, w[i] / r
                w[i], w[j] = 0, r
                self.vectors[:, [i, j]] = self.vectors[:, [i, j]] @ np.array([[c, s], [-s, c]])
        active = np.flatnonzero(w)
        d, w = d[active], w[active]
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            apart = secular_roots(d, w * w)
        # The w for which these roots are exact keeps the eigenvectors orthogonal.
        between = d - d[:, None]
        np.fill_diagonal(between, 1)
        exact = np.copysign(np.sqrt(np.abs((apart / between).prod(1))), w)
        turn = exact[:, None] / apart
        turn /= np.linalg.norm(turn, axis=0)
        self.vectors[:, active] = self.vectors[:, active] @ turn
        self.values[active] = d - np.diagonal(apart)
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add_rows(self, rows: np.ndarray) -> None:
        for z in rows if len(rows) <= rows.shape[1] else np.linalg.qr(rows, "r"):
            self.add(z)

    def add_spectrum(self, values: np.ndarray, vectors: np.ndarray) -> None:
        for value, vector in zip(values, vectors.T):
            if value > 0:
                self.add(np.sqrt(value) * vector)

    def state(self) -> np.ndarray:
        return np.vstack([self.values, self.vectors])


@dataclass
class Whitening:
    """What `whiten` needs, and how well it fits. All arrays are as long or as wide as there are dimensions."""

    n: int
    sums: list  # of each dimension; exact for integer vectors
    components: np.ndarray  # columns, by falling eigenvalue; only those with variance
    values: np.ndarray  # eigenvalues of the covariance with divisor n
    trace: float
    identity_error: float  # largest entry of the whitened covariance minus the identity


def finite_vectors(table: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null and has finite entries only, all of the most common length (ties: the longer)."""
    odd = F.exists(column, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    usable = table.where(F.col(column).isNotNull() & ~odd)
    lengths = usable.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size(column) == (lengths["size"] if lengths else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _over_all(spark: SparkSession, vectors: DataFrame, partial: Callable[[Iterator[np.ndarray]], np.ndarray],
              combine: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray | None:
    """The partial results of all partitions, combined by a tree of small tasks; None without rows."""
    def start(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (_matrix(b.slice(k, BLOCK_ROWS)) for b in batches for k in range(0, b.num_rows, BLOCK_ROWS))
        first = next(blocks, None)
        if first is not None:
            yield packed(0, partial(chain([first], blocks)))

    def packed(part: int, state: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"part": pa.array([part], pa.int64()), "kind": [state.dtype.str], "width": [state.shape[-1]],
                                "state": pa.array([state.tobytes()], pa.binary())})

    def unpacked(row) -> np.ndarray:
        return np.frombuffer(row["state"], row["kind"]).reshape(-1, row["width"])

    def together(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        return pa.Table.from_batches([packed(rows[0]["part"] // FAN_IN, combine([unpacked(r) for r in rows]))])

    schema = "part long, kind string, width long, state binary"
    parts = vectors.select("vector").mapInArrow(start, schema).withColumn("part", F.spark_partition_id().cast("long"))
    while True:
        path = fresh_path(spark, "partial")
        parts.write.parquet(path)
        parts = spark.read.parquet(path)
        some = parts.take(2)
        if len(some) < 2:
            return unpacked(some[0]) if some else None
        parts = parts.groupBy(F.expr(f"part div {FAN_IN}").alias("group")).applyInArrow(together, schema)


def _add(states: list[np.ndarray]) -> np.ndarray:
    return np.sum(states, axis=0)


def _centred(n: int, sums: list) -> Callable[[np.ndarray], np.ndarray]:
    """Subtract the mean, first its whole part and then the rest, so that no digits of large entries are lost."""
    whole = [s // n for s in sums]
    rest = np.array([(s - n * q) / n for s, q in zip(sums, whole)])
    return lambda rows: (rows - np.array(whole, rows.dtype)).astype(float) - rest


def fit_whitening(spark: SparkSession, table: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on the column `vector` of every row; None for an empty table.

    Vectors must have finite entries and one length, as `finite_vectors` gives them. `components` is how many
    whitened directions `identity_error` covers.
    """
    def counted(blocks: Iterator[np.ndarray]) -> np.ndarray:
        return sum(np.array([[len(rows), *rows.sum(0)]]) for rows in blocks)

    totals = _over_all(spark, table, counted, _add)
    if totals is None:
        return None
    n, *sums = totals[0].tolist()
    n = int(n)
    centred = _centred(n, sums)

    def spectrum(blocks: Iterator[np.ndarray]) -> np.ndarray:
        found = Spectrum(len(sums))
        for rows in blocks:
            found.add_rows(centred(rows))
        return found.state()

    def merged(states: list[np.ndarray]) -> np.ndarray:
        found = Spectrum(len(sums))
        found.values, found.vectors = states[0][0].copy(), states[0][1:].copy()
        for state in states[1:]:
            found.add_spectrum(state[0], state[1:])
        return found.state()

    basis = np.linalg.qr(_over_all(spark, table, spectrum, merged)[1:])[0]

    def products(basis: np.ndarray) -> Callable[[Iterator[np.ndarray]], np.ndarray]:
        return lambda blocks: sum(y.T @ y for y in (centred(rows) @ basis for rows in blocks))

    ritz = _over_all(spark, table, products(basis), _add) / n
    values, turn = np.linalg.eigh(ritz)
    values, turn = values[::-1], turn[:, ::-1]
    kept = values > len(sums) * _EPS * values[0]
    values, found = values[kept], (basis @ turn)[:, kept]
    shown = found[:, :components] / np.sqrt(values[:components])
    error = 0.0
    if len(values):
        error = float(np.abs(_over_all(spark, table, products(shown), _add) / n - np.eye(shown.shape[1])).max())
    return Whitening(n, sums, found, values, float(np.trace(ritz)), error)


def whiten(table: DataFrame, fit: Whitening, components: int = 8) -> DataFrame:
    """One row for each row of `table` and component: its other columns, component, whitened and explained.

    Components count from 1 by falling variance. `whitened` has variance 1 over the fitted vectors, and `explained` is
    the component's share of all variance. Components without variance can't be whitened and are left out.
    """
    others = [c for c in table.columns if c not in ("vector", "component", "whitened", "explained")]
    values = fit.values[:components]
    project, centred = fit.components[:, :components] / np.sqrt(values), _centred(fit.n, fit.sums)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.repeat(np.arange(batch.num_rows), len(values))
            yield pa.record_batch([*(batch.column(c).take(pa.array(rows)) for c in others),
                                   pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), batch.num_rows)),
                                   pa.array((centred(_matrix(batch)) @ project).ravel() if batch.num_rows else [], pa.float64()),
                                   pa.array(np.tile(values / fit.trace, batch.num_rows))],
                                  names=[*others, "component", "whitened", "explained"])

    types = dict(table.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in others), "component int", "whitened double", "explained double"])
    return table.select(*[f"`{c}`" for c in others], "vector").mapInArrow(run, schema)
