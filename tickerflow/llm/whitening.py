"""Whiten vectors: principal components of a table of vectors, scaled to unit variance.

Tasks keep the eigenpairs of the scatter of the rows they read, adding centred rows one by one
(see ``spectra``). Their spectra are then added up the same way, sixteen at a time. A last pass
over all rows measures the variances and covariances along the axes found and turns the axes by
what is left of them (Rayleigh-Ritz).

Only vectors that are not null, hold no null, NaN or infinite entry and have the most common
length count (of lengths equally common, the largest); all other rows are left out of the
results too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.spectra import add_rows, folded
from tickerflow.llm.texts import stored

MERGED_AT_ONCE = 16
#: Directions with less than this share of the largest variance are taken to have none.
LEAST_VARIANCE = 1e-12
SPECTRUM = "part int, variances array<double>, directions array<double>"


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: ``axes`` has a column for each component, by falling variance.

    ``total_variance`` is that of all dimensions, ``sums`` the sum of the vectors.
    """

    count: int
    sums: np.ndarray
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of ``size`` finite entries as a matrix, and where they stand in ``column``."""
    at = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(at)).flatten().cast(pa.float64(), safe=False)
    rows = pc.fill_null(values, np.nan).to_numpy().reshape(-1, size)
    finite = np.isfinite(rows).all(axis=1)
    return rows[finite], at[finite]


def _per_batch(vectors: DataFrame, column: str, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all batches of what ``measure`` gives for the batch's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows, _ = usable_rows(batch.column(0), size)
            if len(rows):
                found = measure(rows)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["measured"])

    parts = vectors.select(column).mapInArrow(run, "measured array<double>").select(F.posexplode("measured").alias("place", "value"))
    # As many values as the model itself has.
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([r.value for r in sums])


def count_and_sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """How many vectors count, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.unique(pc.drop_null(pc.list_value_length(batch.column(0)))).to_pylist()
            found = [(size, usable_rows(batch.column(0), size)[0]) for size in sizes if size]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in found], pa.int32()), pa.array([len(rows) for _, rows in found], pa.int64()),
                 pa.array([rows.sum(axis=0) for _, rows in found], pa.list_(pa.float64()))], ["size", "count", "sums"])

    parts = stored(vectors.select(column).mapInArrow(run, "size int, count long, sums array<double>"), "vector-sums")
    best = (parts.groupBy("size").agg(F.sum("count").alias("count")).where("count > 0")
            .orderBy(F.desc("count"), F.desc("size")).first())
    if best is None:
        return 0, np.zeros(0)
    sums = (parts.where(F.col("size") == best["size"]).select(F.posexplode("sums").alias("place", "value"))
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    return best["count"], np.array([r.value for r in sums])


def _merged(parts: pd.DataFrame) -> pd.DataFrame:
    """One spectrum for the sum of the matrices that the spectra of ``parts`` stand for."""
    parts = parts.sort_values("part")
    size = len(parts.variances.iloc[0])
    values, vectors = parts.variances.iloc[0], parts.directions.iloc[0].reshape(size, size)
    for more, axes in zip(parts.variances.iloc[1:], parts.directions.iloc[1:]):
        rows = np.sqrt(np.maximum(more, 0))[:, None] * axes.reshape(size, size).T
        values, vectors = add_rows(values, vectors, rows)
    return pd.DataFrame({"part": [parts.part.iloc[0] // MERGED_AT_ONCE], "variances": [values], "directions": [vectors.ravel()]})


def scatter_axes(vectors: DataFrame, column: str, mean: np.ndarray) -> np.ndarray:
    """Eigenvectors (columns) of the scatter of all vectors around ``mean``, by rising eigenvalue."""
    size = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, axes = np.zeros(size), np.eye(size)
        for batch in batches:
            rows, _ = usable_rows(batch.column(0), size)
            values, axes = add_rows(values, axes, folded(rows - mean))
        if values[-1] > 0:
            part = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.RecordBatch.from_arrays([part, pa.array([values]), pa.array([axes.ravel()])], ["part", "variances", "directions"])

    spectra = stored(vectors.select(column).mapInArrow(run, SPECTRUM), "spectra")
    while (left := spectra.count()) > 1:
        grouped = spectra.groupBy(F.expr(f"part div {MERGED_AT_ONCE}"))
        spectra = stored(grouped.applyInPandas(_merged, SPECTRUM), "spectra")
    return np.array(spectra.first().directions).reshape(size, size) if left else np.eye(size)


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening:
    """Find the ``components`` directions of largest variance (divisor: number of vectors).

    Directions without variance are not returned, so equal vectors give no component.
    """
    count, sums = count_and_sums(vectors, column)
    size = len(sums)
    mean = sums / max(count, 1)
    if not size:
        return Whitening(0, sums, mean, np.zeros((0, 0)), np.zeros(0), 0.0)
    axes = scatter_axes(vectors, column, mean)

    def moments(rows: np.ndarray) -> np.ndarray:
        turned = (rows - mean) @ axes
        return np.vstack((turned.sum(axis=0), turned.T @ turned))

    measured = _per_batch(vectors, column, size, moments).reshape(size + 1, size) / count
    variances, turn = np.linalg.eigh(measured[1:] - np.outer(measured[0], measured[0]))
    kept = np.flatnonzero(variances > LEAST_VARIANCE * variances[-1])[::-1][:components]
    return Whitening(count, sums, mean + axes @ measured[0], axes @ turn[:, kept], variances[kept], float(variances.sum()))


def _whitened(rows: np.ndarray, model: Whitening) -> np.ndarray:
    return (rows - model.mean) @ model.axes / np.sqrt(model.variances)


def whiten(vectors: DataFrame, column: str, model: Whitening, *keep: str) -> DataFrame:
    """Columns ``keep`` of every row whose vector counts, and ``whitened``, one entry for each component."""
    size, width = len(model.mean), len(model.variances)
    chosen = vectors.select(column, *keep)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in vectors.select(*keep).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = usable_rows(batch.column(0), size)
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width)
            lists = pa.ListArray.from_arrays(ends, pa.array(_whitened(rows, model).ravel()))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(at)) for c in batch.columns[1:]), lists], [*keep, "whitened"])

    if not width:
        return chosen.where(F.lit(False)).select(*keep, F.array().cast("array<double>").alias("whitened"))
    return chosen.mapInArrow(run, f"{kept}whitened array<double>")


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors, measured over all of them, and the identity."""
    width = len(model.variances)
    if not width:
        return 0.0

    def moments(rows: np.ndarray) -> np.ndarray:
        white = _whitened(rows, model)
        return np.vstack((white.sum(axis=0), white.T @ white))

    measured = _per_batch(vectors, column, len(model.mean), moments).reshape(width + 1, width) / model.count
    return float(np.abs(measured[1:] - np.outer(measured[0], measured[0]) - np.eye(width)).max())
