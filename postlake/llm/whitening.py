"""PCA whitening of embeddings, with a deterministic fit that is independent of partitioning and row order.

Embeddings are quantized to integers so the scatter matrix can be summed exactly. Its characteristic polynomial is
computed modulo many primes in parallel and reconstructed with the Chinese remainder theorem. Each component is then
solved in a single task, which isolates an eigenvalue and computes its eigenvector. Only distinct vectors are
shuffled. Collected and broadcast data is bounded by the square of the dimension, regardless of the row count.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import exact_eigen
from postlake.llm.arrays import Ragged
from postlake.schemas import to_ddl
from postlake.storage import folders
from postlake.tables import create_small_df

# The product of two limbs, summed over up to _MAX_EXACT_ROWS rows, is exactly representable as a double.
_LIMB_BITS = 16
_MAX_EXACT_ROWS = 1 << 20
# Sums and scatter are stored as decimal strings because they can overflow every Spark numeric type.
_STORED_FIELDS = {
    "scale": "bigint",
    "n": "bigint",
    "sums": "array<string>",
    "scatter": "array<string>",
    "variances": "array<double>",
    "axes": "array<double>",
}


def whiten(
    rows: DataFrame,
    column: str = "embedding",
    components: int = 4,
    scale: int = 256,
    model: str | None = None,
) -> DataFrame:
    """Fit a ``Whitening`` model on ``rows`` and transform them with it.

    If a ``model`` path is given, the first call saves the model there. Later calls reuse it, including its components
    and scale, so that new batches and search queries are projected into the same space as the corpus.
    """
    if model and folders.exists(rows.sparkSession, model):
        return Whitening.load(rows.sparkSession, model).transform(rows, column)
    fitted = Whitening.fit(rows, column, components, scale)
    if model:
        fitted.save(rows.sparkSession, model)
    return fitted.transform(rows, column)


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model fitted on ``n`` distinct quantized vectors with per-dimension ``sums``.

    ``scatter`` is the covariance matrix times n squared. ``axes`` has one principal axis per row, with the sign
    chosen so that its largest-magnitude entry is positive.
    """

    scale: int
    n: int
    sums: np.ndarray
    scatter: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        column: str = "embedding",
        components: int = 4,
        scale: int = 256,
    ) -> "Whitening":
        """Quantize each entry c to floor(``scale`` * c), deduplicate the vectors and fit the model on them.

        Null vectors and vectors with a null or non-finite entry are skipped. Shorter vectors are zero-padded to
        the longest, and quantized values saturate at the int64 limits. Zero-variance directions cannot be
        whitened, so ``components`` is capped at the rank of the scatter matrix, which is zero for an empty table
        or a single vector. Repeated eigenvalues get an arbitrary but deterministic orthogonal eigenspace basis.
        """
        valid_df = rows.where(_is_valid_embedding(column))
        dimension = valid_df.agg(F.max(F.size(column))).first()[0] or 1
        moments = _compute_moments(
            valid_df.select(_quantize(column, scale, dimension).alias("x")).distinct(),
            dimension,
        )
        n, sums = moments[0, 0], moments[0, 1:]
        scatter = n * moments[1:, 1:] - np.outer(sums, sums)
        eigenvalues, axes = _compute_principal_axes(
            rows.sparkSession, scatter, components
        )
        return cls(scale, n, sums, scatter, eigenvalues / max(n, 1) ** 2, axes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``, with no loss of precision."""
        row = spark.read.schema(to_ddl(_STORED_FIELDS)).parquet(path).dropna().first()
        if row is None:
            raise FileNotFoundError(f"{path} holds no complete whitening.")
        sums, scatter = (
            np.array([*map(int, strings)], object)
            for strings in (row.sums, row.scatter)
        )
        scatter, axes = (
            np.reshape(matrix, (-1, len(sums))) for matrix in (scatter, row.axes)
        )
        return cls(row.scale, row.n, sums, scatter, np.array(row.variances), axes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row to a new directory."""
        serialized = ([*map(str, values.flat)] for values in (self.sums, self.scatter))
        row = (
            self.scale,
            self.n,
            *serialized,
            self.variances.tolist(),
            self.axes.ravel().tolist(),
        )
        create_small_df(spark, [row], _STORED_FIELDS).write.parquet(path)

    @property
    def explained(self) -> list[float]:
        """Explained variance ratio of each component."""
        return [
            variance * self.n**2 / self.scatter.trace()
            for variance in self.variances.tolist()
        ]

    @property
    def projection(self) -> np.ndarray:
        return self.axes.T / np.sqrt(self.variances)

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity, computed exactly."""
        if not len(self.axes):
            return 0.0
        entries = np.vectorize(Fraction, [object])(self.projection)
        denominator = max(entry.denominator for entry in entries.flat)
        numerators = np.vectorize(int, [object])(entries * denominator)
        scale_factor = (denominator * self.n) ** 2
        return (
            abs(
                numerators.T @ self.scatter @ numerators
                - scale_factor * np.identity(len(self.axes), object)
            ).max()
            / scale_factor
        )

    def transform(self, rows: DataFrame, column: str = "embedding") -> DataFrame:
        """Filter to rows with a valid embedding, keeping duplicates, and add two columns without a shuffle.

        ``whitened`` has one value per component. ``deviation`` is the squared distance from the mean times n squared:
        an exact integer, or null if it exceeds 38 digits. Entries beyond the fitted dimension are ignored.
        """
        n = self.n
        sums = self.sums
        projection = self.projection
        # Subtract the mean as a high and a low part to avoid losing precision when it is large.
        means = [Fraction(total, max(n, 1)) for total in sums]
        mean_high, mean_low = np.array(
            [(float(mean), float(mean - Fraction(float(mean)))) for mean in means]
        ).T

        def project(vectors: pa.Array) -> pa.Array:
            x = _as_matrix(vectors, len(sums))
            whitened = Ragged.from_lengths(
                ((x - mean_high - mean_low) @ projection).ravel(),
                [projection.shape[1]] * len(x),
            )
            return pa.StructArray.from_arrays(
                [whitened.to_lists(), _compute_deviations(x, n, sums)],
                ["whitened", "deviation"],
            )

        project_udf = F.arrow_udf(
            project, "whitened array<double>, deviation decimal(38)"
        ).asNondeterministic()
        projected_df = rows.where(_is_valid_embedding(column)).withColumn(
            "whitened", project_udf(_quantize(column, self.scale, len(sums)))
        )
        return projected_df.withColumns(
            {name: F.col(f"whitened.{name}") for name in ("whitened", "deviation")}
        )


def _is_valid_embedding(column: str) -> Column:
    """Check that all entries are finite. Spark orders NaN above infinity, and a null entry evaluates to null."""
    return F.forall(column, lambda entry: F.abs(entry.cast("double")) < math.inf)


def _quantize(column: str, scale: int, dimension: int) -> Column:
    scaled = F.transform(
        F.slice(column, 1, dimension),
        lambda entry: F.floor(entry.cast("double") * scale),
    )
    return F.concat(
        scaled, F.array_repeat(F.lit(0).cast("bigint"), dimension - F.size(column))
    )


def _as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def _compute_moments(vectors_df: DataFrame, dimension: int) -> np.ndarray:
    """Sum the vectors' outer products exactly. A 1 is prepended to each, so the result includes the count and sums."""
    upper_indices = np.triu_indices(dimension + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_shift = defaultdict(int)
        for batch in batches:
            for start in range(0, len(batch), _MAX_EXACT_ROWS):
                limbs = _split_into_limbs(
                    np.insert(
                        _as_matrix(batch["x"].slice(start, _MAX_EXACT_ROWS), dimension),
                        0,
                        1,
                        axis=1,
                    )
                )
                for (i, left), (j, right) in product(enumerate(limbs), repeat=2):
                    sums_by_shift[_LIMB_BITS * (i + j)] += (left.T @ right)[
                        upper_indices
                    ].astype(np.int64)
        yield from (
            pa.record_batch({"shift": [shift], "cells": [cells]})
            for shift, cells in sums_by_shift.items()
        )

    partial_sums_df = vectors_df.mapInArrow(
        compute_partial_sums, "shift bigint, cells array<bigint>"
    )
    grouped_cells = partial_sums_df.select("shift", F.posexplode("cells")).groupBy(
        "shift", "pos"
    )
    moments = np.zeros((dimension + 1, dimension + 1), object)
    for shift, cell, total in grouped_cells.agg(
        F.sum(F.col("col").cast("decimal(28)"))
    ).collect():
        moments[upper_indices[0][cell], upper_indices[1][cell]] += int(total) << shift
    return moments + np.triu(moments, 1).T


def _split_into_limbs(values: np.ndarray) -> list[np.ndarray]:
    """Split integers into ``_LIMB_BITS``-bit limbs, least significant first. Typical embeddings need only one."""
    limbs = []
    while values.max() >= 1 << _LIMB_BITS or values.min() <= -1 << _LIMB_BITS:
        limbs.append(values & (1 << _LIMB_BITS) - 1)
        values = values >> _LIMB_BITS
    return [limb.astype(float) for limb in [*limbs, values]]


def _compute_principal_axes(
    spark: SparkSession, scatter: np.ndarray, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    scatter_bc = spark.sparkContext.broadcast(scatter)
    primes = exact_eigen.choose_prime_moduli(scatter)
    residues = _run_on_executors(
        spark,
        lambda i: exact_eigen.characteristic_polynomial_mod(
            scatter_bc.value, primes[i]
        ),
        len(primes),
        "bigint",
    )
    polynomial = exact_eigen.chinese_remainder(zip(primes, residues))

    def compute_eigenpair(index: int) -> list[float]:
        eigenvalue = exact_eigen.isolate_root(polynomial, index + 1)
        return [
            float(eigenvalue),
            *exact_eigen.compute_eigenvector(scatter_bc.value, eigenvalue, seed=index),
        ]

    count = min(max_components, exact_eigen.rank(polynomial))
    eigenpairs = np.reshape(
        _run_on_executors(spark, compute_eigenpair, count, "double"),
        (count, len(scatter) + 1),
    )
    eigenvalues = eigenpairs[:, 0]
    axes = eigenpairs[:, 1:]
    for eigenvalue in np.unique(eigenvalues):
        if (mask := eigenvalues == eigenvalue).sum() > 1:
            axes[mask] = np.linalg.qr(axes[mask].T)[0].T
    return eigenvalues, axes * np.sign(
        np.take_along_axis(axes, abs(axes).argmax(1, keepdims=True), 1)
    )


def _run_on_executors(
    spark: SparkSession, func: Callable[[int], list], count: int, element_type: str
) -> list[list]:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"values": [*map(func, batch["id"].to_pylist())]})

    indices_df = spark.range(
        0, count, 1, max(1, min(count, spark.sparkContext.defaultParallelism))
    )
    return [
        values
        for (values,) in indices_df.mapInArrow(
            process_batches, f"values array<{element_type}>"
        ).collect()
    ]


def _compute_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    max_abs_diff = (
        n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + abs(sums).max()
    )
    dtype = np.int64 if len(sums) * max_abs_diff**2 < 2**63 else object
    deviations = ((n * x.astype(dtype) - sums.astype(dtype)) ** 2).sum(axis=1).tolist()
    return pa.array(
        [Decimal(value) if value < 10**38 else None for value in deviations],
        pa.decimal128(38),
    )
