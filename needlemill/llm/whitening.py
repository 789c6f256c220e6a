"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The components are singular vectors of the centred rows, computed by :mod:`lanczos`. The covariance
matrix is never materialised, so tasks and the driver hold only a few vectors at any dimensionality.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    count,
    covar_pop,
    forall,
    lit,
    size,
    when,
)

from needlemill.functions.ragged import flat_lists, ranges
from needlemill.llm.frames import scratch_tables
from needlemill.llm.lanczos import (
    SUMS_SCHEMA,
    truncated_svd,
    merge_partial_sums,
    to_sums_batch,
)
from needlemill.plans.partitioning import FULL_TASK_BYTES
from needlemill.plans.storage import checkpointed
from needlemill.sinks.tables import read_stored, store_table

BLOCK_VALUES = 1 << 17


@dataclass(frozen=True)
class WhiteningModel:
    """JSON-serialisable whitening parameters. All variances use the divisor ``n_vectors``.

    Attributes:
        components: unit vectors by descending variance. The largest entry of each is positive.
        deviations: the standard deviation along each component.
        total_variance: the sum of the variances of all dimensions.
    """

    n_vectors: int
    mean: list[float]
    components: list[list[float]]
    deviations: list[float]
    total_variance: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`, with no loss of precision.

        Raises:
            FileNotFoundError: if the folder contains no model.
        """
        return cls(
            **json.loads(read_stored(spark, folder, "whitening").first()["model"])
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Overwrite ``<folder>/whitening`` with this model, so it can be applied to new vectors."""
        row = pa.table({"model": [json.dumps(asdict(self))]})
        store_table(spark.createDataFrame(row), folder, "whitening")

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [deviation**2 / self.total_variance for deviation in self.deviations]


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has only finite entries. The result is never null."""
    is_finite = forall(vector, lambda entry: F.abs(entry.cast("double")) < math.inf)
    return coalesce(is_finite, lit(False))


def fit_whitening(
    vectors: DataFrame, n_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top principal components of all valid vectors, to double precision.

    Vectors that are null or have a null or non-finite entry are skipped, and shorter ones are
    zero-padded. Vectors are not deduplicated. Zero-variance directions are dropped, so there may be
    fewer components than requested, and none for an empty table or identical vectors.
    Components of equal variance form an arbitrary orthogonal basis. Only ``column`` is read.
    """
    if n_components < 1:
        raise ValueError(f"n_components must be at least 1, not {n_components}")
    vector = col(column).cast("array<double>").alias("vector")
    with scratch_tables(vectors.sparkSession, "whitening") as store:
        valid_df = store(vectors.where(is_valid_vector(col(column))).select(vector))
        n_vectors, n_dims = valid_df.agg(count("*"), F.max(size("vector"))).first()
        if not n_dims:
            return WhiteningModel(n_vectors, [], [], [], 0.0)
        mean = _mean(valid_df, n_vectors, n_dims)
        blocks = checkpointed(_centred_blocks(valid_df, n_vectors, mean))

    if not (sum_squares := blocks.agg(F.sum("squares")).first()[0]):
        return WhiteningModel(n_vectors, mean.tolist(), [], [], 0.0)
    singular_values, axes, _ = truncated_svd(
        blocks.drop("squares"), n_dims, sum_squares**0.5, n_components
    )
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    components = (signs * axes).tolist()
    deviations = (singular_values / n_vectors**0.5).tolist()
    return WhiteningModel(
        n_vectors, mean.tolist(), components, deviations, sum_squares / n_vectors
    )


def whiten(vector: Column, model: WhiteningModel) -> Column:
    """Project a vector onto the components, in standard deviations from the mean.

    The result is null for a vector that is invalid or longer than the training vectors.
    """
    mean = np.array(model.mean)
    n_components = len(model.components)
    projection = (
        np.reshape(model.components, (n_components, len(mean))).T / model.deviations
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        chunks = [
            (rows - mean) @ projection
            for rows in _iter_dense_blocks(vectors, len(mean))
        ]
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_components
        return pa.ListArray.from_arrays(
            offsets, np.vstack(chunks).ravel(), mask=vectors.is_null()
        )

    is_valid = is_valid_vector(vector) & (size(vector) <= len(mean))
    return project(when(is_valid, vector.cast("array<double>")))


def unwhiten(coordinates: Column, model: WhiteningModel) -> Column:
    """Invert :func:`whiten`. Directions outside the model's components are restored to the mean.

    The result is null if the coordinates are invalid or outnumber the components.
    Missing coordinates default to 0.
    """
    mean = np.array(model.mean)
    n_components = len(model.components)
    axes = (
        np.reshape(model.components, (n_components, len(mean))).T * model.deviations
    ).T

    @arrow_udf("array<double>")
    def restore(points: pa.Array) -> pa.Array:
        chunks = [
            rows @ axes + mean for rows in _iter_dense_blocks(points, n_components)
        ]
        offsets = np.arange(len(points) + 1, dtype=np.int32) * len(mean)
        return pa.ListArray.from_arrays(
            offsets, np.vstack(chunks).ravel(), mask=points.is_null()
        )

    is_valid = is_valid_vector(coordinates) & (size(coordinates) <= n_components)
    return restore(when(is_valid, coordinates.cast("array<double>")))


def identity_error(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures fit precision on the training vectors, and drift on new ones. It is 0 if
    there are no components or no valid vectors.
    """
    pairs = combinations_with_replacement(range(len(model.components)), 2)
    whitened = col("white")
    errors = [
        F.abs(covar_pop(whitened[i], whitened[j]) - int(i == j)) for i, j in pairs
    ]
    if not errors:
        return 0.0
    whitened_df = vectors.select(whiten(col(column), model).alias("white"))
    return whitened_df.agg(array_max(array(*errors))).first()[0] or 0.0


def _iter_dense_blocks(vectors: pa.Array, n_dims: int) -> Iterator[np.ndarray]:
    """Yield vectors as zero-padded dense matrices of about ``BLOCK_VALUES`` entries each."""
    n_rows = BLOCK_VALUES // (n_dims + 1) + 1
    for chunk in (
        vectors[start : start + n_rows] for start in range(0, len(vectors), n_rows)
    ):
        (values, row_indices), matrix = flat_lists(chunk), np.zeros(
            (len(chunk), n_dims)
        )
        lengths = pc.list_value_length(chunk).fill_null(0).to_numpy()
        matrix[row_indices, ranges(0, lengths)] = values.to_numpy()
        yield matrix


def _mean(valid_df: DataFrame, n_vectors: int, n_dims: int) -> np.ndarray:
    """Compute the mean relative to one vector, so a large common offset loses no precision."""
    origin = next(
        _iter_dense_blocks(pa.array(valid_df.first(), pa.list_(pa.float64())), n_dims)
    )[0]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            rows
            for batch in batches
            for rows in _iter_dense_blocks(batch["vector"], n_dims)
        )
        yield to_sums_batch(
            sum(((rows - origin).sum(axis=0) for rows in blocks), np.zeros(n_dims))
        )

    return (
        origin
        + merge_partial_sums(valid_df.mapInArrow(sum_partition, SUMS_SCHEMA), n_dims)
        / n_vectors
    )


def _centred_blocks(valid_df: DataFrame, n_vectors: int, mean: np.ndarray) -> DataFrame:
    """Repartition by data size and serialise the centred rows, so each pass only copies bytes."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _iter_dense_blocks(batch["vector"], len(mean)):
                rows -= mean
                yield pa.record_batch(
                    {"block": [rows.tobytes()], "squares": [np.vdot(rows, rows)]}
                )

    n_values = n_vectors * len(mean)
    parallelism = valid_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        8 * n_values // FULL_TASK_BYTES, min(n_values // BLOCK_VALUES + 1, parallelism)
    )
    return valid_df.repartition(n_partitions).mapInArrow(
        pack_blocks, "block binary, squares double"
    )
