"""Truncated SVD of a tall, distributed matrix using Golub-Kahan-Lanczos bidiagonalization.

Each step multiplies the matrix ``X`` by a right vector ``v`` to get a left vector ``u``, and
``X^T`` by ``u`` to get the next ``v``. In these two bases ``X`` is bidiagonal, and the singular
values of that small matrix quickly converge to the leading ones of ``X``. Rounding errors cause
loss of orthogonality, so every vector is orthogonalized twice against all earlier ones in its
basis.

Right vectors have one entry per column and stay on the driver. Left vectors have one entry per row
and are partitioned like the table: each partition streams its entries through one file in the
shared folder. Each step is therefore a single pass that shuffles only partial sums, and a failed
task can be retried on any executor.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from needlemill.plans.storage import arrow_uri, new_work_folder

SUMS_SCHEMA = "place long, value double"
# Tolerances relative to the matrix norm: the vector norm attributable to rounding error, and the
# residuals at which a singular value has converged or is accurate enough to be excluded.
NOISE_FLOOR = 1e-12
CONVERGENCE_TOLERANCE = 1e-15
EXCLUSION_TOLERANCE = 1e-5


class Spectrum(NamedTuple):
    """Singular ``values`` in descending order, right ``vectors`` as rows, and the pass count."""

    values: np.ndarray
    vectors: np.ndarray
    n_passes: int


def truncated_svd(
    blocks: DataFrame, n_cols: int, norm: float, n_values: int
) -> Spectrum:
    """Return up to ``n_values`` of the largest nonzero singular values.

    A single Lanczos run finds a repeated value only once. The iteration is therefore restarted,
    orthogonal to all earlier vectors, until a run adds nothing or the remaining norm is too small
    to contain another leading value.

    Args:
        blocks: a checkpointed DataFrame whose ``block`` column holds matrix rows as doubles.
        n_cols: the number of columns.
        norm: the Frobenius norm of the matrix.
    """
    values = np.empty(0)
    vectors = np.empty((0, n_cols))
    rng = np.random.default_rng(0)
    remaining_sq_norm = norm**2
    cutoff = NOISE_FLOOR * norm
    with _temp_folder(blocks) as uri:
        bases = _Bases(blocks, n_cols, uri, NOISE_FLOOR * norm)
        while len(bases.right) < n_cols:
            chain = _run_chain(
                bases, rng.standard_normal(n_cols), values, n_values, norm
            )
            if chain.values[0] <= cutoff:
                break
            values, vectors = np.append(values, chain.values), np.vstack(
                [vectors, chain.vectors]
            )
            n_top = min(n_values, (values > NOISE_FLOOR * norm).sum())
            top_indices = np.argsort(-values, kind="stable")[:n_top]
            values, vectors = values[top_indices], vectors[top_indices]
            remaining_sq_norm -= np.square(chain.values).sum()
            if len(values) == n_values:
                cutoff = values[-1] + NOISE_FLOOR * norm
                if remaining_sq_norm + NOISE_FLOOR * norm**2 < cutoff**2:
                    break
    return Spectrum(values, vectors, len(bases.right))


def merge_partial_sums(partial_sums: DataFrame, length: int) -> np.ndarray:
    """Return the element-wise sum of the per-task vectors encoded by :func:`to_sums_batch`."""
    total = np.zeros(length)
    for index, value in partial_sums.groupBy("place").sum("value").collect():
        total[index] = value
    return total


def to_sums_batch(sums: np.ndarray) -> pa.RecordBatch:
    """Convert a task's vector of partial sums to a ``SUMS_SCHEMA`` record batch."""
    return pa.record_batch({"place": np.arange(len(sums)), "value": sums})


class _Bases:
    """The left and right orthonormal Lanczos bases.

    Left vectors are written to files before normalization and reorthogonalization. The
    triangular matrix ``_finishing`` applies both corrections, which avoids an extra pass over
    the data.
    """

    def __init__(self, blocks: DataFrame, n_cols: int, uri: str, noise_floor: float):
        self._blocks = blocks
        self._uri = uri
        self._noise = noise_floor
        self._finishing = np.empty((0, 0))
        self._products = self.right = np.empty((0, n_cols))

    def outside(self, vector: np.ndarray) -> np.ndarray:
        """Return the component of ``vector`` orthogonal to all right vectors."""
        for _ in range(2):
            vector = vector - self.right @ vector @ self.right
        return vector

    def extend(self, right: np.ndarray) -> tuple[float, np.ndarray]:
        """Add a right vector and its left vector ``u``; return the diagonal entry and ``X^T u``."""
        step = len(self.right)
        sums = self._pass(step, right, self._finishing @ (self._products @ right))
        overlaps = sums[:step] @ self._finishing
        sq_norm = sums[step]
        product = sums[step + 1 :]
        norm = np.sqrt(max(sq_norm - overlaps @ overlaps, 0))
        norm, scale = (norm, 1 / norm) if norm > self._noise else (0.0, 0.0)

        product = scale * (product - overlaps @ self._products)
        correction = scale * np.append(-self._finishing @ overlaps, 1)
        self._finishing = np.column_stack(
            [np.vstack([self._finishing, np.zeros(step)]), correction]
        )
        self._products = np.vstack([self._products, product])
        self.right = np.vstack([self.right, right])
        return norm, product

    def _pass(self, step: int, right: np.ndarray, coeffs: np.ndarray) -> np.ndarray:
        """Append ``p = X right - U coeffs`` to the stored ``U``; return ``U^T p`` and ``X^T p``."""
        uri, n_sums = self._uri, step + 1 + len(right)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(n_sums)
            with _open_left_basis_files(uri, step) as (reader, writer):
                for block in (block for batch in batches for block in batch["block"]):
                    rows = np.frombuffer(block.as_buffer()).reshape(-1, len(right))
                    buffer = reader.read(8 * len(rows) * step)
                    left_basis = np.frombuffer(buffer).reshape(len(rows), step)
                    left = rows @ right - left_basis @ coeffs
                    left_basis = np.column_stack([left_basis, left])
                    writer.write(left_basis.tobytes())
                    sums += np.concatenate([left @ left_basis, left @ rows])
            yield to_sums_batch(sums)

        file_system, root = FileSystem.from_uri(uri)
        file_system.create_dir(f"{root}/{step}")
        sums = merge_partial_sums(
            self._blocks.mapInArrow(multiply, SUMS_SCHEMA), n_sums
        )
        if step:
            file_system.delete_dir(f"{root}/{step - 1}")
        return sums


def _run_chain(
    bases: _Bases,
    start: np.ndarray,
    known_values: np.ndarray,
    n_values: int,
    norm: float,
) -> Spectrum:
    """Run Lanczos steps until this run's values that rank in the top ``n_values`` converge."""
    diagonal = []
    superdiag = []
    first_index = len(bases.right)
    next_vector = bases.outside(start)
    while True:
        alpha, product = bases.extend(next_vector / np.linalg.norm(next_vector))
        next_vector = bases.outside(product)
        diagonal.append(alpha)
        left, values, right = np.linalg.svd(np.diag(diagonal) + np.diag(superdiag, 1))
        superdiag.append(np.linalg.norm(next_vector))

        residuals = superdiag[-1] * np.abs(left[-1]) / norm
        ranks = np.arange(len(values)) + np.searchsorted(-known_values, -values)
        converged = (
            residuals[0] <= EXCLUSION_TOLERANCE
            and (residuals[ranks < n_values] <= CONVERGENCE_TOLERANCE).all()
        )
        if (
            converged
            or superdiag[-1] <= NOISE_FLOOR * norm
            or len(bases.right) == len(start)
        ):
            return Spectrum(values, right @ bases.right[first_index:], len(diagonal))


@contextmanager
def _temp_folder(blocks: DataFrame) -> Iterator[str]:
    """Create a temporary folder in the shared folder, yield its URI, and delete it on exit."""
    uri = arrow_uri(
        blocks.sparkSession, new_work_folder(blocks.sparkSession, "left-vectors")
    )
    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(root)
    try:
        yield uri
    finally:
        file_system.delete_dir(root)


@contextmanager
def _open_left_basis_files(
    uri: str, step: int
) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
    """Open this partition's previous basis file and a new one that is committed on success."""
    (file_system, root), partition = (
        FileSystem.from_uri(uri),
        TaskContext.get().partitionId(),
    )
    temp_path = f"{root}/{step}/{uuid.uuid4().hex}"
    reader = pa.BufferReader(b"")
    if step:
        reader = file_system.open_input_stream(f"{root}/{step - 1}/{partition}")
    with reader, file_system.open_output_stream(temp_path) as writer:
        yield reader, writer
    file_system.move(temp_path, f"{root}/{step}/{partition}")
