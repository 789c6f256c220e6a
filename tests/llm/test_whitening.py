import json
import math
from dataclasses import asdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from needlemill.llm import whitening
from needlemill.llm.lanczos import truncated_svd
from needlemill.llm.queries import whitening_report
from needlemill.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    unwhiten,
    whiten,
)
from needlemill.plans.storage import checkpointed, ensure_shared_folder
from tests.llm.brute_force import principal_axes
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 0.0], [0.0, -math.inf]]


def make_vectors_df(spark, matrix):
    rows = matrix.tolist() if isinstance(matrix, np.ndarray) else matrix
    return table(spark, list(enumerate(rows)), VECTORS_SCHEMA)


def random_matrix_with_spectrum(values, n_rows):
    """Return a random matrix with the given singular values."""
    rng = np.random.default_rng(len(values))
    left, right = (
        np.linalg.qr(rng.normal(size=(n, len(values))))[0]
        for n in (n_rows, len(values))
    )
    return left * values @ right


def compute_spectrum(spark, matrix, n_values):
    blocks = [(rows.tobytes(),) for rows in np.array_split(matrix, 7)]
    blocks_df = checkpointed(table(spark, blocks, "block binary").repartition(3))
    return truncated_svd(blocks_df, matrix.shape[1], np.linalg.norm(matrix), n_values)


@pytest.mark.parametrize(
    "values",
    [
        [5, 5, 5, 2, 2, 1],
        [9, 9, 7, 5, 3, *np.linspace(0.002, 0.001, 40)],
        [*np.linspace(1.01, 1, 15), 0],
        [1e3, 1, 1e-3, 1e-6, 1e-7],
        [3, 2, 0, 0, 0, 0, 0],
    ],
    ids=[
        "ties",
        "a tie that one chain misses",
        "flat and singular",
        "graded",
        "of low rank",
    ],
)
def test_truncated_svd_handles_difficult_spectra(spark, values):
    matrix = random_matrix_with_spectrum(values, 60)
    expected = [value for value in values[:4] if value]
    singular_values, vectors, _ = compute_spectrum(spark, matrix, 4)
    assert singular_values == pytest.approx(expected, abs=1e-13 * values[0])
    assert vectors @ vectors.T == pytest.approx(np.eye(len(expected)), abs=1e-13)
    whitened = matrix @ vectors.T / singular_values
    assert whitened.T @ whitened == pytest.approx(np.eye(len(expected)), abs=1e-6)


def test_svd_converges_quickly_on_decaying_spectrum_and_removes_temp_files(spark):
    values = 0.5 ** np.arange(300)
    singular_values, _, n_passes = compute_spectrum(
        spark, random_matrix_with_spectrum(values, 400), 3
    )
    assert singular_values == pytest.approx(values[:3], abs=1e-14) and n_passes < 15
    assert not list(
        Path(ensure_shared_folder(spark).removeprefix("file:")).glob("left-vectors-*")
    )


def test_matches_dense_eigensolver_with_large_offset(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 100)
    matrix = np.random.default_rng(0).normal(size=(500, 8)) * np.arange(1, 9) + 1e6
    vectors = make_vectors_df(spark, matrix)
    model = WhiteningModel(**json.loads(json.dumps(asdict(fit_whitening(vectors, 3)))))
    values, axes = principal_axes(matrix)
    assert np.array(model.components) == pytest.approx(axes[:3], abs=1e-10)
    assert model.explained == pytest.approx(values[:3] / values.sum(), rel=1e-10)

    whitened = collect_rows(
        vectors.sort("vec_id").select(whiten(col("embedding"), model))
    )
    expected = (matrix - matrix.mean(axis=0)) @ axes[:3].T / np.sqrt(values[:3])
    assert np.array(whitened)[:, 0] == pytest.approx(expected, abs=1e-8)
    assert identity_error(vectors, model) < 1e-10
    assert identity_error(make_vectors_df(spark, 2 * matrix), model) == pytest.approx(3)


def test_edge_case_rows(spark):
    vectors = with_conflicting_columns(
        make_vectors_df(spark, [[4.0, 0.0], [4.0], [], [], *INVALID_VECTORS]),
        "vector white",
    )
    model = fit_whitening(vectors, 2)
    assert (model.n_vectors, model.mean, model.total_variance) == (4, [2, 0], 4)
    assert np.array(model.components) == pytest.approx(np.array([[1, 0]]))
    with_oversized = vectors.unionByName(
        make_vectors_df(spark, [[1.0] * 3]), allowMissingColumns=True
    )
    whitened = with_oversized.select(
        F.round(whiten(col("embedding"), model)[0], 9).cast("string")
    )
    assert_rows_equal(
        whitened, [("1.0",), ("1.0",), ("-1.0",), ("-1.0",), *[(None,)] * 5]
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [[]], [[0.1, 0.7]] * 7])
def test_zero_variance_produces_no_components(spark, rows):
    vectors = make_vectors_df(spark, rows)
    model = fit_whitening(vectors, 2)
    assert model.components == [] and identity_error(vectors, model) == 0
    assert not any(
        row[0] for row in vectors.select(whiten(vectors.embedding, model)).collect()
    )
    assert whitening_report(vectors).collect() == []


def test_report_fits_on_distinct_quantized_vectors_and_keeps_all_valid_rows(spark):
    rows = [
        (1, [-0.001, 0.0]),
        (1, [-0.002, -0.0]),
        (None, [1 / 256]),
        *enumerate(INVALID_VECTORS),
    ]
    report = whitening_report(
        with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA), "point pos col n")
    )
    expected = [
        (1, 1, 2, 4, -1.0, 1.0),
        (1, 1, 2, 4, -1.0, 1.0),
        (None, 1, 2, 4, 1.0, 1.0),
    ]
    assert_rows_equal(report.drop("identity_error"), expected)


def test_deviation_is_null_on_int64_overflow(spark):
    report = whitening_report(make_vectors_df(spark, [[1e12], [-1e12]]))
    assert_rows_equal(
        report.select("vec_id", "deviation", "whitened"),
        [(0, None, 1.0), (1, None, -1.0)],
    )


def test_fit_rejects_zero_components(spark):
    with pytest.raises(ValueError):
        fit_whitening(make_vectors_df(spark, []), 0)


def test_saved_model_reconstructs_low_rank_approximation(spark, tmp_path):
    matrix = random_matrix_with_spectrum([9.0, 4.0, 1.0], 30) + [5, -7, 100]
    vectors = make_vectors_df(spark, matrix)
    fitted = fit_whitening(vectors, 2)
    fitted.save(spark, str(tmp_path))
    model = WhiteningModel.load(spark, str(tmp_path))
    assert model == fitted

    reconstructed = unwhiten(whiten(col("embedding"), model), model)
    rows = np.array(
        [
            row
            for _, row in sorted(collect_rows(vectors.select("vec_id", reconstructed)))
        ]
    )
    left, values, right = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    assert np.allclose(rows, matrix.mean(axis=0) + left[:, :2] * values[:2] @ right[:2])


def test_unwhiten_returns_null_for_invalid_vectors_and_imputes_mean_for_missing_coordinates(
    spark,
):
    model = WhiteningModel(9, [1.0, 2.0], [[0.0, 1.0], [1.0, 0.0]], [3.0, 0.5], 9.25)
    points = make_vectors_df(
        spark, [[1.0, 2.0], [1.0], [], [0.0, 0.0, 0.0], *INVALID_VECTORS]
    )
    expected = [[2.0, 5.0], [1.0, 5.0], [1.0, 2.0], *[None] * 5]
    assert_rows_equal(
        points.select("vec_id", unwhiten(col("embedding"), model)), enumerate(expected)
    )
