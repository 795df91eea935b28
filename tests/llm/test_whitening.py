"""Test exact eigenvalues and whitening against floating-point and brute-force references. Edge cases are synthetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm import exact_eigen, jobs
from postlake.llm.whitening import Whitening, whiten
from postlake.tables import create_small_df
from tests.helpers import read_stored_rows, collect_sorted_tuples
from tests.llm.corpora import preserves_clashing_columns, with_clashing_columns


def embeddings(spark, vectors):
    return create_small_df(
        spark,
        list(enumerate(vectors)),
        {"vec_id": "bigint", "embedding": "array<double>"},
    )


def charpoly_by_crt(matrix):
    primes = exact_eigen.choose_prime_moduli(matrix)
    return exact_eigen.chinese_remainder(
        (prime, exact_eigen.characteristic_polynomial_mod(matrix, prime))
        for prime in primes
    )


def charpoly_by_traces(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm, which needs no modular arithmetic."""
    coefficients, power = [1], 0 * matrix
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.identity(len(matrix), object))
        coefficients.append(-power.trace() // step)
    return coefficients


entries = st.sampled_from([0, 0, 1, -1]) | st.integers(-(10**12), 10**12)
factor_matrices = st.integers(1, 7).flatmap(
    lambda size: st.lists(st.lists(entries, min_size=size, max_size=size), min_size=1)
)


@settings(max_examples=80, deadline=None, database=None)
@given(factor_matrices)
def test_characteristic_polynomial_is_exact_and_yields_valid_eigenpairs(rows):
    matrix = np.array(rows, object).T @ np.array(rows, object)
    polynomial = charpoly_by_crt(matrix)
    assert polynomial == charpoly_by_traces(matrix)
    rank = exact_eigen.rank(polynomial)
    roots = [exact_eigen.isolate_root(polynomial, i + 1) for i in range(rank)]
    assert (
        roots == sorted(roots, reverse=True)
        and abs(math.prod(roots) / abs(polynomial[rank]) - 1) < 1e-40
    )
    for root in roots:
        vector = exact_eigen.compute_eigenvector(matrix, root, seed=0)
        assert (
            abs(matrix @ vector - float(root) * vector).max() <= 1e-14 * matrix.trace()
        )


def test_resolves_eigenvectors_for_eigenvalues_equal_in_double_precision():
    matrix = 10**30 * np.identity(2, object) + np.array([[9, 12], [12, 16]], object)
    larger, smaller = (
        exact_eigen.isolate_root(charpoly_by_crt(matrix), i) for i in (1, 2)
    )
    assert float(larger - smaller) == 25
    assert abs(
        exact_eigen.compute_eigenvector(matrix, larger, seed=0)
    ) == pytest.approx([0.6, 0.8], abs=1e-15)


def test_sample_matches_floating_point_eigendecomposition(spark, data_dir):
    rows = sorted(
        read_stored_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    x = np.floor(256 * np.array([row["embedding"] for row in rows])).astype(np.int64)
    unique_x = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(unique_x.T, bias=True))
    expected = (x - unique_x.mean(0)) @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1])

    result = np.array(
        collect_sorted_tuples(jobs.embedding_whitening(spark, data_dir)), object
    ).reshape(len(rows), 4, -1)
    vec_id, component, n, deviation, whitened, explained, identity_error = (
        result.transpose(2, 0, 1)
    )
    assert (
        vec_id[:, 0].tolist() == [row["vec_id"] for row in rows]
        and (component == [1, 2, 3, 4]).all()
    )
    assert (n == len(unique_x)).all() and (
        deviation.T == ((len(unique_x) * x - unique_x.sum(0)) ** 2).sum(1)
    ).all()
    assert abs(whitened - expected * np.sign(whitened[0] * expected[0])).max() < 1e-9
    assert (
        abs(explained - variances[:-5:-1] / variances.sum()).max() < 1e-12
        and identity_error.max() < 1e-14
    )


def test_drops_invalid_vectors_and_fits_on_deduplicated_rows(spark):
    valid_vectors = [
        [1.0, 0.0],
        [1.001],
        [-1.0, -0.0],
        [0.0, 1.0],
        [0.0, -1.0],
        [],
        [0.0, 1.0],
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0, 1.0],
    ]
    embeddings_df = with_clashing_columns(
        embeddings(spark, valid_vectors + invalid_vectors).repartition(3),
        "x",
        "whitened",
        "deviation",
    )
    model = Whitening.fit(embeddings_df)
    assert (model.n, model.explained) == (
        5,
        [0.5, 0.5],
    ) and model.identity_error() < 1e-15
    whitened_df = model.transform(embeddings_df)
    ids, deviations, values = zip(
        *collect_sorted_tuples(whitened_df, "vec_id", "deviation", "whitened")
    )
    assert ids == tuple(range(7)) and deviations == (
        *[(5 * 256) ** 2] * 5,
        0,
        (5 * 256) ** 2,
    )
    assert np.cov(np.array(values[1:6]).T, bias=True) == pytest.approx(
        np.identity(2), abs=1e-14
    )
    assert preserves_clashing_columns(whitened_df, "x")


@pytest.mark.parametrize(
    ("vectors", "components"),
    [([], 0), ([[1.0, 2.0]] * 2, 0), ([[1.0, 2.0], [2.0, 4.0]], 1)],
)
def test_component_count_is_limited_by_covariance_rank(spark, vectors, components):
    result = collect_sorted_tuples(whiten(embeddings(spark, vectors)), "whitened")
    assert [[round(abs(value), 12) for value in values] for (values,) in result] == [
        [1] * components
    ] * len(vectors)


@pytest.mark.parametrize("count", [0, 20])
def test_saved_model_projects_later_batch_into_same_space(spark, remote, count):
    embeddings_df = embeddings(
        spark,
        (np.random.default_rng(4).normal(size=(count, 3)) * [1, 2.0**52, 9]).tolist(),
    )
    first_batch = collect_sorted_tuples(
        whiten(embeddings_df, components=2, model=f"{remote}/fit")
    )
    assert (
        collect_sorted_tuples(
            whiten(embeddings_df.where("vec_id < 2"), model=f"{remote}/fit")
        )
        == first_batch[:2]
    )
    assert Whitening.load(spark, f"{remote}/fit").identity_error() < 1e-12


def test_raises_when_directory_has_no_saved_model(spark, folder):
    with pytest.raises(FileNotFoundError):
        whiten(embeddings(spark, [[1.0]]), model=folder)


def test_sums_large_values_exactly_regardless_of_partitioning(spark):
    x = np.random.default_rng(3).integers(-999, 999, (60, 3)).astype(object) * [
        1,
        2**50,
        1,
    ] + [2**52, 0, -(2**40)]
    embeddings_df = embeddings(
        spark, [[float(Fraction(entry, 256)) for entry in row] for row in x]
    )
    models = [
        Whitening.fit(embeddings_df.repartition(num_partitions))
        for num_partitions in (1, 5)
    ]
    assert (models[0].scatter == 60 * x.T @ x - np.outer(x.sum(0), x.sum(0))).all()
    assert (models[0].axes == models[1].axes).all()
    deviations, values = zip(
        *collect_sorted_tuples(
            models[0].transform(embeddings_df), "deviation", "whitened"
        )
    )
    assert np.cov(np.array(values).T, bias=True) == pytest.approx(
        np.identity(3), abs=1e-12
    )
    assert set(deviations) == {
        value if value < 10**38 else None for value in ((60 * x - x.sum(0)) ** 2).sum(1)
    }
