"""Whitening against numpy's own eigenvectors, on made-up vectors."""

import math

import numpy as np
import pytest

from tickerflow.llm.spectra import add_rows, folded
from tickerflow.llm.whitening import fit_whitening, identity_error, whiten


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(90, 12)),
    np.repeat(np.random.default_rng(2).integers(-2, 3, (5, 9)), 8, axis=0),  # few directions, equal eigenvalues
    np.zeros((3, 4)), np.ones((2, 1)), np.eye(6), np.diag([1e-9, 1.0, 1e9]),
], ids=["random", "repeated", "zero", "one column", "identity", "far apart"])
def test_added_outer_products_keep_the_eigenpairs(rows):
    size = rows.shape[1]
    values, vectors = add_rows(np.zeros(size), np.eye(size), rows.astype(float))
    scatter = rows.T @ rows
    scale = max(1e-300, np.abs(scatter).max())
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-12
    assert np.abs((vectors * values) @ vectors.T - scatter).max() < 1e-12 * scale
    assert np.abs(folded(rows).T @ folded(rows) - scatter).max() < 1e-12 * scale


def vectors_table(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "part int, axes array<double>").repartition(5)


def test_whitened_vectors_equal_those_of_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = np.floor(rng.normal(size=(400, 7)) @ rng.normal(size=(7, 7)) * 20) + 1_000_000
    odd = [None, [], [1.0, 2.0], [1.0] * 6 + [None], [math.nan] * 7, [math.inf] * 7]
    table = vectors_table(spark, [*rows.tolist(), *odd])
    model = fit_whitening(table, "axes", components=4)
    centred = rows - rows.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    expected = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :4]
    found = {r.part: r.whitened for r in whiten(table, "axes", model, "part").collect()}
    assert sorted(found) == list(range(400)) and model.count == 400
    found = np.array([found[i] for i in range(400)])
    assert np.abs(found * np.sign(found[0] * expected[0]) - expected).max() < 1e-8
    assert model.variances == pytest.approx(variances[::-1][:4]) and model.total_variance == pytest.approx(variances.sum())
    assert identity_error(table, "axes", model) < 1e-9


@pytest.mark.parametrize("rows", [[], [None, []], [[5.0, 6.0]], [[5.0, 6.0]] * 30], ids=["empty", "unusable", "one", "equal"])
def test_vectors_without_variance_have_no_component(spark, rows):
    table = vectors_table(spark, rows)
    model = fit_whitening(table, "axes")
    assert len(model.variances) == 0 and identity_error(table, "axes", model) == 0
    assert all(r.whitened == [] for r in whiten(table, "axes", model, "part").collect())


def test_directions_without_variance_are_left_out(spark):
    rng = np.random.default_rng(4)
    flat = np.repeat(rng.normal(size=(50, 2)), 2, axis=1)
    table = vectors_table(spark, flat.tolist())
    model = fit_whitening(table, "axes")
    assert len(model.variances) == 2 and identity_error(table, "axes", model) < 1e-9
