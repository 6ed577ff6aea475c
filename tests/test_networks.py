"""Tests for neural network computations, optimizers and training jobs."""

from dataclasses import replace

import numpy as np
import pytest
from modelyard.operators.lbfgs import minimize
from modelyard.operators.network import Network
from tests import brute_force

EXAMPLE_SCHEMA = "label_index int, features array<double>"


@pytest.fixture
def tiny():
    """Return a 3-4-2-3 network with random features and labels."""
    rng = np.random.default_rng(0)
    network = Network((3, 4, 2, 3), rng.normal(size=35))
    return network, rng.normal(size=(40, 3)), rng.integers(3, size=40)


def test_gradient_matches_finite_differences(tiny):
    network, features, labels = tiny

    def compute_loss(parameters):
        layers = network.with_parameters(parameters).layers()
        outputs = brute_force.network_outputs(layers, features)
        return -np.log(outputs[np.arange(len(labels)), labels]).sum()

    total_loss, _, gradient = network.loss_sums(features, labels)
    perturbations = 1e-6 * np.eye(len(gradient))
    numerical_gradient = [
        (compute_loss(network.parameters + d) - compute_loss(network.parameters - d))
        / 2e-6
        for d in perturbations
    ]
    assert total_loss == pytest.approx(compute_loss(network.parameters))
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_lbfgs_minimizes_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [-2 * (1 - x) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    solution = minimize(
        rosenbrock, np.array([-1.2, 1.0]), max_iterations=100, tolerance=1e-16
    )
    np.testing.assert_allclose(solution, [1, 1], atol=1e-5)


def test_lbfgs_returns_initial_point_when_gradient_is_zero():
    solution = minimize(
        lambda x: (5.0, 0 * x), np.ones(2), max_iterations=9, tolerance=0
    )
    assert solution.tolist() == [1, 1]
