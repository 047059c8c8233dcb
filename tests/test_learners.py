import numpy as np
import pytest
from pytest import approx

from vigia.forecasting.learners import Boosting, RandomForest, NaiveForecaster, Ridge


@pytest.fixture
def x():
    return np.random.default_rng(0).integers(0, 30, (200, 3)).astype(float)


@pytest.fixture
def y(x):
    return (
        3 * x[:, 0] + 40 * (x[:, 1] > 10) + np.random.default_rng(1).normal(size=len(x))
    )


def greedy_tree(x, y, depth):
    """Return the fitted values of a greedy regression tree built by exhaustive split search."""
    splits = [
        x[:, feature] <= threshold
        for feature in range(x.shape[1])
        for threshold in np.unique(x[:, feature])[:-1]
    ]
    fitted = np.full(len(y), y.mean())
    if depth and splits:
        left_mask = min(
            splits,
            key=lambda mask: y[mask].var() * mask.sum()
            + y[~mask].var() * (~mask).sum(),
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = greedy_tree(x[mask], y[mask], depth - 1)
    return fitted


def test_boosting_matches_exhaustive_greedy_trees(x, y):
    fitted = np.full(len(y), y.mean())
    for _ in range(5):
        fitted += 0.3 * greedy_tree(x, y - fitted, depth=3)
    assert Boosting(trees=5, depth=3, rate=0.3).fit(x, y).predict(x) == approx(fitted)


def test_feature_importances_are_normalised_error_reductions(x, y):
    importances = Boosting(trees=50, depth=2, rate=0.1).fit(x, y).importances
    assert importances.sum() == approx(1)
    assert importances[0] > importances[1] > 0.2 > 0.01 > importances[2] >= 0


def test_robust_boosting_is_insensitive_to_outliers(x, y):
    y_with_outliers = y + 5000 * (np.arange(len(y)) % 40 == 0)
    models = [
        Boosting(200, 2, 0.03, robust).fit(x, y_with_outliers)
        for robust in (False, True)
    ]
    standard_mae, robust_mae = (abs(model.predict(x) - y).mean() for model in models)
    assert robust_mae < 5 < 50 < standard_mae


def test_random_forest_generalises_and_is_deterministic(x, y):
    first_run, second_run = (
        RandomForest(trees=50, depth=6).fit(x[:150], y[:150]).predict(x[150:])
        for _ in range(2)
    )
    assert (first_run == second_run).all()
    assert abs(first_run - y[150:]).mean() < 0.15 * y.std()


def test_ridge_matches_penalised_least_squares(x, y):
    design_matrix = np.block(
        [[x, np.ones((len(x), 1))], [10 * np.eye(3), np.zeros((3, 1))]]
    )
    coefficients = np.linalg.lstsq(design_matrix, np.append(y, [0, 0, 0]))[0]
    assert Ridge(penalty=100).fit(x, y).predict(x) == approx(
        design_matrix[: len(x)] @ coefficients
    )


@pytest.mark.parametrize(
    "learner",
    [
        Ridge(),
        Boosting(5, 3, 0.1),
        Boosting(5, 3, 0.1, robust=True),
        RandomForest(5, 3),
    ],
)
@pytest.mark.parametrize("rows", [1, 200])
def test_constant_target_yields_constant_predictions(learner, x, rows):
    model = learner.fit(x[:rows], np.full(rows, 7.0))
    assert model.predict(x) == approx(7)
    assert not model.importances.any()


def test_naive_forecaster_returns_input_feature(x, y):
    assert (NaiveForecaster().fit(x[:, :1], y).predict(x[:, :1]) == x[:, 0]).all()
