import numpy as np
import pytest

from sitescope.operators.locations import DIMENSIONS
from sitescope.operators.weights import score_weights

RANK = "postal_code string, categories string, sentiment double, affordability double, accessibility double, availability double"
LISTING = "business_id string, postal_code string, categories string, is_open long"


def fitted(x, y, penalty):
    """Coefficients by Newton's method; the last column of ``x`` is the intercept's."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(5)
    ridge = 2 * penalty * np.diag([1, 1, 1, 1, 0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w[:4]


def test_weights_minimise_the_penalised_loss(spark):
    rng = np.random.default_rng(5)
    rank = [(f"{z:05}", c, *(None if rng.random() < 0.1 else float(v) for v in rng.random(4))) for z in range(30) for c in ("Bars", "Food")]
    places = {(row[0], row[1]): [0.5 if v is None else v for v in row[2:]] for row in rank}
    listing, x, y = [], [], []
    for i in range(900):
        zipcode, categories = f"{rng.integers(30):05}", ["Bars", "Food", "Food, Bars"][rng.integers(3)]
        is_open = int(rng.random() < 0.2 + 0.6 * places[zipcode, "Bars"][0])
        listing.append((str(i), zipcode, categories, is_open))
        for category in categories.split(", "):
            x.append(places[zipcode, category])
            y.append(is_open)
    listing += [("none", None, "Bars", 1), ("blank", "00001", None, 0)]
    ranks = spark.createDataFrame(rank, RANK)
    rows = {r.measure: r for r in score_weights(spark.createDataFrame(listing, LISTING), ranks).collect()}
    expected = fitted(np.array(x), np.array(y), 0.005)
    assert [rows[d].coefficient for d in DIMENSIONS] == pytest.approx(list(expected), abs=1e-5)
    assert [rows[d].weight for d in DIMENSIONS] == pytest.approx([max(c, 0) / expected.clip(0).sum() for c in expected], abs=1e-5)


def test_equal_targets_give_no_weights(spark):
    ranks = spark.createDataFrame([("1", "Bars", 0.1, 0.2, None, 1.0)], RANK)
    for listing in ([], [("a", "1", "Bars", 1), ("b", "1", "Bars", 1)]):
        rows = score_weights(spark.createDataFrame(listing, LISTING), ranks).collect()
        assert [(r.measure, r.coefficient, r.weight) for r in rows] == [(d, 0.0, None) for d in DIMENSIONS]
