"""Test isotonic calibration against the max-min formula for isotonic regression."""

import numpy as np
import pytest
from flowguard.models.calibration import fit_calibration
from flowguard.sources.workspace import create_local_dataframe
from tests.building import INFINITY

SCHEMA = "score double, actual string"


def probabilities(spark, calibration, scores) -> list:
    scores_df = create_local_dataframe(spark, enumerate(scores), "n int, score double")
    return [
        row.probability
        for row in calibration.transform(scores_df).orderBy("n").collect()
    ]


def test_range_partitioned_pooling_matches_least_squares_fit(spark):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=600).round(2)
    is_attack = rng.random(600) < 0.5 + 0.3 * np.tanh(scores) + 0.2 * np.sin(6 * scores)
    rows = [
        *zip(scores.tolist(), np.where(is_attack, "attack", "normal").tolist()),
        (None, "attack"),
    ]

    calibration = fit_calibration(
        create_local_dataframe(spark, rows, SCHEMA), rows_per_range=20
    )

    knots, knot_indices = np.unique(scores, return_inverse=True)
    cum_rows, cum_attacks = (
        np.append(0, np.bincount(knot_indices, w).cumsum()) for w in (None, is_attack)
    )
    fitted = [
        max(
            (
                (cum_attacks[end:] - cum_attacks[i]) / (cum_rows[end:] - cum_rows[i])
            ).min()
            for i in range(end)
        )
        for end in range(1, len(knots) + 1)
    ]
    test_scores = [
        *knots.tolist(),
        *np.linspace(-4, 4, 777).tolist(),
        -INFINITY,
        INFINITY,
    ]
    actual = probabilities(spark, calibration, [*test_scores, None])
    assert actual[:-1] == pytest.approx(
        np.interp(test_scores, knots, fitted), abs=1e-12
    )
    assert actual[-1] is None and len(calibration.pools) == len(set(fitted))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], [None, None]),
        ([(0.0, "attack"), (-0.0, "normal")], [0.5, 0.5]),
        ([(-INFINITY, "normal"), (INFINITY, "attack")], [0.5, 1.0]),
    ],
    ids=["no records", "one score", "infinite scores"],
)
def test_degenerate_training_scores(spark, rows, expected):
    calibration = fit_calibration(create_local_dataframe(spark, rows, SCHEMA))
    assert probabilities(spark, calibration, [0.0, INFINITY]) == expected
