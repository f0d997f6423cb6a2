"""Calibrated predictions against a dense search, on predictions made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from matchflow.operators import calibration
from matchflow.plans import jobs

MATCH = "match_date date, home_team string, away_team string, season string, league string, home_score int, away_score int"
PREDICTED = "match_date date, home_team string, away_team string, season string, league string, prediction_model string, home_win_prob double, draw_prob double, away_win_prob double"


@pytest.fixture(scope="module")
def tables(spark):
    """Model 'bold' exaggerates the true chances, 'shy' flattens them, 'even' says a third to all; 'new' has no played match."""
    r = np.random.default_rng(2)
    matches, predictions = [], []
    for i in range(600):
        true = r.dirichlet([2, 2, 2])
        label = int(r.choice(3, p=true))  # 0 away win, 1 draw, 2 home win
        key = (dt.date(2020, 1, 1) + dt.timedelta(i), f"H{i}", f"A{i}", "2019-2020", "l")
        matches.append((*key, *({0: (0, 1), 1: (1, 1), 2: (1, 0)}[label] if i < 500 else (None, None))))
        for model, power in (("bold", 2.5), ("shy", 0.4), ("even", 0.0), ("new", 1.0)):
            p = true ** power / (true ** power).sum()
            if model != "new" or i >= 500:
                predictions.append((*key, model, float(p[2]), float(p[1]), float(p[0])))
    return spark.createDataFrame(predictions, PREDICTED), spark.createDataFrame(matches, MATCH), predictions, matches


def test_exponents_are_the_best_of_a_dense_search(tables):
    predicted, played, predictions, matches = tables
    found = calibration.calibrate_predictions(predicted, played).collect()
    assert len(found) == 400
    exponents = {r["prediction_model"]: r["exponent"] for r in found}
    assert exponents["even"] == exponents["new"] == 1.0
    labels = {m[1]: 0 if m[5] < m[6] else 1 if m[5] == m[6] else 2 for m in matches if m[5] is not None}
    tried = np.linspace(0, 10, 100_001)
    for model in ("bold", "shy"):
        rows = [(labels[p[1]], np.log([p[8], p[7], p[6]])) for p in predictions if p[5] == model and p[1] in labels]
        gaps = np.array([logs - logs[label] for label, logs in rows])
        loss = lambda b: np.log(np.exp(gaps * b).sum(1)).mean()
        near = tried[np.abs(tried - exponents[model]) < 0.05]
        best = near[np.argmin([loss(b) for b in near])]
        assert exponents[model] == pytest.approx(best, abs=2e-4) and loss(exponents[model]) <= min(loss(b) for b in tried[::500]) + 1e-12
    assert exponents["bold"] < 0.7 and exponents["shy"] > 1.5


def test_adjusted_chances_keep_their_order(tables):
    predicted, played, predictions, _ = tables
    given = {(p[1], p[5]): p[6:] for p in predictions}
    for r in calibration.calibrate_predictions(predicted, played).collect():
        now, before = (r["home_win_prob"], r["draw_prob"], r["away_win_prob"]), given[r["home_team"], r["prediction_model"]]
        assert sum(now) == pytest.approx(1, abs=1e-12)
        assert all(now[i] <= now[j] + 1e-12 for i in range(3) for j in range(3) if before[i] < before[j])
        powers = np.array(before) ** r["exponent"]
        assert now == pytest.approx(tuple(powers / powers.sum()))


def test_runs_on_stored_predictions(spark, base):
    found = jobs.calibrate_predictions(spark, base)
    assert found.count() == found.select("match_date", "home_team", "away_team", "prediction_model").distinct().count() > 0
    assert found.where("exponent < 0 OR exponent > 10 OR exponent IS NULL OR home_win_prob IS NULL").isEmpty()
