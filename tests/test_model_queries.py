"""Check the model queries against dense single-machine fits on features built in SQL."""

import numpy as np

from graincast.operators.features import ALL_FEATURES
from tests.support.brute_force import (
    LAG_INPUTS,
    DenseElasticNet,
    group_rows,
    lag_model,
    compute_error_metrics,
    values,
)
from tests.support.tables import assert_same_rows

TOLERANCE = 1e-6


def is_training(row):
    return None not in values(row, [*LAG_INPUTS[1:], "target_price"])


def test_fit_price_model(query, tables):
    model = lag_model(tables)
    numeric_terms = np.column_stack(
        [model.weights, model.medians, model.means, model.scales]
    ).tolist()
    expected = [
        ("intercept", "intercept", model.intercept, None, None, None),
        *(
            ("numeric", name, *row)
            for name, row in zip(LAG_INPUTS, numeric_terms, strict=True)
        ),
        *(("county", *item, None, None, None) for item in model.county_weights.items()),
    ]
    assert_same_rows(query("fit_price_model"), expected, TOLERANCE)


def test_predict_panel(query, tables):
    model = lag_model(tables)
    expected = [
        (
            *values(row, ["county", "week_start", "target_price"]),
            model.predict(values(row, LAG_INPUTS), row.county),
            is_training(row),
        )
        for row in tables.rows("build_features")
    ]
    assert_same_rows(query("predict_panel"), expected, TOLERANCE)


def test_training_errors(query, tables):
    expected = [
        (profile, *compute_error_metrics(lag_model(tables, profile).residuals))
        for profile in ("script", "starter")
    ]
    assert_same_rows(query("training_errors"), expected, TOLERANCE)


def test_fit_full_feature_model(query, tables):
    rows = list(filter(is_training, tables.rows("build_features")))
    features = [values(row, ALL_FEATURES) for row in rows]
    model = DenseElasticNet(
        features, [row.county for row in rows], [row.target_price for row in rows]
    )
    expected = [
        (row.county, row.week_start, row.target_price, row.target_price - residual)
        for row, residual in zip(rows, model.residuals.tolist(), strict=True)
    ]
    assert len(ALL_FEATURES) == 17
    assert_same_rows(query("fit_full_feature_model"), expected, TOLERANCE)


def test_fit_county_models(query, tables):
    training_rows = filter(is_training, tables.rows("build_features"))
    expected = []
    for county, rows in group_rows(training_rows, lambda row: row.county).items():
        features = [values(row, LAG_INPUTS) for row in rows]
        model = DenseElasticNet(features, [], [row.target_price for row in rows])
        n, _, rmse, _ = compute_error_metrics(model.residuals)
        expected.append((county, n, model.intercept, *model.weights.tolist(), rmse))
    assert_same_rows(query("fit_county_models"), expected, TOLERANCE)
