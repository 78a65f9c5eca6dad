"""Model fitting and recursive forecasting on synthetic data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.models import recursion, scaling
from graincast.models.linear import PriceModel
from graincast.models.per_county import fit_county_models
from graincast.models.pooled import fit_pooled_model, fit_pooled_models
from graincast.models.refitting import FrozenHistory
from graincast.models.solver import solve_elastic_net
from graincast.operators.features import seed_state, training_rows
from graincast.settings import DEFAULT_PENALTY, Penalty
from graincast.sources.literals import create_literal_df
from graincast.sources.scratch import materialize
from tests.support.brute_force import DenseElasticNet
from tests.support.builders import make_history, make_maize_rows, week
from tests.support.tables import assert_same_rows

TRAINING_SCHEMA = "county string, a double, b double, y double"
SEED_SCHEMA = "county string, origin_week date, l1 double, l2 double, l3 double"


@pytest.fixture(scope="module")
def uneven_rows():
    """Return rows with collinear features and nulls, skewed so one county has a third of them."""
    rng = np.random.default_rng(5)
    rows = []
    for county_no, n_rows in enumerate([300, *rng.integers(1, 30, 40)]):
        county_effect = rng.normal(0, 6)
        for a in rng.normal(40 + county_effect / 2, 5, n_rows).tolist():
            b = None if rng.random() < 0.1 else a + rng.normal(0, 0.3)
            rows.append(
                (f"county {county_no}", a, b, 0.8 * a + county_effect + rng.normal())
            )
    return rows


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.integers(1, 40),
    n_features=st.integers(1, 18),
    noise=st.sampled_from([0, 1e-3, 1]),
    l1=st.sampled_from([0, 1e-3, 0.01, 5]),
    l2=st.sampled_from([1e-5, 1e-3, 0.04, 10]),
)
def test_solver_satisfies_kkt_conditions(seed, n_rows, n_features, noise, l1, l2):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(3, n_rows, 1)) + noise * rng.normal(
        size=(3, n_rows, n_features)
    )
    y = 5 * x[:, :, 0] + rng.normal(size=(3, n_rows))
    gram = np.einsum("pni,pnj->pij", x, x) / n_rows
    xty = np.einsum("pni,pn->pi", x, y) / n_rows
    weights = solve_elastic_net(gram, xty, l1, l2)
    neg_gradient = xty - np.einsum("pij,pj->pi", gram, weights) - l2 * weights
    assert np.all(np.abs(neg_gradient) <= l1 + 1e-8)
    assert np.allclose(
        neg_gradient[weights != 0], l1 * np.sign(weights[weights != 0]), atol=1e-8
    )


def test_pooled_fit_matches_dense_fit_for_weak_and_strong_penalties(spark, uneven_rows):
    penalties = [
        DEFAULT_PENALTY,
        Penalty(0.05, 0),
        Penalty(0.02, 0.995),
        Penalty(50, 0.5),
    ]
    train_df = create_literal_df(spark, uneven_rows, TRAINING_SCHEMA)
    counties, a, b, labels = zip(*uneven_rows, strict=True)
    models = fit_pooled_models(train_df, ["a", "b"], "y", penalties)
    for penalty, model in zip(penalties, models, strict=True):
        features = list(zip(a, b, strict=True))
        dense = DenseElasticNet(
            features, counties, labels, penalty.alpha, penalty.l1_ratio
        )
        assert model.intercept == pytest.approx(dense.intercept, abs=1e-7)
        assert model.weights == pytest.approx(dense.weights, abs=1e-7)
        assert dict(model.county_weights.collect()) == pytest.approx(
            dense.county_weights, abs=1e-7
        )


@pytest.mark.parametrize("kept", ["true", "b IS NOT NULL"])
def test_expect_nulls_hint_does_not_change_the_model(spark, uneven_rows, kept):
    train_df = create_literal_df(spark, uneven_rows, TRAINING_SCHEMA).filter(kept)
    train_df = train_df.withColumns({"a": F.col("a") + 1e6, "constant": F.lit(0.1)})
    nullable_model, non_null_model = (
        fit_pooled_model(
            train_df, ["a", "b", "constant"], "y", expect_nulls=expect_nulls
        )
        for expect_nulls in (True, False)
    )
    assert_same_rows(non_null_model.terms(), nullable_model.terms())


def test_pooled_fit_matches_mllib_on_design_matrix(spark, uneven_rows):
    train_df = create_literal_df(spark, uneven_rows, TRAINING_SCHEMA)
    design_df = materialize(
        scaling.build_design_matrix(train_df, train_df, ["a", "b"], "y")
    )
    # MLlib scales the label internally, which divides its L2 term by the label's standard deviation.
    reg_param = DEFAULT_PENALTY.l1 + DEFAULT_PENALTY.l2 * np.std(
        [row[-1] for row in uneven_rows]
    )
    mllib_model = LinearRegression(
        labelCol="y",
        predictionCol="mllib",
        regParam=reg_param,
        elasticNetParam=DEFAULT_PENALTY.l1 / reg_param,
        standardization=False,
        solver="normal",
        tol=1e-14,
        maxIter=2000,
    ).fit(design_df)
    predictions_df = fit_pooled_model(train_df, ["a", "b"], "y").predict(
        mllib_model.transform(design_df)
    )
    assert (
        predictions_df.agg(F.max(F.abs(F.col("prediction") - F.col("mllib")))).first()[
            0
        ]
        < 1e-4
    )


def test_design_matrix_imputes_scales_and_encodes_unseen_counties_as_zeros(spark):
    train_rows = [("B", 1, 7, 0), ("A", 2, 7, 0), ("B", 3, 7, 0), ("B", 10, 7, 0)]
    test_df = create_literal_df(
        spark, [("B", None, 9, None), ("New", 4, 7, None)], TRAINING_SCHEMA
    )
    train_df = create_literal_df(spark, train_rows, TRAINING_SCHEMA)
    design_df = scaling.build_design_matrix(test_df, train_df, ["a", "b"], "y")
    vectors = {row.county: row.features for row in design_df.collect()}
    assert vectors["B"].toArray() == pytest.approx([(2.5 - 4) / 12.5**0.5, 2, 0, 1])
    assert vectors["New"] == SparseVector(4, [0, 1], [0, 0])


def test_save_and_load_preserve_model_predictions(spark, tmp_path):
    train_df = create_literal_df(
        spark, [("A", -1, None, 8), ("A", 1, None, 12)], TRAINING_SCHEMA
    )
    fit_pooled_model(train_df, ["a", "b"], "y").save(tmp_path / "model")
    model = PriceModel.load(spark, tmp_path / "model")
    assert [scale.name for scale in model.scales] == ["a"]

    test_df = create_literal_df(
        spark, [("A", 1), ("New", None)], "county string, a double"
    )
    assert_same_rows(
        model.predict(test_df), [("A", 1.0, 10 + 1.99 / 1.04), ("New", None, 10.0)]
    )
    with pytest.raises(InputError, match="no saved model"):
        PriceModel.load(spark, tmp_path / "nothing")


def test_feature_statistics_handle_all_null_features_and_empty_input(spark):
    rows = [("A", value, None, 0) for value in (1, 2, 3, 10, None)]
    train_df = create_literal_df(spark, rows, TRAINING_SCHEMA)
    null_stats = (None, None, None)
    expected = [
        ("a", 5, 1, 2.5, 3.7, float(np.std([1, 2, 3, 10, 2.5]))),
        ("b", 5, 5, *null_stats),
    ]
    assert_same_rows(scaling.compute_feature_statistics(train_df, ["a", "b"]), expected)
    assert_same_rows(
        scaling.compute_feature_statistics(train_df.limit(0), ["a"]),
        [("a", 0, 0, *null_stats)],
    )


def test_county_model_weights_are_zero_for_constant_features_or_labels(spark):
    rows = [("varies", -1, 5, 8), ("varies", 1, 5, 12), ("one row", 3, 4, 9)]
    rows += [("flat label", 1, 2, 7), ("flat label", 4, 9, 7)]
    models_df = fit_county_models(
        create_literal_df(spark, rows, TRAINING_SCHEMA), ["a", "b"], "y"
    )
    expected = [
        ("varies", 2, 10.0, 1.99 / 1.04, 0.0, 2 - 1.99 / 1.04),
        ("one row", 1, 9.0, 0.0, 0.0, 0.0),
        ("flat label", 2, 7.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(models_df, expected)


@pytest.mark.parametrize("since", [-6, 6])
def test_incremental_refit_matches_full_panel_fit(spark, since):
    quotes = make_maize_rows("A", [30, 31, ..., 35, 33, 36, 39, 38]) + make_maize_rows(
        "B", [50, 47, 48, 44], 2
    )
    trades = make_maize_rows("A", [34, 36, ..., 41, 40, ..., 43], 3) + make_maize_rows(
        "B", [49, 45, 46], 4
    )
    prices = [("A", week(week_no), 40 + week_no) for week_no in range(since, 13, 2)]
    releases_df = create_literal_df(
        spark, prices, "county string, week_start date, price double"
    )
    history = make_history(spark, ["A", "B", "Silent"], quotes, trades)
    extended_history = history.with_releases(releases_df)

    refitted = FrozenHistory.of(history, week(since)).refit(extended_history)
    assert_same_rows(refitted.training, training_rows(extended_history.panel()))
    assert_same_rows(refitted.seeds, seed_state(extended_history.panel()))
    assert refitted.origin == week(12)


def test_recursive_forecast_uses_latest_value_twice_and_feeds_back_predictions(spark):
    seeds_df = create_literal_df(
        spark, [("A", week(0), 30, 20, 10), ("B", week(3), 1, 1, 1)], SEED_SCHEMA
    )
    step = recursion.linear_step(1, [0.25, 0.25, 0.25, 0.125])
    columns = ["county", "step_no", "week_start", "prediction"]
    expected = [
        ("A", 1, week(1), 22.25),
        ("A", 2, week(2), 22.125),
        ("A", 3, week(3), 21.375),
    ]

    three_step_df = recursion.roll_forward(seeds_df.filter("county = 'A'"), step, 3)
    assert_same_rows(three_step_df.select(*columns), expected)
    selected_weeks_df = recursion.roll_to_weeks(
        seeds_df, step, [week(-1), week(1), week(3)]
    )
    assert_same_rows(selected_weeks_df.select(*columns), [expected[0], expected[2]])
    assert recursion.roll_forward(seeds_df, step, 0).isEmpty()
    assert recursion.roll_forward(seeds_df, step, -2).isEmpty()


@pytest.mark.parametrize(
    ("weight", "outcome"),
    [(0, (True, 1.0, 4)), (1, (False, None, None)), (-9, (False, None, None))],
)
def test_drifting_or_divergent_forecast_does_not_converge(spark, weight, outcome):
    seeds_df = create_literal_df(spark, [("A", week(0), 1, 1, 1)], SEED_SCHEMA)
    row = recursion.iterate_until_converged(
        seeds_df, recursion.linear_step(1, [weight, 0, 0, 0])
    ).first()
    assert row.first_prediction == 1 + weight
    assert (row.settled, row.long_run_price, row.n_steps) == outcome
