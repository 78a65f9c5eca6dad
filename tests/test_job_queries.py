"""Check end-to-end batch and streaming jobs against single-machine reference implementations."""

from datetime import date
from functools import cache

from graincast.queries import jobs
from tests.support.brute_force import (
    WEEK,
    forecast_id,
    group_rows,
    load_files,
    recursive_forecast,
    compute_error_metrics,
    seeds,
    weekly_file_prices,
)
from tests.support.tables import assert_same_rows

TOLERANCE = 1e-6
WEEKS = (date(2025, 11, 24), date(2025, 12, 1))


def predictions_by_id(tables, profile="script"):
    steps = recursive_forecast(tables, WEEKS[-1], profile)
    return {
        forecast_id(step): step.prediction for step in steps if step.week_start in WEEKS
    }


def filled_template(tables):
    predictions = predictions_by_id(tables)
    ids = [row.id for row in tables.sql("FROM forecast_template")]
    return [
        (row_id, predictions.get(row_id, 0.0), predictions.get(row_id, 0.0))
        for row_id in ids
    ]


def test_forecast_job(query, tables):
    assert_same_rows(query("forecast_job"), filled_template(tables), TOLERANCE)


def test_forecast_job_on_sample_data(spark, sample, many_partitions):
    assert_same_rows(
        jobs.forecast_job(spark, sample.folder), filled_template(sample), TOLERANCE
    )


def test_refresh_job(query, tables):
    expected = filled_template(tables.with_releases_as_trades("2025-11-10"))
    assert_same_rows(query("refresh_job"), expected, TOLERANCE)


def test_starter_job(query, tables):
    n_skipped = 2 * len(tables.sql("FROM requested_counties"))
    template_tail = tables.sql("FROM forecast_template ORDER BY row_order, id")[
        n_skipped:
    ]
    predictions = predictions_by_id(tables, "starter")
    expected = [
        ("forecast", row_id, price, price) for row_id, price in predictions.items()
    ]
    expected += [
        ("template", row.id, row.target_rmse, row.target_mae) for row in template_tail
    ]
    assert_same_rows(query("starter_job"), expected, TOLERANCE)


@cache
def rolling_runs(tables):
    expected = []
    for release_week in (date(2025, 11, 10) + offset * WEEK for offset in range(6)):
        snapshot = tables.with_releases_as_trades(release_week)
        for step in recursive_forecast(snapshot, release_week + 3 * WEEK):
            if step.week_start >= release_week + 2 * WEEK:
                expected.append(
                    (release_week, *step[:2], forecast_id(step), step.prediction)
                )
    return expected


def test_rolling_refresh_job(query, tables):
    assert_same_rows(query("rolling_refresh_job"), rolling_runs(tables), TOLERANCE)


def test_rolling_refresh_scores(query, tables):
    actuals = {row[:2]: row.price for row in tables.rows("conform_releases")}
    matched = [run for run in rolling_runs(tables) if run[1:3] in actuals]
    expected = [
        (*weeks, *compute_error_metrics([actuals[run[1:3]] - run[-1] for run in runs]))
        for weeks, runs in group_rows(matched, lambda run: (run[0], run[2])).items()
    ]
    assert_same_rows(query("rolling_refresh_scores"), expected, TOLERANCE)


def test_score_submission(query, tables):
    predictions = {row_id: price for row_id, price, _ in filled_template(tables)}
    errors_by_week = {week: [] for week in WEEKS}
    for row in tables.rows("conform_releases"):
        if row.week_start in WEEKS and forecast_id(row) in predictions:
            errors_by_week[row.week_start].append(
                row.price - predictions[forecast_id(row)]
            )
    w48_errors, w49_errors = errors_by_week.values()
    scopes = {
        "2025-48": w48_errors,
        "2025-49": w49_errors,
        "all": w48_errors + w49_errors,
    }
    expected = [
        (scope, *compute_error_metrics(errors)) for scope, errors in scopes.items()
    ]
    assert_same_rows(query("score_submission"), expected, TOLERANCE)


def test_ingest_price_files(query, tables):
    records, _ = load_files(tables.sql("FROM price_files"))
    assert_same_rows(query("ingest_price_files"), records)


def test_price_file_audit(query, tables):
    _, audit = load_files(tables.sql("FROM price_files"))
    assert_same_rows(query("price_file_audit"), audit)


def test_stream_file_ingest(query, tables):
    counties = {row.county for row in tables.sql("FROM requested_counties")}
    expected = weekly_file_prices(tables.sql("FROM price_files"), counties)
    assert_same_rows(query("stream_file_ingest"), expected)


def test_stream_forecast_scores(query, tables):
    actuals = {row[:2]: row.price for row in tables.rows("conform_releases")}
    matched = [
        step for step in recursive_forecast(tables, WEEKS[-1]) if step[:2] in actuals
    ]
    expected = [
        (
            week,
            *compute_error_metrics(
                [actuals[step[:2]] - step.prediction for step in steps]
            ),
        )
        for week, steps in group_rows(matched, lambda step: step.week_start).items()
    ]
    assert_same_rows(query("stream_forecast_scores"), expected, TOLERANCE)


def test_stream_refresh_forecast(query, tables):
    snapshot = tables.with_releases_as_trades()
    origin = seeds(snapshot)[0].origin_week
    expected = [
        (*step[:2], origin, forecast_id(step), step.prediction)
        for step in recursive_forecast(snapshot, origin + 3 * WEEK)
        if step.step_no > 1
    ]
    assert_same_rows(query("stream_refresh_forecast"), expected, TOLERANCE)
