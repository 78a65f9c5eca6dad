"""Tests that each CLI command forwards its options to the corresponding job."""

from datetime import date
from pathlib import Path
from unittest.mock import create_autospec

import pytest

from graincast import cli
from graincast.queries.catalogue import discover_queries
from graincast.settings import FeedRules, ForecastSettings, Penalty
from graincast.sources.kenya import COUNTY_CENTROIDS, FORECAST_COUNTIES

FEED_ARGS = "--proxy p --target t --output-dir o"
WEEK_46 = date(2025, 11, 10)


@pytest.mark.parametrize(
    ("line", "job", "expected"),
    [
        (
            f"forecast {FEED_ARGS} --template f --alpha 0.5 --commodity Beans --strict-dates",
            "run_forecast",
            {
                "counties": FORECAST_COUNTIES,
                "settings": ForecastSettings(
                    rules=FeedRules("Beans"), penalty=Penalty(0.5), strict_dates=True
                ),
            },
        ),
        (
            f"starter {FEED_ARGS} --template f --county-table c",
            "run_starter",
            {"counties": "c"},
        ),
        (
            f"refresh {FEED_ARGS} --template f --releases r --release-week 2025-46 --stack-unmapped",
            "run_refresh",
            {"release_week": WEEK_46, "map_releases": False},
        ),
        (
            "last-price --target t --template f --releases r --release-week 2025-46 --output-dir o",
            "run_last_price",
            {"release_week": WEEK_46, "settings": ForecastSettings()},
        ),
        (
            f"rolling {FEED_ARGS} --releases r --release-weeks 2025-46 2026-01 --rerun 2025-46",
            "run_rolling_refresh",
            {"release_weeks": [WEEK_46, date(2025, 12, 29)], "rerun": [WEEK_46]},
        ),
        (
            "stack --folder f --output-dir o --date-columns Date --date-format infer d/M/yyyy",
            "run_stack_folder",
            {"date_columns": {"Date": ["infer", "d/M/yyyy"]}},
        ),
        (
            "ingest d --output-dir o --target-date-format infer",
            "run_ingest",
            {"rules": FeedRules(target_date_formats=("infer",))},
        ),
        (
            "score --submission s --releases r --weeks 2025-46",
            "run_scoring",
            {"weeks": [WEEK_46]},
        ),
        (
            f"profile {FEED_ARGS} --no-strip --plausible-dates 2025-11-10 2025-11-10",
            "run_feed_profile",
            {
                "rules": FeedRules(
                    strip_counties=False, plausible_dates=(WEEK_46, WEEK_46)
                )
            },
        ),
        (
            f"profile {FEED_ARGS} --date-format yyyy --target-date-format dd/MM/yy dd.MM.yy",
            "run_feed_profile",
            {
                "rules": FeedRules(
                    "White_Maize", True, ("yyyy",), ("dd/MM/yy", "dd.MM.yy")
                )
            },
        ),
        (
            f"select {FEED_ARGS} --template f --holdout 2025-46 2025-46 --file-name mine.csv",
            "run_model_selection",
            {"holdout": (WEEK_46, WEEK_46), "file_name": "mine.csv"},
        ),
        (
            "stack --folder files --output-dir o --infer-types --date-columns Day --single-line",
            "run_stack_folder",
            {
                "folder": "files",
                "infer_types": True,
                "date_columns": ["Day"],
                "multi_line": False,
            },
        ),
        ("neighbours --proxy p", "run_neighbours", {"centroids": COUNTY_CENTROIDS}),
        (
            "ingest files --output-dir o",
            "run_ingest",
            {"deliveries": "files", "output_dir": "o"},
        ),
    ],
)
def test_command_forwards_options_to_job(spark, monkeypatch, line, job, expected):
    mock_job = create_autospec(getattr(cli, job))
    monkeypatch.setattr(cli, job, mock_job)
    assert cli.main(line.split()) == 0
    assert {name: mock_job.call_args.kwargs[name] for name in expected} == expected


def test_named_query_saves_result(spark, awkward, tmp_path):
    output_path = str(tmp_path / "check")
    argv = [
        "query",
        "template_check",
        "--data-dir",
        awkward.folder,
        "--save-as",
        output_path,
    ]
    assert cli.main(argv) == 0
    assert spark.read.parquet(output_path).count() == len(
        awkward.rows("template_check")
    )


def test_named_query_writes_quarantine(spark, awkward, tmp_path):
    options = ["--data-dir", awkward.folder, "--output-dir", str(tmp_path)]
    assert cli.main(["query", "conform_releases", *options]) == 0
    assert spark.read.parquet(str(tmp_path / "quarantine" / "releases")).count() > 0
    assert cli.main(["query", "coverage", *options]) == 1


def test_reports_missing_input_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["query", "coverage", "--data-dir", str(tmp_path)]) == 1
    assert "proxy feed cannot be found" in capsys.readouterr().err


def test_every_named_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in documentation
    ] == []
