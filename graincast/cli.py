"""Weekly grain price panels and forecasts on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from graincast.errors import GraincastError
from graincast.functions.text import INFER
from graincast.operators.cleaning import FEEDS
from graincast.operators.series import Calendar
from graincast.plans.exploration import run_feed_profile, run_neighbours
from graincast.plans.forecast import (
    SUBMISSION_FILE,
    run_forecast,
    run_last_price,
    run_refresh,
    run_starter,
)
from graincast.plans.ingest import run_ingest, run_stack_folder
from graincast.plans.releases import run_scoring
from graincast.plans.rolling import run_rolling_refresh
from graincast.plans.selection import run_model_selection
from graincast.queries.catalogue import discover_queries
from graincast.session import start_session
from graincast.settings import (
    DEFAULT_PENALTY,
    FORECAST_WEEKS,
    WHITE_MAIZE,
    FeedRules,
    ForecastSettings,
    Penalty,
)
from graincast.sources.inputs import read_delivery_folder
from graincast.sources.kenya import COUNTY_CENTROIDS, FORECAST_COUNTIES
from graincast.sources.publishing import publish_table

PREVIEW_ROWS = 15

_PATH_HELP = {
    "proxy": "open-market quotes, as Parquet or CSV",
    "target": "trades, as Parquet or CSV",
    "template": "the ids that the submission must have",
    "releases": "weekly releases, as Parquet or CSV",
    "submission": "a published submission",
    "folder": "a folder of CSV files with any headers",
    "data_dir": "the folder of input tables",
    "output_dir": "the job's own output folder",
}
_DATE_FORMAT_KWARGS = {"nargs": "+", "default": (), "metavar": "PATTERN"}
_DATE_FORMAT_HELP = (
    f"if dates are not ISO: Spark patterns or the word {INFER}, tried in order"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job, print a preview of its result and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("graincast").setLevel(logging.INFO)
    try:
        result = args.run(start_session(), args)
        if args.save_as:
            result = publish_table(result, args.save_as)
    except (GraincastError, ValueError) as error:
        print(f"graincast: {error}", file=sys.stderr)
        return 1
    result.show(PREVIEW_ROWS, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="graincast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, handler: Callable, paths: str, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler, paths=paths.split())
        for path in paths.split():
            subparser.add_argument(
                f"--{path.replace('_', '-')}", required=True, help=_PATH_HELP[path]
            )
        for add_options in option_groups:
            add_options(subparser)
        subparser.add_argument(
            "--save-as", help="also publish the result as a Parquet table here"
        )
        return subparser

    feed_paths = "proxy target output_dir"
    options = (
        _add_feed_options,
        _add_penalty_options,
        _add_week_options,
        _add_submission_options,
    )
    add_command("forecast", _run_forecast, f"{feed_paths} template", *options)
    add_command("starter", _run_starter, f"{feed_paths} template", *options)

    refresh = add_command(
        "refresh", _run_refresh, f"{feed_paths} template releases", *options
    )
    refresh.add_argument(
        "--stack-unmapped", action="store_true", help="leave releases unmapped"
    )
    last_price = add_command(
        "last-price",
        _run_last_price,
        "target template releases output_dir",
        _add_feed_options,
        _add_week_options,
        _add_submission_options,
    )
    for subparser in (refresh, last_price):
        subparser.add_argument(
            "--release-week", type=iso_week, required=True, metavar="YYYY-WW"
        )

    select = add_command("select", _run_select, f"{feed_paths} template", *options)
    select.add_argument(
        "--holdout", type=iso_week, nargs=2, required=True, metavar="YYYY-WW"
    )
    select.add_argument(
        "--file-name", default=SUBMISSION_FILE, help="default: %(default)s"
    )

    rolling = add_command(
        "rolling",
        _run_rolling,
        f"{feed_paths} releases",
        _add_feed_options,
        _add_penalty_options,
    )
    rolling.add_argument("--release-weeks", type=iso_week, nargs="+", required=True)
    rolling.add_argument(
        "--rerun", type=iso_week, nargs="+", default=(), help="weeks to do again"
    )

    add_command("score", _score, "submission releases", _add_week_options)
    add_command("profile", _run_profile, feed_paths, _add_feed_options)
    neighbours = add_command("neighbours", _run_neighbours, "proxy", _add_feed_options)
    neighbours.add_argument(
        "--centroids", default=COUNTY_CENTROIDS, help="default: Kenya's"
    )

    ingest = add_command("ingest", _run_ingest, "output_dir", _add_date_options)
    ingest.add_argument(
        "deliveries", help="a table of deliveries or, with --feed, a CSV folder"
    )
    ingest.add_argument(
        "--feed", choices=FEEDS, help="the feed that the folder's files belong to"
    )

    stack = add_command("stack", _run_stack, "folder output_dir")
    stack.add_argument(
        "--infer-types", action="store_true", help="give columns their values' type"
    )
    stack.add_argument("--date-columns", nargs="+", default=(), help="columns of dates")
    stack.add_argument("--date-format", **_DATE_FORMAT_KWARGS, help=_DATE_FORMAT_HELP)
    stack.add_argument(
        "--single-line", action="store_true", help="no field has a line break"
    )

    query = add_command("query", _run_query, "data_dir")
    query.add_argument(
        "--output-dir", help="keep what the query writes, such as its quarantine"
    )
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    return parser


def iso_week(label: str) -> date:
    """Parse a ``yyyy-ww`` label into the Monday of that ISO week."""
    year, week = label.split("-")
    return date.fromisocalendar(int(year), int(week), 1)


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    county_group = parser.add_mutually_exclusive_group()
    county_group.add_argument(
        "--counties", nargs="+", default=FORECAST_COUNTIES, metavar="NAME"
    )
    county_group.add_argument("--county-table", help="a table with one row per county")
    parser.add_argument("--commodity", default=WHITE_MAIZE, help="default: %(default)s")
    parser.add_argument(
        "--release-commodity", default=WHITE_MAIZE, help="what the releases price"
    )
    _add_date_options(parser)
    parser.add_argument(
        "--plausible-dates", type=date.fromisoformat, nargs=2, metavar="DAY"
    )
    parser.add_argument(
        "--no-strip", action="store_true", help="take county names as written"
    )


def _add_date_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--date-format", **_DATE_FORMAT_KWARGS, help=_DATE_FORMAT_HELP)
    for feed in FEEDS:
        parser.add_argument(
            f"--{feed}-date-format",
            **_DATE_FORMAT_KWARGS,
            help=f"for the {feed} feed alone",
        )


def _add_penalty_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--alpha", type=float, default=DEFAULT_PENALTY.alpha)
    parser.add_argument("--l1-ratio", type=float, default=DEFAULT_PENALTY.l1_ratio)


def _add_week_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--weeks", type=iso_week, nargs="+", default=FORECAST_WEEKS, metavar="YYYY-WW"
    )


def _add_submission_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict-dates", action="store_true", help="stop on a malformed date"
    )
    parser.add_argument(
        "--single-file", action="store_true", help=f"write just {SUBMISSION_FILE}"
    )


def _get_input_kwargs(args: argparse.Namespace) -> dict[str, object]:
    inputs = {name: getattr(args, name) for name in args.paths}
    if "counties" in args:
        inputs["counties"] = args.county_table or args.counties
    return inputs


def _get_date_formats(args: argparse.Namespace) -> dict[str, tuple[str, ...]]:
    return {
        "proxy_date_formats": tuple(args.proxy_date_format or args.date_format),
        "target_date_formats": tuple(args.target_date_format or args.date_format),
    }


def _rules(args: argparse.Namespace) -> FeedRules:
    return FeedRules(
        commodity=args.commodity,
        strip_counties=not args.no_strip,
        **_get_date_formats(args),
        plausible_dates=args.plausible_dates and tuple(args.plausible_dates),
        release_commodity=args.release_commodity,
    )


def _build_penalty(args: argparse.Namespace) -> Penalty:
    return Penalty(args.alpha, args.l1_ratio) if "alpha" in args else DEFAULT_PENALTY


def _build_forecast_settings(args: argparse.Namespace) -> ForecastSettings:
    return ForecastSettings(
        weeks=tuple(args.weeks),
        rules=_rules(args),
        penalty=_build_penalty(args),
        strict_dates=args.strict_dates,
        single_file=args.single_file,
    )


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit the main model and publish the filled template."""
    return run_forecast(
        spark, **_get_input_kwargs(args), settings=_build_forecast_settings(args)
    )


def _run_starter(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit the baseline model and publish its submission and two-step forecast."""
    return run_starter(
        spark, **_get_input_kwargs(args), settings=_build_forecast_settings(args)
    ).submission


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the weekly releases to the trades, refit and publish again."""
    return run_refresh(
        spark,
        **_get_input_kwargs(args),
        release_week=args.release_week,
        settings=_build_forecast_settings(args),
        map_releases=not args.stack_unmapped,
    )


def _run_last_price(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the template filled with each county's last known price."""
    return run_last_price(
        spark,
        **_get_input_kwargs(args),
        release_week=args.release_week,
        settings=_build_forecast_settings(args),
    )


def _run_select(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish one file with each county's forecast by the model that did best on held-out weeks."""
    return run_model_selection(
        spark,
        **_get_input_kwargs(args),
        holdout=Calendar(*args.holdout),
        file_name=args.file_name,
        settings=_build_forecast_settings(args),
    )


def _run_rolling(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store one forecast per release week, going on after the weeks that are done."""
    return run_rolling_refresh(
        spark,
        **_get_input_kwargs(args),
        release_weeks=args.release_weeks,
        rerun=args.rerun,
        rules=_rules(args),
        penalty=_build_penalty(args),
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a submission against released prices."""
    return run_scoring(spark, **_get_input_kwargs(args), weeks=args.weeks)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the feeds' coverage, overlap and agreement."""
    return run_feed_profile(
        spark, **_get_input_kwargs(args), rules=_rules(args)
    ).summary


def _run_neighbours(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the three nearest counties of each county with proxy data."""
    return run_neighbours(
        spark, **_get_input_kwargs(args), centroids=args.centroids, rules=_rules(args)
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load newly delivered CSV price files into a typed table."""
    source = args.deliveries
    deliveries = read_delivery_folder(spark, source, args.feed) if args.feed else source
    rules = FeedRules(**_get_date_formats(args))
    return run_ingest(
        spark, deliveries=deliveries, **_get_input_kwargs(args), rules=rules
    ).records


def _run_stack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stack CSV files into one table by header name, setting faulty records aside."""
    formats = dict.fromkeys(args.date_columns, args.date_format)
    return run_stack_folder(
        spark,
        **_get_input_kwargs(args),
        infer_types=args.infer_types,
        date_columns=formats if args.date_format else args.date_columns,
        multi_line=not args.single_line,
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any named query on a data folder."""
    query_fn = discover_queries()[args.name]
    if not args.output_dir:
        return query_fn(spark, args.data_dir)
    if "output_dir" not in inspect.signature(query_fn).parameters:
        raise ValueError(
            f"{args.name} writes nothing but its result, which --save-as keeps."
        )
    return query_fn(spark, args.data_dir, output_dir=args.output_dir)
