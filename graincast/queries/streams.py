"""Streaming jobs that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graincast.operators.cleaning import FEEDS, PROXY, TARGET, union_feeds
from graincast.queries.folder import DataFolder
from graincast.queries.forecasts import forecast_recursive
from graincast.sources.inputs import (
    DELIVERY_COLUMNS,
    RECEIVED_FEED_COLUMNS,
    RELEASE_COLUMNS,
)
from graincast.sources.scratch import materialize, scratch_folder
from graincast.streaming import deliveries, feeds, releases
from graincast.streaming.runner import StreamRun, read_stream


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate incoming CSV files into weekly prices. A resent file replaces its prior version."""
    data, run = _open(spark, data_dir, output_dir)
    files = read_stream(spark, data.path("price_files"), DELIVERY_COLUMNS)
    return deliveries.start_file_ingest(files, data.counties, run).wait()


def stream_weekly_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate both feed streams into weekly prices, updating past weeks as late rows arrive."""
    data, run = _open(spark, data_dir, output_dir, *FEEDS)
    return feeds.start_weekly_prices(
        _read_feed_stream(spark, data, *FEEDS), data.counties, run
    ).wait()


def stream_weekly_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each trading week once, as a weekly release on the following Tuesday."""
    data, run = _open(spark, data_dir, output_dir)
    return feeds.start_weekly_close(
        _read_feed_stream(spark, data, TARGET), data.counties, run
    ).wait()


def stream_feed_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the proxy and target prices for weeks present in both feed streams."""
    data, run = _open(spark, data_dir, output_dir, *FEEDS)
    return feeds.start_feed_overlap(
        _read_feed_stream(spark, data, *FEEDS), data.counties, run
    ).wait()


def stream_seed_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each county's forecast seed state as proxy quotes arrive."""
    data, run = _open(spark, data_dir, output_dir, PROXY)
    return feeds.start_seed_state(
        _read_feed_stream(spark, data, PROXY), data.counties, run
    ).wait()


def stream_release_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert released prices, handling duplicates, corrections and out-of-order arrivals."""
    data, run = _open(spark, data_dir, output_dir)
    return releases.start_release_upsert(_read_release_stream(spark, data), run).wait()


def stream_forecast_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored forecast's weekly scores as released prices arrive."""
    data, run = _open(spark, data_dir, output_dir)
    stream = _read_release_stream(spark, data)
    forecast = materialize(forecast_recursive(spark, data_dir))
    return releases.start_forecast_scores(stream, forecast, run).wait()


def stream_refresh_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the model and republish the forecast as new releases arrive."""
    data, run = _open(spark, data_dir, output_dir)
    stream = _read_release_stream(spark, data)
    return releases.start_refresh_forecast(stream, data.history(), run).wait()


def _open(
    spark: SparkSession, data_dir: str, output_dir: str | None, *feeds_in_state: str
) -> tuple[DataFolder, StreamRun]:
    data = DataFolder(spark, data_dir)
    input_paths = [data.path(f"{name}_prices") for name in feeds_in_state]
    return data, StreamRun(output_dir or scratch_folder(spark), inputs=input_paths)


def _read_feed_stream(spark: SparkSession, data: DataFolder, *names: str) -> DataFrame:
    paths = {name: data.path(f"{name}_prices") for name in names}
    return union_feeds(
        **{
            name: read_stream(spark, path, RECEIVED_FEED_COLUMNS)
            for name, path in paths.items()
        }
    )


def _read_release_stream(spark: SparkSession, data: DataFolder) -> DataFrame:
    return read_stream(spark, data.path("weekly_releases"), RELEASE_COLUMNS)
