"""Data folder layout and table accessors."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from graincast.operators.cleaning import PROXY, TARGET, union_feeds
from graincast.operators.history import PriceHistory
from graincast.plans.feeds import Feeds
from graincast.sources import inputs
from graincast.sources.filesystem import PathLike, join_path


class DataFolder:
    """A folder of ``<name>.parquet`` tables, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self._spark = spark
        self._path = path

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return join_path(self._path, f"{table}.parquet")

    def forecast_inputs(self) -> dict[str, str]:
        """Return the input paths shared by the forecast jobs, keyed by parameter name."""
        return {
            "proxy": self.path("proxy_prices"),
            "target": self.path("target_prices"),
            "counties": self.path("requested_counties"),
            "template": self.path("forecast_template"),
        }

    @cached_property
    def proxy(self) -> DataFrame:
        """Raw open-market quotes."""
        return inputs.read_feed(self._spark, self.path("proxy_prices"), PROXY)

    @cached_property
    def target(self) -> DataFrame:
        """Raw trades."""
        return inputs.read_feed(self._spark, self.path("target_prices"), TARGET)

    @cached_property
    def counties(self) -> DataFrame:
        """The counties to forecast."""
        return inputs.read_counties(self._spark, self.path("requested_counties"))

    @cached_property
    def releases(self) -> DataFrame:
        """Raw weekly releases."""
        return inputs.read_releases(self._spark, self.path("weekly_releases"))

    @cached_property
    def template(self) -> DataFrame:
        """The submission template, which lists the required rows."""
        return inputs.read_template(self._spark, self.path("forecast_template"))

    @cached_property
    def centroids(self) -> DataFrame:
        """Centroid coordinates for each county."""
        return inputs.read_centroids(self._spark, self.path("county_centroids"))

    @cached_property
    def deliveries(self) -> DataFrame:
        """Delivered CSV price files."""
        return inputs.read_deliveries(self._spark, self.path("price_files"))

    @cached_property
    def raw(self) -> DataFrame:
        """The union of the raw proxy and target feeds."""
        return union_feeds(proxy=self.proxy, target=self.target)

    @cached_property
    def feeds(self) -> Feeds:
        """Both raw feeds with the requested counties."""
        return Feeds(self.raw, self.counties)

    def history(self) -> PriceHistory:
        """Scan the feeds and aggregate them into a weekly price history."""
        return self.feeds.history()

    def main_panel(self) -> DataFrame:
        """Scan the feeds and build the main panel."""
        return self.history().panel()
