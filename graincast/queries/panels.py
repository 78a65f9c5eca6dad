"""Queries for weekly panels and their derived features, training rows and forecast seed states."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.operators import features, panels
from graincast.operators.cleaning import union_feeds
from graincast.operators.history import PROFILES
from graincast.operators.tables import union_with_tag
from graincast.operators.weekly import compute_paired_totals, weekly_prices
from graincast.plans.exploration import export_panel
from graincast.plans.incremental import PanelStore
from graincast.queries.folder import DataFolder
from graincast.sources.filesystem import join_path
from graincast.sources.scratch import materialize, scratch_folder

# panel_update builds its initial snapshot from the rows received before this date.
PANEL_SNAPSHOT_DATE = date(2025, 7, 1)


def fill_proxy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled proxy price and its lineage for every requested county and week."""
    data = DataFolder(spark, data_dir)
    weekly = weekly_prices(union_feeds(proxy=data.proxy), data.counties)
    proxy_prices = materialize(weekly.select("county", "week_start", "price"))
    return panels.build_fill_lineage(proxy_prices, data.counties)


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main panel on a shared calendar, keeping every target week.

    Proxy prices are gap-filled and smoothed over a centred window.
    """
    return DataFolder(spark, data_dir).main_panel()


def build_panel_starter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline panel with per-county calendars and trailing-window smoothing."""
    data = DataFolder(spark, data_dir)
    return panels.build_starter_panel(compute_paired_totals(data.raw, data.counties))


def build_market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly proxy series per market, with centred and trailing smoothing."""
    return panels.market_panel(DataFolder(spark, data_dir).proxy)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sixteen lag, rolling and calendar features to the main panel."""
    return features.with_features(DataFolder(spark, data_dir).main_panel())


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each panel that have a target price and all three proxy lags."""
    return _union_across_profiles(DataFolder(spark, data_dir), features.training_rows)


def seed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's last three smoothed proxy prices and the forecast origin, per panel."""
    seeds = materialize(
        _union_across_profiles(DataFolder(spark, data_dir), features.seed_state)
    )
    # One row per profile, so this is safe to broadcast.
    origins = seeds.groupBy("profile").agg(F.max("last_week").alias("origin_week"))
    return seeds.join(F.broadcast(origins), "profile").select(
        "profile", "county", "last_week", "origin_week", "l1", "l2", "l3"
    )


def outer_join_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the target history retained by the main panel but dropped by the baseline panel."""
    data = DataFolder(spark, data_dir)
    return panels.compute_target_history_gain(
        compute_paired_totals(data.raw, data.counties), data.counties
    )


def panel_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply newly received feed rows to a stored panel and return the inserted or updated rows."""
    data = DataFolder(spark, data_dir)
    store = PanelStore(spark, output_dir or scratch_folder(spark), data.counties)
    in_snapshot = F.col("received_at") < PANEL_SNAPSHOT_DATE
    store.update(data.raw.filter(in_snapshot), batch_no=0)
    return store.update(data.raw.filter(~in_snapshot), batch_no=1)


def export_sorted_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the main panel as sorted, numbered CSV output and read it back."""
    panel = DataFolder(spark, data_dir).main_panel()
    return export_panel(panel, join_path(output_dir or scratch_folder(spark), "panel"))


def _union_across_profiles(
    data: DataFolder, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    history = data.history()
    return union_with_tag(
        "profile", {name: transform(history.panel(name)) for name in PROFILES}
    )
