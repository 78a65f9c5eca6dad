"""Helpers for building small test inputs."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from graincast.operators.cleaning import union_feeds
from graincast.plans.feeds import Feeds
from graincast.sources.inputs import read_counties
from graincast.sources.literals import create_literal_df

RAW_SCHEMA = "price_date string, county string, commodity_classification string, wholesale string"


def week(offset):
    """Return the Monday ``offset`` weeks after 2025-01-06."""
    return date(2025, 1, 6) + timedelta(weeks=offset)


def evaluate_column_function(spark, function, data_type, inputs):
    """Apply a column function to each input and return the results in input order."""
    df = create_literal_df(
        spark, list(enumerate(inputs)), f"place int, value {data_type}"
    )
    return [
        row[1] for row in sorted(df.select("place", function(F.col("value"))).collect())
    ]


def make_maize_rows(county, prices, first_week=0):
    """Build raw rows with one price per week. Use ``...`` to skip a week."""
    return [
        (str(week(offset)), county, "White_Maize", str(price))
        for offset, price in enumerate(prices, start=first_week)
        if price is not ...
    ]


def make_raw_feed(spark, rows):
    return create_literal_df(spark, rows, RAW_SCHEMA)


def make_stacked_feeds(spark, proxy=(), target=()):
    return union_feeds(
        proxy=make_raw_feed(spark, proxy), target=make_raw_feed(spark, target)
    )


def make_history(spark, counties, proxy=(), target=()):
    return Feeds(
        make_stacked_feeds(spark, proxy, target), read_counties(spark, counties)
    ).history()


def fail_once(monkeypatch, owner, method_name, when=lambda *args: True, after=False):
    """Simulate a crash by raising on a method's first matching call, before or after it runs."""
    original = getattr(owner, method_name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        monkeypatch.setattr(owner, method_name, original)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(owner, method_name, inject_failure)
