"""Initial steps of most jobs: open both feeds, quarantine undated rows and aggregate by week."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from graincast.errors import InputError
from graincast.operators.cleaning import (
    PROXY,
    TARGET,
    resolve_feed_rules,
    union_feeds,
    extract_undated_rows,
)
from graincast.operators.history import PriceHistory
from graincast.operators.weekly import (
    compute_paired_totals,
    compute_totals_with_undated,
)
from graincast.session import Result, run_concurrently
from graincast.settings import DEFAULT_RULES, FeedRules
from graincast.sources.filesystem import PathLike, join_path
from graincast.sources.inputs import Source, read_counties, read_feed
from graincast.sources.publishing import publish_table
from graincast.sources.scratch import materialize

Counties = Source | Sequence[str]


@dataclass(frozen=True)
class Feeds:
    """Unioned raw feeds, with the requested counties and the parsing rules."""

    raw: DataFrame
    counties: DataFrame
    rules: FeedRules = DEFAULT_RULES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        proxy: Source,
        target: Source,
        counties: Counties,
        rules: FeedRules = DEFAULT_RULES,
    ) -> Feeds:
        """Open the inputs and validate their columns. Rows are read only to infer date formats."""
        proxy_df, target_df, counties_df = run_concurrently(
            spark,
            lambda: read_feed(spark, proxy, PROXY),
            lambda: read_feed(spark, target, TARGET),
            lambda: read_counties(spark, counties),
        )
        raw_df = union_feeds(proxy=proxy_df, target=target_df)
        return cls(raw_df, counties_df, resolve_feed_rules(raw_df, rules))

    def stored_totals(self) -> DataFrame:
        """Materialize paired weekly totals to a scratch table in a single scan of the feeds."""
        return materialize(compute_paired_totals(self.raw, self.counties, self.rules))

    def history(self) -> PriceHistory:
        """Build the weekly price history in a single scan of the feeds."""
        return PriceHistory.store(
            compute_paired_totals(self.raw, self.counties, self.rules), self.counties
        )

    def checked_history(
        self, output_dir: PathLike, strict: bool = False
    ) -> PriceHistory:
        """Build the :meth:`history` and run :func:`quarantine_undated` from the same scan."""
        return self.with_checked_history(lambda history: history, output_dir, strict)

    def with_checked_history(
        self,
        callback: Callable[[PriceHistory], Result],
        output_dir: PathLike,
        strict: bool = False,
    ) -> Result:
        """Run ``callback`` on the :meth:`checked_history` concurrently with the quarantine write.

        ``callback`` should not publish any output, because date validation may still fail.
        """
        aggregated_df = compute_totals_with_undated(self.raw, self.counties, self.rules)
        unfiltered_history = PriceHistory.store(aggregated_df, self.counties)
        dated_totals_df = unfiltered_history.totals.filter(
            "week_start IS NOT NULL"
        ).drop("undated", "n_rows")
        _, result = run_concurrently(
            self.raw.sparkSession,
            lambda: quarantine_undated(unfiltered_history.totals, output_dir, strict),
            lambda: callback(replace(unfiltered_history, totals=dated_totals_df)),
        )
        return result


def quarantine_undated(
    totals_df: DataFrame, output_dir: PathLike, strict: bool = False
) -> None:
    """Publish rows rejected only for a missing or malformed date to ``quarantine/feed_rows``.

    ``totals_df`` is a materialized table with these rows in ``undated`` and their occurrence counts
    in ``n_rows``.

    Raises:
        InputError: If ``strict`` is set and a date is malformed rather than missing.
    """
    path = join_path(output_dir, "quarantine", "feed_rows")
    undated_df = publish_table(extract_undated_rows(totals_df), path)
    if strict and (row := undated_df.filter("outcome = 'bad_date'").first()):
        raise InputError(
            f"The {row.feed} feed has the malformed date {row.price_date!r}. "
            f"All such rows are in {path}."
        )
