"""Weekly price history, the input to every panel, model and backtest."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graincast.errors import NotEnoughDataError
from graincast.operators.cleaning import PROXY, filter_requested_counties
from graincast.operators.panels import main_panel, build_starter_panel
from graincast.operators.series import Calendar, get_calendar
from graincast.operators.tables import stack
from graincast.operators.weekly import COUNTY_WEEK_KEY, sum_paired_totals, has_rows
from graincast.settings import require_monday
from graincast.sources.scratch import materialize_with_metrics

# Profile names that identify the main and baseline panels in reports.
MAIN_PROFILE = "script"
STARTER_PROFILE = "starter"
PROFILES = (MAIN_PROFILE, STARTER_PROFILE)


@dataclass(frozen=True)
class PriceHistory:
    """Weekly aggregates of both feeds. Variants are derived without rereading the feeds.

    Attributes:
        totals: Paired proxy and target totals for the requested counties.
        counties: The requested counties, including those without data.
        calendar: The range of weeks covered by the proxy feed, or None if it has no rows.
    """

    totals: DataFrame
    counties: DataFrame
    calendar: Calendar | None

    @classmethod
    def of(cls, totals: DataFrame, counties: DataFrame) -> PriceHistory:
        """Create a history from already materialized paired totals."""
        return cls(totals, counties, get_calendar(totals.filter(has_rows(PROXY))))

    @classmethod
    def store(cls, totals: DataFrame, counties: DataFrame) -> PriceHistory:
        """Materialize paired totals as a history, computing its calendar during the write."""
        proxy_week = F.when(has_rows(PROXY), F.col("week_start"))
        materialized_df, (first_week, last_week) = materialize_with_metrics(
            totals, F.min(proxy_week), F.max(proxy_week)
        )
        return cls(
            materialized_df, counties, first_week and Calendar(first_week, last_week)
        )

    @classmethod
    def of_parts(cls, partial_totals: DataFrame, counties: DataFrame) -> PriceHistory:
        """Like :meth:`of`, for partial totals that may have several rows per county and week."""
        return replace(
            cls.of(partial_totals, counties), totals=sum_paired_totals(partial_totals)
        )

    def before(self, week: date) -> PriceHistory:
        """Return the history restricted to weeks strictly before ``week``."""
        prior_totals = self.totals.filter(F.col("week_start") < require_monday(week))
        return PriceHistory.of(prior_totals, self.counties)

    def with_releases(
        self, releases: DataFrame, up_to: date | None = None
    ) -> PriceHistory:
        """Add each released price to the totals as one trade, ignoring releases after ``up_to``."""
        if up_to is not None:
            releases = releases.filter(F.col("week_start") <= require_monday(up_to))
        trades = filter_requested_counties(releases, self.counties).selectExpr(
            *COUNTY_WEEK_KEY,
            "0L AS proxy_rows",
            "0L AS proxy_priced",
            "1L AS target_rows",
            "1L AS target_priced",
            "price AS target_sum",
        )
        # Re-aggregate only weeks with releases. The calendar bounds the size of this broadcast.
        release_weeks = F.broadcast(releases.select("week_start").distinct())
        updated_totals = sum_paired_totals(
            self.totals.join(release_weeks, "week_start", "left_semi"), trades
        )
        return replace(
            self,
            totals=stack(
                updated_totals, self.totals.join(release_weeks, "week_start", "anti")
            ),
        )

    def panel(self, profile: str = MAIN_PROFILE) -> DataFrame:
        """Build the panel for ``profile``, which must be one of :data:`PROFILES`.

        Raises:
            NotEnoughDataError: If there are no proxy rows.
        """
        if profile not in PROFILES:
            raise ValueError(f"Unknown profile {profile!r}; choose from {PROFILES}.")
        if self.calendar is None:
            raise NotEnoughDataError(
                "No proxy row has the wanted commodity, a requested county and a readable date."
            )
        if profile == STARTER_PROFILE:
            return build_starter_panel(self.totals)
        return main_panel(self.totals, self.counties, self.calendar)
