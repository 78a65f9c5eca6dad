"""Job configuration. The defaults apply to the weekly white maize forecast."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from graincast.functions.text import INFER

WHITE_MAIZE = "White_Maize"

# ISO weeks 48 and 49 of 2025, the two weeks that the published forecast covers.
FORECAST_WEEKS = (date(2025, 11, 24), date(2025, 12, 1))


def require_monday(day: date) -> date:
    """Validate that ``day`` is a week start date (a Monday) and return it."""
    if day.weekday() != 0:
        raise ValueError(f"A week is named by its Monday, but {day} is a {day:%A}.")
    return day


@dataclass(frozen=True)
class FeedRules:
    """Rules for filtering and parsing raw feed rows.

    Attributes:
        commodity: Case-sensitive substring or regular expression to search for in the commodity.
        strip_counties: Whether to trim whitespace from county names.
        proxy_date_formats: Spark datetime patterns, tried in order. If empty, dates are ISO.
            Use ``infer`` to infer patterns from the feed, at the cost of an extra scan.
        target_date_formats: Same as ``proxy_date_formats``, for the target feed.
        plausible_dates: Inclusive range of valid dates. Dates outside it are treated as malformed,
            so that one mistyped year cannot extend the calendar of every county.
        release_commodity: The commodity priced in the weekly releases, which do not specify one.
            Releases are included only if it matches ``commodity``.
    """

    commodity: str = WHITE_MAIZE
    strip_counties: bool = True
    proxy_date_formats: tuple[str, ...] = ()
    target_date_formats: tuple[str, ...] = ()
    plausible_dates: tuple[date, date] | None = None
    release_commodity: str = WHITE_MAIZE

    @property
    def infers_dates(self) -> bool:
        """Whether either feed still requires date format inference."""
        return INFER in (*self.proxy_date_formats, *self.target_date_formats)


@dataclass(frozen=True)
class Penalty:
    """The elastic net penalty, ``l1 * sum(|w|) + l2 / 2 * sum(w^2)``, added to ``RSS / 2n``.

    The L2 term must be positive: the one-hot county features are collinear with the intercept, so
    the coefficients would otherwise not be unique.
    """

    alpha: float = 0.05
    l1_ratio: float = 0.2

    def __post_init__(self) -> None:
        if not (self.alpha > 0 and 0 <= self.l1_ratio < 1):
            raise ValueError(f"Need alpha > 0 and 0 <= l1_ratio < 1, got {self}.")

    @property
    def l1(self) -> float:
        """L1 regularization strength, applied to the sum of absolute coefficients."""
        return self.alpha * self.l1_ratio

    @property
    def l2(self) -> float:
        """L2 regularization strength, applied to half the sum of squared coefficients."""
        return self.alpha * (1 - self.l1_ratio)


DEFAULT_RULES = FeedRules()
DEFAULT_PENALTY = Penalty()


@dataclass(frozen=True)
class ForecastSettings:
    """Configuration for a forecasting job.

    Attributes:
        weeks: Start dates (Mondays) of the weeks to publish.
        rules: Rules for filtering and parsing the feeds.
        penalty: The elastic net penalty.
        strict_dates: Whether the job fails on a malformed date, after quarantining it.
        single_file: Whether to write a single ``submission.csv`` in template order. The write then
            runs in one task, so use this only for small submissions.
    """

    weeks: tuple[date, ...] = FORECAST_WEEKS
    rules: FeedRules = DEFAULT_RULES
    penalty: Penalty = DEFAULT_PENALTY
    strict_dates: bool = False
    single_file: bool = False

    def __post_init__(self) -> None:
        iso_weeks = {require_monday(week).isocalendar().week for week in self.weeks}
        if not self.weeks or len(iso_weeks) < len(self.weeks):
            raise ValueError(
                "Ids carry no year: give one or more weeks with distinct ISO numbers."
            )


DEFAULT_SETTINGS = ForecastSettings()
