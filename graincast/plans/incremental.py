"""Incremental updates to the stored weekly prices and panel, without rescanning old feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.functions.numeric import differs
from graincast.operators.cleaning import PROXY, filter_requested_counties, parse_rows
from graincast.operators.panels import PANEL_PRICE_COLUMNS, PANEL_SCHEMA, main_panel
from graincast.operators.series import Calendar, get_calendar
from graincast.operators.tables import stack
from graincast.operators.weekly import (
    COUNTY_WEEK_KEY,
    FEED_COUNTY_WEEK_KEY,
    PAIRED_TOTALS_SCHEMA,
    WEEKLY_PRICE_SCHEMA,
    sum_paired_totals,
    has_rows,
    compute_paired_totals,
    aggregate_weekly_means,
)
from graincast.settings import DEFAULT_RULES, FeedRules
from graincast.sources.filesystem import PathLike, join_path
from graincast.sources.scratch import (
    materialize,
    materialize_partitioned,
    materialize_with_metrics,
    scratch_scope,
)
from graincast.sources.stored_tables import (
    COUNTY_PARTITION_EXPR,
    QUARTER_PARTITION_EXPR,
    BatchTable,
    KeyedTable,
)

_STORED_WEEK_SCHEMA = f"{WEEKLY_PRICE_SCHEMA}, n_batches int, last_received_at timestamp_ntz, price_sum double"
_CHANGE_SCHEMA = (
    "county string, week_start date, change_kind string, "
    "proxy_price double, proxy_smooth double, target_price double, "
    "old_proxy_price double, old_proxy_smooth double, old_target_price double"
)


class WeeklyPriceStore:
    """A persistent table of weekly prices, updated incrementally from batches of raw rows.

    Sums and counts are stored with each mean, so it can be recomputed exactly for late-arriving rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        counties: DataFrame,
        rules: FeedRules = DEFAULT_RULES,
    ) -> None:
        self._table = KeyedTable(
            spark,
            path,
            _STORED_WEEK_SCHEMA,
            FEED_COUNTY_WEEK_KEY,
            QUARTER_PARTITION_EXPR,
        )
        self._counties = counties
        self._rules = rules

    def read(self) -> DataFrame:
        """Return the weekly prices with each week's batch count and latest arrival time."""
        return self._table.read().drop("price_sum")

    @scratch_scope()
    def merge(self, raw_df: DataFrame, batch_id: object) -> None:
        """Merge a batch of unioned raw feed rows, unless ``batch_id`` was already merged."""
        if not self._table.has_batch(batch_id):
            self._merge_weeks(materialize(self._reduce(raw_df)), batch_id)

    @scratch_scope()
    def backfill(self, raw_df: DataFrame) -> None:
        """Backfill from a single scan, merging one batch per ``received_at`` year, oldest first.

        Years committed by an earlier call are skipped.

        Raises:
            InputError: If a committed year's rows have changed. Use :meth:`merge` for new rows.
        """
        aggregated_df = self._reduce(
            raw_df.withColumn("year", F.year("received_at")), "year"
        )
        weekly_df = materialize_partitioned(aggregated_df, "year")
        year_stats = (
            weekly_df.groupBy("year")
            .agg(F.sum("n_rows"), F.max("last_received_at"))
            .collect()
        )
        committed_batches = self._table.batches()
        pending_batches = {}
        for year, n_rows, last_received_at in sorted(year_stats):
            prefix = f"received in {year}: "
            if (
                batch_id := f"{prefix}{n_rows} rows up to {last_received_at}"
            ) in committed_batches:
                continue
            if conflicts := [
                name for name in committed_batches if name.startswith(prefix)
            ]:
                raise InputError(
                    f"The store already holds '{conflicts[0]}' but is now given '{batch_id}'. "
                    "Merge only the new rows, as a batch of their own."
                )
            pending_batches[year] = batch_id
        for year, batch_id in pending_batches.items():
            self._merge_weeks(weekly_df.filter(F.col("year") == year), batch_id)

    def _reduce(self, raw_df: DataFrame, *extra_keys: str) -> DataFrame:
        weekly_df = aggregate_weekly_means(
            parse_rows(raw_df, self._rules),
            ["feed", "county", *extra_keys],
            F.max("received_at").alias("last_received_at"),
            F.sum("price").alias("price_sum"),
        )
        return filter_requested_counties(weekly_df.drop("price"), self._counties)

    def _merge_weeks(self, weekly_df: DataFrame, batch_id: object) -> None:
        """Upsert weekly totals. Rows in new quarters cannot match, so they skip the shuffle."""
        weekly_df = weekly_df.withColumn("n_batches", F.lit(1))
        if quarters := self._table.partitions():
            in_stored_quarter = F.expr(QUARTER_PARTITION_EXPR).isin(quarters)
            weekly_df = stack(
                self._add_known(weekly_df.filter(in_stored_quarter)),
                weekly_df.filter(~in_stored_quarter),
            )
        self._table.upsert(
            weekly_df.withColumn("price", F.try_divide("price_sum", "n_priced")),
            batch_id,
        )

    def _add_known(self, weekly_df: DataFrame) -> DataFrame:
        """Add stored totals to ``weekly_df``, materializing it so the lookup reads only its keys."""
        weekly_df, (quarters,) = materialize_with_metrics(
            weekly_df, F.collect_set(F.expr(QUARTER_PARTITION_EXPR))
        )
        existing_df = self._table.read_within(
            quarters, matching=weekly_df.select(*FEED_COUNTY_WEEK_KEY)
        )
        return (
            stack(existing_df, weekly_df)
            .groupBy(*FEED_COUNTY_WEEK_KEY)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_rows", "n_priced", "price_sum")
                ),
                F.sum("n_batches").cast("int").alias("n_batches"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )


class PanelStore:
    """A persistent main panel, updated incrementally from numbered batches of raw rows.

    Each batch's weekly totals are stored, so an update scans only its own raw rows. It rebuilds the
    affected counties from their partitions of those totals, or all counties if the batch extends
    the shared calendar, and upserts only the panel rows that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        counties: DataFrame,
        rules: FeedRules = DEFAULT_RULES,
    ) -> None:
        self._totals = BatchTable(
            spark,
            join_path(folder, "totals"),
            f"{PAIRED_TOTALS_SCHEMA}, part bigint",
            ["part"],
        )
        # Each batch stores the cumulative set of proxy weeks up to and including that batch.
        self._weeks = BatchTable(spark, join_path(folder, "weeks"), "week_start date")
        self._changes = BatchTable(spark, join_path(folder, "changes"), _CHANGE_SCHEMA)
        self._panel = KeyedTable(
            spark,
            join_path(folder, "panel"),
            PANEL_SCHEMA,
            COUNTY_WEEK_KEY,
            COUNTY_PARTITION_EXPR,
        )
        self._counties = counties
        self._rules = rules

    def read(self) -> DataFrame:
        """Return the current panel, which is empty until a batch contains a proxy row."""
        return self._panel.read()

    def update(self, raw_df: DataFrame, batch_no: int) -> DataFrame:
        """Merge batch ``batch_no`` (zero-based) and return the inserted and updated rows.

        The panel is written last, so retrying an incomplete update reprocesses the batch. Retrying
        a completed update only returns its stored changes.
        """
        if self._panel.has_batch(batch_no):
            return self._changes.read(batch_no)
        if batch_no != 0 and not self._panel.has_batch(batch_no - 1):
            raise ValueError(
                f"Batch {batch_no - 1} must be finished before batch {batch_no}."
            )

        totals_df = compute_paired_totals(raw_df, self._counties, self._rules)
        batch_totals_df = self._totals.write(
            totals_df.withColumn("part", F.expr(COUNTY_PARTITION_EXPR)), batch_no
        )
        previous_weeks_df = self._weeks.read(batch_no - 1)
        weeks_df = previous_weeks_df.union(
            batch_totals_df.filter(has_rows(PROXY)).select("week_start")
        ).distinct()
        calendar = get_calendar(self._weeks.write(weeks_df, batch_no))
        affected_df = (
            batch_totals_df if calendar == get_calendar(previous_weeks_df) else None
        )
        changes_df = self._changes.write(
            self._find_changes(calendar, affected_df), batch_no
        )
        self._panel.upsert(changes_df, batch_no)
        return changes_df

    def _find_changes(
        self, calendar: Calendar | None, affected_df: DataFrame | None
    ) -> DataFrame:
        """Rebuild the counties in ``affected_df`` (all if ``None``) and return the changed rows."""
        totals_df = self._totals.read()
        counties = self._counties
        existing_df = self.read()
        if calendar is None:
            return _detect_changed_rows(existing_df, existing_df)
        if affected_df is not None:
            partitions = [
                row.part for row in affected_df.select("part").distinct().collect()
            ]
            counties = affected_df.select("county").distinct()
            totals_df = filter_requested_counties(
                totals_df.filter(F.col("part").isin(partitions)), counties
            )
            existing_df = self._panel.read(matching=counties)
        return _detect_changed_rows(
            existing_df, main_panel(sum_paired_totals(totals_df), counties, calendar)
        )


def _detect_changed_rows(existing_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    old_df = existing_df.selectExpr(
        *COUNTY_WEEK_KEY,
        "true AS was_stored",
        *(f"{name} AS old_{name}" for name in PANEL_PRICE_COLUMNS),
    )
    price_changed = F.greatest(
        *(differs(F.col(f"old_{name}"), F.col(name)) for name in PANEL_PRICE_COLUMNS)
    )
    change_kind = F.when(F.isnull("was_stored"), "inserted").when(
        price_changed, "updated"
    )
    compared_df = rebuilt_df.join(old_df, COUNTY_WEEK_KEY, "left").withColumn(
        "change_kind", change_kind
    )
    return compared_df.filter("change_kind IS NOT NULL")
