"""Tests for date format inference. All files and feeds are synthetic."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.functions.text import INFER
from graincast.operators.cleaning import parse_rows, resolve_feed_rules
from graincast.operators.date_formats import DateFormatProfile, infer_formats
from graincast.plans.feeds import Feeds
from graincast.plans.ingest import run_ingest
from graincast.settings import FeedRules
from graincast.sources.csv_files import read_csv
from graincast.sources.inputs import read_counties, read_delivery_folder
from graincast.sources.literals import create_literal_df
from graincast.streaming.deliveries import start_folder_ingest
from graincast.streaming.runner import StreamRun
from tests.support.builders import make_maize_rows, make_raw_feed, make_stacked_feeds
from tests.support.tables import assert_same_rows

INFER_DATE_RULES = FeedRules(proxy_date_formats=(INFER,), target_date_formats=(INFER,))
# strftime equivalents of the supported formats. Each time format is paired with the number of
# datetime fields it preserves.
DATE_FORMATS = (
    "%Y-%m-%d|%Y/%-m/%-d|%Y.%m.%d|%Y%m%d|%-d %b %Y|%d %B %Y|%d-%^b-%Y|%b %-d, %Y|%B %d, %Y|"
    "%d/%m/%Y|%-m/%-d/%Y|%d-%m-%Y|%m-%d-%Y|%-d.%-m.%Y|%m.%d.%Y"
).split("|")
TIME_FORMATS = (
    ("", 3),
    (" %-H:%M", 5),
    (" %H:%M:%S", 6),
    (" %H:%M:%S.%f", 7),
    (" %-I:%M %p", 5),
    (" %I:%M:%S %P", 6),
    ("T%H:%M", 5),
    ("T%H:%M:%S", 6),
    ("T%H:%M:%S.%f", 7),
)
APRIL_3 = datetime(2024, 4, 3)
MARCH_4 = datetime(2024, 3, 4)
APRIL_13 = datetime(2024, 4, 13)
HEADER = "Date,County,Commodity_Classification,Wholesale\n"
SUPPLIER_FILE_DATES = {
    "day.csv": ["03/04/2024", "13/04/2024"],
    "month.csv": ["03/04/2024", "04/13/2024"],
    "open.csv": ["03/04/2024", "04/04/2024", "13 Apr 2024", ""],
}


def texts(spark, values):
    return create_literal_df(spark, [(value,) for value in values], "text string")


def make_date_survey(df, source=None, pooled=False):
    return DateFormatProfile(
        df, F.col("text"), F.col(source) if source else F.lit("all"), pooled
    )


def infer_table_formats(df, *explicit_formats):
    return infer_formats(df, F.col("text"), "the rows", [INFER, *explicit_formats])


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, dates in files.items():
        lines = [
            f"{text},{name},White_Maize,{price}\n"
            for price, text in enumerate(dates, 1)
        ]
        (folder / name).write_text("".join([HEADER, *lines]))
    return folder


def dates_by_file(df):
    dates = {}
    for name, _, timestamp in sorted(df.collect(), key=lambda row: row[:2]):
        dates.setdefault(name, []).append(timestamp)
    return dates


def read_dates(spark, folder, formats):
    df = read_csv(spark, folder, {"date": formats})
    assert df.columns == ["Date", "County", "Commodity_Classification", "Wholesale"]
    return dates_by_file(df.select("County", "Wholesale", "Date"))


def test_timestamps_round_trip_in_every_format(spark, many_partitions):
    rng, rows = random.Random(3), []
    for i, date_fmt in enumerate(DATE_FORMATS):
        time_fmt, n_fields = TIME_FORMATS[i % len(TIME_FORMATS)]
        for _ in range(40):
            timestamp = datetime(1990, 1, 1) + timedelta(days=rng.uniform(0, 20_000))
            expected = datetime(
                *(*timestamp.timetuple()[:6], timestamp.microsecond)[:n_fields]
            )
            rows.append(
                (
                    None if i == 10 else i,
                    timestamp.strftime(date_fmt + time_fmt),
                    expected,
                )
            )
    df = create_literal_df(spark, rows, "source int, text string, shown timestamp_ntz")
    parsed = make_date_survey(df, "source").read(df, "text")
    assert_same_rows(
        parsed, [(source, expected, expected) for source, _, expected in rows]
    )


def test_invalid_or_unsupported_dates_parse_to_null(spark):
    invalid = [
        None,
        "",
        "soon",
        "45216",
        "03/04/24",
        "2024-02-30",
        "2024-04-03 25:00",
        "9" * 50_000,
    ]
    invalid += [
        "0000-01-01",
        "2024-04-03T10:00:00Z",
        "13/13/2024",
        " 2024-04-03",
        "2024-04-03\n",
    ]
    df = texts(spark, [*invalid, "2024-04-03", "2024-04-03"])
    parsed = make_date_survey(df).read(df, "moment")
    assert_same_rows(
        parsed, [(text, None) for text in invalid] + [("2024-04-03", APRIL_3)] * 2
    )


def test_infers_no_formats_from_empty_input(spark):
    df = texts(spark, [])
    assert infer_table_formats(df) == ()
    parsed = make_date_survey(df, pooled=True).read(df, "text")
    assert parsed.dtypes == [("text", "timestamp_ntz")] and parsed.isEmpty()


def test_infers_day_month_order_from_one_trailing_row_and_tolerates_one_typo(spark):
    unambiguous_last = texts(spark, ["03/04/2024"] * 500 + ["2024-04-03", "04/13/2024"])
    assert infer_table_formats(unambiguous_last) == ("M/d/yyyy", "yyyy-M-d")
    with_typo = texts(spark, ["04/13/2024"] + ["13/04/2024"] * 21)
    assert infer_table_formats(with_typo) == ("d/M/yyyy",)


@pytest.mark.parametrize("values", [["03/04/2024"], ["13/04/2024", "04/13/2024"]])
def test_ambiguous_day_month_order_requires_explicit_format(spark, values):
    df = texts(spark, [*values, "3 May 2024"])
    with pytest.raises(InputError, match="dates of the rows do not prove"):
        infer_table_formats(df)
    assert infer_table_formats(df, "d/M/yyyy") == ("d MMM yyyy", "d/M/yyyy")


def test_infers_formats_per_file_and_reports_ambiguous_file(spark, tmp_path):
    write_files(tmp_path, SUPPLIER_FILE_DATES)
    with pytest.raises(InputError, match="open.csv do not prove"):
        read_dates(spark, tmp_path, INFER)
    assert read_dates(spark, tmp_path, [INFER, "M/d/yyyy"]) == {
        "day.csv": [APRIL_3, APRIL_13],
        "month.csv": [MARCH_4, APRIL_13],
        "open.csv": [MARCH_4, datetime(2024, 4, 4), APRIL_13, None],
    }


def test_daily_files_share_inferred_format_without_join(spark, tmp_path):
    write_files(tmp_path, {"3.csv": ["03/04/2024"], "13.csv": ["13/04/2024"]})
    assert read_dates(spark, tmp_path, INFER) == {
        "3.csv": [APRIL_3],
        "13.csv": [APRIL_13],
    }
    plan = (
        read_csv(spark, tmp_path, {"Date": INFER})._jdf.queryExecution().executedPlan()
    )
    assert "Exchange" not in plan.toString()


def test_inferred_formats_produce_same_panel_as_iso_dates(spark):
    def make_formatted_feed(rows, pattern):
        formatted = [
            (date.fromisoformat(day).strftime(pattern), *rest) for day, *rest in rows
        ]
        return make_raw_feed(spark, formatted)

    def build_panel(proxy_pattern, target_pattern, *rules):
        proxy = make_formatted_feed(
            make_maize_rows("A", [10, 11, ..., 13, 14]), proxy_pattern
        )
        target = make_formatted_feed(
            make_maize_rows("A", [20, 21, 22, 23, 24]), target_pattern
        )
        return (
            Feeds.open(spark, proxy, target, ["A"], *rules).history().panel().collect()
        )

    assert_same_rows(
        build_panel("%d/%m/%Y", "%m/%d/%Y", INFER_DATE_RULES), build_panel("%F", "%F")
    )


def test_explicit_formats_are_preserved_and_parse_rows_rejects_infer(spark):
    raw = make_stacked_feeds(
        spark, make_maize_rows("A", [1]), make_maize_rows("A", [2])
    )
    rules = FeedRules(proxy_date_formats=("dd.MM.yyyy",), target_date_formats=(INFER,))
    assert resolve_feed_rules(raw, rules) == FeedRules(
        proxy_date_formats=("dd.MM.yyyy",), target_date_formats=("yyyy-M-d",)
    )
    with pytest.raises(ValueError, match="state their formats"):
        parse_rows(raw, rules)


def test_ingest_infers_formats_per_delivery_and_quarantines_ambiguous_dates(
    spark, tmp_path
):
    deliveries = read_delivery_folder(
        spark, write_files(tmp_path / "in", SUPPLIER_FILE_DATES), "proxy"
    )
    result = run_ingest(
        spark,
        deliveries=deliveries,
        output_dir=tmp_path / "out",
        rules=INFER_DATE_RULES,
    )
    assert dates_by_file(result.records.select("county", "price", "observed_at")) == {
        "day.csv": [APRIL_3, APRIL_13],
        "month.csv": [MARCH_4, APRIL_13],
        "open.csv": [None, datetime(2024, 4, 4), APRIL_13, None],
    }
    quarantined = result.quarantine.select("file_name", "record_no", "reason", "detail")
    assert_same_rows(quarantined, [("open.csv", 1, "unread_date", "03/04/2024")])


def test_stream_infers_day_month_order_per_file(spark, tmp_path):
    counties = read_counties(spark, list(SUPPLIER_FILE_DATES))
    run = StreamRun(tmp_path / "out")
    for name in ("day.csv", "month.csv"):
        folder = write_files(tmp_path / "in", {name: SUPPLIER_FILE_DATES[name]})
        weekly = start_folder_ingest(
            spark, folder, "proxy", counties, run, INFER_DATE_RULES
        ).wait()
    assert dates_by_file(weekly.select("county", "price", "week_start")) == {
        "day.csv": [date(2024, 4, 1), date(2024, 4, 8)],
        "month.csv": [date(2024, 3, 4), date(2024, 4, 8)],
    }
