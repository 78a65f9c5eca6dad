"""Tests that a stray quote affects only its own record in every reader. All data is synthetic."""

import random
from datetime import datetime

import pytest

from graincast.errors import InputError
from graincast.operators.price_files import audit_deliveries, union_deliveries
from graincast.plans.ingest import run_ingest
from graincast.sources import quoted_lines
from graincast.sources.csv_files import CsvFiles, read_csv
from graincast.sources.inputs import read_counties, read_delivery_folder
from graincast.streaming.deliveries import start_folder_ingest
from graincast.streaming.runner import StreamRun
from tests.support.csv_records import (
    make_csv_with_remarks,
    generate_malformed_csv,
    parse_records_sequentially,
)
from tests.support.tables import assert_same_rows

STRAY_QUOTE_REJECTION = (1, "broken_quoting", '2025-01-06,A,White_Maize,0,"5 inch')


@pytest.fixture
def inbox(tmp_path):
    """Provide a helper that writes strings to 0.csv, 1.csv, ... and returns their folder."""

    def write_files(*contents):
        (tmp_path / "in").mkdir()
        for index, content in enumerate(contents):
            (tmp_path / "in" / f"{index}.csv").write_bytes(content.encode())
        return tmp_path / "in"

    return write_files


def split_valid_and_rejected(contents):
    """Return valid records padded to three fields, and rejects as (record number, reason, text)."""
    valid_rows, rejects = [], []
    for content in contents:
        for record_no, (record, fields) in list(
            enumerate(parse_records_sequentially(content))
        )[1:]:
            if fields is None or len(fields) > 3:
                rejects.append(
                    (
                        record_no,
                        "too_many_fields" if fields else "broken_quoting",
                        record,
                    )
                )
            else:
                valid_rows.append((*fields, "", "")[:3])
    return valid_rows, rejects


@pytest.mark.parametrize(
    ("split_bytes", "block_lines"), [("40", 4096), ("300", 3), ("1m", 4096)]
)
def test_malformed_file_parsing_matches_sequential_parser(
    spark, inbox, configure, monkeypatch, split_bytes, block_lines
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    monkeypatch.setattr(quoted_lines, "BLOCK_LINES", block_lines)
    rng = random.Random(5)
    contents = [generate_malformed_csv(rng, 200) for _ in range(12)]
    files, (valid_rows, rejects) = CsvFiles(
        spark, inbox(*contents)
    ), split_valid_and_rejected(contents)
    assert_same_rows(files.rows().fillna(""), valid_rows)
    assert_same_rows(files.rejects().drop("file"), rejects)


def test_malformed_delivery_parsing_matches_sequential_parser(spark, inbox):
    rng = random.Random(6)
    contents = [generate_malformed_csv(rng, 80) for _ in range(200)]
    records = union_deliveries(read_delivery_folder(spark, inbox(*contents), "proxy"))
    valid_rows, rejects = split_valid_and_rejected(contents)
    valid_df = records.filter("reason IS NULL").select(
        "price_date", "county", "remarks"
    )
    assert_same_rows(valid_df.fillna(""), valid_rows)
    assert_same_rows(records.select("record_no", "reason", "detail").dropna(), rejects)


@pytest.mark.parametrize("later", ['"fine"', '"two\nlines"', '""'])
def test_later_quoted_field_does_not_close_stray_quote(
    spark, inbox, tmp_path, configure, later
):
    configure({"spark.sql.files.maxPartitionBytes": "8000"})
    folder = inbox(make_csv_with_remarks('"5 inch', later))
    df = read_csv(spark, folder, ["Date"], quarantine=tmp_path / "bad")
    assert_same_rows(df.groupBy("Date").count(), [(datetime(2025, 1, 6), 1002)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).drop("file"), [STRAY_QUOTE_REJECTION]
    )


def test_read_without_quarantine_raises_on_first_stray_quote(spark, inbox):
    with pytest.raises(InputError, match="Record 1 of .*0.csv has broken quoting"):
        read_csv(spark, inbox(make_csv_with_remarks('"5 inch', '"6 inch')))


def test_every_delivered_record_is_loaded_or_quarantined(spark, inbox, tmp_path):
    folder = inbox(make_csv_with_remarks('"5 inch', '"fine"'))
    deliveries = read_delivery_folder(spark, folder, "proxy")
    records, quarantine = run_ingest(
        spark, deliveries=deliveries, output_dir=tmp_path / "out"
    )
    assert sorted(row.price for row in records.collect()) == list(range(1, 1003))
    assert_same_rows(
        quarantine.select("record_no", "reason", "detail"), [STRAY_QUOTE_REJECTION]
    )
    assert audit_deliveries(deliveries).select("n_records", "n_ragged").collect() == [
        (1003, 1)
    ]

    run = StreamRun(tmp_path / "run")
    weekly_df = start_folder_ingest(
        spark, folder, "proxy", read_counties(spark, ["A"]), run
    ).wait()
    assert weekly_df.first().n_rows == 1002
    stream_quarantine = spark.read.parquet(run.path("quarantine", "files"))
    assert_same_rows(
        stream_quarantine.select("record_no", "reason", "detail"),
        [STRAY_QUOTE_REJECTION],
    )


def test_paired_stray_quotes_are_valid_csv_but_flagged(spark, inbox, tmp_path):
    folder = inbox(
        make_csv_with_remarks('"5 inch', '6"'),
        make_csv_with_remarks('"a,b\nc"', "", between=0),
    )
    deliveries = read_delivery_folder(spark, folder, "proxy")
    records, quarantine = run_ingest(
        spark, deliveries=deliveries, output_dir=tmp_path / "out"
    )
    assert records.count() == 5
    assert quarantine.select("file_name", "reason").collect() == [
        ("0.csv", "suspect_quoting")
    ]

    single_line_df = read_csv(
        spark, folder / "0.csv", quarantine=tmp_path / "bad", multi_line=False
    )
    assert single_line_df.count() == 1002
    assert (
        "Exchange" not in single_line_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).drop("file"), [STRAY_QUOTE_REJECTION]
    )


def test_read_csv_warns_on_paired_stray_quotes(spark, inbox, caplog):
    folder = inbox(
        make_csv_with_remarks('"5 inch', '6"'), make_csv_with_remarks('"a,b\nc"', "")
    )
    read_csv(spark, folder / "1.csv")
    assert "stray" not in caplog.text
    read_csv(spark, folder / "0.csv")
    assert "0.csv has records inside a quoted field" in caplog.text


def test_quoted_field_over_size_limit_is_not_reassembled(
    spark, inbox, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "8000"})
    monkeypatch.setattr(quoted_lines, "MAX_OPEN_BYTES", 10_000)
    files = CsvFiles(spark, inbox(make_csv_with_remarks('"5 inch', '6"')))
    assert files.rows().count() == 1002
    assert_same_rows(files.rejects().drop("file"), [STRAY_QUOTE_REJECTION])


def test_stray_quote_in_header_does_not_drop_records(spark, inbox, configure):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    assert read_csv(spark, inbox('County,"Note\n' + "Alder,40\n" * 50)).count() == 50
