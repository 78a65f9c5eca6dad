"""Tests for reading and unioning CSV files. All data, including malformed records, is synthetic."""

import csv
import gzip
import io
import random
from collections import Counter
from datetime import date, datetime

import pytest

from graincast.errors import InputError
from graincast.operators.cleaning import summarise_date_parsing
from graincast.operators.price_files import infer_column_types
from graincast.plans.ingest import run_stack_deliveries, run_stack_folder
from graincast.queries.loading import FEED_DATE_RULES
from graincast.sources import csv_files
from graincast.sources.csv_files import read_csv
from graincast.sources.inputs import (
    DELIVERY_COLUMNS,
    read_feed,
    read_releases,
    read_template,
    to_ddl_schema,
)
from graincast.sources.literals import create_literal_df
from tests.support.builders import make_stacked_feeds
from tests.support.tables import assert_same_rows


@pytest.fixture
def folder(tmp_path):
    """Return a factory that writes a {file name: bytes} mapping and returns the folder path."""

    def write_files(files):
        path = tmp_path / "my files"
        path.mkdir()
        for name, content in files.items():
            (path / name).write_bytes(content)
        return path

    return write_files


def deliveries(spark, *texts):
    rows = [
        (n, "proxy", "same.csv", text, datetime(2025, 1, 1))
        for n, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, to_ddl_schema(DELIVERY_COLUMNS))


def test_unions_by_name_regardless_of_column_order_case_and_line_endings(spark, folder):
    files = {
        "a.csv": b'\nCounty,Wholesale\r\nAlder,40\n\n#5" bag,""\r\nCounty,Wholesale\n short \n',
        "b [1].CSV": b'\xef\xbb\xbfWholeSale,Note,County\n41,"two\r\nlines",Birch\r\n42,,Cedar\n',
        "c.csv.gz": gzip.compress(b'\xef\xbb\xbf"County"\n"Dog, ""wood"""'),
        "d.csv": b"",
    }
    df = read_csv(spark, folder(files))
    assert df.columns == ["County", "Wholesale", "Note"]
    expected = [
        ("Alder", "40", None),
        ('#5" bag', "", None),
        ("County", "Wholesale", None),
        (" short ", None, None),
        ("Birch", "41", "two\r\nlines"),
        ("Cedar", "42", None),
        ('Dog, "wood"', None, None),
    ]
    assert_same_rows(df, expected)


def test_splits_large_uncompressed_file_across_partitions(spark, folder, configure):
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    lines = [
        f'2025-01-06,"Alder, Upper",White_Maize,{price}\n' for price in range(1001)
    ]
    text = "Date,County,Commodity_Classification,Wholesale\r\n" + "".join(lines)
    feed = read_feed(spark, folder({"quotes.csv": text.encode()}))
    assert feed.selectExpr("spark_partition_id()").distinct().count() > 3
    assert sorted(int(row.wholesale) for row in feed.collect()) == list(range(1001))


def test_preserves_multiline_fields_across_splits(spark, folder, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    rng = random.Random(6)
    tokens = ["a", ",", '"', "\n", "\r\n", " "]
    buffer = io.StringIO()
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in "xyz"]
        for _ in range(900)
    ]
    for row in ["xyz", *rows]:
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(row)
    buffer.write('5" bag,"\n",last')
    actual = read_csv(spark, folder({"a.csv": buffer.getvalue().encode()}))
    assert_same_rows(actual, [*rows, ('5" bag', "\n", "last")])


def test_handles_quoted_field_and_blank_lines_spanning_entire_splits(
    spark, folder, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    embedded_csv = "Alder,40\n\n" * 60
    text = "\n" * 250 + f'County,Note\nBirch,"{embedded_csv}"\nCedar,42\nDogwood,"\n"'
    actual = read_csv(spark, folder({"a.csv": text.encode()}))
    assert_same_rows(
        actual, [("Birch", embedded_csv), ("Cedar", "42"), ("Dogwood", "\n")]
    )


def test_multiline_file_is_never_materialized_in_one_partition(
    spark, folder, configure, many_partitions, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    max_partition_sizes = []
    materialize = csv_files.materialize

    def materialize_spy(df):
        rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
        max_partition_sizes.append(max(Counter(row.task for row in rows).values()))
        return materialize(df)

    monkeypatch.setattr(csv_files, "materialize", materialize_spy)
    text = "County,Note\n" + 'Alder,"two\nlines"\n' * 500
    assert read_csv(spark, folder({"a.csv": text.encode()})).count() == 500
    assert max(max_partition_sizes) < 800


def test_unclosed_quote_rejects_only_one_record_across_splits(spark, folder, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    text = b"Wholesale\n" + b"40\n" * 200 + b'"41\n' + b"42\n" * 300
    files = csv_files.CsvFiles(spark, folder({"a.csv": text}))
    assert_same_rows(
        files.rows().groupBy("Wholesale").count(), [("40", 200), ("42", 300)]
    )
    assert_same_rows(files.rejects().drop("file"), [(201, "broken_quoting", '"41')])


def test_numbers_malformed_records_across_splits(spark, folder, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    files = {
        "a.csv": b"Wholesale\n" + b"40\n" * 700 + b"3,420\n\n41,\n42\n",
        "b.csv": b'WholeSale,,x,X\n"43\n44,0,1,2\n',
    }
    combined = run_stack_folder(
        spark, folder=folder(files), output_dir=tmp_path / "out"
    )
    assert combined.columns == ["Wholesale", "WholeSale_2", "unnamed", "x", "X_2"]
    assert combined.count() == 702
    rejects = spark.read.parquet(str(tmp_path / "out" / "quarantine" / "records"))
    expected = [
        ("a.csv", 701, "too_many_fields", "3,420"),
        ("a.csv", 702, "too_many_fields", "41,"),
        ("b.csv", 1, "broken_quoting", '"43'),
    ]
    assert_same_rows([(row.file[-5:], *row[1:]) for row in rejects.collect()], expected)


def test_template_and_releases_support_multiline_fields(spark, folder):
    header = b"ID,Target_RMSE,Target_MAE,Week,County,AvgPricePerBag,BagSizeKg,AvgPricePerKg\n"
    path = folder(
        {"1.csv": header + b'z\n"two\nlines"\nm\n', "2.csv": header + b"b\na\n"}
    )
    ordered = read_template(spark, path).orderBy("row_order").collect()
    assert [row.id for row in ordered] == ["z", "two\nlines", "m", "b", "a"]
    assert read_releases(spark, path).filter("published_at IS NOT NULL").count() == 5


def test_rejects_file_without_header(spark, folder):
    with pytest.raises(InputError, match="no CSV header"):
        read_csv(spark, folder({"a.csv": b"\n\n"}))


def test_infers_types_when_enabled(spark, folder):
    text = b'n,kg.price,gap,flag,note,day\n+1,4e1,NA,TRUE,null,2025-01-06\n 2,7,3,false,40d,""\n'
    df = read_csv(
        spark, folder({"a.csv": text}), date_columns=["day"], infer_types=True
    )
    day = datetime(2025, 1, 6)
    assert_same_rows(
        df, [(1, 40.0, None, True, None, day), (2, 7.0, 3.0, False, "40d", None)]
    )


def test_unions_deliveries_preserving_raw_values(spark, tmp_path):
    texts = [
        'WholeSale,County,Remarks\r\n 40 ,"","a\nb"\n1,2,3,4\n\n41',
        "",
        "Date\n",
        "date\nx",
    ]
    actual = run_stack_deliveries(
        spark, deliveries=deliveries(spark, *texts), output_dir=tmp_path
    )
    expected = [
        (0, 1, None, None, None, None, "a\nb", None, " 40 "),
        (0, 3, None, None, None, None, None, None, "41"),
        (3, 1, None, None, None, None, None, None, None),
    ]
    assert_same_rows(actual, expected)
    rejects = spark.read.parquet(str(tmp_path / "quarantine" / "records"))
    assert rejects.collect() == [(0, 2, "too_many_fields", "1,2,3,4")]


def test_infers_column_types_per_file_and_per_feed(spark):
    texts = [
        "a,b,c\n1,True,9223372036854775808\nx,x,x,x\n",
        "b,a\nfalse\n7,N/A",
        "",
        "a\n",
    ]
    expected = [
        (0, 1, "a", 1, 0, 1, "bigint", "double"),
        (0, 2, "b", 1, 0, 0, "boolean", "string"),
        (0, 3, "c", 1, 0, 1, "double", "double"),
        (1, 1, "b", 2, 0, 1, "string", "string"),
        (1, 2, "a", 2, 2, 0, "double", "double"),
        (3, 1, "a", 0, 0, 0, "string", "double"),
    ]
    assert_same_rows(
        infer_column_types(deliveries(spark, *texts)).drop("feed"), expected
    )


def test_parses_dates_with_first_matching_feed_format(spark):
    unparseable = [
        "3/04/2024",
        "31/04/2024",
        "0000-01-03",
        "2024-04-03 ",
        "2024-04-03 24:00:00",
    ]
    texts = ["03/04/2024", "03/04/2024", "2024-09-08 00:30:00", None, "", *unparseable]
    rows = [(text, None, None, None) for text in texts]
    dst_gap_time = datetime(2024, 9, 8, 0, 30)
    expected = [
        ("proxy", "03/04/2024", 1, None, None, None),
        (
            "target",
            "03/04/2024",
            2,
            "dd/MM/yyyy",
            datetime(2024, 4, 3),
            date(2024, 4, 1),
        ),
        ("target", texts[2], 1, "yyyy-MM-dd HH:mm:ss", dst_gap_time, date(2024, 9, 2)),
        ("target", "", 2, None, None, None),
        *(("target", text, 1, None, None, None) for text in unparseable),
    ]
    assert_same_rows(
        summarise_date_parsing(
            make_stacked_feeds(spark, rows[:1], rows), FEED_DATE_RULES
        ),
        expected,
    )
